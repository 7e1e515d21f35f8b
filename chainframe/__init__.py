"""Load, store and analyse a block and transaction ledger with Apache Spark."""

import sys

from pyspark import cloudpickle

from chainframe.ledger import Ledger
from chainframe.session import get_session
from chainframe.sources.store import Store

__all__ = ["Ledger", "Store", "get_session"]
__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
