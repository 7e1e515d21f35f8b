"""Run untrusted Spark SQL against the four ledger tables, allowing a single read-only query."""

import re
import uuid

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from chainframe.functions.amounts import to_btc
from chainframe.functions.times import format_epoch_seconds
from chainframe.ledger import Ledger
from chainframe.schema import LEDGER_TABLES

# Signature and body of each SQL helper function. ``datetime(t, 'unixepoch')`` provides
# compatibility with SQLite queries, which use it to format block timestamps.
_SQL_HELPER_FUNCTIONS = {
    "btc": ("satoshis DECIMAL(38, 8)", to_btc("satoshis")),
    "datetime": (
        "seconds BIGINT, modifier STRING",
        f"IF(modifier = 'unixepoch', {format_epoch_seconds('seconds')}, raise_error('use unixepoch'))",
    ),
}

# Built-in functions that call arbitrary JVM methods, which would let a query delete files.
_JVM_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Matches the plan node for ``TRANSFORM``, ``MAP`` or ``REDUCE ... USING``, which run shell commands.
_SCRIPT_TRANSFORM_PATTERN = re.compile(r"^[\s:+|-]*ScriptTransformation ", re.MULTILINE)


class RefusedStatement(ValueError):
    """Raised before execution if the SQL is not a single valid, read-only query over the ledger."""


class LedgerSql:
    """Exposes a ledger as the SQL views ``blocks``, ``transactions``, ``inputs`` and ``outputs``.

    Each instance uses an isolated session with a copy of the caller's config, so other views are
    unaffected. The session disables querying files by path, JVM reflection functions, and
    ``${...}`` substitution of config values and environment variables.

    ``spark.sql`` executes commands eagerly, so each statement is first validated with
    ``DESCRIBE QUERY <statement>``. Spark's grammar accepts only a single query there, and
    describing a query does not execute it.

    With ``helpers``, queries may also call ``btc(satoshis)`` and ``datetime(t, 'unixepoch')``.
    """

    def __init__(self, spark: SparkSession, ledger: Ledger, helpers: bool = True):
        self._undefined_helpers = dict(_SQL_HELPER_FUNCTIONS) if helpers else {}
        self._session = _create_restricted_session(spark)
        for table in LEDGER_TABLES:
            _register_view_in_session(ledger.table(table), self._session, table)

    def query(self, sql_text: str) -> DataFrame:
        """Validate a query and return its lazy result; allows comments and a trailing semicolon."""
        self._define_helpers(sql_text)
        try:
            self._session.sql(f"DESCRIBE QUERY {sql_text}")
        except ParseException as error:
            raise RefusedStatement(
                f"not a single read-only query: {error.getMessage()}"
            ) from error
        except AnalysisException as error:
            raise RefusedStatement(
                f"not a valid query: {error.getMessage()}"
            ) from error
        if self._runs_a_command(sql_text):
            raise RefusedStatement("a query may not run external commands")
        return self._session.sql(sql_text)

    def _define_helpers(self, sql_text: str) -> None:
        for name in [
            name for name in self._undefined_helpers if name in sql_text.lower()
        ]:
            signature, body = self._undefined_helpers.pop(name)
            ddl = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURN {body}"
            self._session.sql(ddl)

    def _runs_a_command(self, sql_text: str) -> bool:
        (plan,) = self._session.sql(f"EXPLAIN EXTENDED {sql_text}").first()
        return _SCRIPT_TRANSFORM_PATTERN.search(plan) is not None


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.variable.substitute", "false")
    # SQL cannot drop built-in functions, so remove them from this session's own function registry.
    registry = session._jsparkSession.sessionState().functionRegistry()
    identifier_cls = getattr(
        session._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier"
    )
    for name in _JVM_REFLECTION_FUNCTIONS:
        registry.dropFunction(identifier_cls(name))
    return session


def _register_view_in_session(df: DataFrame, session: SparkSession, name: str) -> None:
    """Register a DataFrame as a temp view in another session via a short-lived global temp view."""
    global_view = f"lent_{uuid.uuid4().hex}"
    df.createGlobalTempView(global_view)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        session.table(f"{database}.{global_view}").createTempView(name)
    finally:
        # Dropping the view through the public API would also uncache the DataFrame.
        session._jsparkSession.sessionState().catalog().dropGlobalTempView(global_view)
