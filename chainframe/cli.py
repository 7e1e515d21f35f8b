"""Load, keep and query a block ledger on Spark."""

import argparse
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from chainframe.catalog import QUERIES
from chainframe.plans.analytics import lookups
from chainframe.plans.ingest import reorg, sync
from chainframe.plans.questions.adhoc import LedgerSql, RefusedStatement
from chainframe.plans.questions.asking import EmptyLedger, ask
from chainframe.plans.upkeep import inspection, layout, repairs
from chainframe.plans.upkeep.summaries import AddressTotals, UnspentOutputs
from chainframe.schema import LEDGER_TABLES
from chainframe.scratch import scratch_scope
from chainframe.session import get_session
from chainframe.sources.key_index import KEY_KINDS, build_key_indexes
from chainframe.sources.ledger_store import create_ledger, ensure_ledger, import_ledger
from chainframe.sources.node import RpcNode
from chainframe.sources.store import Store
from chainframe.sources.tables import read_feed, read_ledger, stream_feed
from chainframe.streaming.ledger_sync import LedgerSync, start_node_sync

_REPAIRS = {
    "next-hash": repairs.fill_next_hash,
    "addresses": repairs.repair_addresses,
    "rival-blocks": repairs.remove_rival_blocks,
}

# Credentials come from the environment, where other users' process listings cannot see them.
_NODE_VARIABLES = ("BITCOIN_RPC_URL", "BITCOIN_RPC_USER", "BITCOIN_RPC_PASSWORD")


def _create(store: Store, args: Namespace) -> None:
    """Create a store, empty or as a copy of a data folder's ledger."""
    if store.latest().version and not args.replace:
        raise SystemExit(
            f"{store.location} holds a store already; pass --replace to start anew"
        )
    if args.source:
        import_ledger(store, read_ledger(store.spark, args.source))
    else:
        create_ledger(store)


def _load(store: Store, args: Namespace) -> None:
    """Load the blocks in a folder of JSON fetch files."""
    sync.load_files(store, args.folder)


def _sync(store: Store, args: Namespace) -> None:
    """Append new blocks once, from the node or from a data folder's recorded fetches."""
    if args.source:
        run = sync.sync_from_folder(store, args.source)
    else:
        run = sync.sync_from_node(store, _create_rpc_node())
    print(
        f"synced {run.stopped_at - run.first_height} heights; the next is {run.stopped_at}"
    )


def _follow(store: Store, args: Namespace) -> None:
    """Keep syncing every five minutes, from the node or from arriving Parquet fetch files."""
    if args.source:
        ensure_ledger(store)
        query = LedgerSync().start(
            store, stream_feed(store.spark, args.source, "block_fetches")
        )
    else:
        query = start_node_sync(store, _create_rpc_node())
    query.awaitTermination()


def _run(store: Store, args: Namespace) -> None:
    """Run a named query on a store or data folder, which stays unchanged."""
    _output_result(QUERIES[args.query](store.spark, store.location), args)


def _sql(store: Store, args: Namespace) -> None:
    """Run one read-only query over blocks, transactions, inputs and outputs."""
    ledger = read_ledger(store.spark, store.location)
    try:
        _output_result(LedgerSql(store.spark, ledger).query(args.text), args)
    except RefusedStatement as refusal:
        raise SystemExit(str(refusal)) from None


def _ask(store: Store, args: Namespace) -> None:
    """Have a model write SQL for a data folder's chat_questions, and run it."""
    spark = store.spark
    model = pkgutil.resolve_name(args.model)
    questions = read_feed(spark, args.questions, "chat_questions")
    ledger = read_ledger(spark, store.location)
    try:
        _output_result(ask(questions, model, ledger, Store(spark, args.answers)), args)
    except EmptyLedger as refusal:
        raise SystemExit(str(refusal)) from None


def _recover(store: Store, args: Namespace) -> None:
    """Switch to the branch in a data folder's reorg_fetches, and report the transactions' fates."""
    _output_result(
        reorg.apply_reorg(store, read_feed(store.spark, args.folder, "reorg_fetches")),
        args,
    )


def _index(store: Store, _args: Namespace) -> None:
    """Make the store searchable by block hash, height, txid and address, from now on."""
    build_key_indexes(store)


def _find(store: Store, args: Namespace) -> None:
    """Show the stored rows that have one key."""
    _output_result(
        lookups.find_by_key(
            read_ledger(store.spark, store.location), args.kind, args.key
        ),
        args,
    )


def _dump(store: Store, args: Namespace) -> None:
    """Write a table to CSV files."""
    inspection.dump_table(
        read_ledger(store.spark, store.location), args.table, args.folder
    )


def _cluster(store: Store, _args: Namespace) -> None:
    """Compact the tables and order them by their access keys."""
    layout.cluster(store)


def _repair(store: Store, args: Namespace) -> None:
    """Fill in next hashes or addresses, or remove rival blocks."""
    _REPAIRS[args.what](store)


def _summarize(store: Store, args: Namespace) -> None:
    """Bring the address totals and the unspent outputs up to date with the ledger."""
    ledger = read_ledger(store.spark, store.location)
    summaries = Store(store.spark, args.summaries)
    for summary in (AddressTotals(summaries), UnspentOutputs(summaries)):
        summary.catch_up(ledger)


def _unused(store: Store, _args: Namespace) -> None:
    """List the folders that the latest version of the store does not need."""
    for folder in store.unused_folders():
        print(folder)


def _create_rpc_node() -> RpcNode:
    if missing := [name for name in _NODE_VARIABLES if not os.environ.get(name)]:
        raise SystemExit(f"to reach the node, set {', '.join(missing)}")
    return RpcNode(*(os.environ[name] for name in _NODE_VARIABLES))


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chainframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the named queries.")

    def command(
        handler: Callable, source: str = "", rows: bool = False
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(handler=handler)
        sub.add_argument("store", help="location of the store")
        if source:
            sub.add_argument("--from", dest="source", help=source)
        if rows:
            sub.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
            sub.add_argument(
                "--rows", type=int, default=20, help="rows to print otherwise"
            )
        return sub

    command(_create, source="a data folder").add_argument(
        "--replace", action="store_true"
    )
    command(_load).add_argument("folder")
    command(_sync, source="a data folder")
    command(_follow, source="the folder in which files arrive")
    command(_run, rows=True).add_argument("query", choices=QUERIES, metavar="query")
    command(_sql, rows=True).add_argument("text")
    asking = command(_ask, rows=True)
    asking.add_argument("questions", help="a data folder")
    asking.add_argument(
        "answers", help="location of the store for SQL, answers and result rows"
    )
    asking.add_argument(
        "--model", required=True, help="module:function of (system text, prompt)"
    )
    command(_recover, rows=True).add_argument("folder", help="a data folder")
    command(_index)
    find = command(_find, rows=True)
    find.add_argument("kind", choices=KEY_KINDS)
    find.add_argument("key")
    dump = command(_dump)
    dump.add_argument("table", choices=LEDGER_TABLES)
    dump.add_argument("folder")
    command(_cluster)
    command(_repair).add_argument("what", choices=_REPAIRS)
    command(_summarize).add_argument(
        "summaries", help="location of the store for the summaries"
    )
    command(_unused)
    return parser


def main(arguments: list[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chainframe").setLevel(logging.INFO)
    spark = get_session()
    with scratch_scope(spark):
        args.handler(Store(spark, args.store), args)
