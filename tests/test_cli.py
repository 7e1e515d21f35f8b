import json

import pytest

from chainframe import Store, cli
from chainframe.catalog import QUERIES
from chainframe.plans.upkeep.summaries import AddressTotals
from tests.builders import block, make_fetches, write_data_folder
from tests.comparison import collect_sorted_rows


def _make_count_query_model():
    # Stub model. Defined inside a function so it is pickled by value and Python workers need no import.
    return lambda system_text, prompt: "SELECT count(*) FROM blocks"


MODEL = _make_count_query_model()


@pytest.fixture
def chainframe(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_end_to_end_from_empty_store(spark, chainframe, tmp_path):
    store_dir = tmp_path / "store"
    feeds_dir = write_data_folder(
        tmp_path / "feeds",
        block_fetches=make_fetches(block(1), block(2)),
        node_polls=[{"poll_id": 1, "tip_height": 2}],
        chat_questions=[{"question_id": 1, "question": "How many blocks are there?"}],
    )
    (tmp_path / "first.json").write_text(
        json.dumps(make_fetches(block(0))[0], default=str)
    )
    ask_args = [
        "ask",
        store_dir,
        feeds_dir,
        tmp_path / "answers",
        "--model",
        "tests.test_cli:MODEL",
    ]

    chainframe("create", store_dir)
    with pytest.raises(SystemExit, match="empty"):
        chainframe(*ask_args)
    chainframe("load", store_dir, tmp_path / "first.json")
    chainframe("summarize", store_dir, tmp_path / "summaries")
    assert "synced 2 heights" in chainframe("sync", store_dir, "--from", feeds_dir)
    chainframe("summarize", store_dir, tmp_path / "summaries")
    totals = AddressTotals(Store(spark, str(tmp_path / "summaries"))).read()
    assert collect_sorted_rows(totals, "address", "output_count") == [("miner", 3)]
    chainframe("repair", store_dir, "next-hash")
    chainframe("cluster", store_dir)
    assert "block-1" in chainframe(
        "sql", store_dir, "SELECT next_hash FROM blocks WHERE height = 0"
    )
    assert "/data/blocks/" in chainframe("unused", store_dir)

    chainframe("run", store_dir, "store_status", "--output", tmp_path / "status")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "status"))) == [
        (3, 3, True, 2)
    ]
    chainframe("dump", store_dir, "blocks", tmp_path / "csv")
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 3
    chainframe(*ask_args, "--output", tmp_path / "asked")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "asked")), "answer"
    ) == [(3,)]

    with pytest.raises(SystemExit, match="--replace"):
        chainframe("create", store_dir)
    with pytest.raises(SystemExit, match="read-only"):
        chainframe("sql", store_dir, "DROP TABLE blocks")


def test_sync_from_node_requires_rpc_url(chainframe, monkeypatch, tmp_path):
    monkeypatch.delenv("BITCOIN_RPC_URL", raising=False)
    with pytest.raises(SystemExit, match="BITCOIN_RPC_URL"):
        chainframe("sync", tmp_path)


def test_every_query_is_listed_with_description(chainframe):
    assert all(query.__doc__ for query in QUERIES.values())
    assert [
        line.partition(":")[0] for line in chainframe("queries").splitlines()
    ] == list(QUERIES)
