"""Test fetching blocks from a node. All nodes, URLs and credentials are fake."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from email.message import Message
from types import SimpleNamespace

import pytest

from chainframe.plans.ingest import sync
from chainframe.plans.ingest.documents import PRUNED_MESSAGE
from chainframe.plans.ingest.sync import SyncRun, sync_from_node
from chainframe.sources.node import NodeError, RpcNode, fetch_blocks
from chainframe.streaming.job import AVAILABLE_NOW_TRIGGER
from chainframe.streaming.ledger_sync import start_node_sync
from tests.builders import PRUNED_ERROR, TIMEOUT_ERROR, block
from tests.comparison import collect_sorted_rows, collect_stored_heights


def make_stub_node(*responses):
    """Build a stub node that returns responses[n] for height n, or raises if it is an error string."""

    def block_document(height):
        if isinstance(responses[height], str):
            raise RuntimeError(responses[height])
        return json.dumps(responses[height])

    return SimpleNamespace(
        tip_height=lambda: len(responses) - 1,
        prune_height=lambda: 0,
        block_document=block_document,
    )


def test_fetch_retries_network_errors_and_records_other_errors(spark):
    call_counts = Counter()

    def fetch(height):
        call_counts[height] += 1
        if height == 3:
            raise ValueError(f"refused on call {call_counts[height]}")
        if height == 4 or (height == 2 and call_counts[height] < 3):
            raise ConnectionError(f"reset on call {call_counts[height]}")
        return f"body {height}"

    fetches_df = fetch_blocks(spark, fetch, 1, 5, connections=2, pause_seconds=0)
    assert collect_sorted_rows(fetches_df, "height", "body", "error") == [
        (1, "body 1", None),
        (2, "body 2", None),
        (3, None, "refused on call 1"),
        (4, None, "reset on call 3"),
        (5, "body 5", None),
    ]


def test_node_sync_commits_in_batches_and_resumes(store):
    responses = [block(0), PRUNED_ERROR, block(2), TIMEOUT_ERROR, block(4)]
    assert sync_from_node(
        store, make_stub_node(*responses), 2, heights_per_commit=2
    ) == SyncRun(0, 3)
    assert collect_stored_heights(store) == [0, 2]

    responses[3] = block(3)
    start_node_sync(
        store, make_stub_node(*responses), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert collect_stored_heights(store) == [0, 2, 3, 4]


def test_valid_block_above_failed_height_is_not_refetched(store):
    sync_from_node(
        store, make_stub_node(block(0), TIMEOUT_ERROR, block(2), PRUNED_ERROR, block(4))
    )
    assert sync_from_node(
        store, make_stub_node(TIMEOUT_ERROR, block(1), TIMEOUT_ERROR)
    ) == SyncRun(1, 3)
    assert sync_from_node(store, make_stub_node(*[TIMEOUT_ERROR] * 5)) == SyncRun(3, 5)
    assert collect_stored_heights(store) == [0, 1, 2, 4]
    assert collect_sorted_rows(store.latest().table("quarantine"), "height") == [
        (1,),
        (3,),
    ]


def test_prune_height_defaults_to_zero_on_error(store):
    def raise_node_error():
        raise NodeError("no such method")

    node = make_stub_node(block(0))
    node.prune_height = raise_node_error
    assert sync_from_node(store, node) == SyncRun(0, 1)


def test_parse_parallelism_is_not_limited_by_connection_count(store, monkeypatch):
    partition_counts = []
    original_parse = sync.parse_in_full

    def spy_parse(fetches_df):
        partition_counts.append(fetches_df.rdd.getNumPartitions())
        return original_parse(fetches_df)

    monkeypatch.setattr(sync, "parse_in_full", spy_parse)
    monkeypatch.setattr(sync, "_MOST_BODY_BYTES_PER_TASK", 1_000)
    sync_from_node(store, make_stub_node(*map(block, range(12))), connections=1)
    assert partition_counts[0] > 3 and collect_stored_heights(store) == list(range(12))


def test_streaming_sync_tolerates_unreachable_node(store, caplog):
    def refuse_connection():
        raise ConnectionRefusedError("refused")

    start_node_sync(
        store, SimpleNamespace(tip_height=refuse_connection), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert "did not answer" in caplog.text


@pytest.fixture
def rpc_node(monkeypatch):
    results = {
        ("getblockcount",): 7,
        ("getblockchaininfo",): {"pruned": False},
        ("getblockhash", 7): "block-7",
        ("getblockhash", 1): "block-1",
        ("getblock", "block-7", 2): block(7),
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Basic dXNlcjpzZWNyZXQ="
        payload = json.loads(request.data)
        key = (payload["method"], *payload["params"])
        if key in results:
            return io.BytesIO(
                json.dumps({"result": results[key], "error": None}).encode()
            )
        headers = Message()
        headers["Content-Type"] = "application/json"
        body = json.dumps({"error": {"code": -1, "message": PRUNED_MESSAGE}}).encode()
        raise urllib.error.HTTPError(
            request.full_url, 500, "error", headers, io.BytesIO(body)
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return RpcNode("http://node.invalid", "user", "secret")


def test_rpc_node_returns_results_and_hides_password(rpc_node):
    assert (rpc_node.tip_height(), rpc_node.prune_height()) == (7, 0)
    assert json.loads(rpc_node.block_document(7)) == block(7)
    assert "secret" not in repr(rpc_node)


def test_pruned_error_is_not_masked_by_http_status(rpc_node):
    with pytest.raises(NodeError) as exc_info:
        rpc_node.block_document(1)
    assert PRUNED_MESSAGE in str(exc_info.value)
