"""Fetch block documents from a node in parallel across executors."""

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chainframe.schema import FEED_SCHEMAS


class Node(Protocol):
    """The node interface required by the sync. ``block_document`` is serialized to executors."""

    def tip_height(self) -> int | None:
        """Return the height of the node's latest block, or ``None`` if it has no blocks."""

    def prune_height(self) -> int:
        """Return the lowest height that the node has not pruned."""

    def block_document(self, height: int) -> str:
        """Return the block at ``height`` with its decoded transactions, as a JSON string."""


class NodeError(RuntimeError):
    """Raised when the node returns an error response."""


@dataclass(frozen=True)
class RpcNode:
    """A ``Node`` implementation that uses JSON-RPC."""

    url: str
    user: str
    password: str = field(repr=False)
    timeout_seconds: float = 60

    def tip_height(self) -> int:
        return self._call("getblockcount")

    def prune_height(self) -> int:
        return self._call("getblockchaininfo").get("pruneheight", 0)

    def block_document(self, height: int) -> str:
        verbosity_with_transactions = 2
        block_hash = self._call("getblockhash", height)
        return json.dumps(
            self._call("getblock", block_hash, verbosity_with_transactions)
        )

    def _call(self, method: str, *params: Any) -> Any:
        credentials = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        request = urllib.request.Request(
            self.url,
            json.dumps({"id": method, "method": method, "params": params}).encode(),
            {
                "Authorization": f"Basic {credentials}",
                "Content-Type": "application/json",
            },
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            # The node returns RPC errors, including "pruned", with an HTTP error status.
            if http_error.headers.get_content_type() != "application/json":
                raise
            response = http_error
        with response:
            payload = json.load(response)
        if payload.get("error"):
            raise NodeError(f"{method} failed: {payload['error']}")
        return payload["result"]


def fetch_blocks(
    spark: SparkSession,
    fetch: Callable[[int], str],
    first_height: int,
    last_height: int,
    connections: int = 8,
    attempts: int = 3,
    pause_seconds: float = 0.5,
    leave_out: Container[int] = (),
) -> DataFrame:
    """Call ``fetch`` for each height in an inclusive range and return ``block_fetches`` rows.

    The range is split into ``connections`` partitions, each fetched sequentially, which limits the
    load on the node. Network failures (``OSError``) get up to ``attempts`` tries with exponential
    backoff; any remaining failure is recorded in the row's ``error`` column. Every action on the
    result calls the node again, so materialize it once. Heights in ``leave_out`` are skipped.
    """
    # Offset by the current time in microseconds so that fetch ids increase across runs.
    id_offset = time.time_ns() // 1_000 - first_height

    def fetch_with_retry(height: int) -> tuple[str | None, str | None]:
        for attempt in range(1, attempts + 1):
            try:
                return fetch(height), None
            except Exception as exc:
                if attempt == attempts or not isinstance(exc, OSError):
                    return None, str(exc) or type(exc).__name__
            time.sleep(pause_seconds * 2 ** (attempt - 1))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A body can be several megabytes, so yield each row immediately instead of buffering.
        for batch in batches:
            for height in batch["id"].to_pylist():
                if height in leave_out:
                    continue
                body, error = fetch_with_retry(height)
                yield pa.record_batch(
                    {
                        "fetch_id": [id_offset + height],
                        "fetched_at": [datetime.now(timezone.utc).replace(tzinfo=None)],
                        "height": [height],
                        "body": pa.array([body], pa.string()),
                        "error": pa.array([error], pa.string()),
                    }
                )

    heights = spark.range(first_height, last_height + 1, numPartitions=connections)
    return heights.mapInArrow(fetch_partition, FEED_SCHEMAS["block_fetches"])
