"""A weighted graph partitioned into blocks of nodes for iterative message passing.

The edges from one block to another form a *tile*. Within a tile, edges are grouped into *channels*
by their higher-degree endpoint: a source's value is sent once and replicated to its targets by the
receiver, and the values for a target are pre-aggregated by the sender. This spreads a hub's edges
over the blocks of its neighbours instead of skewing its own block.

Both blocks store a tile's channels in the same order, so a message is a single array without keys.
"""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainframe.scratch import materialize_measuring

_ENDPOINT_DTYPES = {
    "nodes": np.int64,
    "factors": np.float64,
    "widths": np.int32,
    "tallies": np.float64,
}
_HALF_TILE_SCHEMA = "block int, peer int, sends boolean, " + ", ".join(
    f"{name} binary" for name in _ENDPOINT_DTYPES
)


def partition_into_blocks(edges: DataFrame, num_blocks: int) -> tuple[DataFrame, int]:
    """Materialize each ``block`` with its ``arrays``. Also return the count of node IDs >= 0.

    ``edges`` has a ``source``, a ``target``, a ``factor`` that scales values sent along the edge,
    and a ``tally`` that is summed per source (for example, 1 to compute the out-degree).
    """
    tiled_edges = edges.selectExpr(
        "*",
        f"int(pmod(xxhash64(source), {num_blocks})) AS block",
        f"int(pmod(xxhash64(target), {num_blocks})) AS peer",
    )
    blocks, (node_count,) = materialize_measuring(
        tiled_edges.groupBy("block", "peer")
        .applyInArrow(_split_tile, _HALF_TILE_SCHEMA)
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda half_tiles: _assemble_block(half_tiles, num_blocks),
            "block int, size long, arrays binary",
        ),
        "nvl(sum(size), 0)",
    )
    return blocks.drop("size"), node_count


class Block:
    """A deserialized block: its ``nodes``, their ``tallies`` and its channel endpoints."""

    def __init__(self, arrays: bytes):
        self._arrays: Mapping[str, np.ndarray] = np.load(io.BytesIO(arrays))
        self.nodes, self.tallies = self._arrays["nodes"], self._arrays["tallies"]

    def send(self, values: np.ndarray) -> list[bytes]:
        """Build one message per destination block from the value each node sends per edge."""
        weighted_values = self._weighted("out", values[self._arrays["out_places"]])
        widths = self._arrays["out_widths"]
        channel_sums = np.add.reduceat(weighted_values, np.cumsum(widths) - widths)
        return [
            message.tobytes()
            for message in np.split(channel_sums, self._arrays["borders"])
        ]

    def receive(self, messages: list[bytes]) -> np.ndarray:
        """Sum the incoming values per node, given all blocks' messages ordered by block ID."""
        replicated = np.repeat(
            np.frombuffer(b"".join(messages)), self._arrays["in_widths"]
        )
        return np.bincount(
            self._arrays["in_places"], self._weighted("in", replicated), len(self.nodes)
        )

    def _weighted(self, direction: str, values: np.ndarray) -> np.ndarray:
        values[self._arrays[f"{direction}_scaled"]] *= self._arrays[
            f"{direction}_factors"
        ]
        return values


def _split_tile(tile: pa.Table) -> pa.Table:
    """Split a tile's channel endpoints into one row for the sender and one for the receiver."""
    source, target, factor, tally = (
        tile[name].to_numpy() for name in ("source", "target", "factor", "tally")
    )
    _, source_idx, fan_out = np.unique(source, return_inverse=True, return_counts=True)
    _, target_idx, fan_in = np.unique(target, return_inverse=True, return_counts=True)
    is_preaggregated = fan_in[target_idx] > fan_out[source_idx]
    channel = np.where(is_preaggregated, -1 - target_idx, source_idx)
    order = np.lexsort((target, source, channel))
    is_channel_start = np.r_[True, np.diff(channel[order]) != 0]

    def encode_half_tile(
        nodes: np.ndarray, is_per_edge: np.ndarray, tally: np.ndarray
    ) -> dict[str, bytes]:
        endpoint_idx = np.flatnonzero(is_channel_start | is_per_edge[order])
        arrays = {
            "nodes": nodes[order[endpoint_idx]],
            "factors": np.where(is_per_edge, factor, 1)[order[endpoint_idx]],
            "widths": np.diff(
                np.flatnonzero(is_channel_start[endpoint_idx]), append=len(endpoint_idx)
            ),
            "tallies": np.add.reduceat(tally[order], endpoint_idx),
        }
        return {
            name: arrays[name].astype(dtype).tobytes()
            for name, dtype in _ENDPOINT_DTYPES.items()
        }

    block, peer = tile["block"][0], tile["peer"][0]
    return pa.Table.from_pylist(
        [
            {
                "block": block,
                "peer": peer,
                "sends": True,
                **encode_half_tile(source, is_preaggregated, tally),
            },
            {
                "block": peer,
                "peer": block,
                "sends": False,
                **encode_half_tile(target, ~is_preaggregated, 0 * tally),
            },
        ]
    )


def _assemble_block(half_tiles: pa.Table, num_blocks: int) -> pa.Table:
    """Concatenate a block's half-tiles, replacing node IDs with indices into its node array."""
    half_tiles = half_tiles.sort_by([("sends", "descending"), ("peer", "ascending")])
    endpoints = {
        name: np.frombuffer(b"".join(half_tiles[name].to_pylist()), dtype)
        for name, dtype in _ENDPOINT_DTYPES.items()
    }
    nodes, node_idx = np.unique(endpoints["nodes"], return_inverse=True)
    channels_per_peer = np.zeros(num_blocks, np.int64)
    for half_tile in (
        half_tiles.select(["peer", "widths"]).filter(half_tiles["sends"]).to_pylist()
    ):
        channels_per_peer[half_tile["peer"]] = len(
            np.frombuffer(half_tile["widths"], _ENDPOINT_DTYPES["widths"])
        )
    arrays = {
        "nodes": nodes,
        "tallies": np.bincount(node_idx, endpoints["tallies"]),
        "borders": np.cumsum(channels_per_peer)[:-1],
    }
    arrays["out_widths"], arrays["in_widths"] = np.split(
        endpoints["widths"], [channels_per_peer.sum()]
    )
    num_outgoing = arrays["out_widths"].sum()
    for direction, span in {
        "out": slice(num_outgoing),
        "in": slice(num_outgoing, None),
    }.items():
        factors = endpoints["factors"][span]
        arrays[f"{direction}_places"] = node_idx[span].astype(np.int32)
        arrays[f"{direction}_scaled"] = np.flatnonzero(factors != 1)
        arrays[f"{direction}_factors"] = factors[factors != 1]
    np.savez(buffer := io.BytesIO(), **arrays)
    node_count = int((nodes >= 0).sum())
    return pa.table(
        {
            "block": half_tiles["block"][:1],
            "size": [node_count],
            "arrays": [buffer.getvalue()],
        }
    )
