"""Serialise a block's request to a shard, and the shard's reply, as one row each.

A row holds many items. Their numeric values take one byte each in ``small``; the few that overflow are escaped
and stored in ``large``. Rows can be concatenated, so no step needs a per-row loop.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.kernels.buffers import (
    to_binary_column,
    flatten_bytes,
    distinct,
    lengths_to_offsets,
    run_start_mask,
)

REQUEST_SCHEMA = "block bigint, shard bigint, small binary, large binary, n_items bigint, keys binary"
REPLY_SCHEMA = "block bigint, shard bigint, small binary, large binary"
_ESCAPE = 255


class Request(NamedTuple):
    """Request items in ascending order of ``routes``, the hashes that partition them across shards."""

    routes: np.ndarray
    keys: np.ndarray
    key_offsets: np.ndarray
    numbers: np.ndarray


class MergedRequest(NamedTuple):
    """Several requests merged into one, with a callback that maps its results back to one row per original item."""

    request: Request
    hand_down: Callable[[np.ndarray], np.ndarray]


class ShardService(NamedTuple):
    """Handlers for a shard (``answer``) and a relay (``merge``). Both take the items' key bytes and numeric values."""

    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], MergedRequest]


def build_count_request(hashes: np.ndarray, *counters: np.ndarray) -> Request:
    """Build a request for the corpus-wide sums of ``counters``, keyed by sorted, distinct ``hashes``."""
    return Request(
        hashes, hashes, np.arange(len(hashes) + 1), np.column_stack(counters)
    )


def _sum_counts(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    _, representatives, inverse = distinct(keys.view(np.uint64))
    results = np.zeros((len(inverse), counters.shape[1] + 1), np.int64)
    for column, counter in enumerate(counters.T):
        results[:, column] = np.bincount(inverse, counter)[inverse]
    results[representatives, -1] = 1
    return results


def _merge_count_requests(keys: np.ndarray, counters: np.ndarray) -> MergedRequest:
    hashes, representatives, inverse = distinct(keys.view(np.uint64))

    def expand_results(merged_results: np.ndarray) -> np.ndarray:
        results = merged_results.reshape(len(hashes), -1)[inverse]
        results[representatives[inverse] != np.arange(len(inverse)), -1] = 0
        return results

    return MergedRequest(
        build_count_request(
            hashes, *(np.bincount(inverse, counter) for counter in counters.T)
        ),
        expand_results,
    )


# Sums counters by hash. The last result column is a flag set to 1 for exactly one requester per hash.
COUNT_SERVICE = ShardService(_sum_counts, _merge_count_requests)


def pack_request(block_id: int, request: Request, n_shards: int) -> pa.Table:
    """Partition a request by shard and serialise one row for each shard that receives items."""
    shards = (
        ((request.routes >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    ).astype(np.int64)
    shard_starts = np.flatnonzero(run_start_mask(shards))
    item_offsets = np.append(shard_starts, len(shards))
    return pa.table(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shards[shard_starts],
            **_pack_numbers(request.numbers, item_offsets),
            "n_items": np.diff(item_offsets),
            "keys": to_binary_column(request.keys, request.key_offsets[item_offsets]),
        }
    )


def answer_requests(requests: pa.Table, service: ShardService) -> pa.Table:
    """Process a shard's requests and return one reply per request row."""
    return _pack_replies(requests, service.answer(*_unpack_items(requests)))


def relay_requests(
    requests: pa.Table, service: ShardService, n_shards: int
) -> pa.Table:
    """Merge a relay's incoming requests and repack them for the shards, using the relay id as the block id."""
    merged = service.merge(*_unpack_items(requests.sort_by("block")))
    return pack_request(requests["relay"][0].as_py(), merged.request, n_shards)


def relay_replies(
    requests: pa.Table, replies: pa.Table, service: ShardService
) -> pa.Table:
    """Return a relay's reply to each request row. The merge is repeated in the same order to keep relays stateless."""
    requests = requests.sort_by("block")
    merged = service.merge(*_unpack_items(requests))
    return _pack_replies(
        requests, merged.hand_down(unpack_numbers(replies.sort_by("shard")))
    )


def unpack_numbers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the numeric values of all rows into one flat array."""
    small = flatten_bytes(rows["small"])[0]
    numbers = small.astype(np.int64)
    numbers[small == _ESCAPE] = flatten_bytes(rows["large"])[0].view(np.int64)
    return numbers


def _unpack_items(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(requests["keys"])[0], unpack_numbers(requests).reshape(
        requests["n_items"].to_numpy().sum(), -1
    )


def _pack_replies(requests: pa.Table, results: np.ndarray) -> pa.Table:
    item_offsets = lengths_to_offsets(requests["n_items"].to_numpy())
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **_pack_numbers(results, item_offsets),
        }
    )


def _pack_numbers(numbers: np.ndarray, item_offsets: np.ndarray) -> dict[str, pa.Array]:
    flat = numbers.astype(np.int64, copy=False).ravel().view(np.uint64)
    small = np.minimum(flat, _ESCAPE).astype(np.uint8)
    escaped = np.flatnonzero(small == _ESCAPE)
    offsets = item_offsets * numbers.shape[1]
    return {
        "small": to_binary_column(small, offsets),
        "large": to_binary_column(flat[escaped], np.searchsorted(escaped, offsets)),
    }
