"""Flat array utilities: text batching, runs and offsets, hashing and compression."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# The golden-ratio increment and the first multiplier of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(task: ArrowTask) -> ArrowTask:
    """Wrap a task to release unused Arrow memory when it finishes.

    A reused worker would otherwise retain that memory across all later jobs.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``target_bytes`` of ``text`` each. Rows are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, the index of one occurrence of each, and the inverse indices."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return values[order[is_run_start]], order[is_run_start], inverse


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes 64-bit values uniformly."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(27))


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the length of each. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(array):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting a flat array at ``offsets``, measured in elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def compress(values: np.ndarray) -> bytes:
    """Split unsigned integers into byte planes and compress them with Zstandard."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return bytes([values.itemsize]) + zstandard.compress(planes, 1)


def decompress(blob: bytes) -> np.ndarray:
    """Restore an array serialised by ``compress``."""
    planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
        blob[0], -1
    )
    return planes.T.ravel().view(f"u{blob[0]}")
