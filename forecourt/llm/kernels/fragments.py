"""Split texts into fragments so that identical byte windows can be routed to the same shard.

A window's signature is the minimum hash of its fixed-length substrings (its minimizer; Roberts et al. 2004).
It depends only on the window's bytes. Adjacent windows usually share it, so they are shuffled as one fragment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.kernels.buffers import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    mix_hashes,
    expand_runs,
)
from forecourt.llm.kernels.suffixes import sliding_64bit_view

MAX_WINDOWS = 32
_CACHE_CHUNK_SIZE = 2**15


class Fragments(NamedTuple):
    """Runs of at most ``MAX_WINDOWS`` consecutive windows of one document that have the same signature."""

    start: np.ndarray
    n_windows: np.ndarray
    document: np.ndarray
    signature: np.ndarray

    @classmethod
    def in_a_row(
        cls, lengths: np.ndarray, window_size: int, signature: np.ndarray
    ) -> "Fragments":
        """Build contiguous fragments from their byte lengths, treating each as a separate document."""
        return cls(
            lengths_to_offsets(lengths)[:-1],
            lengths - window_size + 1,
            np.arange(len(lengths)),
            signature,
        )

    def take(self, selection: np.ndarray) -> "Fragments":
        """Select fragments by index array or boolean mask."""
        return Fragments(*(column[selection] for column in self))

    def split(self, max_windows: int) -> "Fragments":
        """Split each fragment into parts of at most ``max_windows`` windows."""
        fragment_index, part_index = expand_runs(-(-self.n_windows // max_windows))
        parts = self.take(fragment_index)
        offsets = part_index * max_windows
        n_windows = np.minimum(parts.n_windows - offsets, max_windows)
        return parts._replace(start=parts.start + offsets, n_windows=n_windows)


class Copies(NamedTuple):
    """Fragments deduplicated by content.

    ``ids`` identifies each of the ``originals``, and ``index`` maps it to one of the ``distinct`` fragments.
    ``text`` concatenates the distinct fragments, and ``first_id`` holds the minimum id among each one's duplicates.
    """

    originals: Fragments
    ids: np.ndarray
    index: np.ndarray
    distinct: Fragments
    text: np.ndarray
    first_id: np.ndarray

    @classmethod
    def merge(
        cls, text: np.ndarray, fragments: Fragments, ids: np.ndarray, window_size: int
    ) -> "Copies":
        """Deduplicate fragments of ``text``, preserving the order of first occurrence.

        Fragments are passed to Arrow as binary views: length, four-byte prefix, buffer index and offset.
        """
        views = np.zeros((len(ids), 4), np.uint32)
        views[:, 0], views[:, 3] = (
            fragments.n_windows + window_size - 1,
            fragments.start,
        )
        views[:, 1] = sliding_64bit_view(text, "<u8")[fragments.start]
        slices = pa.Array.from_buffers(
            pa.binary_view(), len(ids), [None, pa.py_buffer(views), pa.py_buffer(text)]
        )
        encoded = slices.dictionary_encode()
        index, (merged_text, lengths) = encoded.indices.to_numpy(), flatten_bytes(
            encoded.dictionary
        )

        first_id = np.full(len(lengths), np.iinfo(np.int64).max)
        signature = np.empty(len(lengths), np.uint64)
        np.minimum.at(first_id, index, ids)
        signature[index] = fragments.signature
        return cls(
            fragments,
            ids,
            index,
            Fragments.in_a_row(lengths, window_size, signature),
            merged_text,
            first_id,
        )

    def hand_down(self, masks: np.ndarray) -> np.ndarray:
        """Map duplicate-window bitmasks from the distinct fragments back to the originals.

        If an identical fragment has a smaller id, all windows are marked as duplicates.
        """
        return np.where(
            self.ids > self.first_id[self.index],
            (1 << self.originals.n_windows) - 1,
            masks[self.index],
        )


def split_into_fragments(
    text: np.ndarray, lengths: np.ndarray, window_size: int
) -> Fragments:
    """Group all windows of the concatenated documents into fragments. No window crosses a document boundary."""
    signatures = np.zeros(len(text), np.uint64)
    for start in range(0, len(text) - window_size + 1, _CACHE_CHUNK_SIZE):
        minimizers = _compute_minimizers(
            text[start : start + _CACHE_CHUNK_SIZE + window_size - 1], window_size
        )
        signatures[start : start + len(minimizers)] = minimizers
    document_offsets = lengths_to_offsets(lengths)
    window_ends = np.maximum(
        document_offsets[1:] - window_size + 1, document_offsets[:-1]
    )
    is_boundary = np.append(run_start_mask(signatures), True)
    is_boundary[document_offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    document = np.searchsorted(document_offsets, boundaries[:-1], side="right") - 1
    runs = Fragments(
        boundaries[:-1],
        np.diff(boundaries),
        document,
        mix_hashes(signatures[boundaries[:-1]]),
    )
    runs = runs.take(runs.start < window_ends[document])
    return runs.split(MAX_WINDOWS)


def hash_windows(text: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the full contents of each window."""
    words = sliding_64bit_view(text, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, window_size - 8, 8), window_size - 8):
        hashes = mix_hashes(hashes * GOLDEN_RATIO_64 + words[starts + offset])
    return hashes


def _compute_minimizers(text: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum shingle hash of each complete window, using shingles of about half the window size."""
    shingle_size = 8 * (window_size // 16)
    word_hashes = mix_hashes(sliding_64bit_view(text, "<u8").copy())
    n_shingles = len(text) - shingle_size + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(8, shingle_size, 8):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
    span = 1
    while step := min(span, window_size - shingle_size + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
