"""Exact substring deduplication across documents, using suffix arrays (Lee et al. 2022).

Suffixes that share a prefix of ``min_length`` bytes are adjacent in a suffix array. The array for a whole
corpus does not fit on one machine, so suffixes are partitioned into shards by a signature of that prefix:

1. Count signatures and prune those found in only one document, as they cannot start a duplicate.
2. Shuffle the remaining suffixes to their shards as short text fragments, deduplicating them first.
   Suffixes with a hot signature are partitioned by a hash of the full prefix to avoid skew.
3. Build each shard's suffix array one bucket at a time, using a difference cover, and flag the suffixes
   whose prefix also occurs in a document with a lower id.

Hashes are used only for partitioning. Duplicates are identified by comparing bytes, so the result is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.blocks import BLOCK_BYTES, Block, Blocks
from forecourt.llm.kernels.buffers import (
    to_binary_column,
    flatten_bytes,
    distinct,
    lengths_to_offsets,
    run_start_mask,
    expand_runs,
)
from forecourt.llm.kernels.fragments import (
    Copies,
    Fragments,
    split_into_fragments,
    hash_windows,
)
from forecourt.llm.kernels.messages import (
    COUNT_SERVICE,
    MergedRequest,
    Request,
    ShardService,
    build_count_request,
)
from forecourt.llm.kernels.suffixes import SuffixSorter
from forecourt.llm.scratch import ScratchDirectory, materialise

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_signature: int = 20_000,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a lower id.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal ``removed`` byte ranges
    (end exclusive) and the ``kept`` bytes. Removal may split a character; ``make_valid_utf8`` repairs the encoding.
    Matches are found in the original input and never cross document boundaries. ``block_bytes`` and
    ``hot_signature`` (the maximum number of fragments per signature sent to one shard) affect only performance.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated
    against each other and each produce an output row; null ids sort last. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_length < 16:
        raise ValueError("min_length must be at least 16 bytes")
    search = _RepeatedPassageSearch(min_length, hot_signature)
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = Blocks.cut(
            scratch,
            docs,
            _encode_bytes,
            block_bytes,
            doc_id=F.col("doc_id").cast("long"),
        )
        counts = blocks.exchange(search.count_signatures, COUNT_SERVICE, load=0.5)
        dedup_service = ShardService(search.find_repeats, search.merge_fragments)
        duplicate_masks = blocks.exchange(
            search.send_fragments, dedup_service, [counts], load=2
        )
        return materialise(
            blocks.visit(search.cut_out, _RESULT_SCHEMA, [counts, duplicate_masks])
        )


def _encode_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, lengths = flatten_bytes(texts)
    return text, lengths.astype(np.uint32)


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The per-block and per-shard stages of substring deduplication, in execution order."""

    window: int
    hot_signature: int

    def count_signatures(self, block: Block) -> Request:
        """Count a block's fragments per signature and record whether each signature occurs in multiple documents."""
        fragments = split_into_fragments(*block.arrays, self.window)
        signatures, unique_indices, inverse = distinct(fragments.signature)
        n_in_other_docs = np.bincount(
            inverse, fragments.document != fragments.document[unique_indices][inverse]
        )
        return build_count_request(
            signatures, np.bincount(inverse), 1 + (n_in_other_docs > 0)
        )

    def send_fragments(self, block: Block) -> Request:
        """Build a request with the block's distinct fragments that may contain a duplicate."""
        return self._request(self._shared_fragments(block)[1])

    def merge_fragments(
        self, payload: np.ndarray, metadata: np.ndarray
    ) -> MergedRequest:
        """Deduplicate the fragments at a relay, recomputing their partition keys from their bytes."""
        lengths, doc_ids, uses_window_hash = metadata.T
        fragments = split_into_fragments(payload, lengths, self.window)
        partition_keys = np.where(
            uses_window_hash,
            hash_windows(payload, fragments.start, self.window),
            fragments.signature,
        )
        order = np.argsort(partition_keys, kind="stable")
        deduped = Copies.merge(
            payload,
            fragments._replace(signature=partition_keys).take(order),
            doc_ids[order],
            self.window,
        )
        return MergedRequest(
            self._request(deduped),
            lambda masks: deduped.hand_down(masks)[np.argsort(order), None],
        )

    def find_repeats(self, payload: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Return a bitmask per fragment in a shard, marking windows that also occur in a document with a lower id."""
        lengths, doc_ids, _ = metadata.T
        fragments = Fragments.in_a_row(
            lengths, self.window, np.zeros(len(doc_ids), np.uint64)
        )
        deduped = Copies.merge(payload, fragments, doc_ids, self.window)
        text = deduped.text
        unique_fragments = deduped.distinct
        fragment_indices, offsets = expand_runs(unique_fragments.n_windows)
        positions = unique_fragments.start[fragment_indices] + offsets
        byte_to_fragment = np.repeat(
            unique_fragments.document.astype(np.int32),
            unique_fragments.n_windows + self.window - 1,
        )

        sorter = SuffixSorter(text)
        is_duplicate = np.zeros(len(text), bool)
        for suffixes in sorter.sorted_buckets(positions):
            is_group_start = ~sorter.shares_prefix(suffixes, self.window)
            suffix_doc_ids = deduped.first_id[byte_to_fragment[suffixes]]
            min_doc_ids = np.minimum.reduceat(
                suffix_doc_ids, np.flatnonzero(is_group_start)
            )
            is_duplicate[suffixes] = (
                suffix_doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
            )
        masks = np.bincount(
            fragment_indices, is_duplicate[positions] << offsets
        ).astype(np.int64)
        return deduped.hand_down(masks)[:, None]

    def cut_out(self, block: Block) -> pa.Table:
        """Return the block's documents with duplicate windows removed."""
        text, lengths = block.arrays
        doc_offsets = lengths_to_offsets(lengths)
        starts = self._repeated_windows(block)
        doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        is_span_start = run_start_mask(doc_indices) | (
            np.diff(starts, prepend=0) > self.window
        )
        doc_indices, starts, ends = (
            doc_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.window,
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(text)
        )
        retained_bytes = text[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(doc_offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": block.tags.field("doc_id"),
                "n_bytes": np.diff(doc_offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_column(
                    retained_bytes,
                    doc_offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _request(self, deduped: Copies) -> Request:
        """Pack each distinct fragment with its length, lowest id, and whether it is sharded by first-window hash."""
        fragments = deduped.distinct
        lengths = fragments.n_windows + self.window - 1
        uses_window_hash = fragments.signature == hash_windows(
            deduped.text, fragments.start, self.window
        )
        metadata = np.column_stack([lengths, deduped.first_id, uses_window_hash])
        return Request(
            fragments.signature, deduped.text, lengths_to_offsets(lengths), metadata
        )

    def _repeated_windows(self, block: Block) -> np.ndarray:
        candidates, outgoing = self._shared_fragments(block)
        parts = outgoing.originals
        fragments = candidates.originals
        part_masks = (
            outgoing.hand_down(block.answers[1])
            << parts.start - candidates.distinct.start[parts.document]
        )
        masks = candidates.hand_down(
            np.bincount(parts.document, part_masks).astype(np.int64)
        )
        fragment_indices, offsets = expand_runs(fragments.n_windows)
        return (fragments.start[fragment_indices] + offsets)[
            masks[fragment_indices] >> offsets & 1 == 1
        ]

    def _shared_fragments(self, block: Block) -> tuple[Copies, Copies]:
        """Return the fragments whose signature occurs in multiple documents, and the parts to send, in shard order."""
        text, lengths = block.arrays
        fragments = split_into_fragments(text, lengths, self.window)
        signatures, _, inverse = distinct(fragments.signature)
        n_fragments, n_documents, _ = block.answers[0].reshape(-1, 3).T
        shared = fragments.take(n_documents[inverse] > 1)
        doc_ids = (
            block.tags.field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        candidates = Copies.merge(text, shared, doc_ids[shared.document], self.window)

        is_hot = np.isin(
            candidates.distinct.signature, signatures[n_fragments > self.hot_signature]
        )
        hot_windows = candidates.distinct.take(is_hot).split(1)
        hot_windows = hot_windows._replace(
            signature=hash_windows(candidates.text, hot_windows.start, self.window)
        )
        parts = Fragments(
            *map(
                np.concatenate,
                zip(candidates.distinct.take(~is_hot), hot_windows, strict=True),
            )
        )
        parts = parts.take(np.argsort(parts.signature, kind="stable"))
        return candidates, Copies.merge(
            candidates.text, parts, candidates.first_id[parts.document], self.window
        )
