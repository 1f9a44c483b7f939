"""Pack tokenized documents into training sequences without splitting those that fit (Ding et al. 2024).

Chunks of equal length are interchangeable, so bin packing is solved once on the corpus-wide length histogram,
which has at most ``capacity`` entries regardless of corpus size. Each chunk is then assigned a position based on
its length and its rank among the chunks of that length.
"""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.kernels.bins import Placement, plan_bins
from forecourt.llm.kernels.buffers import (
    to_binary_column,
    lengths_to_offsets,
    with_memory_release,
    expand_runs,
    text_blocks,
)
from forecourt.llm.kernels.tokens import TokenEncoder
from forecourt.llm.scratch import limit_arrow_batch_size, materialise, totals
from forecourt.operators.lookup import Lookup
from forecourt.runtime import collect_bounded, small_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCK_BYTES = 2 * 2**20
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, rank_in_task bigint"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    n_groups: int = 384,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and bin-pack the results into sequences of at most ``capacity`` tokens.

    Only documents over capacity are split, into full chunks after a first that may be shorter. Returns one row per
    chunk: ``doc_id``, ``piece`` (zero-based), ``start`` in its document, ``length``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` in that sequence (contiguous from 0). Chunks of up to ``small_share`` of the capacity
    count as small; other lengths are rounded into ``n_groups`` groups (see ``plan_bins``). ``tokenizer_path`` is a local
    ``tokenizers`` file and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows are each packed, equal-length chunks
    are placed in input order, and null IDs are preserved. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1 or n_groups < 1 or not 0 <= small_share <= 1:
        raise ValueError(
            "capacity and n_groups must be positive, and small_share from 0 to 1"
        )
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    chunks = _tokenize_and_split(docs, path.read_text("utf-8"), capacity, end_id)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    partition_counts = (
        chunks.groupBy("length", "task").count().withColumn("n_before", rank_offset)
    )
    rank_lookup = Lookup.of(partition_counts, ["length", "task"])
    length_histogram = np.zeros(capacity + 1, np.int64)
    for length, count in collect_bounded(
        rank_lookup.table.groupBy("length").sum("count"), capacity, "piece lengths"
    ):
        length_histogram[length] = count
    placements = plan_bins(length_histogram, n_groups, int(capacity * small_share))
    plan = small_table(
        docs.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )

    rank_in_placement = F.col("n_before") + F.col("rank_in_task") - F.col("first_rank")
    candidates = rank_lookup.attach(chunks, "inner").join(F.broadcast(plan), "length")
    return candidates.where(rank_in_placement.between(0, F.col("n_items") - 1)).select(
        *("doc_id", "piece", "start", "length", "ids"),
        (
            F.col("first_bin")
            + F.call_function("div", rank_in_placement, F.col("per_bin"))
        ).alias("sequence_id"),
        (
            F.col("offset") + rank_in_placement % F.col("per_bin") * F.col("length")
        ).alias("offset"),
    )


def interleave_sequences(chunks: DataFrame) -> DataFrame:
    """Renumber the sequences from ``pack_documents`` so that any ID range has an even mix of packing patterns.

    Packing assigns consecutive IDs to sequences with the same pattern of lengths. Multiplying the IDs by a golden-ratio
    stride, modulo the sequence count, permutes them and spreads each such run across the full ID range.
    """
    n_sequences = totals(chunks, last=F.max("sequence_id"))["last"] + 1
    stride = int(_INVERSE_GOLDEN_RATIO * n_sequences)
    while math.gcd(stride, n_sequences) != 1:
        stride += 1
    return chunks.withColumn(
        "sequence_id", F.expr(f"bigint(sequence_id * {stride}BD % {n_sequences})")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``pack_documents`` sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Return materialised chunks, each with its partition ID (``task``) and its rank among that partition's equal-length chunks."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, running_counts = None, np.zeros(capacity + 1, np.int64)
        for rows in text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or TokenEncoder(tokenizer_json)
            encoded = [encoder.encode(text or "") for text in rows["text"].to_pylist()]
            token_counts = np.array([len(ids) for ids in encoded])
            ids = np.insert(
                np.concatenate(encoded), np.cumsum(token_counts), end_id
            ).astype("<u4", copy=False)

            row_indices, chunk_indices = expand_runs(token_counts // capacity + 1)
            end = token_counts[row_indices] % capacity + 1 + chunk_indices * capacity
            length = np.minimum(end, capacity)
            batch_counts = np.bincount(length, minlength=capacity + 1)
            rank = running_counts[length]
            rank[np.argsort(length, kind="stable")] += expand_runs(batch_counts)[1]
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].combine_chunks().take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_column(ids, lengths_to_offsets(length)),
                    "rank_in_task": rank,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return materialise(
            texts.mapInArrow(
                with_memory_release(tokenize_batches), _PIECES_SCHEMA
            ).withColumn("task", F.spark_partition_id())
        )
