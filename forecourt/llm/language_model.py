"""Score documents with a Kneser-Ney n-gram model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never collected on a single node. Counts are
aggregated in hash shards, one n-gram order at a time from highest to lowest, because Kneser-Ney continuation
counts depend on the distinct n-grams of the next higher order. Each block then compiles its own n-grams into a
backoff automaton and uses it to score its texts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.blocks import BLOCK_BYTES, Block, Blocks
from forecourt.llm.kernels.automaton import BackoffAutomaton, NgramLevel
from forecourt.llm.kernels.buffers import distinct
from forecourt.llm.kernels.messages import (
    COUNT_SERVICE,
    Request,
    build_count_request,
    unpack_numbers,
)
from forecourt.llm.kernels.words import WordStream, encode_words
from forecourt.llm.scratch import ScratchDirectory, materialise, totals

_SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double"
)


class _VocabularyStats(NamedTuple):
    """Corpus-wide statistics of the training tokens."""

    n_distinct: int
    n_distinct_pairs: int
    n_tokens: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and score every row with it.

    A text's tokens are its lowercased words plus an end token. Returns one row per document: ``doc_id``,
    ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (corpus total),
    ``score`` (log10 probability) and a baseline ``unigram_score`` (additive smoothing of 0.5).
    N-grams are identified by 64-bit hashes.

    A null text is treated as empty and so has one token; long texts are not truncated. A null ``is_training``
    is treated as false. Duplicate rows are each counted and scored, null IDs are preserved, and other columns
    are ignored. Without training rows every score is 0. Empty input returns an empty result.
    """
    if order < 2 or not 0 < discount <= 1:
        raise ValueError("order must be at least 2, and discount above 0 and at most 1")
    tags = {
        "doc_id": F.col("doc_id").cast("long"),
        "is_training": F.coalesce(is_training, F.lit(False)),
    }
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = Blocks.cut(scratch, docs, encode_words, block_bytes, **tags)
        counts = [
            blocks.exchange(
                partial(_count_highest_order_ngrams, n=order), COUNT_SERVICE
            )
        ]
        for n in range(order - 1, 0, -1):
            counts.insert(
                0,
                blocks.exchange(
                    partial(_count_lower_order_ngrams, n=n), COUNT_SERVICE, counts[:1]
                ),
            )
        score_block = partial(
            _score, vocabulary=_compute_vocabulary_stats(counts[0]), discount=discount
        )
        return materialise(blocks.visit(score_block, _SCORES_SCHEMA, counts))


def _count_training_occurrences(
    block: Block, stream: WordStream, ngram_indices: np.ndarray
) -> np.ndarray:
    training_mask = np.repeat(
        block.tags.field("is_training").to_numpy(zero_copy_only=False),
        stream.n_words + 2,
    )
    training_mask[stream.starts] = False
    return np.bincount(ngram_indices, training_mask)


def _count_highest_order_ngrams(block: Block, n: int) -> Request:
    stream = WordStream(*block.arrays)
    hashes, _, ngram_indices = distinct(stream.gram_hashes(n))
    return build_count_request(
        hashes, _count_training_occurrences(block, stream, ngram_indices)
    )


def _count_lower_order_ngrams(block: Block, n: int) -> Request:
    """Count each n-gram's distinct predecessors and its successors, plus raw occurrences for unigrams.

    To avoid double counting, each higher-order n-gram is counted only by the owner block that its shard selected.
    """
    stream = WordStream(*block.arrays)
    hashes, _, ngram_indices = distinct(stream.gram_hashes(n))
    _, higher_order_positions, _ = distinct(stream.gram_hashes(n + 1))
    higher_order_counts, *_, is_owner = (
        block.answers[0].reshape(len(higher_order_positions), -1).T
    )
    owned_mask = (is_owner == 1) & (higher_order_counts > 0)
    suffix = ngram_indices[higher_order_positions[owned_mask]]
    history = ngram_indices[higher_order_positions[owned_mask] - 1]
    counters = [
        np.bincount(suffix, minlength=len(hashes)),
        np.bincount(history, higher_order_counts[owned_mask], minlength=len(hashes)),
        np.bincount(history, minlength=len(hashes)),
    ]
    if n == 1:
        counters.append(_count_training_occurrences(block, stream, ngram_indices))
    return build_count_request(hashes, *counters)


def _compute_vocabulary_stats(token_counts: DataFrame) -> _VocabularyStats:
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, 1)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                responses = unpack_numbers(batch.slice(start, rows_per_slice)).reshape(
                    -1, 5
                )
                predecessors, _, _, occurrences, _ = responses[responses[:, -1] == 1].T
                stats = (
                    np.count_nonzero(occurrences),
                    predecessors.sum(),
                    occurrences.sum(),
                )
                yield pa.record_batch(
                    [[int(stat)] for stat in stats], names=_VocabularyStats._fields
                )

    partial_stats = token_counts.mapInArrow(
        compute_partial_stats,
        ", ".join(f"{name} bigint" for name in _VocabularyStats._fields),
    )
    return _VocabularyStats(
        **totals(partial_stats, **{name: F.sum(name) for name in partial_stats.columns})
    )


def _score(block: Block, vocabulary: _VocabularyStats, discount: float) -> pa.Table:
    stream = WordStream(*block.arrays)
    root_counts = np.array(
        [[0], [vocabulary.n_distinct_pairs], [vocabulary.n_distinct]]
    )
    levels = [NgramLevel(np.zeros(1, int), np.zeros_like(stream.symbols), *root_counts)]
    for n, responses in enumerate(block.answers, 1):
        _, positions, ngram_indices = distinct(stream.gram_hashes(n))
        counters = responses.reshape(len(positions), -1).T
        successor_counts = counters[1:3] if n < len(block.answers) else np.empty((2, 0))
        levels.append(
            NgramLevel(positions, ngram_indices, counters[0], *successor_counts)
        )

    occurrences = block.answers[0].reshape(-1, 5)[levels[1].index_at, 3]
    unigram_log_probs = np.log10(
        (occurrences + 0.5) / (vocabulary.n_tokens + 0.5 * (vocabulary.n_distinct + 1))
    )
    return pa.table(
        {
            "doc_id": block.tags.field("doc_id"),
            "is_training": block.tags.field("is_training"),
            "n_tokens": stream.n_words + 1,
            "n_known": stream.sum_by_text(occurrences > 0),
            "train_tokens": np.full(len(block.tags), vocabulary.n_tokens),
            "unigram_score": stream.sum_by_text(unigram_log_probs),
            "score": stream.sum_by_text(
                BackoffAutomaton(stream, levels, discount).traverse()
            ),
        }
    )
