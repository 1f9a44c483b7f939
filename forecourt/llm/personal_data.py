"""Detect and mask PII with regular expressions and a character-level BiLSTM-CRF.

Patterns and checksums detect standard formats of email addresses, IP addresses, card numbers and phone
numbers. The tagger scans each text in full, using overlapping windows, and adds spans that the patterns miss.
"""

import random
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED, random_uniform
from forecourt.llm.kernels.buffers import flatten_bytes, text_blocks
from forecourt.llm.kernels.patterns import PII_KINDS, Span, find_pattern_spans
from forecourt.llm.kernels.spans import tag_texts, sample_training_windows
from forecourt.llm.kernels.spellings import augment
from forecourt.llm.kernels.tagger import Network, train_network
from forecourt.sources.store import Store

# Minimum log-odds required to accept a span predicted by the tagger.
MIN_MARGIN = 3.0

_BLOCK_BYTES = 2**20
_TRAINING_WINDOW_LENGTH = 72
_SPAN_SCHEMA = "kind: string, start: bigint, end: bigint"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger with a few thousand weights, and the entity types it predicts."""

    network: Network
    kinds: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        kinds: Sequence[str] = PII_KINDS,
        max_windows: int = 10_000,
        n_hidden: int = 12,
        n_steps: int = 500,
        seed: int = DEFAULT_SEED,
    ) -> "Tagger":
        """Train on rows of ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) in code points.

        Training uses a random sample of at most ``max_windows`` short windows. Spans that are out of bounds or
        whose kind is not in ``kinds`` are ignored. Empty input produces a tagger that predicts no PII.
        """

        def extract_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches, _BLOCK_BYTES):
                windows = []
                for text, raw_spans in zip(
                    batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
                ):
                    spans = [
                        Span(span["kind"], span["start"], span["end"])
                        for span in raw_spans or ()
                    ]
                    rng = np.random.default_rng([seed, zlib.crc32(text.encode())])
                    windows += map(
                        b"".join,
                        sample_training_windows(
                            text, spans, kinds, _TRAINING_WINDOW_LENGTH, rng
                        ),
                    )
                yield pa.record_batch({"window": windows})

        def is_valid_span(span: Column) -> Column:
            is_in_bounds = span["start"].between(0, span["end"] - 1) & (
                span["end"] <= F.length("text")
            )
            return span["kind"].isin(*kinds) & is_in_bounds

        examples_df = labelled_df.select(
            _valid_utf8_text(), F.filter("spans", is_valid_span).alias("spans")
        )
        windows_df = examples_df.mapInArrow(extract_windows, "window binary")
        sample = (
            windows_df.orderBy(F.xxhash64(F.lit(seed), "window"))
            .limit(max_windows)
            .toArrow()
        )
        empty_window = np.concatenate(
            next(
                sample_training_windows(
                    "", [], kinds, _TRAINING_WINDOW_LENGTH, np.random.default_rng(seed)
                )
            )
        )
        stacked = np.append(flatten_bytes(sample["window"])[0], empty_window).reshape(
            -1, 2, _TRAINING_WINDOW_LENGTH
        )
        symbols, tags = stacked.transpose(1, 2, 0)
        return cls(
            train_network(symbols, tags, 2 * len(kinds) + 1, n_hidden, n_steps, seed),
            tuple(kinds),
        )

    def save(self, store: Store) -> None:
        """Save the tagger to ``store`` as a single record."""
        store.write_record(
            "tagger",
            {
                "kinds": self.kinds,
                "weights": [array.tolist() for array in self.network],
            },
        )

    @classmethod
    def load(cls, store: Store) -> "Tagger":
        """Load the most recently saved tagger."""
        record = store.read_record("tagger")
        return cls(
            Network(*(np.array(array, np.float32) for array in record["weights"])),
            tuple(record["kinds"]),
        )


def generate_weak_labels(
    docs: DataFrame, n_documents: int = 3_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate training data for ``Tagger.fit`` from a random sample of about ``n_documents`` unlabelled documents.

    Pattern matches provide the labels. Texts are augmented with synthetic PII in formats that the patterns
    miss, and with non-PII numbers as negative examples, so that the tagger generalises beyond the patterns.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, _BLOCK_BYTES):
            keyed_texts = zip(
                batch["text"].to_pylist(), batch["key"].to_pylist(), strict=True
            )
            labelled = (
                augment(text, find_pattern_spans(text), random.Random(key))
                for text, key in keyed_texts
            )
            texts, spans = zip(*labelled, strict=True)
            yield pa.record_batch(
                {
                    "text": texts,
                    "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
                }
            )

    keyed_df = docs.select(
        _valid_utf8_text(), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    )
    sample_df = keyed_df.where(
        random_uniform("key", "weak labels", seed) < n_documents / max(docs.count(), 1)
    )
    return sample_df.mapInArrow(
        label_batches, f"text string, spans array<struct<{_SPAN_SCHEMA}>>"
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each document's ``doc_id``, PII ``spans``, and text ``masked`` with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a ``by_pattern``
    flag. Spans are sorted by position. Pattern matches are always kept; a span predicted by the tagger is added
    if it overlaps no pattern match and its log-odds are at least ``min_margin``.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns an empty result.
    """
    network, kinds = tagger.network, tagger.kinds
    span_type = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))

    def detect_and_mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, _BLOCK_BYTES):
            texts = batch["text"].to_pylist()
            spans = list(
                map(
                    _merge_with_pattern_spans,
                    texts,
                    tag_texts(network, kinds, texts, min_margin),
                )
            )
            masked = pa.array(map(_mask_spans, texts, spans), pa.string())
            doc_ids = batch["doc_id"].combine_chunks()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "spans": pa.array(spans, span_type),
                    "masked": masked,
                }
            )

    schema = f"doc_id bigint, spans array<struct<{_SPAN_SCHEMA}, by_pattern: boolean>>, masked string"
    return docs.select(F.col("doc_id").cast("long"), _valid_utf8_text()).mapInArrow(
        detect_and_mask, schema
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _merge_with_pattern_spans(
    text: str, tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    is_covered = bytearray(len(text) if tagged else 0)
    for span in pattern_spans if tagged else ():
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    non_overlapping = [
        (*span, False) for span in tagged if 1 not in is_covered[span.start : span.end]
    ]
    return sorted(
        [*((*span, True) for span in pattern_spans), *non_overlapping],
        key=lambda span: span[1:3],
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
