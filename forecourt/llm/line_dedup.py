"""Remove lines that occur in many documents, using an incrementally updated index.

The index has two tables. ``counts`` holds the exact document frequency of each line. ``filters`` holds one
cuckoo filter of frequent lines per shard. Unlike a Bloom filter, a cuckoo filter supports deletion: when
documents are deleted and a line falls below the threshold, it is no longer dropped from any document.

Counts are stored as layers of signed deltas, so an update writes only the affected lines. Layers of
similar size are compacted, which keeps the number of layers logarithmic.

The filters take a few bytes per frequent line. If they fit within the broadcast limit, cleaning probes them
map-side, which avoids shuffling rare lines. Otherwise, the lines are shuffled and cogrouped with the filters.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.kernels.buffers import with_memory_release, expand_runs, text_blocks
from forecourt.llm.kernels.cuckoo import CuckooFilter, FilterBank
from forecourt.llm.rows import nest, unnest
from forecourt.llm.scratch import (
    ScratchDirectory,
    limit_arrow_batch_size,
    materialise,
    totals,
)
from forecourt.operators.datasets import union_all
from forecourt.operators.lookup import Lookup, estimate_size_bytes
from forecourt.runtime import small_table
from forecourt.sources.store import Store

DOCUMENTS_PER_SHARD = 20_000

_BLOCK_BYTES = 8 * 2**20
_DIGEST_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "checksum"]
_COUNTS_SCHEMA = "high bigint, low bigint, n_docs bigint"
_FILTERS_SCHEMA = "shard bigint, slots binary"
_LINES_SCHEMA = "doc_id bigint, checksum bigint, line bigint, high bigint, low bigint, is_first_in_text boolean"

# Takes the high and low halves of the digests and returns a boolean mask of those to keep.
_DigestFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Layer(NamedTuple):
    """Count deltas, one row per changed line, and the directory they were loaded from, if any."""

    changes: DataFrame
    n_rows: int
    folder: str = ""

    @classmethod
    def of(cls, changes: DataFrame) -> "Layer":
        """Aggregate count deltas by digest and materialise them as a layer."""
        table = materialise(_sum_changes(changes))
        return cls(table, table.count())


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines that occur in at least ``min_docs`` documents. Updates return a new index.

    Lines are split on ``\\n`` and compared by a 128-bit digest of their key: the trimmed, lowercased line.
    Lines with an empty key, such as the single line of a null or empty text, are never counted or dropped.
    A line counts at most once per document, and duplicate rows count as separate documents.
    """

    layers: tuple[Layer, ...]
    filters: DataFrame
    min_docs: int
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int, n_shards: int) -> "LineIndex":
        """Create an empty index. Allow one shard per ``DOCUMENTS_PER_SHARD`` expected documents."""
        if min_docs < 1 or n_shards < 1:
            raise ValueError("min_docs and n_shards must be positive")
        return cls(
            (Layer(small_table(spark, [], _COUNTS_SCHEMA), 0),),
            small_table(spark, [], _FILTERS_SCHEMA),
            min_docs,
            n_shards,
        )

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 10) -> "LineIndex":
        """Build an index of a corpus, with a shard count based on its size."""
        return cls.empty(
            docs.sparkSession,
            min_docs,
            4 + math.ceil(docs.count() / DOCUMENTS_PER_SHARD),
        ).insert(docs)

    @property
    def counts(self) -> DataFrame:
        """The digest (``high``, ``low``) and document frequency (``n_docs``) of every line."""
        return _sum_changes(_union_layer_changes(self.layers))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents without rereading previously indexed texts."""
        return self._update(docs, 1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove previously inserted documents, given their original texts. Fails if a count would become negative."""
        return self._update(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop frequent lines from each ``text``, and add ``n_lines`` (before cleaning) and ``n_dropped``.

        Every row is kept, even if all its lines are dropped, and a null text stays null. Texts may be of any length, and IDs
        null or duplicated. Other columns pass through unless an output column overwrites them. Empty input returns an empty result.
        """
        with ScratchDirectory(docs.sparkSession) as scratch, limit_arrow_batch_size(
            docs.sparkSession
        ):
            prefilter = self._sieve()
            lines = scratch.table(_hash_lines(docs, prefilter))
            candidates = lines.select(*_DIGEST_COLUMNS).distinct()
            if not prefilter:
                candidates = self._by_shard(candidates).applyInArrow(
                    _probe_filter, "high bigint, low bigint"
                )
            frequent_lines = self._confirmed(candidates).attach(lines, "left_semi")
            lines_to_drop = Lookup.of(
                frequent_lines.groupBy(*_DOCUMENT_KEYS).agg(
                    F.collect_set("line").alias("dropped")
                ),
                _DOCUMENT_KEYS,
            )
        joined = lines_to_drop.attach(nest(docs, **_document_key_columns()))
        joined = joined.withColumn(
            "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size("lines").cast("long") - 1),
            "dropped",
        )
        cleaned_text = F.array_join(
            F.transform(
                retained_indices, lambda index: F.get("lines", index.cast("int"))
            ),
            "\n",
        )
        return unnest(
            joined,
            text=F.coalesce(cleaned_text, "row.text"),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )

    def save(self, store: Store) -> None:
        """Save the index as a new version. Layers loaded from ``store`` are referenced in their older versions."""
        root = f"{store.root}/"
        with store.new_version("line_index") as path:
            version_store = Store(store.spark, path)
            layer_sizes = {}
            for layer_index, (changes, n_rows, folder) in enumerate(self.layers):
                if not folder.startswith(root):
                    version_store.write(f"layer{layer_index}", changes)
                    folder = version_store.path(f"layer{layer_index}")
                layer_sizes[folder.removeprefix(root)] = n_rows
            version_store.write("filters", self.filters)
            version_store.write_record(
                "manifest",
                {
                    "layers": layer_sizes,
                    "min_docs": self.min_docs,
                    "n_shards": self.n_shards,
                },
            )

    @classmethod
    def load(cls, store: Store) -> "LineIndex":
        """Load the latest saved version of the index."""
        version_store = Store(store.spark, store.path("line_index"))
        manifest = version_store.read_record("manifest")
        reader = store.spark.read.schema(_COUNTS_SCHEMA)
        layer_sizes = {
            f"{store.root}/{folder}": n_rows
            for folder, n_rows in manifest["layers"].items()
        }
        layers = tuple(
            Layer(reader.parquet(folder), n_rows, folder)
            for folder, n_rows in layer_sizes.items()
        )
        return cls(
            layers,
            version_store.read("filters"),
            manifest["min_docs"],
            manifest["n_shards"],
        )

    def _update(self, docs: DataFrame, sign: int) -> "LineIndex":
        with limit_arrow_batch_size(docs.sparkSession):
            new_layer = Layer.of(
                _hash_lines(docs)
                .where("is_first_in_text")
                .withColumn("n_docs", F.lit(sign))
            )
        existing_counts = _sum_changes(
            _union_layer_changes(self.layers).join(
                new_layer.changes, _DIGEST_COLUMNS, "left_semi"
            )
        ).toDF(*_DIGEST_COLUMNS, "before")
        affected_lines = new_layer.changes.join(
            existing_counts, _DIGEST_COLUMNS, "left"
        )
        old_count = F.coalesce("before", F.lit(0))
        new_count = old_count + F.col("n_docs")
        if sign < 0 and not affected_lines.where(new_count < 0).isEmpty():
            raise ValueError("cannot delete documents that the index does not hold")
        threshold_crossings = affected_lines.where(
            (old_count >= self.min_docs) != (new_count >= self.min_docs)
        )
        filters = materialise(
            self._by_shard(threshold_crossings).applyInArrow(
                _add_keys if sign > 0 else _remove_keys, _FILTERS_SCHEMA
            )
        )
        return replace(
            self, layers=_append_and_compact(self.layers, new_layer), filters=filters
        )._with_filters_regrown()

    def _with_filters_regrown(self) -> "LineIndex":
        """Rebuild overflowed filters with a larger capacity, using the exact counts of their shards."""
        overflowed_shards = self.filters.where("slots IS NULL").select("shard")
        if overflowed_shards.isEmpty():
            return self
        changes = Lookup.of(overflowed_shards, ["shard"]).attach(
            self._sharded(_union_layer_changes(self.layers)), "left_semi"
        )
        frequent_lines = _sum_changes(changes).where(F.col("n_docs") >= self.min_docs)
        pruned_index = replace(self, filters=self.filters.where("slots IS NOT NULL"))
        return replace(
            self,
            filters=materialise(
                pruned_index._by_shard(frequent_lines).applyInArrow(
                    _add_keys, _FILTERS_SCHEMA
                )
            ),
        )

    def _sieve(self) -> _DigestFilter | None:
        """Return a map-side prefilter backed by all cuckoo filters, or None if they are too large to broadcast."""
        n_bytes = totals(self.filters, n=estimate_size_bytes(self.filters))["n"]
        if not Lookup(self.filters, ["shard"], n_bytes).is_small:
            return None
        filter_bank = FilterBank(dict(self.filters.collect()))
        n_shards = self.n_shards
        return lambda high, low: filter_bank.may_contain(high % n_shards, low)

    def _confirmed(self, candidates: DataFrame) -> Lookup:
        """Return the candidate digests that the exact counts confirm as frequent, removing false positives."""
        changes = _union_layer_changes(self.layers)
        counts = _sum_changes(
            Lookup.of(candidates, _DIGEST_COLUMNS).attach(
                changes, "left_semi", may_be_skewed=False
            )
        )
        return Lookup.of(
            counts.where(F.col("n_docs") >= self.min_docs).select(*_DIGEST_COLUMNS),
            _DIGEST_COLUMNS,
        )

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.withColumn("shard", F.pmod("high", F.lit(self.n_shards)))

    def _by_shard(self, digests: DataFrame) -> PandasCogroupedOps:
        return (
            self._sharded(digests)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Index a corpus and drop its frequent lines; see ``LineIndex.clean``."""
    return LineIndex.of(docs, min_docs).clean(docs)


def _union_layer_changes(layers: Sequence[Layer]) -> DataFrame:
    return union_all([layer.changes for layer in layers])


def _sum_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_DIGEST_COLUMNS)
        .agg(F.sum("n_docs").alias("n_docs"))
        .where("n_docs != 0")
    )


def _append_and_compact(layers: Sequence[Layer], new: Layer) -> tuple[Layer, ...]:
    """Append ``new`` and merge it with preceding layers until the next is more than twice their combined size."""
    older_layers = [layer for layer in layers if layer.n_rows]
    layers_to_merge = [new]
    while older_layers and older_layers[-1].n_rows <= 2 * sum(
        layer.n_rows for layer in layers_to_merge
    ):
        layers_to_merge.append(older_layers.pop())
    return *older_layers, (
        Layer.of(_union_layer_changes(layers_to_merge))
        if len(layers_to_merge) > 1
        else new
    )


def _document_key_columns() -> dict[str, Column]:
    """Return join keys that distinguish documents even when IDs are null or duplicated."""
    return {"doc_id": F.col("doc_id").cast("long"), "checksum": F.xxhash64("text")}


def _hash_lines(docs: DataFrame, prefilter: _DigestFilter | None = None) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, _BLOCK_BYTES):
            lines = pc.split_pattern(rows["text"].combine_chunks().fill_null(""), "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
                pa.large_binary()
            )
            has_key = pc.binary_length(keys).to_numpy() > 0
            row_indices, line_indices = (
                column[has_key]
                for column in expand_runs(pc.list_value_length(lines).to_numpy())
            )
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.filter(has_key).to_numpy(zero_copy_only=False),
                )
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            if prefilter:
                mask = prefilter(high, low)
                row_indices = row_indices[mask]
                line_indices = line_indices[mask]
                high = high[mask]
                low = low[mask]
            _, first_indices = np.unique(
                np.column_stack([row_indices, high, low]), axis=0, return_index=True
            )
            columns = [
                *rows.select(_DOCUMENT_KEYS).take(row_indices).columns,
                line_indices,
                high,
                low,
                np.isin(np.arange(len(row_indices)), first_indices),
            ]
            yield from pa.table(
                columns, [*_DOCUMENT_KEYS, "line", *_DIGEST_COLUMNS, "is_first_in_text"]
            ).to_batches()

    return (
        docs.select("doc_id", "text")
        .withColumns(_document_key_columns())
        .mapInArrow(with_memory_release(hash_batches), _LINES_SCHEMA)
    )


def _add_keys(lines: pa.Table, old: pa.Table) -> pa.Table:
    """Return the shard's filter with these lines added, or with null ``slots`` on overflow."""
    keys = lines["low"].to_numpy()
    if not old.num_rows:
        return pa.table(
            {
                "shard": lines["shard"][:1],
                "slots": [CuckooFilter.holding(keys).to_bytes()],
            }
        )
    cuckoo = CuckooFilter(old["slots"][0].as_py())
    slots = cuckoo.to_bytes() if cuckoo.insert(keys) else None
    return pa.table({"shard": old["shard"], "slots": pa.array([slots], pa.binary())})


def _remove_keys(lines: pa.Table, old: pa.Table) -> pa.Table:
    cuckoo = CuckooFilter(old["slots"][0].as_py())
    cuckoo.remove(lines["low"].to_numpy())
    return pa.table({"shard": old["shard"], "slots": [cuckoo.to_bytes()]})


def _probe_filter(lines: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return lines.select(_DIGEST_COLUMNS)[:0]
    return lines.select(_DIGEST_COLUMNS).filter(
        CuckooFilter(filters["slots"][0].as_py()).may_contain(lines["low"].to_numpy())
    )
