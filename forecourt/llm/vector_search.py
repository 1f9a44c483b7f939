"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Each vector is assigned to the cell of its nearest centroid. Oversized cells, such as those with many near-duplicates,
are hash-partitioned into several shards. A query probes only the shards of its top cells, and the results are merged.
Each shard is replicated once per block of queries that probe it.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.llm.kernels.buffers import (
    lengths_to_offsets,
    run_start_mask,
    expand_runs,
)
from forecourt.llm.kernels.cells import Cells
from forecourt.llm.kernels.hnsw import Graph
from forecourt.llm.scratch import ScratchDirectory, materialise, totals
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import top_rows
from forecourt.runtime import checkpoint

MIN_CELLS = 4
MAX_CELLS = 4_096
COVERAGE_NEIGHBOURS = 20

_CELL_KEYS = ["width", "cell"]
_ROUTED_SCHEMA = "vec_id bigint, vector array<double>, width int, cells array<int>"
_SHARD_SCHEMA = (
    "width int, cell int, shard bigint, degree int, n_probes int, n_ids int, centre array<float>, "
    "vectors array<double>, layer_sizes array<bigint>, neighbours array<int>, n_copies array<bigint>, ids array<bigint>"
)
_RESCORE_BATCH_VALUES = 2**21

# Maps vectors of the same dimension to the cell count per vector and a flat array of the assigned cell ids.
_Router = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Takes query vectors and a shard, and yields arrays of query indices, nodes and scores, grouped by query.
_SearchFn = Callable[[np.ndarray, pa.Table], Iterator[tuple[np.ndarray, ...]]]


@dataclass(frozen=True)
class VectorIndex:
    """Sharded vector index. ``shards`` has one row of flat arrays per shard and can be saved and loaded like any table.

    Inputs need ``vec_id`` and ``embedding`` columns; others are ignored. Rows are dropped if the id is null, or the
    vector is null, zero, or has a null or non-finite component. Only vectors of the same dimension are compared.
    Rows are deduplicated, and an id with several different vectors gets their highest score.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 16,
        beam: int = 80,
        shard_values: int = 2**21,
        sample_values: int = 2**21,
        coverage: float = 0.995,
    ) -> "VectorIndex":
        """Build an index with up to about ``shard_values`` components per shard and insertion beam width ``beam``.

        Cells are fitted on a hash sample of about ``sample_values`` components, with at most one per 16 sampled rows.
        The sample also sets how many cells a query must probe to cover a ``coverage`` fraction of its 20 neighbours.
        """
        if not 2 <= degree <= beam or not 0 < coverage <= 1:
            raise ValueError(
                "degree must be at least 2 and at most beam, and coverage above 0 and at most 1"
            )
        valid_df = _filter_valid_vectors(vectors)
        cells = _fit_cells(valid_df, shard_values, sample_values, coverage)
        routers = {
            width: partial(_route_to_home_cells, fitted_cells)
            for width, fitted_cells in cells.items()
        }
        with ScratchDirectory(vectors.sparkSession) as scratch:
            assigned_df = scratch.table(
                _explode_cells(_assign_cells(valid_df.distinct(), routers))
            )
            partition_counts = Lookup.of(
                _count_partitions_per_cell(assigned_df, shard_values), _CELL_KEYS
            )
            sharded_df = partition_counts.attach(assigned_df).withColumn(
                "shard", _hash_partition_id()
            )
            shards = _repartition_and_group(
                sharded_df,
                totals(partition_counts.table, n=F.sum("n_parts"))["n"],
                *_CELL_KEYS,
                "shard",
            )
            return cls(
                materialise(
                    shards.applyInArrow(
                        lambda rows: _build_shard(rows, cells, degree, beam),
                        _SHARD_SCHEMA,
                    )
                )
            )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 200,
        block_values: int = 2**19,
        n_probes: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The query's own id is excluded. Scores are exact, in double precision, and ties are broken by ascending id.
        To improve recall, increase ``beam`` or set ``n_probes`` above the value chosen by ``build``. The probed cells
        contain at least ``beam`` ids, if the index has that many. Shards of up to twice ``degree`` vectors have no
        pruned edges, so the search is exact for a query with that few candidates.
        The result is empty if the index or the queries are empty.
        """
        beam = max(beam, k + 1)
        return self._merge_finds(
            self.visits(queries, beam, n_probes),
            k,
            partial(_search_graph, k, beam),
            block_values,
        )

    def exact_search(
        self, queries: DataFrame, k: int, block_values: int = 2**19
    ) -> DataFrame:
        """Run the brute-force equivalent of ``search``, comparing every query with every row."""
        return self._merge_finds(
            self.visits(queries, n_probes=MAX_CELLS),
            k,
            partial(_search_brute_force, k),
            block_values,
        )

    def recall(
        self, queries: DataFrame, k: int, beam: int = 200, n_probes: int | None = None
    ) -> float:
        """Return the recall@k of ``search`` for parameter tuning, or 1 if there are no true neighbours."""
        approx_df = self.search(queries, k, beam, n_probes=n_probes).selectExpr(
            "query_id", "vec_id", "true AS is_found"
        )
        ground_truth_df = self.exact_search(queries, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        counts = totals(ground_truth_df, wanted=F.count("*"), found=F.count("is_found"))
        return counts["found"] / counts["wanted"] if counts["wanted"] else 1.0

    def visits(
        self, queries: DataFrame, least_rows: int = 0, n_probes: int | None = None
    ) -> DataFrame:
        """Return one row per query and probed ``cell``. The row count measures the cost of a search."""
        by_cell = self.shards.where("size(centre) > 0").groupBy(
            *_CELL_KEYS, "n_probes", F.col("centre").alias("vector")
        )
        cell_stats = (
            by_cell.agg(F.sum("n_ids").alias("n_ids")).toArrow().sort_by("cell")
        )
        routers = {}
        for width, rows in _split_by_width(cell_stats):
            cells = Cells(_to_matrix(rows), n_probes or rows["n_probes"][0].as_py())
            routers[width] = partial(
                _route_to_probe_cells,
                cells,
                rows["cell"].to_numpy(),
                rows["n_ids"].to_numpy(),
                least_rows,
            )
        return _explode_cells(
            checkpoint(
                _assign_cells(_filter_valid_vectors(queries).distinct(), routers)
            )
        )

    def _merge_finds(
        self, probes_df: DataFrame, k: int, finder: _SearchFn, block_values: int
    ) -> DataFrame:
        shard_counts_df = self.shards.groupBy(*_CELL_KEYS).agg(
            (F.max("shard") + 1).alias("n_shards")
        )
        partition_counts = Lookup.of(
            _count_partitions_per_cell(probes_df, block_values).join(
                shard_counts_df, _CELL_KEYS
            ),
            _CELL_KEYS,
        )
        queries_df = (
            partition_counts.attach(probes_df, "inner")
            .withColumn("block", _hash_partition_id())
            .withColumn("shard", _explode_range("n_shards"))
        )
        shards_df = partition_counts.attach(self.shards, "inner").withColumn(
            "block", _explode_range("n_parts")
        )
        keys = [*_CELL_KEYS, "shard", "block"]
        n_groups = totals(partition_counts.table, n=F.expr("sum(n_parts * n_shards)"))[
            "n"
        ]
        queries_df, shards_df = (
            _repartition_and_group(df.drop("n_parts", "n_shards"), n_groups, *keys)
            for df in (queries_df, shards_df)
        )
        search = partial(_search_shard, k, finder)
        candidates_df = queries_df.cogroup(shards_df).applyInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )
        merged_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k_df = top_rows(merged_df, [F.desc("score"), "vec_id"], k, by=["query_id"])
        return top_k_df.select(
            "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    return df.where(F.col("vec_id").isNotNull() & is_valid).withColumn(
        "width", F.size("vector")
    )


def _count_components() -> Column:
    """Count vector components across rows, with a minimum of 32 per vector to account for row overhead."""
    return F.sum(F.greatest("width", F.lit(32)))


def _fit_cells(
    valid_df: DataFrame, shard_values: int, sample_values: int, coverage: float
) -> dict[int, Cells]:
    """Fit cells for each vector dimension in the sample. The target size is half a shard, so few need a second one."""
    n_values = totals(valid_df, n=_count_components())["n"]
    stride = max(1, math.ceil(n_values / sample_values))
    sample = (
        valid_df.where(F.pmod(F.xxhash64("vector", "vec_id"), F.lit(stride)) == 0)
        .distinct()
        .toArrow()
    )
    k = max(2, math.ceil(COVERAGE_NEIGHBOURS / stride))
    cells = {}
    for width, rows in _split_by_width(sample):
        n_cells = math.ceil(
            2 * n_values / shard_values * rows.num_rows / sample.num_rows
        )
        cells[width] = Cells.fit(
            _to_matrix(rows), min(max(MIN_CELLS, n_cells), MAX_CELLS), k, coverage
        )
    return cells


def _route_to_home_cells(
    cells: Cells, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.ones(len(vectors), int), cells.homes(vectors)


def _route_to_probe_cells(
    cells: Cells,
    numbers: np.ndarray,
    sizes: np.ndarray,
    least_rows: int,
    queries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    counts, probed_cells = cells.visits(queries, sizes, least_rows)
    return counts, numbers[probed_cells]


def _route_to_single_cell(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.ones(len(vectors), int), np.zeros(len(vectors), int)


def _assign_cells(valid_df: DataFrame, routers: Mapping[int, _Router]) -> DataFrame:
    """Add a ``cells`` column. Vector dimensions too rare to appear in the sample fall back to a single cell."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in _split_by_width(pa.table(batch)):
                counts, cells = routers.get(width, _route_to_single_cell)(
                    _to_matrix(rows)
                )
                cell_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), cells.astype(np.int32)
                )
                yield from rows.append_column("cells", cell_lists).to_batches()

    return valid_df.mapInArrow(route_batches, _ROUTED_SCHEMA)


def _explode_cells(routed_df: DataFrame) -> DataFrame:
    return routed_df.withColumn("cell", F.explode("cells")).drop("cells")


def _count_partitions_per_cell(df: DataFrame, values_per_partition: int) -> DataFrame:
    return df.groupBy(*_CELL_KEYS).agg(
        F.ceil(_count_components() / values_per_partition).alias("n_parts")
    )


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.col("n_parts"))


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(max(1, 4 * n_groups), *keys).groupBy(*keys)


def _split_by_width(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for width in pc.unique(rows["width"]).to_pylist():
        yield width, rows.filter(pc.equal(rows["width"], width))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32, scaling by the maximum absolute value so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(
    rows: pa.Table, cells: Mapping[int, Cells], degree: int, beam: int
) -> pa.Table:
    """Build one shard. Duplicate vectors share a node so they cannot fill neighbour lists and disconnect the graph."""
    vectors, inverse_indices = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    node_idx = np.argsort(order)[inverse_indices]
    ids = rows["vec_id"].to_numpy()
    graph = Graph.build(_to_scaled_float32(vectors), degree, beam)
    fitted_cells = cells.get(rows["width"][0].as_py())
    scalars = {
        "degree": degree,
        "n_probes": fitted_cells.n_probes if fitted_cells else 1,
        "n_ids": len(np.unique(ids)),
    }
    arrays = {
        "centre": (
            fitted_cells.centres[rows["cell"][0].as_py()]
            if fitted_cells
            else np.empty(0, np.float32)
        ),
        "vectors": vectors.ravel(),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "n_copies": np.bincount(node_idx),
        "ids": ids[np.lexsort([ids, node_idx])],
    }
    return pa.table(
        {name: rows[name][:1] for name in (*_CELL_KEYS, "shard")}
        | {name: pa.array([value], pa.int32()) for name, value in scalars.items()}
        | {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


def _get_shard_array(shard: pa.Table, name: str) -> np.ndarray:
    return shard[name][0].values.to_numpy()


def _search_graph(
    k: int, beam: int, wanted: np.ndarray, shard: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    vectors = _get_shard_array(shard, "vectors").reshape(-1, wanted.shape[1])
    degree = shard["degree"][0].as_py()
    graph = Graph(
        _to_scaled_float32(vectors),
        _get_shard_array(shard, "layer_sizes"),
        _get_shard_array(shard, "neighbours"),
        degree,
    )
    batch_size = max(1, _RESCORE_BATCH_VALUES // (beam * max(vectors.shape[1], k)))
    for start in range(0, len(wanted), batch_size):
        candidates = graph.search(
            _to_scaled_float32(wanted[start : start + batch_size], axis=1), beam
        )
        query_idx = start + np.nonzero(candidates >= 0)[0]
        node_idx = candidates[candidates >= 0]
        yield query_idx, node_idx, (vectors[node_idx] * wanted[query_idx]).sum(axis=1)


def _search_brute_force(
    k: int, wanted: np.ndarray, shard: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top ``k + 1`` nodes per query, including ties. The extra node allows for a self-match."""
    vectors = _get_shard_array(shard, "vectors").reshape(-1, wanted.shape[1])
    batch_size = max(1, _RESCORE_BATCH_VALUES // len(_get_shard_array(shard, "ids")))
    cutoff_idx = max(0, len(vectors) - k - 1)
    for start in range(0, len(wanted), batch_size):
        scores = wanted[start : start + batch_size] @ vectors.T
        query_idx, node_idx = np.nonzero(
            scores >= np.partition(scores, cutoff_idx)[:, [cutoff_idx]]
        )
        yield start + query_idx, node_idx, scores[query_idx, node_idx]


def _search_shard(
    k: int, finder: _SearchFn, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not queries.num_rows or not shard.num_rows:
        return results[0]
    n_copies = _get_shard_array(shard, "n_copies")
    ids = _get_shard_array(shard, "ids")
    query_ids = queries["vec_id"].to_numpy()
    id_offsets = lengths_to_offsets(n_copies)
    for query_idx, node_idx, scores in finder(_to_matrix(queries), shard):
        match_idx, copy_idx = expand_runs(np.minimum(n_copies[node_idx], k + 1))
        query_idx = query_idx[match_idx]
        vec_ids = ids[id_offsets[node_idx[match_idx]] + copy_idx]
        scores = scores[match_idx]
        order = np.lexsort([vec_ids, -scores, query_idx])
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        _, rank = expand_runs(
            np.diff(np.flatnonzero(run_start_mask(query_idx[order])), append=len(order))
        )
        top_k = order[rank < k]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "vec_id": vec_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
