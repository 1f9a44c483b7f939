"""A k-nearest-neighbour join for points with missing coordinates that avoids a cross join.

1. Deduplicate the requests, and keep only the ``k`` lowest ids among donors with identical points.
2. Partition the donors into spatial blocks once. The blocks can be saved and reused for later requests.
3. Search each request's home block. The k-th distance there is an upper bound on the true k-th distance.
4. Search only the other blocks within that bound, and merge the matches.

The distance between two points is the root mean squared difference over the coordinates present in both.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.kernels.arrays import to_matrix, to_permuted_matrix, replace_column
from forecourt.kernels.nearest import find_nearest_donors
from forecourt.operators.blocks import BlockLayout
from forecourt.operators.lookup import SALT_BUCKET, Lookup, salt_skewed_keys
from forecourt.operators.ranking import top_rows
from forecourt.runtime import cached, checkpoint, checkpoint_and_measure, task_count
from forecourt.sources.store import Store

MIN_BLOCK_ROWS = 1_000
MAX_BLOCK_ROWS = 250_000
PREFERRED_BLOCKS = 64

# A single task can handle this many requests, so skew detection is skipped up to this count.
FEW_REQUESTS = 100_000

# Up to this many donors, reshuffling is faster than running the extra jobs needed to avoid it.
FEW_DONORS = 100_000

# Two hashes that together identify a point within its space. The first is also used to distribute rows.
_FINGERPRINT_COLUMNS = ["salt", "second_hash"]
_REQUEST_KEYS = [*_FINGERPRINT_COLUMNS, "slot"]
_MATCHES_SCHEMA = "finds array<struct<distance double, donor_id bigint, value double>>"
_BLOCK_KEYS = ["space", "view", "block"]
_DONOR_COLUMNS = ["space", "donor_id", "point", "salt"]


@dataclass(frozen=True)
class DonorIndex:
    """A spatial index for finding up to ``k`` neighbours: donor blocks and the trees that route requests to them.

    A saved index is partitioned by block, so searching a loaded index reads only the partitions it needs.
    """

    layout: BlockLayout
    donors: DataFrame
    k: int
    n_donors: int
    block_rows: int
    is_in_folders: bool = False

    @classmethod
    def build(
        cls,
        donors: DataFrame,
        k: int,
        demand: Mapping[int, int],
        block_rows: int | None = None,
    ) -> "DonorIndex":
        """Build an index from donors with the columns ``space``, ``donor_id`` and ``point``.

        ``demand`` is the expected request count per slot. It tunes the block layout, but any slot can be queried.
        """
        candidates, n_donors = _prune_duplicate_donors(_with_fingerprint(donors), k)
        block_rows = block_rows or min(
            max(n_donors // PREFERRED_BLOCKS, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
        )
        layout = BlockLayout.plan(candidates, n_donors, demand, block_rows)
        return cls(
            layout,
            checkpoint(layout.place_donors(candidates).drop("salt")),
            k,
            n_donors,
            block_rows,
        )

    @property
    def n_placed(self) -> int:
        """The number of rows in ``donors``, which holds each donor once per view."""
        return self.n_donors * len(self.layout.views)

    def search(self, requests: DataFrame, epsilon: float = 0.0) -> DataFrame:
        """Replace ``point`` with ``neighbours``: up to ``k`` structs (distance, donor_id, value), or null if none.

        ``requests`` has the columns ``space``, ``slot`` and ``point``. A donor is eligible if it is in the same
        space, has a value at the request's slot and shares at least one coordinate with the request. Neighbours
        are sorted by ascending distance, with ties broken by the lowest id.

        With ``epsilon`` above 0 the search is approximate and visits fewer blocks: no neighbour is more than
        ``1 + epsilon`` times as far away as the true neighbour of the same rank (Arya et al. 1998).
        """
        requests, distinct, n_requests = _deduplicate_requests(
            _with_fingerprint(requests)
        )
        search = _BlockSearch(self, (1 + epsilon) ** -2, n_requests)
        with search.holding_donors():
            home_visits = self.layout.place_requests(
                distinct.withColumn("radius", F.lit(math.inf))
            )
            home_results = checkpoint(search.run(home_visits))
            nearby_results = search.run(
                self.layout.further_visits(
                    home_results.drop("finds"), search.thoroughness
                )
            )

            matches = home_results.unionByName(nearby_results).select(
                *_REQUEST_KEYS, F.inline("finds")
            )
            nearest = (
                top_rows(matches, ["distance", "donor_id"], self.k, _REQUEST_KEYS)
                .groupBy(*_REQUEST_KEYS)
                .agg(
                    F.sort_array(
                        F.collect_list(F.struct("distance", "donor_id", "value"))
                    ).alias("neighbours")
                )
            )
            neighbour_lookup = Lookup.of(nearest, _REQUEST_KEYS)
        return neighbour_lookup.attach(requests.drop("point")).drop(
            *_FINGERPRINT_COLUMNS
        )

    def donors_for(self, visits: DataFrame) -> tuple[DataFrame, int]:
        """Return the donors to read for ``visits`` and their estimated count, pruning a saved index's partitions."""
        if not self.is_in_folders:
            return self.donors, self.n_placed
        block_key_sql = f"concat_ws('/', {', '.join(_BLOCK_KEYS)})"
        visited_blocks = [
            f"'{block}'"
            for (block,) in visits.selectExpr(block_key_sql).distinct().collect()
        ]
        pruned = self.donors.where(
            f"{block_key_sql} IN ({', '.join(visited_blocks)})"
            if visited_blocks
            else "false"
        )
        return pruned, min(self.n_placed, len(visited_blocks) * self.block_rows)

    def save(self, store: Store, name: str = "donor_index") -> None:
        """Write the trees and the blocks to the store as a single version."""
        sizes = {"k": self.k, "n_donors": self.n_donors, "block_rows": self.block_rows}
        metadata = {
            "sizes": sizes,
            "schema": self.donors.schema.toDDL(),
            "layout": self.layout.as_record(),
        }
        n_tasks = task_count(
            store.spark, self.n_placed, MIN_BLOCK_ROWS, 2 * MAX_BLOCK_ROWS
        )
        with store.new_version(name) as path:
            self.donors.repartition(n_tasks, *_BLOCK_KEYS).write.parquet(
                f"{path}/blocks", partitionBy=_BLOCK_KEYS
            )
            Store(store.spark, path).write_record("description", metadata)

    @classmethod
    def load(cls, store: Store, name: str = "donor_index") -> "DonorIndex":
        """Load a saved index without scanning any donor rows."""
        path = store.path(name)
        metadata = Store(store.spark, path).read_record("description")
        donors = store.spark.read.schema(metadata["schema"]).parquet(f"{path}/blocks")
        layout = BlockLayout.from_record(store.spark, metadata["layout"])
        return cls(layout, donors, **metadata["sizes"], is_in_folders=True)


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the fingerprint columns. Null coordinates are replaced with NaN first, because hashing skips nulls.

    Spark evaluates lambdas without codegen, so complete points bypass ``transform``. The NaN check returns
    false only for those points.
    """
    is_complete = "array_contains(point, double('NaN')) <=> false"
    nan_filled = "transform(point, value -> coalesce(value, double('NaN')))"
    return df.withColumn(
        "point", F.expr(f"IF({is_complete}, point, {nan_filled})")
    ).withColumns(
        {
            hash_column: F.xxhash64(F.lit(hash_column), "space", "point")
            for hash_column in _FINGERPRINT_COLUMNS
        }
    )


def _prune_duplicate_donors(donors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Return the ``k`` lowest-id donors per distinct point, and their total count. The rest always lose the tie-break.

    For large inputs, each point's id cutoff is computed from the fingerprints to avoid shuffling the points.
    """
    checkpointed, metrics = checkpoint_and_measure(
        donors.select(*_DONOR_COLUMNS, "second_hash"), n=F.count("*")
    )
    if metrics["n"] > FEW_DONORS:
        ranked = top_rows(
            checkpointed.select(*_FINGERPRINT_COLUMNS, "donor_id"),
            ["donor_id"],
            k,
            _FINGERPRINT_COLUMNS,
        )
        cutoff_ids = ranked.where(F.col("place") == k).selectExpr(
            *_FINGERPRINT_COLUMNS, "donor_id AS last_id"
        )
        cutoffs = Lookup.of(cutoff_ids, _FINGERPRINT_COLUMNS)
        if cutoffs.is_small:
            pruned = (
                cutoffs.attach(checkpointed)
                .where("coalesce(donor_id <= last_id, true)")
                .select(*_DONOR_COLUMNS)
            )
            return pruned, pruned.count() if cutoffs.n_bytes else metrics["n"]
    pruned = top_rows(checkpointed, ["donor_id"], k, _FINGERPRINT_COLUMNS).select(
        *_DONOR_COLUMNS
    )
    checkpointed, metrics = checkpoint_and_measure(pruned, n=F.count("*"))
    return checkpointed, metrics["n"]


def _deduplicate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return all requests, the distinct requests with at least one coordinate, and the count of the latter."""
    checkpointed = checkpoint(requests)
    valid = checkpointed.where(
        "NOT isnan(array_min(point)) AND point IS NOT NULL"
    ).select(*_REQUEST_KEYS, "space", "point")
    distinct, metrics = checkpoint_and_measure(
        valid.dropDuplicates(_REQUEST_KEYS), n=F.count("*")
    )
    return checkpointed, distinct, metrics["n"]


@dataclass(frozen=True)
class _BlockSearch:
    """Cogroups visits and donors by block and searches each block. Skewed blocks are salted across several tasks."""

    index: DonorIndex
    thoroughness: float
    n_requests: int

    def holding_donors(self) -> AbstractContextManager:
        """Return a context that caches the shuffled donors across runs.

        This is a no-op for a small index, and for a saved one, which reads only the visited blocks instead.
        """
        if self.index.is_in_folders or self.index.n_placed <= FEW_DONORS:
            return nullcontext()
        return cached(
            self._arranged(self.index.donors, _BLOCK_KEYS, self.index.n_placed),
            StorageLevel.DISK_ONLY,
        )

    def run(self, visits: DataFrame) -> DataFrame:
        """Add each visit's matches as ``finds``, and tighten ``radius`` to the squared distance of the k-th match."""
        k = self.index.k
        pruning_factor = self.thoroughness
        columns = visits.columns
        schema = ", ".join([*map(" ".join, visits.dtypes), _MATCHES_SCHEMA])

        def search_block(block_visits: pa.Table, donors: pa.Table) -> pa.Table:
            return _search_block(
                block_visits.select(columns), donors, k, pruning_factor
            )

        may_be_skewed = self.n_requests > FEW_REQUESTS
        if may_be_skewed or self.index.is_in_folders:
            visits = checkpoint(visits)
        candidates, n_donors = self.index.donors_for(visits)
        block_donors = self._arranged(candidates, _BLOCK_KEYS, n_donors)

        def search_cogroups(
            keys: Sequence[str], block_visits: DataFrame, donors: DataFrame
        ) -> DataFrame:
            groups = (
                self._arranged(block_visits, keys, n_donors)
                .groupBy(*keys)
                .cogroup(donors.groupBy(*keys))
            )
            return groups.applyInArrow(search_block, schema)

        if not may_be_skewed:
            return search_cogroups(_BLOCK_KEYS, visits, block_donors)

        # Salt bucket 0 reuses the existing donor partitioning. Donors are replicated only for the extra buckets.
        visits, replicas = salt_skewed_keys(
            visits,
            block_donors,
            _BLOCK_KEYS,
            self.index.block_rows,
            F.col("second_hash"),
        )
        salt_keys = [*_BLOCK_KEYS, SALT_BUCKET]
        is_extra = F.col(SALT_BUCKET) > 0
        overflow = search_cogroups(
            salt_keys,
            visits.where(is_extra),
            self._arranged(replicas.where(is_extra), salt_keys, n_donors),
        )
        return search_cogroups(
            _BLOCK_KEYS, visits.where(~is_extra), block_donors
        ).union(overflow)

    def _arranged(
        self, side: DataFrame, keys: Sequence[str], n_donors: int
    ) -> DataFrame:
        n_tasks = task_count(
            side.sparkSession,
            n_donors + self.n_requests,
            MIN_BLOCK_ROWS,
            2 * MAX_BLOCK_ROWS,
        )
        return side.repartition(n_tasks, *keys).sortWithinPartitions(*keys)


def _search_block(
    visits: pa.Table, donors: pa.Table, k: int, pruning_factor: float
) -> pa.Table:
    """Search a single block for ``_BlockSearch.run``. Donors are sorted by id so that ties go to the lowest id."""
    slots = visits["slot"].to_numpy()
    ids = donors["donor_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    points = to_permuted_matrix(donors["point"], order)
    squared_distances, donor_indices = find_nearest_donors(
        to_matrix(visits["point"]),
        slots,
        visits["radius"].to_numpy(),
        points,
        k,
        pruning_factor,
    )
    is_match = np.isfinite(squared_distances)
    n_matches = is_match.sum(axis=1)
    match_indices = donor_indices[is_match]
    matches = pa.StructArray.from_arrays(
        [
            np.sqrt(squared_distances[is_match]),
            ids[order[match_indices]],
            points[match_indices, slots.repeat(n_matches)],
        ],
        ["distance", "donor_id", "value"],
    )
    updated_visits = replace_column(
        visits, "radius", pa.array(squared_distances[:, -1])
    )
    return updated_visits.append_column(
        "finds", pa.ListArray.from_arrays(np.r_[0, n_matches.cumsum()], matches)
    )
