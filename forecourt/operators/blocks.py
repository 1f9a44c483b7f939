"""Spatially partition the donors of a nearest neighbour join into blocks, and route requests to those blocks.

Region boundaries come from a bounded sample, which affects the partitioning but never the result.

A request with a missing coordinate must search both sides of every split on that axis. When many requests
are missing the same axis, it is cheaper to replicate the donors into a ``view`` keyed by that axis and split
only on the others. All remaining requests share one common view.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.draws import random_uniform
from forecourt.kernels.arrays import (
    group_indices,
    group_indices_by_pair,
    rebatch_by_rows,
    to_matrix,
    replace_column,
)
from forecourt.kernels.regions import (
    Node,
    assign_regions,
    estimate_regions_per_search,
    build_kd_tree,
    find_regions_in_radius,
)

MAX_SAMPLE_ROWS = 1_000_000

# Bounds task memory, since a task holds several copies of the points in the batch it is routing.
VISITS_PER_BATCH = 10_000

_SAMPLE_ROWS_PER_BLOCK = 64
_MIN_SAMPLE_ROWS_PER_REGION = 8
_COMMON_VIEW = -1


@dataclass(frozen=True)
class BlockLayout:
    """The active views and, per view and space, a k-d tree of regions with each region's block offset.

    A region has several blocks if the sample is too sparse to split it further. A space that is too small
    to appear in the sample gets a single block.
    """

    views: list[int]
    trees: Broadcast

    @classmethod
    def plan(
        cls,
        donors: DataFrame,
        n_donors: int,
        demand: Mapping[int, int],
        block_rows: int,
    ) -> "BlockLayout":
        """Plan the block layout. ``donors`` needs a ``salt`` column, and ``demand`` maps slots to request counts."""
        sample_fraction = min(
            1.0, _SAMPLE_ROWS_PER_BLOCK / block_rows, MAX_SAMPLE_ROWS / max(n_donors, 1)
        )
        sample = (
            donors.where(random_uniform("salt", "regions") < sample_fraction)
            .toArrow()
            .sort_by("donor_id")
        )
        points = to_matrix(sample["point"])
        rows_by_space = dict(group_indices(sample["space"].to_numpy()))
        rows_per_region = max(block_rows * sample_fraction, _MIN_SAMPLE_ROWS_PER_REGION)

        def build_view_trees(view: int) -> dict[int | None, tuple[Node, np.ndarray]]:
            trees = {None: (0, np.array([0, 1]))}
            for space, rows in rows_by_space.items():
                tree, regions = build_kd_tree(
                    points[rows],
                    rows_per_region,
                    useful=np.arange(points.shape[1]) != view,
                )
                n_blocks = [
                    max(1, round(len(region) / sample_fraction / block_rows))
                    for region in regions
                ]
                trees[space] = (tree, np.cumsum([0, *n_blocks]))
            return trees

        common_trees = build_view_trees(
            next(iter(demand)) if len(demand) == 1 else _COMMON_VIEW
        )

        def estimate_extra_probes(slot: int) -> float:
            weighted_fanout = (
                len(rows)
                * (estimate_regions_per_search(common_trees[space][0], slot) - 1)
                for space, rows in rows_by_space.items()
            )
            return demand[slot] * sum(weighted_fanout) / max(len(points), 1)

        trees = {_COMMON_VIEW: common_trees} | {
            slot: build_view_trees(slot)
            for slot in demand
            if estimate_extra_probes(slot) > n_donors
        }
        return cls(list(trees), donors.sparkSession.sparkContext.broadcast(trees))

    def as_record(self) -> list[list]:
        """Return the trees in a JSON-serialisable form."""
        return [
            [view, space, tree, offsets.tolist()]
            for view, spaces in self.trees.value.items()
            for space, (tree, offsets) in spaces.items()
        ]

    @classmethod
    def from_record(cls, spark: SparkSession, record: list[list]) -> "BlockLayout":
        """Restore a layout from the output of ``as_record``."""

        def parse_node(serialised: int | list) -> Node:
            return (
                tuple(map(parse_node, serialised))
                if isinstance(serialised, list)
                else serialised
            )

        trees = {}
        for view, space, tree, offsets in record:
            trees.setdefault(view, {})[space] = (parse_node(tree), np.array(offsets))
        return cls(list(trees), spark.sparkContext.broadcast(trees))

    def place_donors(self, donors: DataFrame) -> DataFrame:
        """Replicate each donor once per ``view`` and assign its ``block``."""
        return self._with_block(
            donors.withColumn("view", F.explode(F.lit(self.views))), use_blanks=True
        )

    def place_requests(self, requests: DataFrame) -> DataFrame:
        """Assign each request a ``view`` and the ``block`` to search first."""
        view = F.when(F.col("slot").isin(self.views), F.col("slot")).otherwise(
            _COMMON_VIEW
        )
        return self._with_block(requests.withColumn("view", view), use_blanks=False)

    def further_visits(self, searched_df: DataFrame, radius_factor: float) -> DataFrame:
        """Replicate each assigned request to every other block that may contain a donor within its ``radius``."""
        trees = self.trees

        def generate_probes(requests: pa.Table) -> Iterator[pa.RecordBatch]:
            points = to_matrix(requests["point"])
            initial_blocks = requests["block"].to_numpy()
            search_radii = requests["radius"].to_numpy() * radius_factor
            for (view, space), rows in group_indices_by_pair(
                requests["view"].to_numpy(), requests["space"].to_numpy()
            ):
                tree, offsets = trees.value[view].get(space, trees.value[view][None])
                for region, in_radius in find_regions_in_radius(
                    tree, points[rows], search_radii[rows]
                ):
                    request_idx, blocks = np.meshgrid(
                        rows[in_radius], np.arange(offsets[region], offsets[region + 1])
                    )
                    is_other_block = initial_blocks[request_idx] != blocks
                    yield pa.record_batch(
                        {
                            "request": request_idx[is_other_block],
                            "block": blocks[is_other_block],
                        }
                    )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for requests in rebatch_by_rows(batches, VISITS_PER_BATCH):
                for probes in rebatch_by_rows(
                    generate_probes(requests), VISITS_PER_BATCH
                ):
                    copies = requests.take(probes["request"].combine_chunks())
                    yield from replace_column(
                        copies, "block", probes["block"].combine_chunks()
                    ).to_batches()

        return searched_df.mapInArrow(route_batches, searched_df.schema)

    def _with_block(self, df: DataFrame, use_blanks: bool) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("bigint")
        def assign_blocks(
            views: pa.Array, spaces: pa.Array, points: pa.Array, salts: pa.Array
        ) -> pa.Array:
            matrix = to_matrix(points)
            blocks = np.empty(len(points), dtype=np.int64)
            for (view, space), rows in group_indices_by_pair(
                views.to_numpy(), spaces.to_numpy()
            ):
                tree, offsets = trees.value[view].get(space, trees.value[view][None])
                regions = assign_regions(tree, matrix[rows], use_blanks)
                blocks[rows] = offsets[regions] + salts.to_numpy()[rows] % (
                    offsets[regions + 1] - offsets[regions]
                )
            return pa.array(blocks)

        return df.withColumn("block", assign_blocks("view", "space", "point", "salt"))
