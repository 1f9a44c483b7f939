"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Positives and negatives are both the top-k rows within a score window, and both are found with exact threshold
joins. A high threshold prunes the most candidates, so each window starts with one. Windows with fewer than k matches
are joined again at a lower threshold, covering only scores below the previous one, until they have k matches or
reach their lower bound.

Each join pairs blocks of anchors with shards of candidates. Both sides are hash-partitioned by id, so frequent labels
and clusters of similar vectors do not cause skew. A task emits only as many matches as each window still needs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.llm.kernels.norm_bounds import MAX_SCORE, WINDOW_FIELDS, join_tile
from forecourt.llm.scratch import ScratchDirectory, materialise, totals
from forecourt.operators.datasets import union_all
from forecourt.operators.lookup import Lookup, estimate_size_bytes
from forecourt.operators.ranking import top_rows
from forecourt.runtime import checkpoint_and_measure

# Thresholds to try before the final join at the window's floor. For positives, these are cosine similarities to a
# vector of median norm. For negatives, they are fractions of the distance from the window's floor to its ceiling.
POSITIVE_THRESHOLD_STEPS = (0.6, 0.35, 0.2)
NEGATIVE_THRESHOLD_STEPS = (0.75,)

_VECTOR_COLUMNS = ("vec_id", "label", "width", "vector")
_WINDOW_KEYS = ["vec_id", "key"]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: int = 256,
    tile_values: int = 2**21,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets for the rows that satisfy ``is_anchor``.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``. Each component ``x`` is quantised to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor, so scores are integers that compare
    exactly. An anchor's positives are the top-scoring other rows with the same label. The negatives for each positive
    are the top-scoring rows with a different label within ``window``, given as fractions of the positive's score.
    Ties go to the smaller id, and if too few rows qualify, all of them are returned. The result has ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Each task holds about
    ``tile_values`` anchor components and the same number of candidate components.

    Rows are skipped if their id, label or vector is null, or if a component is null, non-finite or overflows 64 bits.
    Pairs are skipped if their dimensions differ or their score is beyond ``MAX_SCORE``. Zero and empty vectors score 0,
    and a positive that scores below 0 has no negatives. Rows are deduplicated by id, keeping the first when ordered by
    label and vector. Other columns are ignored, and the result is empty if there are no anchors.
    """
    if not 0 <= window[0] < window[1] <= 1 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the window must lie within 0 and 1, and at least one positive and negative be asked for"
        )
    with ScratchDirectory(vectors.sparkSession) as scratch:
        quantised = scratch.table(_quantise_vectors(vectors, is_anchor, scale))
        # Among rows with the same label and vector, only the smallest ids can win a tie, and one may be the anchor.
        pruned = top_rows(
            quantised,
            ["vec_id"],
            max(n_positives + 1, n_negatives),
            ["label", "vector"],
        )
        candidates = scratch.table(pruned.select(*_VECTOR_COLUMNS))
        median_norm = totals(quantised, norm=F.percentile_approx("norm", 0.5))["norm"]

        bounds = {
            "floor": F.lit(-MAX_SCORE),
            "ceiling": F.lit(MAX_SCORE),
            "top": F.col("norm") * median_norm,
        }
        positive_windows = (
            quantised.where("is_anchor")
            .withColumns(bounds)
            .select(*_VECTOR_COLUMNS, *bounds, F.col("vec_id").alias("key"))
        )
        positives = _TopKSearch(
            scratch, candidates, True, n_positives, tile_values
        ).fill(positive_windows, POSITIVE_THRESHOLD_STEPS)

        min_score, max_score = (
            F.col("score").cast("decimal(19)") * F.lit(Decimal(str(fraction)))
            for fraction in window
        )
        ceiling = F.floor(max_score).cast("long")
        bounds = {
            "floor": F.ceil(min_score).cast("long"),
            "ceiling": ceiling,
            "top": ceiling,
        }
        negative_windows = positives.withColumns(bounds).selectExpr(
            *_VECTOR_COLUMNS, *bounds, "found_id AS key", "score AS positive_score"
        )
        negatives = _TopKSearch(
            scratch, candidates, False, n_negatives, tile_values
        ).fill(negative_windows, NEGATIVE_THRESHOLD_STEPS)
        return materialise(
            negatives.selectExpr(
                *(
                    "vec_id AS anchor_id",
                    "key AS positive_id",
                    "place + 1 AS rank",
                    "found_id AS negative_id",
                ),
                *("positive_score", "score AS negative_score"),
            )
        )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one valid row per id, with its quantised ``vector`` and that vector's ``width`` and ``norm``."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vector = F.transform("embedding", quantise).alias("vector")
    quantised = vectors.select(
        F.col("vec_id").cast("long"), "label", vector, is_anchor.alias("is_anchor")
    )
    valid_rows = quantised.dropna(subset=["vec_id", "label"]).where(
        F.forall("vector", F.isnotnull)
    )
    deduplicated = top_rows(
        valid_rows, ["label", "vector", F.desc("is_anchor")], 1, ["vec_id"]
    ).drop("place")
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return deduplicated.withColumns({"width": F.size("vector"), "norm": norm})


@dataclass(frozen=True)
class _TopKSearch:
    """Search ``rows`` for the top ``n_wanted`` matches per score window, within or outside the anchor's label.

    A window is a row with its anchor's columns, a ``key`` that is unique per anchor, the score bounds ``floor`` and
    ``ceiling``, and the reference score ``top`` from which its thresholds are derived.
    """

    scratch: ScratchDirectory
    rows: DataFrame
    same_label: bool
    n_wanted: int
    tile_values: int

    def fill(self, windows: DataFrame, steps: Sequence[float]) -> DataFrame:
        """Return one row per window and match, with the match's zero-based rank (``place``), ``found_id`` and ``score``."""
        completed = union_all(self._lower_thresholds(windows, steps))
        exploded = completed.select(
            *windows.columns, F.posexplode("finds").alias("place", "find")
        )
        return exploded.select(*windows.columns, "place", "find.found_id", "find.score")

    def _lower_thresholds(
        self, windows: DataFrame, steps: Sequence[float]
    ) -> Iterator[DataFrame]:
        """Join at decreasing thresholds, yielding the windows each join completes, with their matches in ``finds``."""
        base = F.greatest("floor", F.lit(0))
        is_pending = F.expr(f"floor <= ceiling AND size(finds) < {self.n_wanted}")
        thresholds = [
            F.least("ceiling", base + F.floor(step * (F.col("top") - base)))
            for step in steps
        ]
        no_matches = F.array().cast(
            "array<struct<place: bigint, found_id: bigint, score: bigint>>"
        )
        windows = windows.withColumn("finds", no_matches)
        for threshold in (*thresholds, F.col("floor")):
            pending = windows.where(is_pending).withColumn("threshold", threshold)
            top_matches = top_rows(
                self._join(pending),
                [F.desc("score"), "found_id"],
                self.n_wanted,
                _WINDOW_KEYS,
            )
            new_matches = top_matches.groupBy(_WINDOW_KEYS).agg(
                F.expr(
                    "sort_array(collect_list(struct(place, found_id, score))) AS new"
                )
            )
            matches = F.slice(
                F.concat("finds", F.coalesce("new", no_matches)), 1, self.n_wanted
            )
            updated = pending.join(new_matches, _WINDOW_KEYS, "left").withColumns(
                {"finds": matches, "ceiling": F.col("threshold") - 1}
            )
            windows = self.scratch.table(updated.drop("new", "threshold"))
            yield windows.where(~is_pending)
            if windows.where(is_pending).isEmpty():
                return

    def _join(self, windows: DataFrame) -> DataFrame:
        """Return matches between each window's threshold and ceiling, limited per shard to the number still needed."""
        same_label = self.same_label
        keys = ["width", "label"] if self.same_label else ["width"]
        with_limits = windows.withColumn("n_wanted", self.n_wanted - F.size("finds"))
        anchors = with_limits.groupBy(*_VECTOR_COLUMNS).agg(
            F.collect_list(F.struct(WINDOW_FIELDS)).alias("windows")
        )
        grid, n_tasks = self._grid(anchors, keys)

        def group_by_tile(
            df: DataFrame, hash_axis: str, replica_axis: str
        ) -> GroupedData:
            partition_id = F.pmod(F.xxhash64("vec_id"), F.col(f"n_{hash_axis}s")).alias(
                hash_axis
            )
            replica_id = F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"n_{replica_axis}s") - 1)
            ).alias(replica_axis)
            replicated = grid.attach(df, "inner").select(
                *df.columns, partition_id, replica_id
            )
            return replicated.repartition(n_tasks, *keys, "block", "shard").groupBy(
                *keys, "block", "shard"
            )

        tiles = group_by_tile(anchors, "block", "shard").cogroup(
            group_by_tile(self.rows, "shard", "block")
        )
        schema = "vec_id bigint, key bigint, score bigint, found_id bigint"
        return tiles.applyInArrow(
            lambda block, shard: join_tile(block, shard, same_label), schema
        )

    def _grid(self, anchors: DataFrame, keys: list[str]) -> tuple[Lookup, int]:
        """Return a lookup of ``n_blocks`` and ``n_shards`` for each group with anchors, and the total task count."""

        def estimate_partitions(df: DataFrame, alias: str) -> DataFrame:
            """Estimate partitions per group, counting each vector as at least 32 values to cover per-row overhead."""
            return df.groupBy(keys).agg(
                (F.sum(F.greatest("width", F.lit(32))) / self.tile_values).alias(alias)
            )

        sizes = estimate_partitions(anchors, "blocks").join(
            estimate_partitions(self.rows, "shards"), keys
        )
        grid = sizes.selectExpr(
            "*", "ceil(blocks) AS n_blocks", "ceil(shards) AS n_shards"
        )
        load = F.expr("coalesce(sum(blocks * n_shards + shards * n_blocks), 0D)")
        table, metrics = checkpoint_and_measure(
            grid, n_bytes=estimate_size_bytes(grid), load=load
        )
        return Lookup(table, keys, metrics["n_bytes"]), max(
            1, math.ceil(4 * metrics["load"])
        )
