"""K-nearest-neighbour imputation of missing values.

Imputed values (fills) are returned as a separate DataFrame with one row per null cell: ``dataset``, the ID,
``column_name`` and ``filled_value``. They can be inspected or saved before being applied with ``apply_fills``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    double_array,
    apply_sql_template,
    null_count,
    quote_identifier,
)
from forecourt.operators.datasets import DATASET, TRAIN, as_stacked, train_rows
from forecourt.operators.neighbours import DonorIndex
from forecourt.operators.profile import COLUMN
from forecourt.sources.store import Store

FILLED = "filled_value"
DEFAULT_NEIGHBOURS = 7


def find_null_cells(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null cell: ``keep_columns``, ``column_name``, its index ``slot`` and row vector ``point``."""
    return (
        df.where(null_count(columns) > 0)
        .select(*keep_columns, double_array(columns).alias("point"))
        .select("*", F.posexplode(F.lit(list(columns))).alias("slot", COLUMN))
        .where("point[slot] IS NULL")
    )


def neighbour_mean(weighted: bool = False) -> Column:
    """Build an expression for the mean value of a row's ``neighbours``.

    If ``weighted``, use inverse distance weighting. Any neighbours at distance 0 share all the weight equally.
    """
    weight = (
        "IF(neighbours[0].distance = 0, double(it.distance = 0), 1 / it.distance)"
        if weighted
        else "1D"
    )
    sum_template = "aggregate(neighbours, 0D, (so_far, it) -> so_far + {})"
    return F.expr(
        f"{sum_template.format(f'{weight} * it.value')} / {sum_template.format(weight)}"
    )


@dataclass(frozen=True)
class NeighbourImputer:
    """Imputes nulls from the nearest training rows where the column is non-null, falling back to its training mean.

    Distances use all ``columns`` without scaling. Only observed values are used, never imputed ones.
    """

    index: DonorIndex
    columns: list[str]
    means: list[float | None]
    id_column: str
    weighted: bool

    @classmethod
    def fit(
        cls,
        stacked_df: DataFrame,
        columns: Sequence[str],
        id_column: str,
        k: int = DEFAULT_NEIGHBOURS,
        weighted: bool = False,
    ) -> "NeighbourImputer":
        """Index the training rows, choosing index blocks based on null counts across the whole stacked DataFrame."""
        stats_template = f"struct(avg(IF({DATASET} = '{TRAIN}', double({{0}}), NULL)), count(*) - count({{0}}))"
        means, null_counts = zip(
            *stacked_df.agg(*apply_sql_template(stats_template, columns)).first(),
            strict=True,
        )
        donor_id = F.col(id_column).alias("donor_id")
        point = double_array(columns).alias("point")
        query_counts = {
            column_index: n for column_index, n in enumerate(null_counts) if n
        }
        index = DonorIndex.build(
            train_rows(stacked_df).select(_default_space(), donor_id, point),
            k,
            query_counts,
        )
        return cls(index, list(columns), list(means), id_column, weighted)

    def fills(self, stacked_df: DataFrame, slack: float = 0.0) -> DataFrame:
        """Return the imputed value and ``donor_ids`` per null cell. ``slack`` is passed to ``DonorIndex.search``."""
        null_cells = find_null_cells(
            stacked_df, self.columns, [DATASET, self.id_column]
        ).select("*", _default_space())
        return self.index.search(null_cells, slack).select(
            DATASET,
            self.id_column,
            COLUMN,
            F.coalesce(F.sort_array("neighbours.donor_id"), F.array()).alias(
                "donor_ids"
            ),
            F.coalesce(
                neighbour_mean(self.weighted), F.lit(self.means)[F.col("slot")]
            ).alias(FILLED),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls in a stacked or unstacked DataFrame, casting ``columns`` to double."""
        return as_stacked(
            lambda stacked_df: apply_fills(
                stacked_df, self.fills(stacked_df), self.columns, self.id_column
            ),
            df,
        )

    def save(self, store: Store) -> None:
        """Save the fitted imputer to ``store``."""
        self.index.save(store)
        store.write_record(
            "settings",
            {name: value for name, value in vars(self).items() if name != "index"},
        )

    @classmethod
    def load(cls, store: Store) -> "NeighbourImputer":
        """Load a fitted imputer from ``store``."""
        return cls(DonorIndex.load(store), **store.read_record("settings"))


def compute_neighbour_fills(
    stacked_df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    k: int = DEFAULT_NEIGHBOURS,
    weighted: bool = False,
    slack: float = 0.0,
) -> DataFrame:
    """Fit a ``NeighbourImputer`` and return the imputed values for the same DataFrame."""
    return NeighbourImputer.fit(stacked_df, columns, id_column, k, weighted).fills(
        stacked_df, slack
    )


def apply_fills(
    stacked_df: DataFrame, fills: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Replace nulls with their imputed values, casting ``columns`` to double. Complete rows are not shuffled."""
    join_keys = [DATASET, id_column]
    column_position = F.array_position(F.lit(list(columns)), F.col(COLUMN))
    row_fills = fills.groupBy(*join_keys).agg(
        F.map_from_entries(F.collect_list(F.struct(column_position, FILLED))).alias(
            "_fills"
        )
    )
    has_nulls = null_count(columns) > 0
    incomplete_df = stacked_df.where(has_nulls).join(row_fills, join_keys, "left")

    # With a filter and a null literal here, Spark would simplify each coalesce below to an alias. Each alias
    # doubles the number of propagated constraints, so query planning would effectively hang.
    null_fills = F.array(F.lit(None).cast(row_fills.schema["_fills"].dataType))
    complete_df = stacked_df.withColumn(
        "_fills", F.explode(F.when(~has_nulls, null_fills))
    )

    fill_exprs = {
        name: f"coalesce(double({quote_identifier(name)}), _fills[{position}]) AS {quote_identifier(name)}"
        for position, name in enumerate(columns, start=1)
    }
    return complete_df.unionByName(incomplete_df).selectExpr(
        *(fill_exprs.get(name, quote_identifier(name)) for name in stacked_df.columns)
    )


def _default_space() -> Column:
    return F.lit(0).cast("long").alias("space")
