"""Categorical encoders that fit a lookup table and join it to the input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import apply_sql_template
from forecourt.operators.lookup import Lookup
from forecourt.operators.profile import COLUMN, VALUE, unpivot_numeric
from forecourt.operators.ranking import number_rows, top_rows
from forecourt.operators.sampling import FOLD
from forecourt.runtime import run_in_parallel
from forecourt.sources.store import Store

UNKNOWN = "Unknown"
CATEGORY_LIMIT = 10

# Large enough to detect most high-cardinality columns early. The sample size never affects the result.
CARDINALITY_SAMPLE_ROWS = 1_000


def mean_and_std(prefixes: Mapping[str, str]) -> list[Column]:
    """Build ``<prefix>_mean`` and ``<prefix>_std`` aggregate expressions for each column."""
    return [
        agg_fn(column).alias(f"{prefix}_{suffix}")
        for column, prefix in prefixes.items()
        for suffix, agg_fn in (("mean", F.avg), ("std", F.stddev_samp))
    ]


@dataclass(frozen=True)
class GroupStatistics:
    """Describes a category by the mean and standard deviation of other columns among its training rows."""

    groups: Lookup
    overall: dict[str, float | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, key: str, prefixes: Mapping[str, str]
    ) -> "GroupStatistics":
        """Compute statistics for each non-null ``key`` and for the whole training set."""
        aggregates = mean_and_std(prefixes)
        group_stats, global_stats = run_in_parallel(
            train_df.sparkSession,
            lambda: Lookup.of(
                train_df.dropna(subset=key).groupBy(key).agg(*aggregates), [key]
            ),
            lambda: train_df.agg(*aggregates).first().asDict(),
        )
        return cls(group_stats, global_stats)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the group statistics, falling back to the global training statistics where they are missing."""
        fallbacks = {
            name: F.coalesce(name, F.lit(value)) for name, value in self.overall.items()
        }
        return self.groups.attach(df).withColumns(fallbacks)

    def save(self, store: Store) -> None:
        """Save the fitted statistics to ``store``."""
        store.write("groups", self.groups.table)
        store.write_record(
            "overall", {"keys": list(self.groups.keys), "statistics": self.overall}
        )

    @classmethod
    def load(cls, store: Store) -> "GroupStatistics":
        """Load fitted statistics from ``store``."""
        record = store.read_record("overall")
        return cls(
            Lookup.of(store.read("groups"), record["keys"]), record["statistics"]
        )


@dataclass(frozen=True)
class Vocabulary:
    """Label-encodes a string column with 0-based codes in code point order. Nulls are treated as 'Unknown'."""

    codes: Lookup

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Vocabulary":
        """Build the vocabulary from ``df``, which should include all datasets that need consistent codes."""
        categories = Lookup.of(df.select(column).fillna(UNKNOWN).distinct(), [column])
        codes, _ = number_rows(categories.table, [column], "_code", start=0)
        return cls(replace(categories, table=codes))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each category with its code. Unseen categories become null."""
        (column,) = self.codes.keys
        return (
            self.codes.attach(df.fillna(UNKNOWN, column))
            .withColumn(column, F.col("_code"))
            .drop("_code")
        )

    def save(self, store: Store) -> None:
        """Save the vocabulary to ``store``."""
        store.write("codes", self.codes.table)

    @classmethod
    def load(cls, store: Store) -> "Vocabulary":
        """Load a vocabulary from ``store``."""
        codes = store.read("codes")
        return cls(Lookup.of(codes, codes.drop("_code").columns))


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes a category as its mean training target, smoothed towards the global mean (Micci-Barreca 2001).

    Inputs must have a ``fold`` column. Each row is encoded using only out-of-fold training rows to prevent target
    leakage. Rows with a null fold use all training rows. Each statistic is therefore stored as an array: the
    first element is for the null fold, followed by one element per fold.
    """

    target: str
    priors: list[float | None]
    means: list[Lookup]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        target: str,
        n_folds: int,
        smoothing: float,
    ) -> "TargetEncoding":
        """Compute smoothed target means per category. ``smoothing`` is the weight of the prior, in rows."""
        target_value = F.col(target).cast("double")
        fold_targets = [
            target_value,
            *(F.when(F.col(FOLD) != fold, target_value) for fold in range(n_folds)),
        ]
        priors = list(train_df.agg(*map(F.avg, fold_targets)).first())

        def smoothed_mean(value: Column, prior: float | None) -> Column:
            return F.try_divide(
                F.sum(value) + smoothing * F.lit(prior).cast("double"),
                F.count(value) + smoothing,
            )

        def fit_column(column: str) -> Lookup:
            means = F.array(*map(smoothed_mean, fold_targets, priors)).alias("_means")
            return Lookup.of(
                train_df.dropna(subset=[column, target]).groupBy(column).agg(means),
                [column],
            )

        return cls(
            target,
            priors,
            run_in_parallel(
                train_df.sparkSession,
                *(partial(fit_column, column) for column in columns),
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prior_<target>`` and each ``<column>_target``. Null or unseen categories fall back to the prior."""
        fold_index = F.coalesce(F.col(FOLD) + 1, F.lit(0)).cast("int")
        prior_column = f"prior_{self.target}"
        df = df.withColumn(
            prior_column, F.lit(self.priors).cast("array<double>")[fold_index]
        )
        for lookup in self.means:
            encoded = F.coalesce(F.col("_means")[fold_index], prior_column)
            df = (
                lookup.attach(df)
                .withColumn(f"{lookup.keys[0]}_target", encoded)
                .drop("_means")
            )
        return df


def frequency_encode(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_freq``, the count of each value in the training data. Null values get a null count."""

    def count_values(column: str) -> Lookup:
        counts = (
            train_df.dropna(subset=column)
            .groupBy(column)
            .agg(F.count("*").alias(f"{column}_freq"))
        )
        return Lookup.of(counts, [column])

    for counts in run_in_parallel(
        df.sparkSession, *(partial(count_values, column) for column in columns)
    ):
        df = counts.attach(df)
    return df.withColumns(
        {
            f"{column}_freq": F.when(
                F.isnotnull(column), F.coalesce(f"{column}_freq", F.lit(0))
            )
            for column in columns
        }
    )


def find_categories(
    train_df: DataFrame, columns: Sequence[str], limit: int = CATEGORY_LIMIT
) -> dict[str, list[int]]:
    """Map each numeric column with fewer than ``limit`` distinct values to those values, truncated to integers.

    Columns that reach ``limit`` distinct values in a small sample are excluded early. The rest are counted exactly
    in one full scan that collects at most ``limit`` values per column to the driver.
    """
    sample = train_df.select(
        *apply_sql_template("nanvl(double({0}), NULL)", columns)
    ).take(CARDINALITY_SAMPLE_ROWS)
    candidates = [
        name for name in columns if len({row[name] for row in sample} - {None}) < limit
    ]
    if not candidates:
        return {}
    distinct = unpivot_numeric(train_df, candidates).dropna().distinct()
    values = dict(
        top_rows(distinct, [VALUE], limit, [COLUMN])
        .groupBy(COLUMN)
        .agg(F.collect_list(VALUE))
        .collect()
    )
    return {
        name: sorted(set(map(int, values[name])))
        for name in sorted(values)
        if len(values[name]) < limit
    }
