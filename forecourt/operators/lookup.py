"""Lookup joins that choose a join strategy based on table size and key skew."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from forecourt.functions.columns import alias_columns, quote_identifier
from forecourt.runtime import checkpoint, checkpoint_and_measure, is_plain_scan

BROADCAST_SETTING = "spark.forecourt.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
JOIN_ROWS_PER_LANE = 2_000_000
STREAM_SALT_BUCKETS = 16
SALT_BUCKET = "_lane"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate. Small tables are broadcast; large ones use a salted join."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint ``table`` and estimate its size."""
        checkpointed, metrics = checkpoint_and_measure(
            table, n_bytes=estimate_size_bytes(table)
        )
        return cls(checkpointed, keys, metrics["n_bytes"])

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def where(self, condition: Column) -> "Lookup":
        """Return a copy of the lookup filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def attach(
        self, df: DataFrame, how: str = "left", may_be_skewed: bool = True
    ) -> DataFrame:
        """Join the lookup table to ``df`` using null-safe key equality.

        If the table is large and ``may_be_skewed`` is set, the keys in ``df`` are counted first to detect skew.
        Unless it is a plain scan, ``df`` is checkpointed beforehand so that chained lookups do not recompute it.
        """
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        if may_be_skewed and not df.isStreaming and not is_plain_scan(df):
            df, metrics = checkpoint_and_measure(df, n_rows=F.count("*"))
            may_be_skewed = metrics["n_rows"] > JOIN_ROWS_PER_LANE
        if not may_be_skewed:
            return null_safe_join(df, self.table, self.keys, how)
        if df.isStreaming:
            # Hot keys cannot be detected up front in a stream, so salt every key.
            salted = df.withColumn(
                SALT_BUCKET, F.pmod(F.hash(*df.columns), F.lit(STREAM_SALT_BUCKETS))
            )
            replicated = self.table.withColumn(
                SALT_BUCKET, F.explode(F.lit(list(range(STREAM_SALT_BUCKETS))))
            )
        else:
            salted, replicated = salt_skewed_keys(
                df, self.table, self.keys, JOIN_ROWS_PER_LANE, F.spark_partition_id()
            )
        return null_safe_join(salted, replicated, [*self.keys, SALT_BUCKET], how).drop(
            SALT_BUCKET
        )


def estimate_size_bytes(table: DataFrame) -> Column:
    """Build an aggregate expression that estimates a table's in-memory size in bytes."""
    variable_fields = [
        field for field in table.schema if not _is_scalar(field.dataType)
    ]
    size_terms = "".join(
        f" + coalesce({_length(field)}, 0)" for field in variable_fields
    )
    return F.expr(f"coalesce(sum({8 * (len(table.columns) + 2)}L{size_terms}), 0)")


def _is_scalar(kind: DataType) -> bool:
    return isinstance(kind, NumericType | BooleanType)


def _length(field: StructField) -> str:
    """Return a SQL expression that estimates a value's size in bytes.

    Arrays of numeric structs are sized by element count, because casting doubles to strings is slow.
    """
    element_type = (
        field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
    )
    if isinstance(element_type, StructType) and all(
        _is_scalar(subfield.dataType) for subfield in element_type
    ):
        return f"{8 * (len(element_type) + 2)}L * array_size({quote_identifier(field.name)})"
    return f"octet_length(string({quote_identifier(field.name)}))"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match each other as they do in ``groupBy``."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int,
    salt: Column,
    load: Column | int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT_BUCKET`` column to both sides of a join to limit the ``left`` rows per key and bucket.

    For each hot key, ``left`` rows are distributed across buckets by ``salt`` and ``right`` rows are
    replicated to every bucket. All other keys use a single bucket and are not replicated. Use ``load``
    to weight rows that differ in processing cost.
    """
    hot_key_counts = (
        left.groupBy(*keys)
        .agg(F.sum(F.lit(load)).alias("count"))
        .where(F.col("count") > rows_per_bucket)
    )
    hot_keys = Lookup.of(
        hot_key_counts.select(
            *keys, F.ceil(F.col("count") / rows_per_bucket).alias("_lanes")
        ),
        keys,
    )
    if not hot_keys.n_bytes:
        return left.withColumn(SALT_BUCKET, F.lit(0)), right.withColumn(
            SALT_BUCKET, F.lit(0)
        )

    def with_salt(table: DataFrame, bucket: Column) -> DataFrame:
        bucket_counts = (
            F.broadcast(hot_keys.table) if hot_keys.is_small else hot_keys.table
        )
        return (
            null_safe_join(table, bucket_counts, keys)
            .withColumn(SALT_BUCKET, bucket)
            .drop("_lanes")
        )

    n_buckets = F.coalesce("_lanes", F.lit(1))
    return with_salt(left, F.pmod(salt, n_buckets)), with_salt(
        right, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates per ``by`` group, or over all rows, without shuffling a whole group into one partition."""
    if by:
        checkpointed = checkpoint(df)
        return Lookup.of(
            checkpointed.groupBy(*by).agg(*alias_columns(aggregates)), by
        ).attach(checkpointed)
    checkpointed, metrics = checkpoint_and_measure(df, **aggregates)
    schema = df.agg(*alias_columns(aggregates)).schema
    return checkpointed.withColumns(
        {
            field.name: F.lit(metrics[field.name]).cast(field.dataType)
            for field in schema
        }
    )
