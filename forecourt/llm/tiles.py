"""A salted equi-join for tables whose join keys may be heavily skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import Lookup

ROWS_PER_TILE = 2_000

_TILE_KEYS = ("_left_part", "_right_part")


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialised tables, salting skewed keys to spread their row pairs across tasks.

    Each side of a skewed key is hashed into buckets of about ``ROWS_PER_TILE`` rows, and each pair of buckets gets
    its own join key. This keeps a task's pair count proportional to its input bytes, which Spark uses to size tasks.
    A filter on the result is pushed into the join condition, so rejected pairs are never materialised.
    """
    keys_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    salt_counts_df = keys_df.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / ROWS_PER_TILE).alias("_left_parts"),
        F.ceil(F.count_if(~F.col("is_left")) / ROWS_PER_TILE).alias("_right_parts"),
    )
    skewed_keys = Lookup.of(
        salt_counts_df.where("greatest(_left_parts, _right_parts) > 1"), keys
    )
    if not skewed_keys.n_bytes:
        return left.hint("merge").join(right, list(keys))

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        salt = F.pmod(F.xxhash64(*df.columns), n_salts).alias(salt_col)
        other_salts = F.explode(F.sequence(F.lit(0), n_other_salts - 1)).alias(
            other_salt_col
        )
        return (
            skewed_keys.attach(df)
            .where(n_other_salts > 0)
            .select(*df.columns, salt, other_salts)
        )

    return (
        add_salts(left, *_TILE_KEYS)
        .hint("merge")
        .join(add_salts(right, *_TILE_KEYS[::-1]), [*keys, *_TILE_KEYS])
        .drop(*_TILE_KEYS)
    )
