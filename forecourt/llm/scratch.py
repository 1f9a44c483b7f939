"""Intermediate Parquet tables, stored in the application's shared directory so that they survive executor loss."""

import uuid
from contextlib import AbstractContextManager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.functions.columns import alias_columns
from forecourt.runtime import as_parquet, shared_dir, temporary_setting

ARROW_BATCH_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKET_LIMIT_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)

# A single row can hold megabytes, so keep row groups small and check their size starting at the first row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``ARROW_BATCH_BYTES``.

    Spark defaults to 10,000 rows per batch. Both the JVM and Python copy them off-heap and retain much of that memory.
    """
    return temporary_setting(spark, _BATCH_BYTES_CONFIG_KEY, str(ARROW_BATCH_BYTES))


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table that remains in the shared directory until the application ends."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        return as_parquet(df, **_WRITER_OPTIONS)


class ScratchDirectory:
    """A temporary directory for one operator run's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._registered: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with temporary_setting(self.spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
            df.write.options(**_WRITER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def bucketed_table(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` bucketed by ``key`` so grouping by it avoids a shuffle. The catalog stores the bucket spec."""
        table_name = f"forecourt_scratch_{uuid.uuid4().hex}"
        n_buckets = min(
            int(self.spark.conf.get(config_key))
            for config_key in _BUCKET_LIMIT_CONFIG_KEYS
        )
        self._registered.append(table_name)
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name,
            "parquet",
            path=f"{self._folder}/{table_name}",
            **_WRITER_OPTIONS,
        )
        return self.spark.table(table_name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for table_name in self._registered:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def totals(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Collect global aggregates into a dict by name, replacing nulls (such as from an empty table) with 0."""
    return {
        name: value or 0
        for name, value in df.agg(*alias_columns(aggregates)).first().asDict().items()
    }
