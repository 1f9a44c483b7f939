"""File stream source and exactly-once sinks for the input tables.

Each sink processes all available files and then returns. Its checkpoint and state are stored alongside
its table, so calling it again after new files arrive or after a crash resumes where it left off.
"""

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.schema import nan_to_null
from forecourt.operators.upsert import CurrentTable, newest_versions
from forecourt.runtime import as_parquet, small_table, temporary_setting
from forecourt.sources.store import Store
from forecourt.sources.tables import SCHEMAS, table_path

BYTES_PER_BATCH = 64 * 2**30

# By default Spark skips a file that is a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# Without a watermark to evict it, state would outgrow the heap. Use RocksDB unless the session sets a provider.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A micro-batch transformation, which may trigger its own Spark jobs.
BatchStep = Callable[[DataFrame], DataFrame]


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # File streams require a directory or a glob. Using a glob lets the path be a single file too.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return nan_to_null(reader.option("maxFileAge", MAX_FILE_AGE).parquet(pattern))


def append_to_table(stream: DataFrame, store: Store, name: str) -> DataFrame:
    """Append each row of the stream to a Parquet table exactly once and return the table."""
    path = f"{store.root}/{name}"
    _run_until_complete(
        stream.writeStream.format("parquet").option("path", path), store, name
    )
    return store.spark.read.schema(stream.schema).parquet(path)


def append_by_batch(
    stream: DataFrame, transform: BatchStep, schema: str, store: Store, name: str
) -> DataFrame:
    """Transform each micro-batch, append it to a Parquet table with the given ``schema``, and return the table.

    Each batch is committed atomically under its batch ID. Committed batches are skipped on replay.
    """
    batch_store = store.folder(name)
    batch_name = "batch_{:06d}".format

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch_store.has(batch_name(batch_id)):
            batch_store.write(batch_name(batch_id), transform(batch))

    _run_until_complete(stream.writeStream.foreachBatch(append_batch), store, name)
    paths = [
        batch_store.path(committed)
        for committed in takewhile(batch_store.has, map(batch_name, count()))
    ]
    return (
        store.spark.read.schema(schema).parquet(*paths)
        if paths
        else small_table(store.spark, [], schema)
    )


def upsert_stream(
    updates: DataFrame, transform: BatchStep, table: CurrentTable
) -> DataFrame:
    """Transform incoming record versions, upsert them into an existing table, and return the table.

    ``transform`` receives only new records and newer versions of stored ones. The table is thus the only state needed
    to handle duplicates, late data and replayed batches, and it grows with the number of keys rather than versions.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        changes = as_parquet(
            table.news(newest_versions(batch, table.key, table.recency)).drop("outcome")
        )
        if not changes.isEmpty():
            table.merge(as_parquet(transform(changes)))

    _run_until_complete(
        updates.writeStream.foreachBatch(upsert_batch), table.store, "merges"
    )
    return table.read()


def write_stream_summary(aggregation: DataFrame, store: Store, name: str) -> DataFrame:
    """Write a streaming aggregation after each micro-batch and return its current version.

    The full summary is written from the streaming state, so replaying a batch is idempotent.
    """

    def publish(summary: DataFrame, batch_id: int) -> None:
        with store.new_version(name, batch_id + 1) as path:
            summary.hint("rebalance").write.parquet(path)

    _run_until_complete(
        aggregation.writeStream.outputMode("complete").foreachBatch(publish),
        store,
        name,
    )
    return (
        store.read(name)
        if store.has(name)
        else store.spark.createDataFrame([], aggregation.schema)
    )


def _run_until_complete(writer: DataStreamWriter, store: Store, name: str) -> None:
    # A query copies the session config when it starts, so the override is only needed until then.
    state_store = store.spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    with temporary_setting(store.spark, STATE_STORE_SETTING, state_store):
        query = (
            writer.option("checkpointLocation", f"{store.root}/progress/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
