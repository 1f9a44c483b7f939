"""Spark session utilities: shared storage, checkpointing, small DataFrames and parallel actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import Any, Self

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_BYTES = 8_000

# Logical plan nodes that process each row independently.
_ROW_WISE_NODES = frozenset(
    {"Filter", "Generate", "Project", "SubqueryAlias", "Union", "View"}
)

_checkpoint_dir_lock = threading.Lock()
_settings_lock = threading.Lock()

# Maps (session, config key) to (reference count, value before the first override).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def session_builder(app_name: str = "forecourt") -> SparkSession.Builder:
    """Return a session builder with the recommended config. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Overrides may overlap across threads if they set the same value."""
    with _settings_lock:
        ref_count, original_value = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def limit_codegen_method_size(
    job: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a job whose stages derive dozens of columns, so that their generated code can be JIT-compiled.

    Whole-stage codegen would fuse such a stage into one method too large to compile, leaving the JVM to interpret it.
    While the job runs, those stages fall back to a short method per operator. Other stages are fused as usual.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_setting(spark, METHOD_LIMIT_SETTING, str(MAX_COMPILED_BYTES)):
            return job(spark, *args, **kwargs)

    return wrapper


def shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="forecourt-"))
        return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for a block that scans it several times. Lost partitions are recomputed."""
    try:
        df.persist(level).count()
        yield df
    finally:
        df.unpersist()


class RollingCheckpoint:
    """Checkpoint for an iteratively updated DataFrame that keeps at most two versions on disk.

    Storing a version deletes this instance's previous checkpoint. Exiting the ``with`` block deletes the last one.
    """

    def __init__(self) -> None:
        self._current: DataFrame | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next version, which may be computed from the current one."""
        checkpointed = checkpoint(df)
        self._release()
        self._current = checkpointed
        return checkpointed

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def _release(self) -> None:
        if self._current is not None:
            spark = self._current.sparkSession
            rdd = self._current._jdf.queryExecution().analyzed().rdd()
            checkpoint_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
            self._current = None


def as_parquet(df: DataFrame, **writer_options: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Like ``checkpoint``, but with compression and column pruning for wide tables.

    Each call writes to a new directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.options(**writer_options).parquet(path)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` has only scans and row-wise operators, making it cheap to recompute."""
    pending = [df._jdf.queryExecution().analyzed()]
    while pending:
        node = pending.pop()
        children = node.children()
        if children.nonEmpty() and node.nodeName() not in _ROW_WISE_NODES:
            return False
        pending.extend(children.apply(i) for i in range(children.size()))
    return True


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate global ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return checkpointed, observation.get


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the task count for a compute-heavy stage: one per core, subject to the per-task row limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // min_rows_per_task
    )
    return max(1, parallelism, math.ceil(n_rows / max_rows_per_task))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize(action: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches its result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Any:
        with lock:
            return cached_action()

    return wrapper
