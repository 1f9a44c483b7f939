"""Jobs that ingest, export and upsert listings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.listings import ID_COL, LISTING_SCHEMA
from forecourt.operators.datasets import DATASET, SCORE, TRAIN, union_all
from forecourt.operators.ranking import top_rows
from forecourt.operators.upsert import CurrentTable
from forecourt.runtime import as_parquet, checkpoint, run_in_parallel
from forecourt.sources.delimited import read_csv, write_csv
from forecourt.sources.exports import OK, parse_exports
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    SCHEMAS,
    UPDATE_ORDER_COLUMNS,
    read_listings,
    read_table,
    read_train,
    table_path,
)
from forecourt.sources.whole_files import parse_files, parse_folder


def import_listing_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Import space- or comma-delimited listing files into an input directory for downstream jobs.

    Files are read from the ``train`` and ``score`` subdirectories of ``files_dir`` if given, otherwise from the
    ``listing_files`` table (one file per row). Valid records are deduplicated per listing, keeping the last record
    of the latest file. Invalid records are written to ``quarantine`` with their source file, raw text and rejection
    reason. The new input directory is the current version of ``tables``.
    """
    store = Store.for_job(spark, "import_listing_files", out_dir)
    schemas = {dataset: SCHEMAS[f"{dataset}_listings"] for dataset in (TRAIN, SCORE)}
    if files_dir:
        parsed = parse_folder(spark, files_dir, schemas, ID_COL)
    else:
        parsed = parse_files(
            read_table(spark, data_dir, "listing_files"), schemas, ID_COL
        )
    records = as_parquet(parsed)
    is_valid = F.col("status") == OK
    rejected = (
        records.where(~is_valid)
        .drop(*LISTING_SCHEMA.names)
        .withColumnRenamed("status", "reason")
    )
    latest_records = top_rows(
        records.where(is_valid),
        [F.desc("file_id"), F.desc("line_no")],
        1,
        [DATASET, ID_COL],
    )

    def write_table(version_dir: str, dataset: str) -> dict:
        path = table_path(version_dir, f"{dataset}_listings")
        columns = schemas[dataset].names
        latest_records.where(F.col(DATASET) == dataset).select(columns).write.parquet(
            path
        )
        return {
            "path": path,
            "n_rows": spark.read.parquet(path).count(),
            "n_columns": len(columns),
            "columns": columns,
        }

    with store.new_version("tables") as version_dir:
        write_tasks = (
            partial(write_table, version_dir, dataset) for dataset in schemas
        )
        *table_metadata, _ = run_in_parallel(
            spark, *write_tasks, lambda: store.write("quarantine", rejected)
        )
    store.report("tables", dict(zip(schemas, table_metadata, strict=True)))
    return read_listings(spark, version_dir)


def ingest_listing_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw text exports into typed listings and return the parse status of every line.

    Valid lines are written to ``listings``. Invalid lines are written to ``quarantine`` with their raw text so
    they can be fixed and resubmitted.
    """
    store = Store.for_job(spark, "ingest_listing_exports", out_dir)
    parsed = checkpoint(
        parse_exports(
            read_table(spark, data_dir, "export_lines"), LISTING_SCHEMA, ID_COL
        )
    )
    is_valid = F.col("status") == OK
    accepted, rejected = run_in_parallel(
        spark,
        lambda: store.write("listings", parsed.where(is_valid).drop("status", "line")),
        lambda: store.write(
            "quarantine", parsed.where(~is_valid).drop(*LISTING_SCHEMA.names)
        ),
    )
    parse_results = union_all([accepted.withColumn("status", F.lit(OK)), rejected])
    return parse_results.select("file_id", "line_no", "status", *LISTING_SCHEMA.names)


def stage_file_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training listings as CSV for tools outside Spark, then read the export back and return it.

    Rerunning with the same output directory replaces the export. ``train_csv/MANIFEST`` lists the current files.
    """
    store = Store.for_job(spark, "stage_file_round_trip", out_dir)
    with store.new_version("train_csv") as path:
        write_csv(read_train(spark, data_dir), path)
    store.publish("train_csv")
    return read_csv(spark, store.path("train_csv"), LISTING_SCHEMA)


def upsert_listing_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new and corrected listings into the stored training table and return the updated table.

    Updates are merged in ``batches`` arrival-time windows. Any version that supersedes the stored one is applied,
    however late it arrives, so rerunning with the same output directory resumes an interrupted run and picks up
    new updates.
    """
    table = CurrentTable(
        Store.for_job(spark, "upsert_listing_updates", out_dir),
        ID_COL,
        UPDATE_ORDER_COLUMNS,
    )
    updates = read_table(spark, data_dir, "listing_updates")
    pending = (
        as_parquet(table.news(updates).drop("outcome")) if table.exists() else updates
    )
    _, window_ends = run_in_parallel(
        spark,
        lambda: table.create(read_train(spark, data_dir), updates.schema),
        lambda: _compute_window_ends(pending, batches),
    )
    for window_end in window_ends:
        is_in_window = F.col("arrived_at") <= F.lit(window_end.isoformat()).cast(
            "timestamp_ntz"
        )
        table.merge(pending.where(is_in_window))
        pending = pending.where(~is_in_window)
    return table.read().select(*LISTING_SCHEMA.names, "update_id", "outcome")


def _compute_window_ends(updates: DataFrame, n_windows: int) -> list[datetime]:
    first_arrival, last_arrival = updates.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    if first_arrival is None:
        return []
    return sorted(
        {
            last_arrival - (last_arrival - first_arrival) * remaining / n_windows
            for remaining in range(n_windows)
        }
    )
