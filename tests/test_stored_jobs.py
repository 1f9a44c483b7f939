"""Tests for batch job outputs, error handling and failure recovery."""

import csv
import re
from contextlib import suppress
from pathlib import Path

import pandas as pd
import pytest

from forecourt.listings import LISTING_SCHEMA
from forecourt.plans import exploration, ingestion
from forecourt.sources.store import Store
from forecourt.sources.tables import (
    SCHEMAS,
    check_listing_tables,
    read_listings,
    read_table,
)
from forecourt.sources.whole_files import parse_files, parse_folder
from tests.made_up import listing, update, write_tables
from tests.support import (
    SimulatedJobFailure,
    sort_rows,
    read_pandas,
    collect_sorted_rows,
)


def test_import_converts_raw_files_to_input_tables(spark, tmp_path, store):
    train_rows = [listing(1), listing(2, model=None)]
    score_rows = [listing(3)]
    headers = {
        "sale_id": "SaleID",
        "reg_date": "regDate",
        "not_repaired_damage": "notRepairedDamage",
    }
    for dataset in ("train", "score"):
        (tmp_path / "raw" / dataset).mkdir(parents=True)
    pd.DataFrame([listing(1, power=1)]).to_csv(
        tmp_path / "raw/train/1.csv", index=False
    )
    pd.DataFrame(train_rows).rename(columns=headers).to_csv(
        tmp_path / "raw/train/2.csv", sep=" ", index=False
    )
    pd.DataFrame(score_rows).drop(columns="price").to_csv(
        tmp_path / "raw/score/1.csv", index=False
    )
    ingestion.import_listing_files(
        spark, "unused", store.root, files_dir=str(tmp_path / "raw")
    )
    expected_df = read_listings(
        spark,
        write_tables(tmp_path, train_listings=train_rows, score_listings=score_rows),
    )
    check_listing_tables(spark, store.path("tables"))
    assert collect_sorted_rows(
        read_listings(spark, store.path("tables"))
    ) == collect_sorted_rows(expected_df)


def test_import_parses_each_file_with_its_own_header(spark, awkward_dir, store):
    imported_df = ingestion.import_listing_files(spark, awkward_dir, store.root)
    assert collect_sorted_rows(
        imported_df.select(
            "dataset", "sale_id", "power", "not_repaired_damage", "price"
        )
    ) == [
        ("score", 1, 70, None, None),
        ("train", 1, 92, None, 900),
        ("train", 2, None, 'a "big", old dent', None),
        ("train", 3, 55, " padded ", None),
        ("train", 2**40, -5, None, None),
    ]
    assert collect_sorted_rows(
        store.read("quarantine").select("file_id", "line", "reason")
    ) == [
        (1, " 4 5 ", "bad_value"),
        (1, "4 5", "bad_width"),
        (1, "5 1.5 6 ", "bad_value"),
        (1, "SaleID power price POWER", "bad_value"),
        (5, "8,9", "bad_value"),
    ]
    shapes = store.read_record("reports/tables")
    assert [(shape["n_rows"], shape["n_columns"]) for shape in shapes.values()] == [
        (4, 31),
        (1, 30),
    ]


def test_multi_split_parsing_matches_whole_file_parsing(
    spark, medium_dir, awkward_dir, tmp_path
):
    files_pdf = pd.concat(
        read_pandas(data_dir, "listing_files") for data_dir in (medium_dir, awkward_dir)
    ).dropna()
    # Synthetic edge cases: a header after many blank lines, a line longer than a split, and a bare carriage return.
    edge_case_content = (
        "\ufeff"
        + "\r\n" * 9_000
        + f"SaleID notRepairedDamage\n1 {'é' * 20_000}\n\n2 a\rb\r\n3"
    )
    files = []
    for file_index, (dataset, content) in enumerate(
        [*files_pdf[["dataset", "content"]].values, ("train", edge_case_content)]
    ):
        path = tmp_path / dataset / f"{file_index:03d}.txt"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
        files.append((f"file:{path}", dataset, content))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    schemas = {
        dataset: SCHEMAS[f"{dataset}_listings"] for dataset in ("train", "score")
    }
    expected_df = parse_files(
        session.createDataFrame(files, ["file_id", "dataset", "content"]),
        schemas,
        "sale_id",
    )
    assert collect_sorted_rows(
        parse_folder(session, str(tmp_path), schemas, "sale_id")
    ) == collect_sorted_rows(expected_df)


def parse_valid_records(content, schema):
    """Parse one listing file with Python's csv module and yield its valid records."""
    lines = [
        line for line in re.split("\r?\n", content.removeprefix("\ufeff")) if line
    ] or [""]
    header, *records = (
        next(csv.reader([line], delimiter=" " if " " in lines[0] else ","))
        for line in lines
    )
    column_names = [name.lower().replace("_", "") for name in header]

    def parse_value(text, type_name):
        if not text or type_name == "string":
            return text or None
        pattern = (
            r"-?\d+"
            if type_name == "long"
            else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        )
        value, limit = (
            (int(text), 2**63) if type_name == "long" else (float(text), float("inf"))
        )
        if not re.fullmatch(pattern, text) or abs(value) >= limit:
            raise ValueError(text)
        return value

    for fields in records:
        with suppress(ValueError):
            raw_values = dict(zip(column_names[::-1], fields[::-1], strict=True))
            yield {
                f.name: parse_value(
                    raw_values.get(f.name.replace("_", "")), f.dataType.typeName()
                )
                for f in schema
            }


def test_import_matches_reference_parser(spark, large_dir):
    files_pdf = read_pandas(large_dir, "listing_files").dropna().sort_values("file_id")
    latest_by_key = {
        (file.dataset, record["sale_id"]): (
            file.dataset,
            *map(record.get, LISTING_SCHEMA.names),
        )
        for file in files_pdf.itertuples()
        for record in parse_valid_records(
            file.content, SCHEMAS[f"{file.dataset}_listings"]
        )
        if record["sale_id"] is not None
    }
    assert collect_sorted_rows(
        ingestion.import_listing_files(spark, large_dir)
    ) == sort_rows(latest_by_key.values())


def test_malformed_export_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, store
):
    status_df = ingestion.ingest_listing_exports(spark, awkward_dir, store.root)
    quarantined = {row.line: row.status for row in store.read("quarantine").collect()}
    assert (
        quarantined["3 90"] == quarantined["a file without a first line"] == "bad_width"
    )
    assert quarantined[" 90 2.5"] == quarantined["9223372036854775808,7"] == "bad_value"
    assert (
        store.read("listings").count() + store.read("quarantine").count()
        == status_df.count()
    )


def test_second_export_replaces_first(spark, small_dir, tmp_path, store):
    ingestion.stage_file_round_trip(spark, small_dir, store.root)
    second_export_df = ingestion.stage_file_round_trip(
        spark, write_tables(tmp_path, train_listings=[listing(7)]), store.root
    )
    assert [row.sale_id for row in second_export_df.collect()] == [7]
    (file,) = Path(store.path("train_csv")).glob("*.csv")
    assert file.read_text().startswith("sale_id,name,reg_date,")
    assert Path(store.root, "train_csv/MANIFEST").read_text() == f"file:{file}\n"


def test_upsert_resumes_after_failure(spark, awkward_dir, store, monkeypatch):
    def fail_before_second_batch_commit(
        target_store, name, record, original_write=Store.write_record
    ):
        if target_store.has(name) and target_store.path(name).endswith("2"):
            raise SimulatedJobFailure
        original_write(target_store, name, record)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Store, "write_record", fail_before_second_batch_commit)
        ingestion.upsert_listing_updates(spark, awkward_dir, store.root)
    resumed_df = ingestion.upsert_listing_updates(spark, awkward_dir, store.root)
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        ingestion.upsert_listing_updates(spark, awkward_dir, batches=1)
    )


def test_upsert_merges_late_arriving_updates_on_next_run(spark, tmp_path, store):
    train_rows = list(map(listing, range(4)))
    initial_updates = [update(1, 1, 90, 100), update(2, 2, 90, 100)]
    late_updates = [update(3, 1, 40, 50), update(4, 3, None, 50), update(5, 9, 40, 50)]
    for updates in (initial_updates, initial_updates + late_updates):
        data_dir = write_tables(
            tmp_path / str(len(updates)),
            train_listings=train_rows,
            listing_updates=updates,
        )
        merged_df = ingestion.upsert_listing_updates(spark, data_dir, store.root)
    expected = [
        (0, None, "kept"),
        (1, 1, "updated"),
        (2, 2, "updated"),
        (3, 4, "updated"),
        (9, 5, "inserted"),
    ]
    assert (
        collect_sorted_rows(merged_df.select("sale_id", "update_id", "outcome"))
        == expected
    )


def test_upsert_without_updates_keeps_existing_rows(spark, tmp_path):
    merged_df = ingestion.upsert_listing_updates(
        spark, write_tables(tmp_path, train_listings=[listing(1)])
    )
    assert collect_sorted_rows(merged_df.select("sale_id", "update_id", "outcome")) == [
        (1, None, "kept")
    ]


def test_exploration_stores_every_section(spark, small_dir, store):
    exploration.exploration_report(spark, small_dir, store.root)
    sections = [path.name for path in (Path(store.root) / "reports").iterdir()]
    assert len(sections) == 8
    assert all(store.read_report(section).count() for section in sections)
