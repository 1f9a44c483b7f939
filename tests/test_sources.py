from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from forecourt.operators.schema import SchemaError, require_same_columns
from forecourt.runtime import CHECKPOINT_SETTING, collect_bounded, shared_dir
from forecourt.sources.delimited import read_csv, read_delimited, write_csv
from forecourt.sources.store import Store
from forecourt.sources.tables import check_listing_tables, read_datasets, table_path
from tests.support import collect_sorted_rows


def test_store_reads_latest_version(spark, store):
    assert not store.has("numbers")
    store.write("numbers", spark.range(5))
    store.write("numbers", spark.range(2))
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]


def test_store_ignores_uncommitted_version(store):
    store.write_record("note", {"text": "névrä"})
    with pytest.raises(RuntimeError), store.new_version("note") as path:
        Path(path).mkdir()
        raise RuntimeError("stopped in the middle of a write")
    assert store.read_record("note") == {"text": "névrä"}
    store.write_record("note", {"text": "again"})
    assert store.path("note").endswith("v00003")


def test_missing_output_raises(store):
    with pytest.raises(FileNotFoundError, match="model"):
        store.path("model")


def test_jobs_write_under_configured_shared_dir(spark):
    first_store = Store.for_job(spark, "job", None)
    second_store = Store.for_job(spark, "job", None)
    assert spark.conf.get(CHECKPOINT_SETTING) in first_store.root
    assert first_store.root != second_store.root


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_dir(cluster_session)


def test_bounded_collect_fails_rather_than_truncates(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "é",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    df = spark.createDataFrame(
        [(n, text, n / 7e9, text) for n, text in enumerate(texts)],
        ["id", "a", "x", "b"],
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("separator", [" ", ","])
def test_infers_separator_from_header(spark, tmp_path, separator):
    path = tmp_path / "table.csv"
    path.write_text("a b c\n1  3.5\n4 5 NaN\n".replace(" ", separator))
    assert collect_sorted_rows(read_delimited(spark, str(path))) == [
        (1, None, 3.5),
        (4, 5, None),
    ]
    typed_df = read_delimited(
        spark, str(path), StructType.fromDDL("b string, a double, absent int")
    )
    assert collect_sorted_rows(typed_df) == [(None, 1.0), ("5", 4.0)]


def test_missing_listing_column_raises_schema_error(spark, small_dir, tmp_path):
    for dataset, df in read_datasets(spark, small_dir).items():
        df.drop("v_3" if dataset == "score" else "").write.parquet(
            table_path(tmp_path, f"{dataset}_listings")
        )
    with pytest.raises(SchemaError, match="score_listings lacks.*v_3"):
        check_listing_tables(spark, str(tmp_path))


def test_schemas_may_differ_only_in_target_column(spark):
    train_df = spark.range(1).selectExpr("id", "1 AS x", "2 AS price")
    require_same_columns(train_df, train_df.drop("price"), "price")
    with pytest.raises(SchemaError, match="x"):
        require_same_columns(
            train_df, train_df.selectExpr("id", "string(x) AS x"), "price"
        )
