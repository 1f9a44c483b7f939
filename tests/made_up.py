"""Small synthetic input tables for the tests, including corrupted export lines."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.listings import ANONYMOUS_FEATURES, DAMAGE_COL, LISTING_SCHEMA
from forecourt.sources.tables import PARAMETER_PREFIX, SCHEMAS, TRIAL_PARAMETERS

NAN = float("nan")
FEED_START = datetime(2025, 1, 6)

EDGE_CASE_STRINGS = (
    "",
    " ",
    " 0.0 ",
    "Unknown",
    "unknown",
    "névrä–未",
    "\U0001f697",
    "～",
    'a "quoted", text',
    '"',
    '""',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "back\\slash\\",
    "#hash",
    "null",
    "\ttab",
    DAMAGE_COL,
)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the schema of the input table ``table_name``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def listing(sale_id: int, **overrides) -> dict:
    """Build a fully populated listing with a price derived from its age and power."""
    rng = np.random.default_rng(abs(sale_id))
    age = int(rng.integers(0, 22))
    power = int(rng.integers(40, 250))
    row = {feature: float(rng.normal()) for feature in ANONYMOUS_FEATURES} | {
        "sale_id": sale_id,
        "name": int(rng.integers(50)),
        "reg_date": (2024 - age) * 10_000
        + int(rng.integers(13)) * 100
        + int(rng.integers(1, 32)),
        "model": float(rng.integers(30)),
        "brand": int(rng.integers(14)),
        "body_type": float(rng.integers(8)),
        "fuel_type": float(rng.integers(4)),
        "gearbox": float(power > 150),
        "power": power,
        "kilometer": float(rng.integers(21)),
        DAMAGE_COL: ["0.0", "0.0", "1.0", "-"][rng.integers(4)],
        "region_code": int(rng.integers(500)),
        "seller": 0,
        "offer_type": 0,
        "creat_date": 20_240_000 + int(rng.integers(1, 13)) * 100 + 15,
        "price": int(power * 400 / (age + 3)),
    }
    return row | overrides


def update(
    update_id: int,
    sale_id: int,
    changed_hour: int | None,
    arrived_hour: int,
    **overrides,
) -> dict:
    """Build a listing update, with change and arrival times given as hour offsets from ``FEED_START``."""
    return listing(update_id, **overrides) | {
        "sale_id": sale_id,
        "update_id": update_id,
        "changed_at": (
            None if changed_hour is None else FEED_START + timedelta(hours=changed_hour)
        ),
        "arrived_at": FEED_START + timedelta(hours=arrived_hour),
    }


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all input tables with nulls, duplicates, ties, constant and all-null columns, and boundary values."""
    train_rows = _make_edge_case_listings(0, 330)
    score_rows = _make_edge_case_listings(2**40, 60)
    score_rows[0]["sale_id"] = train_rows[0]["sale_id"]
    score_rows[1] |= {"brand": 777, DAMAGE_COL: "only among scoring rows"}
    write_tables(
        data_dir,
        train_listings=train_rows,
        score_listings=score_rows,
        train_segments=_make_edge_case_segments(train_rows)
        + [{"sale_id": -99, "segment_a": 8, "segment_b": 8}],
        score_segments=[
            row | {"segment_a": 9} if row["segment_a"] == 1 else row
            for row in _make_edge_case_segments(score_rows)
        ],
        listing_updates=_make_edge_case_updates(),
        export_lines=_make_edge_case_export_lines(),
        listing_files=_make_edge_case_files(),
        logged_predictions=_make_edge_case_predictions(train_rows),
        tuning_trials=_make_edge_case_trials(),
    )


def _make_edge_case_listings(first_id: int, n: int) -> list[dict]:
    rng = np.random.default_rng(n)
    rows = [listing(first_id + 3 * i) for i in range(n)]
    for row in rows[::3]:
        row |= listing(1, body_type=None if rng.random() < 0.4 else 2.0) | {
            "sale_id": row["sale_id"]
        }
    for row in rows[1::3]:
        for column in rng.choice(LISTING_SCHEMA.names[1:], 2).tolist():
            row[column] = (
                NAN if isinstance(row[column], float) and rng.random() < 0.5 else None
            )
    edge_cases = [
        dict.fromkeys(LISTING_SCHEMA.names[1:]),
        dict.fromkeys(LISTING_SCHEMA.names[1:]) | {"gearbox": 1.0},
        *({"power": power} for power in (-5, 0, 300, 301, 600, 601, 15_000, 15_000)),
        *({"price": price} for price in (-1, 0, 99, 100, 50_001, 100_000, 100_001)),
        *({"kilometer": kilometer} for kilometer in (-1.0, -0.0, 0.0, 30.0, 30.5)),
        *(
            {"reg_date": date}
            for date in (20_250_101, 20_240_231, 19_930_000, 19_940_101)
        ),
        {"brand": 55, "gearbox": -0.0, "seller": 1},
        *({DAMAGE_COL: text} for text in EDGE_CASE_STRINGS),
    ]
    rows += [
        listing(-first_id - 100 - i, **overrides)
        for i, overrides in enumerate(edge_cases)
    ]
    return [row | {"v_5": 0.1, "v_6": None} for row in rows]


def _make_edge_case_segments(listings: list[dict]) -> list[dict]:
    """Build two large segments, one with mostly missing damage, one with all missing, a singleton, and null labels."""

    def assign_segment(index: int, row: dict) -> int | None:
        if row[DAMAGE_COL] == "-" and index % 4 == 1:
            return 2 if index % 8 == 1 else 3
        return {2: 2, 5: 2, 8: 4, 11: None}.get(index, index % 2)

    return [
        {
            "sale_id": row["sale_id"],
            "segment_a": assign_segment(index, row),
            "segment_b": 0 if index % 50 else None,
        }
        for index, row in enumerate(listings)
        if index != 14
    ]


def _make_edge_case_updates() -> list[dict]:
    rows = [
        update(update_id, 3, update_id % 7, 200 - update_id)
        for update_id in range(1, 30)
    ]
    rows += [
        update(40, 6, None, 500),
        update(41, 6, 1, 2, power=700, price=None),
        update(42, 9, None, 3, kilometer=NAN, model=NAN),
        update(43, 9, None, 2, brand=None, reg_date=None),
        update(44, 2**41, 30, 31, brand=888, kilometer=0.0, reg_date=20_240_101),
        update(45, 2**41, 29, 400, price=99, power=-1),
    ]
    return rows + rows[::5]


def _make_edge_case_export_lines() -> list[dict]:
    """Build deliberately corrupted synthetic export lines."""
    float_strings = [
        "1e3",
        "-.5",
        "5.",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "\t2",
        "٣",
        "-",
        "1.5\n",
    ]
    int_strings = [
        "-7",
        "007",
        "+7",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
        "7\n",
        "٣",
        "-",
    ]
    lines_by_file = {
        1: [
            "sale_id power kilometer\r",
            "1 90 2.5\r",
            "2  \r",
            " 90 2.5",
            "3 90",
            "4 90 2.5 1",
            "",
            "\r",
            None,
            "sale_id power kilometer",
            "1 90 2.5\r\r",
            "1 91 2.5",
            "x " * 10_000,
        ],
        2: [
            f"colour,kilometer,sale_id,{DAMAGE_COL}",
            *(f"red,{text},5, a b " for text in float_strings),
            ',1,6,"x"',
        ],
        3: ["power,sale_id", *(f"{text},7" for text in int_strings)],
        4: [None, "1 2 3"],
        5: ["\r", "8"],
        6: ["price Sale_Id", "100 9"],
        7: ["sale_id", "10", "10,11"],
    }
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return (
        rows
        + rows[::4]
        + [{"file_id": 8, "line_no": 2, "line": "a file without a first line"}]
    )


def _make_edge_case_files() -> list[dict]:
    header = "SaleID power price POWER"
    files = [
        (
            1,
            "train",
            f"\ufeff\r\n{header}\r\n1 90 800 x\r\n\r\n1 92 900 x\n2 3 4 \n4 5\n 4 5 \n5 1.5 6 \n{header}",
        ),
        (
            2,
            "train",
            f'"not_Repaired_Damage",saleid,power\n"a ""big"", old dent",2,""\n padded ,"3",55\n,{2**40},-5\n',
        ),
        (3, "score", "price,SaleID,power,dealerNote\nunknown,1,70,fine\n"),
        (4, "score", header),
        (5, "train", "6,7\n8,9\n"),
        (6, "train", ""),
        (7, "train", None),
        (8, None, "SaleID\n11"),
        (9, "Train", "SaleID\n12"),
    ]
    return [
        dict(zip(SCHEMAS["listing_files"].names, file, strict=True)) for file in files
    ]


def _make_edge_case_predictions(train_rows: list[dict]) -> list[dict]:
    rng = np.random.default_rng(3)
    rows = [{"sale_id": -1, "model_name": "stray", "prediction": 5.0}]
    for row in train_rows[:120]:
        pred = (row["price"] or 0) + rng.normal(0, 300)
        predictions = {
            "baseline": pred,
            "baseline_rerun": pred,
            "Baseline": pred + 1,
            "deep_trees": pred - 4_000,
        }
        if rng.random() < 0.1:
            predictions = dict.fromkeys(predictions, [None, NAN][rng.integers(2)])
        rows += [
            {"sale_id": row["sale_id"], "model_name": name, "prediction": x}
            for name, x in predictions.items()
        ]
    return (
        rows
        + rows[::7]
        + [
            {
                "sale_id": train_rows[2]["sale_id"],
                "model_name": "single",
                "prediction": 1.0,
            }
        ]
    )


def _make_edge_case_trials() -> list[dict]:
    rng = np.random.default_rng(4)
    rows = []
    for trial_id, study_id in enumerate([1] * 60 + [2, 3, 3, 4, 4, 4] + [1, 5] * 10):
        sampled_params = {
            name: [None, 1, 2, 3, 5, 8][rng.integers(6)] for name in TRIAL_PARAMETERS
        }
        sampled_params |= {
            "depth": 6,
            "subsample": NAN if study_id == 5 else rng.random(),
        }
        failed = study_id == 4 or trial_id % 11 == 0
        rmse = (
            [None, NAN][trial_id % 2] if failed else float(rng.integers(1_000, 1_012))
        )
        prefixed_params = {
            PARAMETER_PREFIX + name: value for name, value in sampled_params.items()
        }
        rows.append(
            {
                "trial_id": trial_id,
                "study_id": study_id,
                "rmse": rmse,
                **prefixed_params,
            }
        )
    return rows[::-1]
