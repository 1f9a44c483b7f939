"""Tests for the reports that jobs write alongside their results, using a dataset small enough to verify by hand."""

import pytest

from forecourt.listings import ANONYMOUS_FEATURES
from forecourt.plans import quality, screening
from tests.made_up import listing, write_tables
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def nine_listings(tmp_path_factory):
    """Write nine listings with anonymous features from 0 to 8, except a final ``v_14`` of 100. Two have a null gearbox."""
    train_rows = [
        listing(
            n,
            price=1_000 + 100 * n,
            power=100 + n,
            gearbox=None if n > 6 else 1.0,
            not_repaired_damage="0.0",
        )
        | dict.fromkeys(ANONYMOUS_FEATURES, float(n))
        for n in range(9)
    ]
    train_rows[8] |= {"v_14": 100.0, "power": 700}
    labels = [{"sale_id": n, "segment_a": int(n == 8)} for n in range(9)]
    return write_tables(
        tmp_path_factory.mktemp("nine"),
        train_listings=train_rows,
        train_segments=labels,
    )


def test_data_quality_report(spark, nine_listings, store):
    report_df = quality.data_quality_report(spark, nine_listings, store.root)
    power_stats = report_df.where("dataset = 'train' AND column_name = 'power'").first()
    assert (power_stats.median, power_stats.lower_fence, power_stats.upper_fence) == (
        104,
        96,
        112,
    )
    assert (
        power_stats.n_iqr,
        power_stats.n_zscore,
        power_stats.n_rule,
        power_stats.is_severe,
    ) == (1, 0, 1, False)
    shapes_df = store.read_report("shapes").select(
        "dataset", "n_rows", "n_columns", "n_missing_cells"
    )
    assert collect_sorted_rows(shapes_df) == [("score", 0, 30, 0), ("train", 9, 31, 2)]
    assert collect_sorted_rows(
        store.read_report("repeated_rows").select("n_duplicates")
    ) == [(0,), (0,)]
    outlier_columns_df = store.read_report("anonymous_columns_with_many_outliers")
    assert collect_sorted_rows(
        outlier_columns_df.select("dataset", "column_name", "n_outliers")
    ) == [("train", "v_14", 1)]


def test_outlier_price_impact(spark, nine_listings, store):
    outlier_stats = (
        quality.outlier_price_impact(spark, nine_listings, store.root)
        .where("row_group = 'outlier'")
        .first()
    )
    assert (
        outlier_stats.n_rows,
        outlier_stats.price_mean,
        outlier_stats.price_gap,
    ) == (1, 1_800, 450)
    fences_df = store.read_report("fences").select(
        "lower_fence", "upper_fence", "n_below", "n_above"
    )
    assert collect_sorted_rows(fences_df) == [(-4, 12, 0, 1)]


def test_feature_audit(spark, nine_listings, store):
    screening.feature_audit(spark, nine_listings, store.root)
    pairs = {
        frozenset(map(str, row)) & set(ANONYMOUS_FEATURES)
        for row in store.read_report("redundant_pairs").collect()
    }
    assert sum(len(pair) == 2 for pair in pairs) == 14 * 13 // 2
    top_correlations = dict(
        store.read_report("strongest_features").select("feature", "r_price").collect()
    )
    assert len(top_correlations) == 20
    assert [
        top_correlations[name] for name in ANONYMOUS_FEATURES[:14]
    ] == pytest.approx([1] * 14)
