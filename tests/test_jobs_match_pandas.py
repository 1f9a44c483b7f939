"""Compare jobs that would otherwise only be checked against their SQL with pandas reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from forecourt.cli import discover_jobs
from forecourt.listings import (
    ANCHOR_FEATURES,
    NULLABLE_CATEGORICALS,
    DAMAGE_COL,
    VEHICLE_FEATURES,
)
from tests.support import (
    assert_same_rows,
    nan_rms_distances,
    read_pandas,
    collect_sorted_rows,
    standardize,
    started_together,
)

FEATURES = list(VEHICLE_FEATURES)


class PandasReference:
    """Reference implementations. Each public method yields the expected rows for the job of the same name."""

    def __init__(self, data_dir):
        self._data_dir, self._tables = data_dir, {}
        for dataset in ("train", "score"):
            pdf = read_pandas(data_dir, f"{dataset}_listings").sort_values("sale_id")
            pdf["car_age"] = pdf["creat_date"] // 10_000 - pdf["reg_date"] // 10_000
            self._tables[dataset] = pdf.merge(
                read_pandas(data_dir, f"{dataset}_segments"), "left"
            )
        self._train = self._tables["train"]

    def scatter_points_every_100th(self):
        filtered_pdf = self._train.query("0 <= power <= 300").reset_index()
        return filtered_pdf[["sale_id", "power", "price"]][::100].itertuples()

    def redundant_feature_pairs(self):
        numeric_pdf = self._train.drop(
            columns=["sale_id", "price", DAMAGE_COL, "segment_a", "segment_b"]
        )
        corr = numeric_pdf.corr()
        pairs = [
            (a, b)
            for a, b in combinations(sorted(numeric_pdf), 2)
            if abs(corr[a][b]) > 0.95
        ]
        for rank, (a, b) in enumerate(
            sorted(pairs, key=lambda pair: -round(abs(corr.loc[pair]), 9)), start=1
        ):
            yield a, b, len(numeric_pdf[[a, b]].dropna()), corr[a][b], rank

    def segment_top_correlates(self):
        for segment, segment_pdf in self._train.groupby("segment_a"):
            for column in NULLABLE_CATEGORICALS:
                for rank, (feature, corr) in enumerate(
                    self._correlates(segment_pdf, column).items(), start=1
                ):
                    yield int(segment), column, rank, feature, len(
                        segment_pdf[[column, feature]].dropna()
                    ), corr

    def validate_ratio_columns(self):
        for dataset, pdf in self._tables.items():
            km_denom, age_denom = (
                (pdf[column] + 1).replace(0, np.nan)
                for column in ("kilometer", "car_age")
            )
            checks = {
                "power_per_km": pdf["power"] / km_denom >= 0,
                "power_age_ratio": pdf["power"] / age_denom >= 0,
                "km_per_year": (pdf["kilometer"] / age_denom).between(0, 10),
                "power": pdf["power"].between(0, 600),
            }
            for column, is_valid in checks.items():
                invalid_ids = pdf["sale_id"][~is_valid].tolist()
                yield dataset, column, len(invalid_ids), 100 * len(invalid_ids) / len(
                    pdf
                ), invalid_ids[:5]

    def knn_fill_weighted(self):
        for key, row, column, _ in self._gaps():
            distances, values = self._nearest(row, self._train, FEATURES, column, 7)
            yield *key, np.average(
                values, weights=distances == 0 if distances[0] == 0 else 1 / distances
            )

    def segment_median_fill(self):
        for key, row, column, donors in self._gaps():
            yield *key, row["segment_a"], len(donors), (
                donors[column].median() if len(donors) >= 5 else None
            )

    def segment_knn_fill(self):
        for key, row, column, donors in self._gaps():
            fill_value = donors[column].median() if len(donors) >= 5 else None
            if fill_value is not None and len(
                top_correlations := self._correlates(donors, column)
            ):
                _, values = self._nearest(
                    row, donors, [column, *top_correlations.index], column, 5
                )
                fill_value = (values if len(values) else donors[column]).mean()
            yield *key, row["segment_a"], fill_value

    def segment_mode_fill(self):
        damage = self._train[DAMAGE_COL].mask(self._train[DAMAGE_COL] == "-")
        for dataset, pdf in self._tables.items():
            for row in pdf[pdf[DAMAGE_COL].fillna("-") == "-"].itertuples():
                segment_damage = damage[self._train["segment_a"] == row.segment_a]
                null_rate = segment_damage.isna().mean()
                fill_value = (
                    None
                    if not segment_damage.count()
                    else "Unknown" if null_rate > 0.5 else segment_damage.mode().min()
                )
                yield dataset, row.sale_id, row.segment_a, null_rate, fill_value

    def segment_balance(self):
        for scheme in "ab":
            sizes = self._train.groupby(f"segment_{scheme}").size()
            size_ratio = sizes.min() / sizes.max()
            size_cv = sizes.std() / sizes.mean()
            extremes = sizes.idxmax(), sizes.max(), sizes.idxmin(), sizes.min()
            yield scheme, len(sizes), (
                sizes < 100
            ).sum(), *extremes, size_ratio, size_ratio > 0.3, size_cv, size_cv < 0.5

    def segment_profile(self):
        segments = self._train.groupby("segment_a")
        price_stats = segments["price"].agg(
            ["size", "mean", "median", "std", "min", "max"]
        )
        for segment, *stats in price_stats.join(
            segments[list(ANCHOR_FEATURES)].mean()
        ).itertuples():
            yield int(segment), *stats, np.ptp(price_stats["mean"])

    def segment_inertia(self):
        points_pdf = pd.DataFrame(standardize(self._train, ANCHOR_FEATURES))
        for scheme in "ab":
            segments = points_pdf.groupby(self._train[f"segment_{scheme}"])
            inertias = segments.var(ddof=0).sum(axis=1) * segments.size()
            for segment, size in segments.size().items():
                yield scheme, int(segment), size, inertias[segment], inertias.sum()

    def prediction_summary(self):
        predictions_pdf = read_pandas(
            self._data_dir, "logged_predictions"
        ).drop_duplicates(["model_name", "sale_id"])
        for model, predictions in predictions_pdf.groupby("model_name")["prediction"]:
            yield model, len(
                predictions
            ), predictions.isna().sum(), *predictions.describe()["mean":]

    def _gaps(self):
        """Yield each missing value's key, row, column and donors (same-segment training rows that have a value)."""
        for dataset, pdf in self._tables.items():
            for row_idx, col_idx in np.argwhere(pdf[FEATURES].isna().to_numpy()):
                row, column = pdf.iloc[row_idx], FEATURES[col_idx]
                donors = self._train[
                    self._train["segment_a"] == row["segment_a"]
                ].dropna(subset=column)
                yield (dataset, row["sale_id"], column), row, column, donors

    def _correlates(self, pdf, target_col):
        corr = pdf[FEATURES].corr()[target_col].drop(target_col).dropna().sort_index()
        return corr.sort_values(
            key=lambda values: -values.abs().round(9), kind="stable"
        )[:10]

    def _nearest(self, row, donors, feature_cols, target_col, k):
        point = row[feature_cols].to_numpy(float)
        donor_points = donors[feature_cols].to_numpy(float)
        distances = nan_rms_distances(
            point, donor_points, feature_cols.index(target_col)
        )
        nearest_indices = np.argsort(distances, kind="stable")[
            : min(k, np.isfinite(distances).sum())
        ]
        return (
            distances[nearest_indices],
            donors[target_col].to_numpy()[nearest_indices],
        )


JOBS = [name for name in vars(PandasReference) if not name.startswith("_")]


def plain(value):
    value = value.item() if isinstance(value, np.generic) else value
    return None if isinstance(value, float) and np.isnan(value) else value


@pytest.fixture(scope="module")
def results(spark, small_dir):
    with started_together(
        lambda job: collect_sorted_rows(discover_jobs()[job](spark, small_dir)), JOBS
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_pandas(results, small_dir, job):
    expected = [
        tuple(map(plain, row)) for row in getattr(PandasReference(small_dir), job)()
    ]
    assert expected
    assert_same_rows(results[job].result(), expected)
