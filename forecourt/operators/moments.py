"""Mergeable counts, ranges and central moments, and a persisted profile that is updated incrementally.

The moments of two batches determine those of their union (Chan et al. 1979; Pébay 2008), so the mean, variance,
skewness and kurtosis of a growing table can be kept up to date without rescanning earlier rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, fields, replace
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame

from forecourt.functions.statistics import central_moment_sums, statistics_from_moments
from forecourt.operators.profile import COLUMN, VALUE, moments, unpivot_numeric
from forecourt.runtime import small_table
from forecourt.sources.store import Store

_MOMENTS_SCHEMA = "n_values bigint, mean double, m2 double, m3 double, m4 double, minimum double, maximum double"


@dataclass(frozen=True)
class Moments:
    """Mergeable statistics for one column. ``m2`` to ``m4`` are sums of powers of deviations from the mean."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    m2: float = 0.0
    m3: float = 0.0
    m4: float = 0.0
    minimum: float | None = None
    maximum: float | None = None

    def __add__(self, other: "Moments") -> "Moments":
        n_rows = self.n_rows + other.n_rows
        n_values = self.n_values + other.n_values
        if not self.n_values or not other.n_values:
            return replace(self if self.n_values else other, n_rows=n_rows)
        mean = self.mean + (other.mean - self.mean) * other.n_values / n_values
        sums = map(
            sum, zip(self._sums_about(mean), other._sums_about(mean), strict=True)
        )
        min_max = min(self.minimum, other.minimum), max(self.maximum, other.maximum)
        return Moments(n_rows, n_values, mean, *sums, *min_max)

    def _sums_about(self, centre: float) -> tuple[float, float, float]:
        """Return ``m2`` to ``m4`` about ``centre`` instead of the mean, using the binomial theorem."""
        delta, n = self.mean - centre, self.n_values
        return (
            self.m2 + n * delta**2,
            self.m3 + 3 * delta * self.m2 + n * delta**3,
            self.m4 + 4 * delta * self.m3 + 6 * delta**2 * self.m2 + n * delta**4,
        )


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``Moments`` fields per ``by`` group and ``column_name`` in a single scan and aggregation."""
    moments_df = moments(
        unpivot_numeric(df, columns, by), [*by, COLUMN], **central_moment_sums(VALUE)
    )
    return moments_df.select(*by, COLUMN, *(field.name for field in fields(Moments)))


def moments_by_batch(
    df: DataFrame, columns: Sequence[str], batch_column: str
) -> list[tuple[Any, dict[str, Moments]]]:
    """Compute per-column moments for each batch in a single scan, sorted by ascending ``batch_column``."""
    rows = sorted(column_moments(df, columns, [batch_column]).collect())
    return [
        (batch_id, {row[1]: Moments(*row[2:]) for row in group})
        for batch_id, group in groupby(rows, itemgetter(0))
    ]


class StoredProfile:
    """Persisted snapshots of cumulative column moments, one per batch. Supports only one writer at a time.

    Each batch is committed in a single write containing both its ID and the merged moments, so an interruption
    cannot lose or double-count it.
    """

    def __init__(self, store: Store, columns: Sequence[str]) -> None:
        self.store, self.columns = store, list(columns)
        self._history = dict(self._read())
        self._current = next(
            reversed(self._history.values()), dict.fromkeys(columns, Moments())
        )
        if list(self._current) != self.columns:
            raise ValueError(f"{store.root} holds a profile of other columns")

    @property
    def deliveries(self) -> list[str]:
        """The IDs of the committed batches, in commit order."""
        return list(self._history)

    def add(self, batch_id: str, df: DataFrame) -> None:
        """Merge a batch into the profile. An already committed batch is skipped without reading ``df``."""
        if batch_id not in self._history:
            moment_rows = column_moments(df, self.columns).collect()
            self.add_moments(
                batch_id, {column: Moments(*stats) for column, *stats in moment_rows}
            )

    def add_moments(self, batch_id: str, batch_moments: Mapping[str, Moments]) -> None:
        """Merge a batch's precomputed moments into the profile, unless the batch is already committed."""
        if batch_id not in self._history:
            merged = {
                column: current + batch_moments.get(column, Moments())
                for column, current in self._current.items()
            }
            record = {
                "delivery": batch_id,
                "columns": {column: asdict(stats) for column, stats in merged.items()},
            }
            self.store.write_record(_state_name(len(self._history) + 1), record)
            self._history[batch_id] = self._current = merged

    def history(self) -> DataFrame:
        """Return the cumulative counts, range and sample statistics per batch (``delivery``) and column."""
        states = self._history.items()
        rows = [
            (batch_id, column, *astuple(stats))
            for batch_id, state in states
            for column, stats in state.items()
        ]
        history_df = small_table(
            self.store.spark,
            rows,
            f"delivery string, {COLUMN} string, n_rows bigint, {_MOMENTS_SCHEMA}",
        )
        return history_df.withColumns(statistics_from_moments()).drop("m2", "m3", "m4")

    def _read(self) -> Iterator[tuple[str, dict[str, Moments]]]:
        batch_number = 1
        while self.store.has(_state_name(batch_number)):
            record = self.store.read_record(_state_name(batch_number))
            yield record["delivery"], {
                column: Moments(**stats) for column, stats in record["columns"].items()
            }
            batch_number += 1


def _state_name(batch_number: int) -> str:
    return f"after_delivery_{batch_number:06d}"
