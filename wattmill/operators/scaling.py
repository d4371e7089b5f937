"""Feature standardisation on scalar columns rather than ML vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev

from wattmill.functions.numeric import MIN_STDDEV


@dataclass(frozen=True)
class ColumnScale:
    """The mean and sample standard deviation of one column."""

    column: str
    mean: float | None
    deviation: float | None

    @property
    def varies(self) -> bool:
        """Whether the column is non-constant (standard deviation of at least `MIN_STDDEV`)."""
        return self.deviation is not None and self.deviation >= MIN_STDDEV

    def standardised(self) -> Column:
        """Return the column's z-score, or zero if the column is constant."""
        return (
            (col(self.column) - self.mean) / self.deviation if self.varies else lit(0.0)
        )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> list[ColumnScale]:
    """Compute the mean and standard deviation of each column in a single pass."""
    moments = df.agg(
        *[array(avg(column), stddev(column)) for column in columns]
    ).first()
    return [
        ColumnScale(column, *stats)
        for column, stats in zip(columns, moments, strict=True)
    ]
