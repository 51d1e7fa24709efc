"""Bounded samples of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def about(rows: DataFrame, number: int) -> DataFrame:
    """About ``number`` rows, or all if there are no more; drawn in place, without a shuffle."""
    total = rows.count()
    return rows if total <= number else rows.sample(fraction=number / total, seed=1)
