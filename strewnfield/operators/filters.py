"""Row admission filters shared by the landing questions.

Each is a plain ``filter``; on Parquet input Catalyst pushes what it can into
the scan, and on parsed lines the filters run in the same code-generated
stage as the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_fields(df: DataFrame, n: int, width_col: str = "n_fields") -> DataFrame:
    """Keep records whose last non-empty field is at position ``n`` or later."""
    return df.filter(F.col(width_col) >= n)


def require_present(df: DataFrame, *cols: str) -> DataFrame:
    """Drop records where any of ``cols`` is NULL (empty or unusable)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def with_nametype(df: DataFrame, value: str = "Valid") -> DataFrame:
    """Exact, case-sensitive name-type match."""
    return df.filter(F.col("nametype") == value)


def heavier_than(df: DataFrame, threshold_g: float = 1000.0, mass_col: str = "mass_g") -> DataFrame:
    """Strictly heavier than ``threshold_g``; exactly the threshold is out."""
    return df.filter(F.col(mass_col) > F.lit(float(threshold_g)))
