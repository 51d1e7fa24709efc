"""The catalog questions: counts, means, shares and peaks over landing records.

Every function takes the typed records of ``sources.landing.ingest_landings``
(or its raw-carrying form) and returns an unordered DataFrame. Each question
admits rows in its own way, because that decides its result:

- which minimum field width a record needs (``n_fields``),
- whether a blank year or class forms a group or is dropped,
- whether the class is compared as written or after trimming.

All aggregates are hash aggregates with a map-side partial step, so a class
holding a large share of the rows is combined before the shuffle. Means are the
same to the last digit however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewnfield.functions.text import trimmed_or_null
from strewnfield.operators.filters import heavier_than, require_fields, require_present, with_nametype
from strewnfield.operators.means import repeatable_means
from strewnfield.operators.ranking import argmin_per_group
from strewnfield.operators.shares import percent

DEFAULT_THRESHOLD_G = 1000.0


def _count(*keys: str):
    return lambda df: df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_by_year(records: DataFrame) -> DataFrame:
    """Landings per year text; records without a year are left out."""
    admitted = require_present(records, "year")
    return _count("year")(admitted.select("year"))


def count_by_class(records: DataFrame) -> DataFrame:
    """Landings per trimmed class (width >= 4); blank and missing form one NULL group."""
    admitted = require_fields(records, 4).select(trimmed_or_null(F.col("recclass")).alias("recclass"))
    return _count("recclass")(admitted)


def avg_mass_by_year(records: DataFrame) -> DataFrame:
    """Mean usable mass per year text (width >= 7); a blank year is one group."""
    admitted = require_present(require_fields(records, 7), "mass_g")
    return repeatable_means(admitted, ["year"], "mass_g", "avg_mass_g", "n").drop("n")


def count_valid_heavy(records: DataFrame, threshold_g: float = DEFAULT_THRESHOLD_G) -> DataFrame:
    """One row: records (width >= 6) named exactly 'Valid' and heavier than ``threshold_g``."""
    admitted = heavier_than(with_nametype(require_fields(records, 6), "Valid"), threshold_g)
    return admitted.agg(F.count(F.lit(1)).alias("n"))


def count_by_year_class(records: DataFrame) -> DataFrame:
    """Landings per (year, class as written), width >= 7; NULLs are groups."""
    return _count("year", "recclass")(require_fields(records, 7).select("year", "recclass"))


def avg_mass_by_fall_year(records: DataFrame) -> DataFrame:
    """Mean usable mass per (fall, year) as written, width >= 7."""
    admitted = require_present(require_fields(records, 7), "mass_g")
    return repeatable_means(admitted, ["fall", "year"], "mass_g", "avg_mass_g", "n").drop("n")


def avg_lat_by_year_class(records: DataFrame) -> DataFrame:
    """Mean latitude and its record count per (year, class as written)."""
    admitted = require_present(records, "reclat")
    return repeatable_means(admitted, ["year", "recclass"], "reclat", "avg_lat", "n")


def count_heavy_by_type_class(records: DataFrame, threshold_g: float = DEFAULT_THRESHOLD_G) -> DataFrame:
    """Records heavier than ``threshold_g`` per (nametype, class), any name type."""
    admitted = heavier_than(require_fields(records, 5), threshold_g)
    return _count("nametype", "recclass")(admitted.select("nametype", "recclass"))


def class_counts_with_total(records: DataFrame) -> DataFrame:
    """Counts per trimmed class plus one grand-total row (``is_total``).

    Records need width >= 4 and a non-empty class field; a class of only
    white space trims to NULL and stays as one group. With no admitted
    records there are no rows, the total row included.
    """
    admitted = require_present(require_fields(records, 4), "recclass").select(
        trimmed_or_null(F.col("recclass")).alias("recclass")
    )
    return admitted.rollup("recclass").agg(
        (F.grouping("recclass") == 1).alias("is_total"), F.count(F.lit(1)).alias("n")
    )


def class_share(counts_with_total: DataFrame) -> DataFrame:
    """Each class's percentage of the total, from ``class_counts_with_total``.

    The total is read from the total row as a scalar subquery, the way the
    second stage of a two-stage job reads the first stage's total.
    """
    total = counts_with_total.filter(F.col("is_total")).select(F.col("n").alias("total")).scalar()
    classes = counts_with_total.filter(~F.col("is_total"))
    return classes.select("recclass", percent(F.col("n"), total).alias("pct")).filter(
        F.col("pct").isNotNull()
    )


def avg_mass_by_class_year(records: DataFrame) -> DataFrame:
    """Mean usable mass per (class as written, year), width >= 7."""
    admitted = require_present(require_fields(records, 7), "mass_g")
    return repeatable_means(admitted, ["recclass", "year"], "mass_g", "avg_mass_g", "n").drop("n")


def peak_year_by_class(means: DataFrame) -> DataFrame:
    """Per class, the non-blank year with the highest mean; ties to the smallest year."""
    dated = means.filter(F.col("year").isNotNull())
    return argmin_per_group(
        dated, ["recclass"], [-F.col("avg_mass_g"), F.col("year")], ["year", "avg_mass_g"]
    )


def rejected_masses(records: DataFrame) -> DataFrame:
    """Records whose mass cannot be used, with the raw text and the reason.

    ``records`` are the raw-carrying records of ``landing_records``. The
    reason is 'missing' for an absent or empty field and 'unparsable' for
    text that is not a finite decimal number.
    """
    reason = (
        F.when(F.col("raw_mass").isNull(), F.lit("missing"))
        .when(F.col("mass_g").isNull(), F.lit("unparsable"))
    )
    return records.select(
        "line_id", "name", "id", F.col("raw_mass").alias("raw_mass"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
