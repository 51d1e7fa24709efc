"""Per-class and per-year analytics over landing records.

Classes are compared after trimming characters at or below U+0020 (an empty
result is the NULL class) unless a function says otherwise. Aggregates are
hash aggregates with a map-side partial step; rankings and running totals
run on already aggregated rows, so a window partition holds at most one row
per (class, year) pair, never raw records. The one ranking over raw records
(heaviest landings) keeps at most k rows per class and map task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.functions.text import trimmed_or_null
from strewnfield.operators.filters import require_fields, require_present
from strewnfield.operators.quantiles import exact_rank_value
from strewnfield.operators.ranking import argmin_per_group, top_k_per_group
from strewnfield.operators.shares import percent

DEFAULT_THRESHOLD_G = 1000.0
# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.005


def _trimmed(df: DataFrame) -> DataFrame:
    return df.withColumn("recclass", trimmed_or_null(F.col("recclass")))


def _n():
    return F.count(F.lit(1)).alias("n")


def class_mass_summary(records: DataFrame) -> DataFrame:
    """Record count, usable-mass count and min/max/mean/total mass per class."""
    admitted = _trimmed(require_fields(records, 4).select("recclass", "mass_g"))
    return admitted.groupBy("recclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("mass_g").alias("n_mass"),
        F.min("mass_g").alias("min_mass_g"),
        F.max("mass_g").alias("max_mass_g"),
        F.avg("mass_g").alias("avg_mass_g"),
        F.sum("mass_g").alias("total_mass_g"),
    )


def median_mass_by_class(records: DataFrame) -> DataFrame:
    """Exact lower median mass per class: the ceil(k/2)-th smallest of its k masses."""
    masses = _trimmed(require_present(records, "mass_g").select("recclass", "mass_g"))
    return exact_rank_value(masses, "recclass", "mass_g", "median_mass_g", count_col="n_mass")


def approx_mass_quantiles_by_class(records: DataFrame) -> DataFrame:
    """50th, 90th and 99th percentile mass per class from a mergeable sketch.

    The sketch's rank error is at most 1/QUANTILE_ACCURACY of the class's
    count; each returned value is one of the class's masses.
    """
    masses = _trimmed(require_present(records, "mass_g").select("recclass", "mass_g"))
    q = F.percentile_approx("mass_g", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = masses.groupBy("recclass").agg(F.count(F.lit(1)).alias("n_mass"), q.alias("_q"))
    return agg.select(
        "recclass", "n_mass", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def distinct_ids_by_class(records: DataFrame) -> DataFrame:
    """Lines and exact distinct record ids per class (width >= 4, id present).

    Two aggregations: lines per (class, id), shuffled on both columns, then
    per class. A class holding most rows is spread over many tasks by its ids
    instead of sending all its distinct ids to one task.
    """
    admitted = _trimmed(require_present(require_fields(records, 4), "id").select("recclass", "id"))
    per_id = admitted.groupBy("recclass", "id").agg(F.count(F.lit(1)).alias("_lines"))
    return per_id.groupBy("recclass").agg(
        F.sum("_lines").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_ids")
    )


def approx_distinct_ids_by_class(records: DataFrame) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct ids per class."""
    admitted = _trimmed(require_present(require_fields(records, 4), "id").select("recclass", "id"))
    agg = admitted.groupBy("recclass").agg(
        F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("id", DISTINCT_RSD).alias("_est")
    )
    bounded = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("n_lines"))
    return agg.select("recclass", "n_lines", bounded.cast("bigint").alias("n_ids_approx"))


def _year_class_counts(records: DataFrame) -> DataFrame:
    dated = _trimmed(require_present(records, "year").select("year", "recclass"))
    return dated.groupBy("year", "recclass").agg(_n())


def top_classes_by_year(records: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent classes of each year; ties by class code points."""
    counts = _year_class_counts(records).filter(F.col("recclass").isNotNull())
    ranked = top_k_per_group(counts, ["year"], [F.col("n").desc(), F.col("recclass").asc()], k, "class_rank")
    return ranked.select("year", F.col("class_rank").cast("int").alias("class_rank"), "recclass", "n")


def heaviest_landings_by_class(records: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest records per class; ties by line id."""
    masses = _trimmed(require_present(records, "mass_g").select("recclass", "line_id", "id", "name", "mass_g"))
    ranked = top_k_per_group(
        masses, ["recclass"], [F.col("mass_g").desc(), F.col("line_id").asc()], k, "mass_rank"
    )
    return ranked.select(
        "recclass", F.col("mass_rank").cast("int").alias("mass_rank"), "line_id", "id", "name", "mass_g"
    )


def fell_found_by_class(records: DataFrame) -> DataFrame:
    """Per class, records whose fall is exactly 'Fell', exactly 'Found', or anything else."""
    admitted = _trimmed(require_fields(records, 4).select("recclass", "fall"))
    fell = F.col("fall").eqNullSafe("Fell")
    found = F.col("fall").eqNullSafe("Found")
    return admitted.groupBy("recclass").agg(
        F.count_if(fell).alias("n_fell"),
        F.count_if(found).alias("n_found"),
        F.count_if(~fell & ~found).alias("n_other"),
    )


def class_share_by_year(records: DataFrame) -> DataFrame:
    """Each class's percentage of the records of its year."""
    counts = _year_class_counts(records)
    year_total = F.sum("n").over(Window.partitionBy("year"))
    return counts.select("year", "recclass", "n", percent(F.col("n"), year_total).alias("pct"))


def cumulative_count_by_class_year(records: DataFrame) -> DataFrame:
    """Per class and year, the count and the running total over the class's years."""
    counts = _year_class_counts(records)
    running = Window.partitionBy("recclass").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("recclass", "year", "n", F.sum("n").over(running).alias("cum_n"))


def _magnitude(mass):
    m = F.floor(F.log10(mass)).cast("int")
    m = F.when(F.pow(F.lit(10.0), m) > mass, m - 1).otherwise(m)
    return F.when(F.pow(F.lit(10.0), m + 1) <= mass, m + 1).otherwise(m)


def mass_magnitude_histogram(records: DataFrame) -> DataFrame:
    """Records per class and decimal order of magnitude of the mass (mass > 0)."""
    positive = _trimmed(records.filter(F.col("mass_g") > 0).select("recclass", "mass_g"))
    return positive.groupBy("recclass", _magnitude(F.col("mass_g")).alias("magnitude")).agg(_n())


def latitude_band_counts(records: DataFrame) -> DataFrame:
    """Records per ten-degree latitude band (-90..80, 90 in band 80) and fall status."""
    in_range = records.filter(F.col("reclat").between(-90.0, 90.0)).select("reclat", "fall")
    band = F.least(F.floor(F.col("reclat") / 10) * 10, F.lit(80)).cast("int")
    return in_range.groupBy(band.alias("band"), "fall").agg(_n())


def heavy_share_by_class(records: DataFrame, threshold_g: float = DEFAULT_THRESHOLD_G) -> DataFrame:
    """Per class, the share of records with a usable mass above ``threshold_g``."""
    masses = _trimmed(require_present(records, "mass_g").select("recclass", "mass_g"))
    agg = masses.groupBy("recclass").agg(
        F.count(F.lit(1)).alias("n_mass"),
        F.count_if(F.col("mass_g") > F.lit(float(threshold_g))).alias("n_heavy"),
    )
    return agg.withColumn("pct_heavy", percent(F.col("n_heavy"), F.col("n_mass")))


def peak_count_year_by_class(records: DataFrame) -> DataFrame:
    """Per class, the year with the most records; ties to the smallest year."""
    counts = _year_class_counts(records)
    return argmin_per_group(counts, ["recclass"], [-F.col("n"), F.col("year")], ["year", "n"])


def year_class_rollup(records: DataFrame) -> DataFrame:
    """Counts per (year, class as written), per year, and overall (width >= 7)."""
    admitted = require_fields(records, 7).select("year", "recclass")
    agg = admitted.rollup("year", "recclass").agg(F.grouping_id("year", "recclass").alias("_gid"), _n())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select("year", "recclass", level.cast("int").alias("grouping_level"), "n")

