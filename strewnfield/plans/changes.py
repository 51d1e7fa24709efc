"""How the catalog changes: between versions of a record, and between files and the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.functions.text import trimmed_or_null
from strewnfield.operators.previous import with_previous
from strewnfield.operators.quantiles import exact_ranks
from strewnfield.plans.catalog import versions
from strewnfield.sources.landing import RAW_FIELDS, raw

#: Labels of the fields that may be revised; the id says which record it is.
REVISED_FIELDS = {name: name for name in RAW_FIELDS if name != "id"} | {"mass": "mass (g)", "geolocation": "GeoLocation"}


def mass_quantiles_by_class_year(records: DataFrame) -> DataFrame:
    """Exact quartiles of usable masses per trimmed class and year; each is a mass that occurs."""
    masses = records.where("mass_g IS NOT NULL AND year IS NOT NULL")
    masses = masses.select(trimmed_or_null(F.col("recclass")).alias("recclass"), "year", "mass_g")
    n = F.col("n_mass")
    ranks = {"q25_mass_g": F.ceil(n / 4), "median_mass_g": F.ceil(n / 2), "q75_mass_g": F.ceil(3 * n / 4)}
    return exact_ranks(masses, ["recclass", "year"], "mass_g", ranks, "n_mass")


def revision_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per exported version and field whose text differs from the version before.

    ``records`` carry raw texts and ``byte_offset``. Versions follow each other in
    export order, so a file that arrives late is compared where it belongs. An id
    may have any number of versions.
    """
    texts = F.struct(*[raw(name) for name in REVISED_FIELDS])
    order = ["exported_at", "byte_offset", "file_id"]
    followed = with_previous(versions(records, files).select("id", "line_id", *order, texts.alias("new")), ["id"], order, "new", "old")
    fields = [
        F.struct(F.lit(label).alias("field"), F.col(f"old.raw_{name}").alias("old_value"), F.col(f"new.raw_{name}").alias("new_value"))
        for name, label in REVISED_FIELDS.items()
    ]
    revised = followed.where("old IS NOT NULL").select("id", "line_id", "exported_at", F.inline(F.array(*fields)))
    return revised.where("NOT (old_value <=> new_value)")


def file_class_drift(records: DataFrame, catalog: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Classes whose percentage in a file is more than ``threshold`` points from the catalog's.

    A class that a file lacks can only differ if its share of the catalog exceeds
    the threshold; there are at most ``100 / threshold`` of those.
    """
    classed = records.where("recclass IS NOT NULL").select("file_id", trimmed_or_null(F.col("recclass")).alias("recclass"))
    counts = classed.groupBy("file_id", "recclass").agg(F.count("*").alias("n"))
    current = catalog.where("recclass IS NOT NULL").groupBy(trimmed_or_null(F.col("recclass")).alias("recclass")).agg(F.count("*").alias("_n"))
    in_catalog = current.select(F.struct("recclass").alias("_class"), (100 * F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("catalog_pct")).checkpoint()
    leading = [F.lit(row._class.recclass).cast("string") for row in in_catalog.where(F.col("catalog_pct") > threshold).collect()]
    totals = counts.groupBy("file_id").agg(F.sum("n").alias("_total"))
    expected = totals.select("file_id", F.explode(F.array(*leading).cast("array<string>")).alias("recclass"), F.lit(0).alias("n"))
    every = counts.union(expected).groupBy("file_id", "recclass").agg(F.sum("n").alias("n")).join(totals, "file_id")
    compared = every.withColumn("_class", F.struct("recclass")).join(in_catalog, "_class", "left")
    shares = compared.select(
        "file_id", "recclass", "n", (100 * F.col("n") / F.col("_total")).alias("file_pct"), F.coalesce("catalog_pct", F.lit(0.0)).alias("catalog_pct")
    )
    return shares.where(F.abs(F.col("file_pct") - F.col("catalog_pct")) > threshold)
