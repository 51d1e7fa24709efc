"""Keep the four mean reports up to date as export files are delivered.

Of each file only exact partial sums are kept. A new file is read once, its sums
are added to the stored ones, and the means are those of a full run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.operators.means import means_of, merged_sums, partial_sums
from strewnfield.sinks import reports as r
from strewnfield.sinks.versions import VersionedTables
from strewnfield.sources.landing import ingest_landings

_KEYS = ("fall", "year", "recclass")
_GROUPS = ("report", *_KEYS)
#: Grouping columns and mean of each report, and how it is printed.
REPORTS = {
    "avg_mass_by_year": (("year",), "avg_mass_g", r.render_avg_mass_by_year),
    "avg_mass_by_fall_year": (("fall", "year"), "avg_mass_g", r.render_avg_mass_by_fall_year),
    "avg_lat_by_year_class": (("year", "recclass"), "avg_lat", r.render_avg_lat_by_year_class),
    "avg_mass_by_class_year": (("recclass", "year"), "avg_mass_g", r.render_avg_mass_by_class_year),
}


def _entries() -> Column:
    """What a record adds to each report: its group there and its value, null if it doesn't count."""
    values = {"avg_mass_g": F.when(F.col("n_fields") >= 7, F.col("mass_g")), "avg_lat": F.col("reclat")}
    entries = []
    for report, (keys, mean, _) in REPORTS.items():
        groups = (F.col(key) if key in keys else F.lit(None).cast("string") for key in _KEYS)
        entries.append(F.struct(F.lit(report).alias("report"), *(group.alias(key) for group, key in zip(groups, _KEYS)), values[mean].alias("value")))
    return F.array(*entries)


def refresh_mean_reports(lines: DataFrame, store_path: str) -> DataFrame:
    """Add the files in ``lines`` that were not counted yet, and return all means.

    Returns ``report, fall, year, recclass, mean, n``; columns that a report does not
    group by are null. Sums and counted files are replaced together, so a run that
    stops half-way counts nothing, and the next one counts the file once.
    """
    spark, store = lines.sparkSession, VersionedTables(store_path)
    sums, counted = store.read(spark, "sums"), store.read(spark, "files")
    new = lines if counted is None else lines.join(counted, "file_id", "left_anti")
    entries = ingest_landings(new).select(F.inline(_entries())).where("value IS NOT NULL")
    added = partial_sums(entries, _GROUPS, "value").withColumn("wholes", F.col("wholes").cast("decimal(30, 0)"))
    files = new.select("file_id").distinct()
    if sums is not None:
        added, files = sums.unionByName(added), counted.union(files)
    store.replace(spark, {"sums": merged_sums(added, _GROUPS), "files": files})
    return stored_means(spark, store_path)


def stored_means(spark: SparkSession, store_path: str) -> DataFrame:
    """The means of all files counted so far."""
    return means_of(VersionedTables(store_path).read(spark, "sums"), _GROUPS, "mean", "n")


def write_mean_reports(means: DataFrame, output_root: str, mode: str = "overwrite") -> None:
    """Print the four reports, each into the folder of its name below ``output_root``."""
    for report, (keys, mean, render) in REPORTS.items():
        table = means.where(F.col("report") == report).select(*keys, F.col("mean").alias(mean), "n")
        r.write_report(render(table), os.path.join(output_root, report), mode)
