"""Means that are the same for any order of rows, and reports refreshed file by file."""

import math
import os
import random

from pyspark.sql import functions as F
from strewnfield.plans import questions as q
from strewnfield.plans.mean_refresh import refresh_mean_reports, write_mean_reports
from strewnfield.sources import landing, tables


def test_refreshed_means_are_those_of_a_full_run(spark, data_root, scratch_dir):
    lines = tables.landing_lines(spark, os.path.join(data_root, "odd"))
    records = landing.ingest_landings(lines)
    expected = set()
    for report, means in {
        "avg_mass_by_year": q.avg_mass_by_year(records), "avg_mass_by_fall_year": q.avg_mass_by_fall_year(records),
        "avg_lat_by_year_class": q.avg_lat_by_year_class(records), "avg_mass_by_class_year": q.avg_mass_by_class_year(records),
    }.items():
        for row in map(lambda found: found.asDict(), means.collect()):
            expected.add((report, row.get("fall"), row.get("year"), row.get("recclass"), row.get("avg_mass_g", row.get("avg_lat"))))
    for run, parts in (("once", ["true"]), ("often", ["file_id % 3 = 1", "file_id % 3 <> 2", "true", "true"])):
        for part in parts:
            means = refresh_mean_reports(lines.where(part), f"{scratch_dir}/{run}")
        assert set(map(tuple, means.drop("n").collect())) == expected
    write_mean_reports(means, f"{scratch_dir}/reports")
    printed = spark.read.text(f"{scratch_dir}/reports/avg_mass_by_year")
    assert printed.count() == means.where(F.col("report") == "avg_mass_by_year").count()
