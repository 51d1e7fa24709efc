"""Run every report job over one catalog input and write all report folders.

Each report goes to its own folder under the output root. A folder is
replaced or refused as its job does; the share and peak stages run only
after their first stage was written; every report is attempted, and the run
ends with ``ReportRunError`` if any of them failed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strewnfield.plans import questions as q
from strewnfield.session import require_checkpoint_dir
from strewnfield.sinks import reports as r
from strewnfield.sinks.versions import remove_folder

OVERWRITE = "overwrite"
REFUSE = "errorifexists"


class ReportRunError(RuntimeError):
    """One or more reports failed; ``failures`` maps report name to error."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__("reports failed: " + ", ".join(sorted(failures)))
        self.failures = failures


@dataclass(frozen=True)
class ReportSpec:
    folder: str
    mode: str
    num_files: int = 1


def report_specs(year_files: int = 1) -> dict[str, ReportSpec]:
    """Folder and write mode of each report, in run order."""
    return {
        "report_count_by_year": ReportSpec("count_by_year", OVERWRITE, year_files),
        "report_count_by_class": ReportSpec("count_by_class", OVERWRITE),
        "report_avg_mass_by_year": ReportSpec("avg_mass_by_year", REFUSE),
        "report_count_valid_heavy": ReportSpec("count_valid_heavy", OVERWRITE),
        "report_count_by_year_class": ReportSpec("count_by_year_class", OVERWRITE),
        "report_avg_mass_by_fall_year": ReportSpec("avg_mass_by_fall_year", OVERWRITE),
        "report_avg_lat_by_year_class": ReportSpec("avg_lat_by_year_class", OVERWRITE),
        "report_count_heavy_by_type_class": ReportSpec("count_heavy_by_type_class", REFUSE),
        "report_class_counts_with_total": ReportSpec("class_counts", OVERWRITE),
        "report_class_share": ReportSpec("class_shares", OVERWRITE),
        "report_avg_mass_by_class_year": ReportSpec("class_year_means", OVERWRITE),
        "report_peak_year_by_class": ReportSpec("class_peaks", REFUSE),
    }


def run_reports(
    records: DataFrame,
    output_root: str,
    threshold_g: float = q.DEFAULT_THRESHOLD_G,
    decimal_mark: str = ".",
    year_files: int = 1,
    materialize: bool = True,
) -> DataFrame:
    """Write the twelve reports of ``records`` under ``output_root``.

    With ``materialize`` the typed records are first stored as Parquet in the
    shared checkpoint folder, so that each report reads just its columns; that
    table is removed at the end. Pass ``False`` when ``records`` is already a
    stored table.

    Returns ``(report, n_lines)`` for the reports written. Raises
    ``ReportRunError`` after attempting all of them if any failed.
    """
    spark = records.sparkSession
    if materialize:
        stored = f"{require_checkpoint_dir(spark)}/records-{uuid.uuid4().hex}"
        records.write.parquet(stored)
        try:
            return run_reports(spark.read.parquet(stored), output_root, threshold_g, decimal_mark, year_files, False)
        finally:
            remove_folder(spark, stored)
    specs = report_specs(year_files)
    written: dict[str, int] = {}
    failures: dict[str, BaseException] = {}

    def emit(name: str, build: Callable[[], DataFrame]) -> bool:
        spec = specs[name]
        try:
            lines = build()
            r.write_report(lines, os.path.join(output_root, spec.folder), spec.mode, spec.num_files)
            written[name] = lines.count()
            return True
        except Exception as err:  # every report is attempted; failures are reported together
            failures[name] = err
            return False

    single_stage = [
        ("report_count_by_year", lambda: r.render_count_by_year(q.count_by_year(records))),
        ("report_count_by_class", lambda: r.render_count_by_class(q.count_by_class(records))),
        ("report_avg_mass_by_year", lambda: r.render_avg_mass_by_year(q.avg_mass_by_year(records))),
        ("report_count_valid_heavy",
         lambda: r.render_count_valid_heavy(q.count_valid_heavy(records, threshold_g))),
        ("report_count_by_year_class", lambda: r.render_count_by_year_class(q.count_by_year_class(records))),
        ("report_avg_mass_by_fall_year",
         lambda: r.render_avg_mass_by_fall_year(q.avg_mass_by_fall_year(records))),
        ("report_avg_lat_by_year_class",
         lambda: r.render_avg_lat_by_year_class(q.avg_lat_by_year_class(records))),
        ("report_count_heavy_by_type_class",
         lambda: r.render_count_heavy_by_type_class(q.count_heavy_by_type_class(records, threshold_g))),
    ]
    for name, build in single_stage:
        emit(name, build)

    # The second stage reads exactly what the first one wrote, and only if it did.
    stages = [
        ("report_class_counts_with_total", q.class_counts_with_total, r.render_class_counts_with_total,
         "report_class_share", lambda counts: r.render_class_share(q.class_share(counts), decimal_mark)),
        ("report_avg_mass_by_class_year", q.avg_mass_by_class_year, r.render_avg_mass_by_class_year,
         "report_peak_year_by_class", lambda means: r.render_peak_year_by_class(q.peak_year_by_class(means))),
    ]
    for first, compute, render, second, finish in stages:
        results: list[DataFrame] = []

        def first_stage() -> DataFrame:
            results.append(compute(records).checkpoint(eager=True))
            return render(results[0])

        if emit(first, first_stage):
            emit(second, lambda: finish(results[0]))
        else:
            failures[second] = RuntimeError(f"{first} failed")

    if failures:
        raise ReportRunError(failures)
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_lines", T.LongType())])
    return spark.createDataFrame([(name, written[name]) for name in specs], schema)
