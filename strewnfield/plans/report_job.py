"""One report from a folder of CSV exports into a folder of its own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.plans import questions as q
from strewnfield.plans.quality import MeasureErrors, measure_parse_errors
from strewnfield.plans.run_reports import report_specs
from strewnfield.sinks import reports as r
from strewnfield.sources.landing import landing_records, read_export_folder, read_export_text

_MASS, _LATITUDE = "mass (g)", "reclat"
#: How each report is made from records, a threshold and a decimal mark, and the number it reads.
REPORTS: dict[str, tuple[Callable[[DataFrame, float, str], DataFrame], str | None]] = {
    "report_count_by_year": (lambda rows, t, m: r.render_count_by_year(q.count_by_year(rows)), None),
    "report_count_by_class": (lambda rows, t, m: r.render_count_by_class(q.count_by_class(rows)), None),
    "report_avg_mass_by_year": (lambda rows, t, m: r.render_avg_mass_by_year(q.avg_mass_by_year(rows)), _MASS),
    "report_count_valid_heavy": (lambda rows, t, m: r.render_count_valid_heavy(q.count_valid_heavy(rows, t)), _MASS),
    "report_count_by_year_class": (lambda rows, t, m: r.render_count_by_year_class(q.count_by_year_class(rows)), None),
    "report_avg_mass_by_fall_year": (lambda rows, t, m: r.render_avg_mass_by_fall_year(q.avg_mass_by_fall_year(rows)), _MASS),
    "report_avg_lat_by_year_class": (lambda rows, t, m: r.render_avg_lat_by_year_class(q.avg_lat_by_year_class(rows)), _LATITUDE),
    "report_count_heavy_by_type_class": (lambda rows, t, m: r.render_count_heavy_by_type_class(q.count_heavy_by_type_class(rows, t)), _MASS),
    "report_class_counts_with_total": (lambda rows, t, m: r.render_class_counts_with_total(q.class_counts_with_total(rows)), None),
    "report_class_share": (lambda rows, t, m: r.render_class_share(q.class_share(q.class_counts_with_total(rows).checkpoint()), m), None),
    "report_avg_mass_by_class_year": (lambda rows, t, m: r.render_avg_mass_by_class_year(q.avg_mass_by_class_year(rows)), _MASS),
    "report_peak_year_by_class": (lambda rows, t, m: r.render_peak_year_by_class(q.peak_year_by_class(q.avg_mass_by_class_year(rows))), _MASS),
}
#: Reports that may be spread over several files.
SEVERAL_FILES = ("report_count_by_year", "report_count_valid_heavy", "report_avg_mass_by_fall_year", "report_avg_lat_by_year_class")


def write_report_of_folder(
    spark: SparkSession, report: str, exports: str, output: str, threshold_g: float = q.DEFAULT_THRESHOLD_G, decimal_mark: str = ".", num_files: int = 1, strict: bool = False
) -> DataFrame:
    """Write one report of the CSV files below ``exports`` and return its lines.

    An existing ``output`` is replaced or refused as the report demands. The report
    of means by year also writes the records without a usable mass, as a table in
    ``<output>-rejected``. With ``strict``, text that is no usable number in the field
    that the report reads raises ``MeasureErrors``, and nothing is written.
    """
    if num_files > 1 and report not in SEVERAL_FILES:
        raise ValueError(f"{report} is one file")
    build, measure = REPORTS[report]
    # Only tables of single records need to know where a line stands, which takes longer to find out.
    placed = lambda: landing_records(read_export_folder(spark, exports))
    if strict and measure:
        errors = measure_parse_errors(placed()).where(F.col("field") == measure).limit(1).collect()
        if errors:
            raise MeasureErrors(f"{measure} is no usable number: {errors[0].raw_value!r}")
    mode = report_specs()[report].mode
    # Stored, so that writing and returning the lines does not read the folder again.
    lines = build(landing_records(read_export_text(spark, exports)), threshold_g, decimal_mark).checkpoint()
    r.write_report(lines, output, mode, num_files)
    if report == "report_avg_mass_by_year":
        q.rejected_masses(placed()).write.mode(mode).parquet(f"{output}-rejected")
    return lines
