"""One callable per job: ``job(spark, table_dir) -> DataFrame``.

``table_dir`` is a folder holding the catalog tables as Parquet
(``landing_lines.parquet``, ``export_files.parquet``, ``report_lines.parquet``).
Each job reads the whole tables it needs. Reports, exact quantiles, late files,
revisions, monthly counts, written catalogs and streams run Spark jobs when
called; the other results are lazy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strewnfield.plans import analytics as a
from strewnfield.plans import catalog as c
from strewnfield.plans import deliveries, history, mean_refresh, pairing, world_map
from strewnfield.plans import changes as ch
from strewnfield.plans import quality as qa
from strewnfield.plans import questions as q
from strewnfield.plans import run_reports as rr
from strewnfield.plans import saved_reports as sr
from strewnfield.session import require_checkpoint_dir
from strewnfield.sinks import catalog_csv
from strewnfield.sinks import reports as r
from strewnfield.sources import landing, saved_reports, tables


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    return landing.ingest_landings(tables.landing_lines(spark, table_dir))


def _raw_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return landing.landing_records(tables.landing_lines(spark, table_dir))


def ingest_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed landing records from every export line."""
    return _records(spark, table_dir)


def rejected_masses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine of records whose mass is missing or unparsable."""
    return q.rejected_masses(_raw_records(spark, table_dir))


def count_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landings per year."""
    return q.count_by_year(_records(spark, table_dir))


def count_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landings per trimmed class."""
    return q.count_by_class(_records(spark, table_dir))


def avg_mass_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean mass per year."""
    return q.avg_mass_by_year(_records(spark, table_dir))


def count_valid_heavy(spark: SparkSession, table_dir: str, threshold_g: float = q.DEFAULT_THRESHOLD_G) -> DataFrame:
    """Valid landings heavier than the threshold."""
    return q.count_valid_heavy(_records(spark, table_dir), threshold_g)


def count_by_year_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landings per year and class as written."""
    return q.count_by_year_class(_records(spark, table_dir))


def avg_mass_by_fall_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean mass per fall status and year."""
    return q.avg_mass_by_fall_year(_records(spark, table_dir))


def avg_lat_by_year_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean latitude and count per year and class."""
    return q.avg_lat_by_year_class(_records(spark, table_dir))


def count_heavy_by_type_class(spark: SparkSession, table_dir: str, threshold_g: float = q.DEFAULT_THRESHOLD_G) -> DataFrame:
    """Landings heavier than the threshold per name type and class."""
    return q.count_heavy_by_type_class(_records(spark, table_dir), threshold_g)


def class_counts_with_total(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts per trimmed class with a grand-total row."""
    return q.class_counts_with_total(_records(spark, table_dir))


def class_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each trimmed class's percentage of all classed landings."""
    return q.class_share(q.class_counts_with_total(_records(spark, table_dir)))


def avg_mass_by_class_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean mass per class and year."""
    return q.avg_mass_by_class_year(_records(spark, table_dir))


def peak_year_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per class, the year of highest mean mass."""
    return q.peak_year_by_class(q.avg_mass_by_class_year(_records(spark, table_dir)))


# Reports rendered as numbered text lines.


def report_count_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The tab-separated year report."""
    return r.render_count_by_year(count_by_year(spark, table_dir))


def report_count_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """The tab-separated class report."""
    return r.render_count_by_class(count_by_class(spark, table_dir))


def report_avg_mass_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-year mean report in float text."""
    return r.render_avg_mass_by_year(avg_mass_by_year(spark, table_dir))


def report_count_valid_heavy(spark: SparkSession, table_dir: str, threshold_g: float = q.DEFAULT_THRESHOLD_G) -> DataFrame:
    """The labelled valid-and-heavy count line."""
    return r.render_count_valid_heavy(count_valid_heavy(spark, table_dir, threshold_g))


def report_count_by_year_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pipe-separated year and class report."""
    return r.render_count_by_year_class(count_by_year_class(spark, table_dir))


def report_avg_mass_by_fall_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The situation report."""
    return r.render_avg_mass_by_fall_year(avg_mass_by_fall_year(spark, table_dir))


def report_avg_lat_by_year_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """The joined-key latitude report."""
    return r.render_avg_lat_by_year_class(avg_lat_by_year_class(spark, table_dir))


def report_count_heavy_by_type_class(spark: SparkSession, table_dir: str, threshold_g: float = q.DEFAULT_THRESHOLD_G) -> DataFrame:
    """The joined-key heavy-landing report."""
    return r.render_count_heavy_by_type_class(count_heavy_by_type_class(spark, table_dir, threshold_g))


def report_class_counts_with_total(spark: SparkSession, table_dir: str) -> DataFrame:
    """The class counts report ending with its Total line."""
    return r.render_class_counts_with_total(class_counts_with_total(spark, table_dir))


def report_class_share(spark: SparkSession, table_dir: str, decimal_mark: str = ".") -> DataFrame:
    """The two-decimal class share report."""
    return r.render_class_share(class_share(spark, table_dir), decimal_mark)


def report_avg_mass_by_class_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The joined-key class-year means report."""
    return r.render_avg_mass_by_class_year(avg_mass_by_class_year(spark, table_dir))


def report_peak_year_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three-field peaks report."""
    return r.render_peak_year_by_class(peak_year_by_class(spark, table_dir))


def write_report(
    report: Callable[..., DataFrame], spark: SparkSession, table_dir: str, output: str, num_files: int = 1, rejected: str | None = None, **settings
) -> None:
    """Write one ``report_...`` job as text files in ``output``.

    An existing folder is replaced or refused as the report demands. ``settings``
    go to the job, such as ``threshold_g``. ``rejected`` names a folder for the
    table of records whose mass can't be used.
    """
    mode = rr.report_specs()[report.__name__].mode
    r.write_report(report(spark, table_dir, **settings), output, mode, num_files)
    if rejected:
        rejected_masses(spark, table_dir).write.mode(mode).parquet(rejected)


def store_landings(spark: SparkSession, table_dir: str, output: str, strict: bool = False) -> int:
    """Write ``landings``, ``rejected_masses`` and ``measure_errors`` tables to a new folder.

    Returns the number of numeric fields that are not usable numbers; with
    ``strict`` any of them ends the job with ``MeasureErrors`` once all is written.
    """
    landing.write_landings(_records(spark, table_dir), f"{output}/landings")
    rejected_masses(spark, table_dir).write.parquet(f"{output}/rejected_masses")
    return qa.validate_measures(_raw_records(spark, table_dir), f"{output}/measure_errors", strict)


def run_reports(
    spark: SparkSession, table_dir: str, output_root: str | None = None, threshold_g: float = q.DEFAULT_THRESHOLD_G, decimal_mark: str = ".", year_files: int = 1
) -> DataFrame:
    """Write all twelve reports under ``output_root``, by default a new folder in the shared checkpoint area."""
    root = output_root or os.path.join(require_checkpoint_dir(spark), f"reports-{uuid.uuid4().hex}")
    return rr.run_reports(_records(spark, table_dir), root, threshold_g, decimal_mark, year_files)


# Saved reports read back.


def read_class_count_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved class-count lines as typed rows."""
    return saved_reports.class_count_lines(tables.report_lines(spark, table_dir))


def read_class_year_mean_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved class-year mean lines as typed rows."""
    return saved_reports.class_year_mean_lines(tables.report_lines(spark, table_dir))


def class_share_from_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per saved run, each class's share of the run's recorded total."""
    return sr.class_share_from_report(tables.report_lines(spark, table_dir))


def peak_year_from_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per saved run and class, the year of the highest saved mean."""
    return sr.peak_year_from_report(tables.report_lines(spark, table_dir))


def saved_count_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """What a rerun would change in each saved class-count report."""
    return sr.saved_count_changes(tables.report_lines(spark, table_dir), class_counts_with_total(spark, table_dir))


# Per-class and per-year analytics.


def class_mass_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and mass statistics per trimmed class."""
    return a.class_mass_summary(_records(spark, table_dir))


def median_mass_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact lower median mass per trimmed class."""
    return a.median_mass_by_class(_records(spark, table_dir))


def approx_mass_quantiles_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch-based 50/90/99th percentile masses per trimmed class."""
    return a.approx_mass_quantiles_by_class(_records(spark, table_dir))


def distinct_ids_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct ids per trimmed class."""
    return a.distinct_ids_by_class(_records(spark, table_dir))


def approx_distinct_ids_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct ids per trimmed class."""
    return a.approx_distinct_ids_by_class(_records(spark, table_dir))


def top_classes_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three most frequent classes of each year."""
    return a.top_classes_by_year(_records(spark, table_dir))


def heaviest_landings_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five heaviest records of each class."""
    return a.heaviest_landings_by_class(_records(spark, table_dir))


def fell_found_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fell, found and other fall statuses per class."""
    return a.fell_found_by_class(_records(spark, table_dir))


def class_share_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each class's share of its year."""
    return a.class_share_by_year(_records(spark, table_dir))


def cumulative_count_by_class_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running landing totals per class over its years."""
    return a.cumulative_count_by_class_year(_records(spark, table_dir))


def mass_magnitude_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per class and order of magnitude of mass."""
    return a.mass_magnitude_histogram(_records(spark, table_dir))


def latitude_band_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per ten-degree latitude band and fall status."""
    return a.latitude_band_counts(_records(spark, table_dir))


def heavy_share_by_class(spark: SparkSession, table_dir: str, threshold_g: float = q.DEFAULT_THRESHOLD_G) -> DataFrame:
    """Share of heavy records per class."""
    return a.heavy_share_by_class(_records(spark, table_dir), threshold_g)


def peak_count_year_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per class, the year with the most records."""
    return a.peak_count_year_by_class(_records(spark, table_dir))


def year_class_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts per year and class with subtotals and a grand total."""
    return a.year_class_rollup(_records(spark, table_dir))


# Data quality.


def measure_parse_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric fields whose text is present but not a usable number."""
    return qa.measure_parse_errors(_raw_records(spark, table_dir))


def export_file_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line quality counts per delivered export file."""
    return qa.export_file_audit(tables.landing_lines(spark, table_dir), tables.export_files(spark, table_dir))


def geolocation_mismatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records whose GeoLocation text disagrees with their coordinates."""
    return qa.geolocation_mismatch(_records(spark, table_dir))


def coordinate_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records with impossible or placeholder coordinates."""
    return qa.coordinate_anomalies(_records(spark, table_dir))


def duplicate_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Record ids repeated across lines, versions and files."""
    return qa.duplicate_records(_raw_records(spark, table_dir))


def redelivered_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """File names delivered more than once, and whether their content agrees."""
    return qa.redelivered_files(tables.landing_lines(spark, table_dir), tables.export_files(spark, table_dir))


def unicode_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names that differ only in Unicode composition."""
    return qa.unicode_name_variants(_records(spark, table_dir))


def class_spelling_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classes written several ways that differ by edge white space or case."""
    return qa.class_spelling_variants(_records(spark, table_dir))


# The merged current catalog.


def latest_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per record id: its most recently exported version."""
    return c.latest_landings(_raw_records(spark, table_dir), tables.export_files(spark, table_dir))


def current_count_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids per trimmed class in the current catalog."""
    files = tables.export_files(spark, table_dir)
    return c.current_count_by_class(c.latest_landings(_raw_records(spark, table_dir), files, fields=["recclass"]))


def merge_deliveries(spark: SparkSession, table_dir: str, store_path: str | None = None) -> DataFrame:
    """What each delivered file added to the stored catalog, changed or confirmed in it.

    The catalog stays in ``store_path``, by default a new folder in the shared checkpoint folder.
    """
    store_path = store_path or os.path.join(require_checkpoint_dir(spark), f"catalog-{uuid.uuid4().hex}")
    return deliveries.merge_deliveries(tables.landing_lines(spark, table_dir), tables.export_files(spark, table_dir), store_path)


def refresh_mean_reports(spark: SparkSession, table_dir: str, store_path: str | None = None) -> DataFrame:
    """The four mean reports after counting the files that ``store_path`` has no sums of yet.

    By default the sums go to a new folder in the shared checkpoint folder.
    """
    store_path = store_path or os.path.join(require_checkpoint_dir(spark), f"sums-{uuid.uuid4().hex}")
    return mean_refresh.refresh_mean_reports(tables.landing_lines(spark, table_dir), store_path)


def paired_landings(spark: SparkSession, table_dir: str, max_km: float = 5.0) -> DataFrame:
    """Groups of landings of one class found close together."""
    fields = ["recclass", "reclat", "reclong"]
    return pairing.paired_landings(c.latest_landings(_raw_records(spark, table_dir), tables.export_files(spark, table_dir), fields), max_km)


def map_layers(spark: SparkSession, table_dir: str, max_zoom: int = 8, output: str | None = None) -> DataFrame:
    """Landings per map cell at every zoom level, also written to ``output`` if it is given."""
    fields = ["mass_g", "reclat", "reclong"]
    layers = world_map.map_layers(c.latest_landings(_raw_records(spark, table_dir), tables.export_files(spark, table_dir), fields), max_zoom)
    if output:
        world_map.write_layers(layers, output)
    return layers


def export_catalog(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """The merged catalog as CSV lines, in a new folder in the shared checkpoint folder unless ``output`` names one."""
    lines = catalog_csv.catalog_lines(_raw_records(spark, table_dir), tables.export_files(spark, table_dir))
    catalog_csv.write_catalog_csv(lines, output or os.path.join(require_checkpoint_dir(spark), f"export-{uuid.uuid4().hex}"))
    return lines


def fill_catalog_gaps(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Values that the current catalog lacks and an earlier export held.

    The filled catalog is written as a table to ``output``, by default a new folder in the shared checkpoint folder.
    """
    catalog, filled = history.fill_catalog_gaps(_raw_records(spark, table_dir), tables.export_files(spark, table_dir))
    catalog.write.parquet(output or os.path.join(require_checkpoint_dir(spark), f"filled-{uuid.uuid4().hex}"))
    return filled


# Streaming jobs: consume every available line once, then return the table.


def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = os.path.join(require_checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _line_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    from strewnfield.streaming import landing_stream

    return landing_stream.parquet_line_stream(spark, tables.table_path(table_dir, tables.LANDING_LINES))


def stream_ingest_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed records appended by the streaming ingest after the stream is consumed."""
    from strewnfield.streaming import landing_stream

    out, ck = _stream_folders(spark, "stream_ingest_landings")
    landing_stream.start_ingest(_line_stream(spark, table_dir), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_rejected_masses(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streaming mass quarantine after the stream is consumed."""
    from strewnfield.streaming import landing_stream

    out, ck = _stream_folders(spark, "stream_rejected_masses")
    landing_stream.start_rejected_masses(_line_stream(spark, table_dir), out, ck, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def _stream_counts(spark: SparkSession, table_dir: str, which: str) -> DataFrame:
    from strewnfield.streaming import landing_stream

    out, ck = _stream_folders(spark, f"stream_{which}")
    landing_stream.start_running_counts(
        _line_stream(spark, table_dir), which, out, ck, available_now=True
    ).awaitTermination()
    return landing_stream.read_counts(spark, out)


def stream_count_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running per-year counts after the stream is consumed."""
    return _stream_counts(spark, table_dir, "count_by_year")


def stream_count_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running per-class counts after the stream is consumed."""
    return _stream_counts(spark, table_dir, "count_by_class")


def stream_count_valid_heavy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running valid-and-heavy count after the stream is consumed."""
    return _stream_counts(spark, table_dir, "count_valid_heavy")


def stream_latest_landings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog upserted from the line stream after it is consumed."""
    from strewnfield.streaming import landing_stream

    out, ck = _stream_folders(spark, "stream_latest_landings")
    landing_stream.start_latest_landings(
        _line_stream(spark, table_dir), lambda session: tables.export_files(session, table_dir), out, ck, available_now=True
    ).awaitTermination()
    return landing_stream.read_catalog(spark, out)


def late_export_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export files overtaken by files exported after them."""
    return qa.late_export_files(tables.export_files(spark, table_dir))


# Changes over time and between files.


def mass_quantiles_by_class_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact quartiles of landing mass per trimmed class and year."""
    return ch.mass_quantiles_by_class_year(_records(spark, table_dir))


def revision_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fields that changed between consecutive exported versions of each record."""
    return ch.revision_history(_raw_records(spark, table_dir), tables.export_files(spark, table_dir))


def class_counts_by_month_end(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class counts of the catalog as it stood at the end of every month."""
    return history.class_counts_by_month_end(_raw_records(spark, table_dir), tables.export_files(spark, table_dir))


def file_class_drift(spark: SparkSession, table_dir: str, threshold: float = 1.0) -> DataFrame:
    """Per export file, classes whose share is far from that in the merged catalog."""
    catalog = c.latest_landings(_raw_records(spark, table_dir), tables.export_files(spark, table_dir), fields=["recclass"])
    return ch.file_class_drift(_records(spark, table_dir), catalog, threshold)
