"""Parquet tables of a catalog folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_LINES = "landing_lines"
EXPORT_FILES = "export_files"
REPORT_LINES = "report_lines"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line of every delivered export file."""
    return read_table(spark, base_dir, LANDING_LINES)


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered export file, with export and arrival times."""
    return read_table(spark, base_dir, EXPORT_FILES)


def report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines of reports saved by earlier runs."""
    return read_table(spark, base_dir, REPORT_LINES)
