"""Load text lines of saved reports back into typed tables.

Report lines are ``key<TAB>value``. Lines without a tab, the ``Total:`` line
and values that are not numbers are skipped. A key printed in double quotes
(a class holding a comma) loses one pair of enclosing quotes; an empty key
is NULL. Class-year keys are split at their last underscore, so a class may
itself hold underscores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.functions.numbers import parse_decimal_strict
from strewnfield.sources.text_files import located_lines, open_text, with_places

CLASS_COUNTS = "class_counts"
CLASS_YEAR_MEANS = "class_year_means"
TOTAL_KEY = "Total:"
# The dot matches every character, since a class may hold a carriage return.
_CLASS_YEAR = r"(?s)^(.*)_([^_]*)$"


def _strip_one_quote_pair(key):
    quoted = key.startswith('"') & key.endswith('"') & (F.length(key) >= 2)
    return F.when(quoted, F.substring(key, F.lit(2), F.length(key) - 2)).otherwise(key)


def _null_if_empty(text):
    return F.when(text != "", text)


def split_tab(lines: DataFrame) -> DataFrame:
    """Lines holding a tab, with ``key`` before the first tab and ``value`` after."""
    pos = F.instr(F.col("line"), "\t")
    return lines.filter(pos > 0).select(
        "*",
        F.substring(F.col("line"), F.lit(1), pos - 1).alias("key"),
        F.substring(F.col("line"), pos + 1, F.lit(1 << 30)).alias("value"),
    )


def class_count_lines(report_lines: DataFrame) -> DataFrame:
    """Typed rows of saved class-count reports: line_id, run_id, recclass, n."""
    rows = split_tab(report_lines.filter(F.col("report") == CLASS_COUNTS))
    whole = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), F.col("value").try_cast("bigint"))
    return rows.filter(F.col("key") != TOTAL_KEY).select(
        "line_id", "run_id", _null_if_empty(_strip_one_quote_pair(F.col("key"))).alias("recclass"), whole.alias("n")
    ).filter(F.col("n").isNotNull())


def class_year_mean_lines(report_lines: DataFrame) -> DataFrame:
    """Typed rows of saved class-year mean reports: line_id, run_id, recclass, year, avg_mass_g."""
    rows = split_tab(report_lines.filter(F.col("report") == CLASS_YEAR_MEANS))
    value = parse_decimal_strict(F.col("value"))
    cls = F.regexp_extract(F.col("key"), _CLASS_YEAR, 1)
    year = F.regexp_extract(F.col("key"), _CLASS_YEAR, 2)
    return (
        rows.filter(F.col("key").contains("_"))
        .select(
            "line_id",
            "run_id",
            _null_if_empty(_strip_one_quote_pair(cls)).alias("recclass"),
            _null_if_empty(year).alias("year"),
            value.alias("avg_mass_g"),
        )
        .filter(F.col("avg_mass_g").isNotNull())
    )


def run_totals(report_lines: DataFrame) -> DataFrame:
    """Per run, the recorded total: the first ``Total:`` line by file, then line number."""
    rows = split_tab(report_lines.filter(F.col("report") == CLASS_COUNTS)).filter(F.col("key") == TOTAL_KEY)
    whole = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), F.col("value").try_cast("bigint"))
    first = rows.groupBy("run_id").agg(
        F.min(F.struct("file_name", "line_no", whole.alias("total"))).alias("_first")
    )
    return first.select("run_id", F.col("_first.total").alias("total"))


def read_report_folder(spark: SparkSession, path: str, report: str | None = None, run_id: int = 0) -> DataFrame:
    """Lines of saved report folders below ``path``, shaped like the saved-report table.

    Folders named ``run_id=<number>`` and ``report=<name>`` say whose lines they
    hold; otherwise the arguments do. ``file_name`` is the file's whole path.
    """
    path_of = F.col("_metadata.file_path")
    of_run = F.regexp_extract(path_of, r"/run_id=(\d+)/", 1).try_cast("bigint")
    of_report = _null_if_empty(F.regexp_extract(path_of, r"/report=([^/]+)/", 1))
    text = with_places(
        open_text(spark.read, path), run_id=F.coalesce(of_run, F.lit(run_id).cast("bigint")),
        report=F.coalesce(of_report, F.lit(report)), file_name=path_of,
    )
    return located_lines(text).select(
        F.xxhash64("file_name", "byte_offset").alias("line_id"), "run_id", "report", "file_name", F.col("line_no").cast("int").alias("line_no"), "line"
    )
