"""Questions over report lines saved by earlier runs.

Runs never mix: every aggregate is keyed by ``run_id``. A run's total joins
its class rows on ``run_id``; the totals are one row per run, so Spark's
adaptive execution broadcasts them at run time when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.functions.text import float_text, percent_text, printed_key, trimmed_or_null
from strewnfield.operators.numbering import number_rows
from strewnfield.operators.ranking import argmin_per_group
from strewnfield.operators.shares import percent
from strewnfield.sinks.versions import folder_exists
from strewnfield.sources.saved_reports import class_count_lines, class_year_mean_lines, read_report_folder, run_totals

CLASS_SHARE, PEAK_YEAR = "class_share", "peak_year"
_CLASS_PARTS = 64


def class_share_from_report(report_lines: DataFrame) -> DataFrame:
    """Per run, each saved class count as a percentage of the run's recorded total.

    Runs without a ``Total:`` line, or with a total of 0, give no rows.
    """
    totals = run_totals(report_lines).filter(F.col("total").isNotNull() & (F.col("total") != 0))
    counts = class_count_lines(report_lines)
    joined = counts.join(totals, "run_id")
    return joined.select("line_id", "run_id", "recclass", percent(F.col("n"), F.col("total")).alias("pct"))


def peak_year_from_report(report_lines: DataFrame) -> DataFrame:
    """Per run and class, the saved year with the largest mean; ties to the smallest year."""
    means = class_year_mean_lines(report_lines).filter(F.col("year").isNotNull())
    return argmin_per_group(
        means, ["run_id", "recclass"], [-F.col("avg_mass_g"), F.col("year")], ["year", "avg_mass_g"]
    )


def saved_count_changes(report_lines: DataFrame, current: DataFrame) -> DataFrame:
    """Per saved run, the trimmed classes whose saved count is not that of ``current``.

    ``current`` are class counts, a total row among them or not. A class that only one
    side has counts as changed, with null on the other. Every run meets every current
    class, as the result demands; both are dealt out by a hash of the class for it.
    """
    recclass = F.struct(trimmed_or_null(F.col("recclass")).alias("recclass")).alias("class")
    saved = class_count_lines(report_lines).groupBy("run_id", recclass).agg(F.sum("n").alias("saved_n"))
    present = current.where("NOT is_total").groupBy(recclass).agg(F.sum("n").alias("current_n"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(_CLASS_PARTS - 1))).alias("part")
    runs = saved.select("run_id").distinct().select("run_id", parts)
    expected = runs.join(present.withColumn("part", F.pmod(F.xxhash64("class"), F.lit(_CLASS_PARTS)).cast("int")), "part").drop("part")
    both = expected.join(saved, ["run_id", "class"], "full")
    return both.where("NOT (saved_n <=> current_n)").select("run_id", "class.recclass", "saved_n", "current_n")


def second_stage(report_lines: DataFrame, decimal_mark: str = ".") -> DataFrame:
    """The printed share and peak reports of every saved run: ``run_id, report, line_no, line``.

    Lines are numbered within run and report by the bytes of the printed class, then of the line.
    """
    shares, peaks = class_share_from_report(report_lines), peak_year_from_report(report_lines)
    key = printed_key(F.col("recclass"))
    lines = shares.select("run_id", F.lit(CLASS_SHARE).alias("report"), key.alias("key"), F.concat(key, F.lit("\t"), percent_text(F.col("pct"), decimal_mark)).alias("line"))
    peak = F.concat(key, F.lit("\t"), "year", F.lit("\t"), float_text(F.col("avg_mass_g")))
    lines = lines.union(peaks.select("run_id", F.lit(PEAK_YEAR), key, peak))
    numbered = number_rows(lines, [F.col(name) for name in ("run_id", "report", "key", "line")], "position")
    before = numbered.groupBy("run_id", "report").agg((F.min("position") - 1).alias("before"))
    return numbered.join(before, ["run_id", "report"]).select("run_id", "report", (F.col("position") - F.col("before")).alias("line_no"), "line")


def write_second_stage(spark: SparkSession, saved: str, output: str, decimal_mark: str = ".") -> DataFrame:
    """Print the second-stage reports of the saved first-stage folders below ``saved``.

    Shares go to ``class_shares`` below ``output`` and replace what is there; peaks go
    to ``class_peaks``, and if that exists nothing is written. Each has a folder per
    run. Returns all lines.
    """
    if folder_exists(spark, f"{output}/class_peaks"):
        raise FileExistsError(f"{output}/class_peaks already exists")
    lines = second_stage(read_report_folder(spark, saved), decimal_mark)
    for report, folder, mode in ((CLASS_SHARE, "class_shares", "overwrite"), (PEAK_YEAR, "class_peaks", "errorifexists")):
        of_run = lines.where(F.col("report") == report).repartition("run_id").sortWithinPartitions("run_id", "line_no")
        of_run.select("run_id", "line").write.mode(mode).partitionBy("run_id").text(f"{output}/{folder}")
    return lines
