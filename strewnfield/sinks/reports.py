"""Text reports: render a result table as numbered lines, then write them.

Rendering is a projection to ``(sort keys..., line)`` followed by global line
numbering (``operators.numbering``); ``line_no`` follows the UTF-8 bytes of
the printed key, which is Spark's binary string order. Writing range-splits
the numbered lines into N files, each sorted, so file k holds the k-th
key-ordered share of the report.

Layouts (``→`` is a tab; NULL prints as nothing; a class holding a comma is
printed in double quotes):

    count_by_year               {year}→{n}
    count_by_class              {class}→{n}
    avg_mass_by_year            {year}→{avg}
    count_valid_heavy           meteors with valid name and mass bigger than a kilo: →{n}
    count_by_year_class         Year: {year} | RecClass: {class} | Count: {n}
    avg_mass_by_fall_year       Situation: {fall} | year:{year}→| Avg Mass: {avg}
    avg_lat_by_year_class       {year}_{class}→Avg Latitude: {avg}, Count: {n}
    count_heavy_by_type_class   {nametype}_{class}→{n}
    class_counts_with_total     {class}→{n} ..., then Total:→{n}
    class_share                 {class}→{pct}%
    avg_mass_by_class_year      {class}_{year}→{avg}
    peak_year_by_class          {class}→{year}→{avg}

Means print as 32-bit float text (``functions.text.float_text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.functions.text import blank_if_null, float_text, percent_text, printed_key
from strewnfield.operators.numbering import number_rows

TAB = "\t"
# Label of the valid-and-heavy count line, trailing space included.
VALID_HEAVY_LABEL = "meteors with valid name and mass bigger than a kilo: "
TOTAL_LABEL = "Total:"


def _numbered(df: DataFrame, line: Column, order: list[Column]) -> DataFrame:
    keyed = df.select(*[o.alias(f"_k{i}") for i, o in enumerate(order)], line.alias("line"))
    numbered = number_rows(keyed, [F.col(f"_k{i}").asc_nulls_first() for i in range(len(order))])
    return numbered.select("line_no", "line")


def _count_text(n: Column) -> Column:
    return n.cast("string")


def render_count_by_year(counts: DataFrame) -> DataFrame:
    line = F.concat(blank_if_null(F.col("year")), F.lit(TAB), _count_text(F.col("n")))
    return _numbered(counts, line, [blank_if_null(F.col("year"))])


def render_count_by_class(counts: DataFrame) -> DataFrame:
    key = printed_key(F.col("recclass"))
    return _numbered(counts, F.concat(key, F.lit(TAB), _count_text(F.col("n"))), [key])


def render_avg_mass_by_year(means: DataFrame) -> DataFrame:
    key = blank_if_null(F.col("year"))
    return _numbered(means, F.concat(key, F.lit(TAB), float_text(F.col("avg_mass_g"))), [key])


def render_count_valid_heavy(count: DataFrame) -> DataFrame:
    line = F.concat(F.lit(VALID_HEAVY_LABEL), F.lit(TAB), _count_text(F.col("n")))
    return count.select(F.lit(1).cast("bigint").alias("line_no"), line.alias("line"))


def render_count_by_year_class(counts: DataFrame) -> DataFrame:
    cls = printed_key(F.col("recclass"))
    line = F.concat(
        F.lit("Year: "), blank_if_null(F.col("year")), F.lit(" | RecClass: "), cls,
        F.lit(" | Count: "), _count_text(F.col("n")),
    )
    return _numbered(counts, line, [F.col("year"), cls])


def render_avg_mass_by_fall_year(means: DataFrame) -> DataFrame:
    key = F.concat(F.lit("Situation: "), blank_if_null(F.col("fall")), F.lit(" | year:"), blank_if_null(F.col("year")))
    line = F.concat(key, F.lit(TAB), F.lit("| Avg Mass: "), float_text(F.col("avg_mass_g")))
    return _numbered(means, line, [key])


def render_avg_lat_by_year_class(means: DataFrame) -> DataFrame:
    key = F.concat(blank_if_null(F.col("year")), F.lit("_"), printed_key(F.col("recclass")))
    line = F.concat(
        key, F.lit(TAB), F.lit("Avg Latitude: "), float_text(F.col("avg_lat")),
        F.lit(", Count: "), _count_text(F.col("n")),
    )
    return _numbered(means, line, [key, line])


def render_count_heavy_by_type_class(counts: DataFrame) -> DataFrame:
    key = F.concat(blank_if_null(F.col("nametype")), F.lit("_"), printed_key(F.col("recclass")))
    line = F.concat(key, F.lit(TAB), _count_text(F.col("n")))
    return _numbered(counts, line, [key, line])


def render_class_counts_with_total(counts: DataFrame) -> DataFrame:
    key = F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(printed_key(F.col("recclass")))
    line = F.concat(key, F.lit(TAB), _count_text(F.col("n")))
    return _numbered(counts, line, [F.col("is_total"), key])


def render_class_share(shares: DataFrame, decimal_mark: str = ".") -> DataFrame:
    key = printed_key(F.col("recclass"))
    line = F.concat(key, F.lit(TAB), percent_text(F.col("pct"), decimal_mark))
    return _numbered(shares, line, [key])


def render_avg_mass_by_class_year(means: DataFrame) -> DataFrame:
    key = F.concat(printed_key(F.col("recclass")), F.lit("_"), blank_if_null(F.col("year")))
    line = F.concat(key, F.lit(TAB), float_text(F.col("avg_mass_g")))
    return _numbered(means, line, [key, line])


def render_peak_year_by_class(peaks: DataFrame) -> DataFrame:
    key = printed_key(F.col("recclass"))
    line = F.concat(key, F.lit(TAB), blank_if_null(F.col("year")), F.lit(TAB), float_text(F.col("avg_mass_g")))
    return _numbered(peaks, line, [key])


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists", num_files: int = 1) -> None:
    """Write numbered report lines as ``num_files`` key-ordered text files.

    ``mode`` is ``overwrite`` to replace an existing folder or
    ``errorifexists`` to refuse it before anything is written.
    """
    (
        lines.repartitionByRange(max(1, int(num_files)), "line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode(mode)
        .text(path)
    )
