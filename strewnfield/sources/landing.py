"""Parse catalog export lines into typed landing records.

Input lines come either from a line table (``line_id, file_id, byte_offset,
line``) or from CSV text files in a folder. Parsing is a narrow, per-row
projection: it never shuffles, so it scales with the number of input splits.

Each line is split at commas outside double quotes into the ten catalog
fields ``name, id, nametype, recclass, mass (g), fall, year, reclat, reclong,
GeoLocation``; quoted fields lose their quotes, empty fields are NULL and text
is kept exactly. ``n_fields`` is the 1-based position of the last non-empty
field, counting fields past the tenth. Header lines (``name`` and
``mass (g)`` in the first and fifth field) and lines without any non-empty
field are dropped wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strewnfield.functions.csvline import (
    field_at,
    last_filled_position,
    split_fields,
)
from strewnfield.functions.numbers import parse_decimal, parse_long
from strewnfield.sources.text_files import located_lines, open_text, with_places

# The ten catalog fields in file order, as column names of the raw table.
RAW_FIELDS = (
    "name",
    "id",
    "nametype",
    "recclass",
    "mass",
    "fall",
    "year",
    "reclat",
    "reclong",
    "geolocation",
)

# The typed records every landing job reads.
LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("nametype", T.StringType(), True),
        T.StructField("recclass", T.StringType(), True),
        T.StructField("mass_g", T.DoubleType(), True),
        T.StructField("fall", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("reclat", T.DoubleType(), True),
        T.StructField("reclong", T.DoubleType(), True),
        T.StructField("geolocation", T.StringType(), True),
        T.StructField("n_fields", T.IntegerType(), True),
    ]
)
LANDING_COLUMNS = tuple(field.name for field in LANDINGS_SCHEMA.fields)


def raw(name: str) -> Column:
    """The raw text column of catalog field ``name``."""
    return F.col(f"raw_{name}")


def _width(fields: Column) -> Column:
    """n_fields from the ten raw field columns, the full array only past ten fields."""
    first_ten = F.greatest(
        F.lit(0), *[F.when(raw(name).isNotNull(), F.lit(i + 1)) for i, name in enumerate(RAW_FIELDS)]
    )
    return F.when(F.size(fields) > len(RAW_FIELDS), last_filled_position(fields)).otherwise(first_ten)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its raw fields, typed values and line kind.

    Keeps all columns of ``lines`` except ``line`` and adds ``raw_<field>``
    for the ten fields, ``n_fields``, the typed ``name, id, nametype,
    recclass, mass_g, fall, year, reclat, reclong, geolocation`` and the flags
    ``is_header`` and ``is_blank``.

    Only the split fields pass through a one-row ``explode``: filters written on
    parsed columns then stay above the split instead of repeating it, and values
    that a job does not read are never parsed.
    """
    keep = [c for c in lines.columns if c != "line"]
    fields = F.col("_fields")
    split = lines.select(*keep, F.explode(F.array(split_fields(F.col("line")))).alias("_fields"))
    texts = split.select(
        *keep, "_fields", *[field_at(fields, i).alias(f"raw_{name}") for i, name in enumerate(RAW_FIELDS)]
    )
    measured = texts.select(*keep, *map(raw, RAW_FIELDS), _width(fields).cast("int").alias("n_fields"))
    header = (raw("name") == "name") & (raw("mass") == "mass (g)")
    measures = {"mass": "mass_g", "reclat": "reclat", "reclong": "reclong"}
    typed = {name: raw(name).alias(name) for name in RAW_FIELDS}
    typed |= {name: parse_decimal(raw(name)).alias(to) for name, to in measures.items()}
    typed["id"] = parse_long(raw("id")).alias("id")
    return measured.select(
        *keep,
        *map(raw, RAW_FIELDS),
        "n_fields",
        *typed.values(),
        F.coalesce(header, F.lit(False)).alias("is_header"),
        (F.col("n_fields") == 0).alias("is_blank"),
    )


def landing_records(lines: DataFrame) -> DataFrame:
    """Parsed lines without headers and blank lines, raw texts still attached."""
    return parse_lines(lines).where("NOT is_header AND NOT is_blank")


def ingest_landings(lines: DataFrame) -> DataFrame:
    """Typed landing records, one per non-header, non-blank line.

    Columns: line_id, file_id, name, id, nametype, recclass, mass_g, fall,
    year, reclat, reclong, geolocation, n_fields. Repeated lines all stay.
    """
    return landing_records(lines).select(*LANDING_COLUMNS)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV export files under ``path``, shaped like the line table."""
    return lines_of_files(placed_lines(open_text(spark.read, path)))


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Just the ``line`` column of ``read_export_folder``, read in a single pass inside the JVM."""
    return open_text(spark.read, path).select(F.col("value").alias("line"))


def placed_lines(text: DataFrame) -> DataFrame:
    """Lines of text files (table or stream) with the id of their file.

    A folder named ``file_id=<number>`` gives its files' id, else it is a hash of the path.
    """
    path = F.col("_metadata.file_path")
    named = F.regexp_extract(path, r"/file_id=(\d+)/", 1).try_cast("bigint")
    return with_places(text, file_id=F.coalesce(named, F.xxhash64(path)))


def lines_of_files(placed: DataFrame) -> DataFrame:
    """Rows of the line table from ``placed_lines``.

    ``byte_offset`` counts the UTF-8 bytes before the line; ``line_id`` is a hash of
    file and offset, the same in every run.
    """
    return located_lines(placed).select(F.xxhash64("file_id", "byte_offset").alias("line_id"), "file_id", "byte_offset", "line")


def write_landings(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed records as a Parquet table."""
    records.write.mode(mode).parquet(path)
