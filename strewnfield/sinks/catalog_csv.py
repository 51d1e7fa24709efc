"""The merged catalog as a CSV export that every job on exports can read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.functions.text import blank_if_null
from strewnfield.operators.numbering import number_rows
from strewnfield.plans.catalog import newest_per_id, versions
from strewnfield.sources.landing import RAW_FIELDS, raw

HEADER = "name,id,nametype,recclass,mass (g),fall,year,reclat,reclong,GeoLocation"


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return blank_if_null(F.when(text.rlike('[,"]'), quoted).otherwise(text))


def catalog_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """``line_no, line``: the header, then the newest version of each id by ascending id.

    ``records`` carry raw texts, which are written unchanged.
    """
    newest = newest_per_id(versions(records, files), [f"raw_{name}" for name in RAW_FIELDS])
    lines = newest.select("id", F.concat_ws(",", *(_field(raw(name)) for name in RAW_FIELDS)).alias("line"))
    header = records.sparkSession.createDataFrame([(None, HEADER)], "id bigint, line string")
    return number_rows(lines.union(header), [F.col("id").asc_nulls_first()]).select("line_no", "line")


def write_catalog_csv(lines: DataFrame, output: str) -> None:
    """Write the lines as UTF-8 text files to a new folder; the files follow each other in order."""
    lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.text(output)
