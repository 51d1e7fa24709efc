"""What earlier exports tell about the catalog: its classes month by month, and values lost since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.functions.text import trimmed_or_null
from strewnfield.plans.catalog import CATALOG_COLUMNS, versions
from strewnfield.session import require_checkpoint_dir
from strewnfield.sources.landing import raw

#: Fields that can be filled, as they are listed, with the catalog columns that hold them.
FILLED_FIELDS = {
    "name": ("name",), "nametype": ("nametype",), "recclass": ("recclass",), "mass (g)": ("mass_g",),
    "fall": ("fall",), "year": ("year",), "position": ("reclat", "reclong"),
}


def class_counts_by_month_end(records: DataFrame, files: DataFrame) -> DataFrame:
    """Ids per trimmed class in the catalog as it stood at the end of every month (UTC).

    Only an id's last version of a month counts. Where it follows another month's, the
    id leaves that one's class and joins the new one; the running totals of these
    moves are the counts. Months without exports repeat the month before.
    """
    require_checkpoint_dir(records.sparkSession)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    state = F.struct(trimmed_or_null(F.col("recclass")).alias("recclass"))
    dated = versions(records, files).select("id", F.trunc(day, "month").alias("month"), F.struct("exported_at", "byte_offset", "file_id", state.alias("state")).alias("version"))
    monthly = dated.groupBy("id", "month").agg(F.max("version")["state"].alias("state"))
    # An id has at most one row a month here.
    left = F.lag("state").over(Window.partitionBy("id").orderBy("month"))
    moves = F.array(F.struct(F.col("state"), F.lit(1).alias("n")), F.struct(left.alias("state"), F.lit(-1).alias("n")))
    moved = monthly.select("month", moves.alias("moves")).select("month", F.inline("moves")).where("state IS NOT NULL")
    changes = moved.groupBy("month", "state").agg(F.sum("n").alias("n")).checkpoint()

    of_class = Window.partitionBy("state").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(of_class), -1), changes.agg(F.max("month")).scalar())
    totals = changes.select("month", "state", F.sum("n").over(of_class).alias("n"), until.alias("until")).where("n > 0")
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return totals.select(months, "state.recclass", "n")


def _newest_values(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per id the newest version, and for each field the newest version that has it."""
    order = ("exported_at", "byte_offset", "file_id")
    texts = {field: raw(field) for field in ("name", "nametype", "recclass", "fall", "year")}
    texts |= {"mass (g)": raw("mass"), "position": F.concat_ws(", ", raw("reclat"), raw("reclong"))}
    newest = [F.max(F.struct(*order, "line_id", "reclat", "reclong", "geolocation")).alias("current")]
    for field, columns in FILLED_FIELDS.items():
        # A text field is its own value.
        value = F.struct(*order, "line_id", texts[field].alias("text"), *(c for c in columns if c != field))
        has = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        newest.append(F.max(F.when(has, value)).alias(field))
    return versions(records, files).groupBy("id").agg(*newest)


def fill_catalog_gaps(records: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current catalog with missing values filled from earlier exports, and the list of those values.

    A value comes from the newest version that has it; one that the current version has is
    never replaced. ``records`` carry raw texts. Latitude and longitude are only filled
    together. The list has ``id, field, value, line_id``, with texts as exported.
    """
    require_checkpoint_dir(records.sparkSession)
    newest = _newest_values(records, files).checkpoint()
    found = {field: F.col(f"`{field}`") for field in FILLED_FIELDS}
    values = {field: found[field]["text"].alias(field) for field in ("name", "nametype", "recclass", "fall", "year")}
    values["mass_g"] = found["mass (g)"]["mass_g"].alias("mass_g")
    for column in ("reclat", "reclong"):
        place = F.when(found["position"].isNotNull(), found["position"][column]).otherwise(F.col("current")[column])
        values[column] = place.alias(column)
    kept = {column: F.col("current")[column].alias(column) for column in ("geolocation", "line_id", "file_id", "exported_at")}
    columns = {"id": F.col("id")} | values | kept
    catalog = newest.select(*(columns[name] for name in CATALOG_COLUMNS))

    entries = F.array(*(F.struct(F.lit(field).alias("field"), value["text"].alias("value"), value["line_id"].alias("line_id")) for field, value in found.items()))
    listed = newest.select("id", F.col("current.line_id").alias("current_line"), F.inline(entries))
    return catalog, listed.where("line_id <> current_line").select("id", "field", "value", "line_id")
