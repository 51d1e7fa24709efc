"""Layers of a zoomable world map: landings per grid cell, labelled with the heaviest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Zoom levels whose cell numbers fit 32 bits.
MOST_ZOOM = 30


def _cell(degrees: Column, cells: int, zoom: int) -> Column:
    return F.least(F.floor(degrees * float(1 << zoom) / 180), F.lit(cells - 1)).cast("bigint")


def map_layers(catalog: DataFrame, max_zoom: int = 8) -> DataFrame:
    """``zoom, cell_row, cell_col, n, heaviest_id`` for every cell that holds landings.

    Cells measure ``180 / 2**zoom`` degrees; rows count from the south pole, columns
    from longitude -180, which 180 is too. Impossible positions and the 0,0 placeholder
    are left out. A cell is four of the next level, so landings are only
    counted at ``max_zoom``, and the other levels add up those counts.
    """
    if not 0 <= max_zoom <= MOST_ZOOM:
        raise ValueError(f"max_zoom must be from 0 to {MOST_ZOOM}")
    placed = catalog.where("reclat BETWEEN -90 AND 90 AND reclong BETWEEN -180 AND 180 AND NOT (reclat = 0 AND reclong = 0)")
    east = F.when(F.col("reclong") == 180, -180.0).otherwise(F.col("reclong")) + 180
    rows, columns = 1 << max_zoom, 2 << max_zoom
    cells = placed.select(_cell(F.col("reclat") + 90, rows, max_zoom).alias("row"), _cell(east, columns, max_zoom).alias("col"), "mass_g", "id")
    # The least of the negated masses is the heaviest; then the smallest id counts.
    heaviest = F.min(F.when(F.col("mass_g").isNotNull(), F.struct((-F.col("mass_g")).alias("mass"), "id")))
    finest = cells.groupBy("row", "col").agg(F.count("*").alias("n"), heaviest.alias("heaviest"))
    every = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = F.lit(max_zoom) - F.col("zoom")
    at = [F.call_function("shiftright", F.col(name), up).alias(f"cell_{name}") for name in ("row", "col")]
    layers = every.select("zoom", *at, "n", "heaviest").groupBy("zoom", "cell_row", "cell_col").agg(F.sum("n").alias("n"), F.min("heaviest")["id"].alias("heaviest_id"))
    return layers


def write_layers(layers: DataFrame, output: str) -> None:
    """Write each zoom level into a folder of its own, ``zoom=<level>``, in a new folder."""
    layers.repartition("zoom", "cell_row").write.partitionBy("zoom").parquet(output)
