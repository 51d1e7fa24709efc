"""Meteorites of one class found close together: likely pieces of the same fall."""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewnfield.functions.text import trimmed_or_null
from strewnfield.operators.components import connected_components
from strewnfield.operators.nearby import nearby_cells

EARTH_RADIUS_KM = 6371.0
_LEAST_KM = 1e-6


def with_position(catalog: DataFrame) -> DataFrame:
    """Catalog rows with possible coordinates; 0, 0 stands for an unknown place."""
    return catalog.where("reclat BETWEEN -90 AND 90 AND reclong BETWEEN -180 AND 180 AND NOT (reclat = 0 AND reclong = 0)")


def paired_landings(catalog: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Groups of landings of one trimmed class, linked where at most ``max_km`` apart.

    ``catalog`` has ``id, recclass, reclat, reclong``. Distances run along the
    surface of the Earth as a sphere; positions become points in space, so the
    180th meridian and the poles are places like any other. Returns ``id, group_id,
    recclass, n_members`` for groups of two or more; a group's id is its smallest.
    """
    if max_km < 0:
        raise ValueError("max_km is below 0")
    latitude, longitude = F.radians("reclat"), F.radians("reclong")
    points = with_position(catalog).select(
        "id", trimmed_or_null(F.col("recclass")).alias("kind"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    )
    # The straight line through the Earth between points that far apart; equal places differ by rounding.
    angle = min(max(max_km, _LEAST_KM) / EARTH_RADIUS_KM, pi)
    cells, links = nearby_cells(points.where("kind IS NOT NULL"), 2 * EARTH_RADIUS_KM * sin(angle / 2))
    joined = connected_components(links).select(F.col("node").alias("top"), "component")
    grouped = cells.join(joined, "top", "left").select("id", F.coalesce("component", "top").alias("group_id"), F.col("kind").alias("recclass"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_members")).where("n_members > 1")
    return grouped.join(sizes, "group_id").select("id", "group_id", "recclass", "n_members")
