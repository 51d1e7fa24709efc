"""Link points in space that lie close together, however crowded a place is.

Space is cut into cells so small that all points of one cell are near each other.
Two cells are linked if any of their points are, and that rarely takes a look at the
points: the boxes around them show that all pairs are near, or none. Only cell
pairs whose boxes leave it open are halved again and again, until a pair of boxes
settles the matter. So a crowded cell costs no more than the parts of it that decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

_AXES = ("x", "y", "z")
#: Blocks are so many times as wide as a pair may be apart.
_BLOCK = 8
#: Halving ends here; boxes are then far below any tolerance.
_MOST_HALVINGS = 30


def _boxes(points: DataFrame, edge: float) -> DataFrame:
    """The box around the points of each ``top`` cell's parts with the given edge."""
    part = F.struct(*(F.floor(F.col(axis) / edge).alias(axis) for axis in _AXES))
    sides = [f(axis).alias(f"{name}_{axis}") for axis in _AXES for name, f in (("least", F.min), ("most", F.max))]
    boxes = points.groupBy("top", part.alias("part")).agg(*sides)
    return boxes.select("top", "part", F.struct(*(f"{name}_{axis}" for axis in _AXES for name in ("least", "most"))).alias("box"))


def _squared(gaps: list[Column]) -> Column:
    return reduce(lambda total, gap: total + gap * gap, gaps, F.lit(0.0))


def _nearest(a: str, b: str) -> Column:
    """Squared distance below which no points of two boxes lie."""
    return _squared([F.greatest(F.lit(0.0), F.col(f"{a}.least_{i}") - F.col(f"{b}.most_{i}"), F.col(f"{b}.least_{i}") - F.col(f"{a}.most_{i}")) for i in _AXES])


def _farthest(a: str, b: str) -> Column:
    """Squared distance above which no points of two boxes lie."""
    return _squared([F.greatest(F.col(f"{a}.most_{i}") - F.col(f"{b}.least_{i}"), F.col(f"{b}.most_{i}") - F.col(f"{a}.least_{i}")) for i in _AXES])


def _adjacent(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs of cells of one kind that have boxes within ``reach``, each once."""
    width = _BLOCK * reach
    home = [F.floor(F.col(f"box.least_{axis}") / width).alias(f"block_{axis}") for axis in _AXES]
    one = boxes.select("kind", F.col("top").alias("a"), F.col("part").alias("a_part"), F.col("box").alias("a_box"), *home)
    other = boxes.select("kind", F.col("top").alias("b"), F.col("part").alias("b_part"), F.col("box").alias("b_box"))
    for axis in _AXES:  # every block in which a near box may be at home
        # A near box begins at most its own width, which is below the reach, further down.
        first, last = F.floor((F.col(f"b_box.least_{axis}") - 2 * reach) / width), F.floor((F.col(f"b_box.most_{axis}") + reach) / width)
        other = other.withColumn(f"block_{axis}", F.explode(F.sequence(first, last)))
    pairs = one.join(other, ["kind", *(f"block_{axis}" for axis in _AXES)]).where("a < b")
    return pairs.select("a", "b", "a_part", "b_part", "a_box", "b_box").where(_nearest("a_box", "b_box") <= reach * reach)


def nearby_cells(points: DataFrame, reach: float) -> tuple[DataFrame, DataFrame]:
    """Group points into cells, and link the cells that hold points within ``reach``.

    ``points`` has ``id, kind, x, y, z``; only points of one kind belong together.
    Returns the points with their cell (``id, kind, top``), numbered by its smallest
    id, and the links ``a, b``. All points of a cell lie within ``reach``. Distances
    are exact to a billionth of the reach.
    """
    require_checkpoint_dir(points.sparkSession)
    edge = reach / 3**0.5 * (1 - 1e-12)
    cell = [F.floor(F.col(axis) / edge).alias(f"cell_{axis}") for axis in _AXES]
    placed = points.select("id", "kind", *_AXES, *cell).checkpoint()
    names = ["kind", *(f"cell_{axis}" for axis in _AXES)]
    tops = placed.groupBy(*names).agg(F.min("id").alias("top"))
    placed = placed.join(tops, names).select("id", "kind", "top", *_AXES).checkpoint()

    kinds = placed.select("top", "kind").distinct()
    open_pairs = _adjacent(_boxes(placed, edge).join(kinds, "top"), reach).checkpoint()
    links, halvings, rest = [], 0, placed
    while not open_pairs.isEmpty():
        near = _farthest("a_box", "b_box") <= reach * reach
        if halvings == _MOST_HALVINGS:
            near = F.lit(True)
        links.append(open_pairs.where(near).select("a", "b").distinct().checkpoint())
        halvings += 1
        undecided = open_pairs.join(links[-1], ["a", "b"], "left_anti").select("a", "b", "a_part", "b_part")
        involved = undecided.select(F.explode(F.array("a", "b")).alias("top")).distinct()
        # Cells that are settled stay so: later steps needn't read their points.
        rest = rest.join(involved, "top", "left_semi").select("top", *_AXES).checkpoint()
        halves = _boxes(rest, edge / 2**halvings)
        whole = F.struct(*(F.floor(F.col(f"part.{axis}") / 2).alias(axis) for axis in _AXES))
        for side in ("a", "b"):
            named = halves.select(F.col("top").alias(side), whole.alias(f"{side}_part"), F.col("part").alias(f"{side}_half"), F.col("box").alias(f"{side}_box"))
            undecided = undecided.join(named, [side, f"{side}_part"])
        halved = undecided.select("a", "b", F.col("a_half").alias("a_part"), F.col("b_half").alias("b_part"), "a_box", "b_box")
        open_pairs = halved.where(_nearest("a_box", "b_box") <= reach * reach).checkpoint()
    none = points.sparkSession.createDataFrame([], "a long, b long")
    return placed.select("id", "kind", "top"), reduce(DataFrame.union, links, none)
