"""The row before each row of a group, without gathering the group into one task.

``lag`` over a group brings all of its rows together. Here the rows are cut into
ranges of their whole order, so a large group lies in many ranges. Each row looks
back within its range; a range's first row takes the last row of the range before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, previous: str = "previous") -> DataFrame:
    """Add ``value`` of the row before in the same group; null for a group's first row.

    Rows of a group follow each other by ``order``, nulls first; which of two rows equal in
    it comes first is arbitrary. Null keys form groups like any others.
    """
    require_checkpoint_dir(rows.sparkSession)
    sort = [*keys, *order]
    # Stored, so that every later step sees the same ranges.
    ranges = (
        rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
        .withColumn("_range", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    )
    group = F.struct(*keys)
    handed = F.struct(group.alias("group"), F.col(value).alias("value"))
    # One row per range, so these tables are small.
    ends = ranges.groupBy("_range").agg(F.max("_place").alias("_place")).select("_place")
    last = ranges.join(F.broadcast(ends), "_place", "left_semi").select("_range", handed.alias("_last"))
    borders = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_border"))
    looked = ranges.withColumn("_before", F.lag(handed).over(Window.partitionBy("_range").orderBy("_place")))
    before = F.coalesce("_before", "_border")
    found = F.when(before["group"].eqNullSafe(group), before["value"])
    return looked.join(F.broadcast(borders), "_range").withColumn(previous, found).select(*rows.columns, previous)
