"""Global line numbers over a sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted, each partition counts its
rows, and a row's number is the count of all earlier partitions plus its
position in its own partition. The sorted rows are checkpointed first, so
partition membership cannot change between the counting pass and the
numbering pass (and an executor loss recomputes nothing upstream). Report
inputs are aggregated results, so both checkpoints are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], out_col: str = "line_no") -> DataFrame:
    """Add a 1-based ``out_col`` following ``order`` (ascending UTF-8 bytes for text)."""
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    # The input is written once, so the range sampling and the sorted pass
    # both read it instead of re-running the plan that produced it.
    ordered = (
        df.checkpoint(eager=True)
        .orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded, tiny table.
    offsets = per_part.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return numbered.withColumn(out_col, (F.col("_before") + position + 1).cast("bigint")).drop(
        "_pid", "_mid", "_before"
    )
