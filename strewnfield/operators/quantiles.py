"""Exact rank selection per group without gathering a group into one task.

``percentile`` and ``median`` keep every value of a group in one aggregation
buffer, so a class holding a third of all rows would sit in one task's
memory. This operator finds the r-th smallest value of each group by radix
selection instead:

1. Rows are counted per group and distinct value, and each value is mapped to a
   64-bit integer with the same order (sign, exponent and mantissa, rebuilt with
   exact power-of-two arithmetic).
2. Four rounds each take the next 16 bits of that key: add up the counts per
   (group, prefix found so far, 16-bit digit), then walk the digits in order to
   the one holding rank r.

From the second round on, counts are matched by group and prefix, so even then
no shuffle brings a group together. Each walk sees at most 65,536 digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

_DIGIT_BITS = 16
_ROUNDS = 4


def order_key(value: Column) -> Column:
    """64-bit integer that orders like the finite double ``value``.

    Magnitude is ``biased_exponent * 2^52 + mantissa`` as in the IEEE-754
    layout; negative values negate it. Powers of two from ``pow`` are exact,
    so every step is exact, subnormal values included.
    """
    a = F.abs(value)
    e0 = F.floor(F.log2(a)).cast("int")
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    normal_mant = ((a / F.pow(F.lit(2.0), e)) - F.lit(1.0)) * F.lit(2.0**52)
    normal = F.shiftleft((e + 1023).cast("bigint"), 52) + normal_mant.cast("bigint")
    subnormal = (a * F.lit(2.0**537) * F.lit(2.0**537)).cast("bigint")
    magnitude = F.when(a == 0, F.lit(0).cast("bigint")).when(e < -1022, subnormal).otherwise(normal)
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def _digit(key: Column, level: int) -> Column:
    shift = 64 - _DIGIT_BITS * (level + 1)
    shifted = F.shiftright(key, shift)
    return shifted if level == 0 else shifted.bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1).cast("bigint"))


def _prefix(key: Column, level: int) -> Column:
    return F.shiftright(key, 64 - _DIGIT_BITS * level)


def exact_ranks(df: DataFrame, groups: Sequence[str], value_col: str, ranks: Mapping[str, Column], count_col: str = "n") -> DataFrame:
    """Per group: the row count and the values at several ranks.

    ``ranks`` maps an output column to a 1-based rank, an expression over the
    group's count (column ``count_col``). Values must be non-NULL finite doubles;
    NULL groups are groups like any other.
    """
    require_checkpoint_dir(df.sparkSession)
    counts = (
        df.groupBy(F.struct(*groups).alias("_g"), F.col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_key", order_key(F.col("_v")))
        .checkpoint(eager=True)
    )
    wanted = F.inline(F.array(*[F.struct(F.lit(name).alias("_name"), rank.cast("bigint").alias("_left")) for name, rank in ranks.items()]))
    state = counts.groupBy("_g").agg(F.sum("_cnt").alias(count_col)).select("_g", count_col, wanted)
    state = state.withColumn("_prefix", F.lit(0).cast("bigint"))
    for level in range(_ROUNDS):
        rows = counts.withColumn("_prefix", _prefix(F.col("_key"), level) if level else F.lit(0).cast("bigint"))
        if level:
            rows = rows.join(state.select("_g", "_prefix").distinct(), ["_g", "_prefix"], "left_semi")
        digits = rows.groupBy("_g", "_prefix", _digit(F.col("_key"), level).alias("_d")).agg(F.sum("_cnt").alias("_cnt"), F.min("_v").alias("_val"))
        walk = Window.partitionBy("_g", "_prefix").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
        digits = digits.withColumn("_cum", F.sum("_cnt").over(walk))
        before = F.col("_cum") - F.col("_cnt")
        picked = digits.join(state.drop("_val"), ["_g", "_prefix"]).where((before < F.col("_left")) & (F.col("_left") <= F.col("_cum")))
        next_prefix = F.col("_d") if level == 0 else F.shiftleft(F.col("_prefix"), _DIGIT_BITS) + F.col("_d")
        state = picked.select("_g", count_col, "_name", (F.col("_left") - before).alias("_left"), next_prefix.alias("_prefix"), "_val").checkpoint(eager=True)
    found = [F.max(F.when(F.col("_name") == name, F.col("_val"))).alias(name) for name in ranks]
    return state.groupBy("_g", count_col).agg(*found).select("_g.*", count_col, *ranks)


def exact_rank_value(
    df: DataFrame,
    group_col: str,
    value_col: str,
    out_col: str,
    count_col: str = "n",
    rank: Column | None = None,
) -> DataFrame:
    """Per group: the row count and one value, by default the lower median."""
    wanted = rank if rank is not None else F.ceil(F.col(count_col) / 2)
    return exact_ranks(df, [group_col], value_col, {out_col: wanted}, count_col)
