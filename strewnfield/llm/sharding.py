"""Shards of near equal size that never part equal rows of a group.

Groups are ordered by the hash of their key and cut into contiguous shards so
that the largest shard is as small as can be. The driver sees the total size of
``UNITS`` equal stretches of the hash range, however many groups there are, and
treats each stretch as one that cannot be cut.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT_BITS = 15
UNITS = 1 << UNIT_BITS
#: Rows of one unit are numbered in so many parts, since one group may hold most rows.
PARTS = 32


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous shards hold all ``sizes``."""
    ends = [0, *accumulate(sizes)]
    low, high = max(max(sizes, default=0), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _needed(ends: Sequence[int], begin: int, capacity: int) -> int:
    """Shards that the sizes from ``begin`` on need if each is filled as far as it goes."""
    needed = 0
    while begin < len(ends) - 1:
        begin = bisect_right(ends, ends[begin] + capacity) - 1
        needed += 1
    return needed


def contiguous_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Where each shard begins, so that none exceeds the smallest capacity.

    Within that capacity each shard ends where what is left is spread most
    evenly over the shards that are left.
    """
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    begins = []
    begin = 0
    for left in range(shards, 0, -1):
        begins.append(begin)
        fair = ends[begin] + (ends[-1] - ends[begin]) / left
        furthest = bisect_right(ends, ends[begin] + capacity) - 1
        end = min(bisect_right(ends, fair), furthest)
        if end > begin + 1 and fair - ends[end - 1] < ends[end] - fair and _needed(ends, end - 1, capacity) < left:
            end -= 1
        while end < furthest and _needed(ends, end, capacity) >= left:
            end += 1
        begin = max(end, begin)
    return begins


def shard_units(sizes: Sequence[int], shards: int) -> list[tuple[int, int]]:
    """(first unit, shard) of each stretch of units that goes to one shard.

    A unit of more than a fair share gets a shard of its own, so that it does
    not set the capacity of the others.
    """
    rest, left, alone = sum(sizes), shards, []
    for size, unit in sorted(((size, unit) for unit, size in enumerate(sizes)), reverse=True):
        if left == 1 or size * left <= rest:
            break
        alone.append(unit)
        rest, left = rest - size, left - 1
    own = {unit: left + i for i, unit in enumerate(alone)}
    begins = contiguous_cuts([0 if unit in own else size for unit, size in enumerate(sizes)], left)
    stretches: list[tuple[int, int]] = []
    for unit in range(len(sizes)):
        shard = own.get(unit, bisect_right(begins, unit) - 1)
        if not stretches or stretches[-1][1] != shard:
            stretches.append((unit, shard))
    return stretches


def shard_rows(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is what shards should hold equally; null counts as nothing. Rows
    with equal ``group`` share a shard; null groups are equal. Columns are kept,
    except that ``shard`` and ``slot`` are replaced. An empty table gives an
    empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in kept))
    placed = rows.select(
        row.alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("row_size"),
        F.shiftrightunsigned(F.xxhash64(group), 64 - UNIT_BITS).alias("unit"),
        F.pmod(F.hash(row), F.lit(PARTS)).alias("part"),
    )
    cells = placed.groupBy("unit", "part").agg(F.count("*").alias("n"), F.sum("row_size").alias("cell_size"))
    sizes = [0] * UNITS
    for unit, unit_size in cells.groupBy("unit").agg(F.sum("cell_size")).collect():  # at most UNITS rows
        sizes[unit] = unit_size
    stretches = shard_units(sizes, shards)
    begins = F.array(*(F.lit(unit) for unit, _ in stretches))
    numbers = F.array(*(F.lit(shard) for _, shard in stretches))
    shard = F.element_at(numbers, F.size(F.filter(begins, lambda begin: begin <= F.col("unit"))))
    earlier = Window.partitionBy("shard").orderBy("unit", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.withColumn("shard", shard).select("unit", "part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("unit", "part").orderBy("row")) - 1
    numbered = placed.select("row", "unit", "part", within.alias("within"))
    return numbered.join(before, ["unit", "part"]).select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot"))
