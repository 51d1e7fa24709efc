import random
from itertools import combinations

from pyspark.sql import functions as F

from strewnfield.llm.sharding import contiguous_cuts, shard_rows, shard_units, smallest_capacity


def largest(sizes, begins):
    return max(sum(sizes[a:b]) for a, b in zip(begins, [*begins[1:], len(sizes)]))


def test_capacity_is_the_smallest_of_all_cuts():
    draw = random.Random(2)
    for _ in range(200):
        sizes, shards = [draw.randint(0, 20) for _ in range(draw.randint(1, 9))], draw.randint(1, 4)
        every = min(largest(sizes, [0, *cuts]) for n in range(shards) for cuts in combinations(range(1, len(sizes)), n))
        assert smallest_capacity(sizes, shards) == every
        begins = contiguous_cuts(sizes, shards)
        assert len(begins) == shards and largest(sizes, begins) == every


def test_a_heavy_unit_gets_its_own_shard():
    stretches = shard_units([1, 1, 50, 1, 1, 1, 1], 4)
    assert len({shard for _, shard in stretches}) == 4
    heavy = dict(stretches)[2]
    assert [unit for unit, shard in stretches if shard == heavy] == [2]


def test_groups_stay_together_and_slots_have_no_gaps(spark, odd_documents, no_documents):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 900).alias("group"), "id", F.lit(7).alias("size"))
    dealt = shard_rows(rows, F.col("group"), F.col("size"), 10).toPandas()
    assert sorted(dealt.id) == list(range(3000)) and dealt.groupby("group").shard.nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in dealt.groupby("shard").slot)
    counts = dealt.groupby("shard").size().sort_values()
    assert len(counts) == 10 and counts.iloc[-1] == 1000 and counts.iloc[-2] <= 1.1 * 2000 / 9
    odd = shard_rows(odd_documents, F.col("text"), F.length("text"), 3)
    assert odd.count() == 10 and odd.columns == [*odd_documents.columns, "shard", "slot"]
    assert shard_rows(no_documents, F.col("text"), F.length("text"), 3).count() == 0
