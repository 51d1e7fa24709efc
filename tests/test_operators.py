"""Operators checked against brute force on small made-up data."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from strewnfield import jobs
from strewnfield.operators.quantiles import exact_rank_value, order_key


def test_order_key_preserves_order(spark):
    values = [-1e308, -3.5, -1e-310, -0.0, 0.0, 5e-324, 1e-310, 2.2250738585072014e-308, 0.1, 1.0,
              1.0000000000000002, 3.0, 1e300, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    keys = [row.k for row in df.select(order_key(F.col("v")).alias("k")).collect()]
    for (a, ka), (b, kb) in zip(zip(values, keys), zip(values[1:], keys[1:])):
        assert (ka < kb) if a < b else (ka == kb)


def test_exact_median_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    # One group holds most rows; values include duplicates, zero and negatives.
    for g, n in (("big", 3000), ("small", 7), ("pair", 2), (None, 5), ("one", 1)):
        vals = np.round(rng.lognormal(3, 2, n) * rng.choice([-1, 1], n), 3)
        vals[: n // 4] = 0.0
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {row.g: (row.n, row.m) for row in exact_rank_value(df, "g", "v", "m").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        k = len(vals)
        assert got[g] == (k, vals[math.ceil(k / 2) - 1])


def test_quantile_and_distinct_sketches_within_stated_error(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    records = jobs.ingest_landings(spark, table_dir)
    from strewnfield.functions.text import trimmed_or_null

    masses = records.filter(F.col("mass_g").isNotNull()).select(
        trimmed_or_null(F.col("recclass")).alias("c"), "mass_g"
    ).collect()
    by_class = {}
    for row in masses:
        by_class.setdefault(row.c, []).append(row.mass_g)
    for row in jobs.approx_mass_quantiles_by_class(spark, table_dir).collect():
        vals = np.sort(np.array(by_class[row.recclass]))
        assert row.n_mass == len(vals)
        assert row.q50 <= row.q90 <= row.q99
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo = np.searchsorted(vals, v, "left") / len(vals)
            hi = np.searchsorted(vals, v, "right") / len(vals)
            assert lo - 0.01 <= q <= hi + 0.01
    exact = {row.recclass: row.n_ids for row in jobs.distinct_ids_by_class(spark, table_dir).collect()}
    for row in jobs.approx_distinct_ids_by_class(spark, table_dir).collect():
        d = exact[row.recclass]
        assert abs(row.n_ids_approx - d) <= 0.05 * d
        assert 1 <= row.n_ids_approx <= row.n_lines
