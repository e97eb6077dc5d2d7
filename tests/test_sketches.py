"""Approximate aggregates stay within their stated bounds."""

import random

from pyspark.sql import functions as F

from tideview.operators.sketches import approx_distinct, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    # One key holds a third of the rows, a few hold 1-3%, the rest are rare.
    keys = [1] * 20000 + [2] * 1800 + [3] * 900 + [4] * 250 + [rng.randint(100, 50000) for _ in range(37050)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", report_share=0.0075).collect()}
    n = len(keys)
    exact = {k: keys.count(k) for k in (1, 2, 3, 4)}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert got[key] == count
        if count < 0.005 * n:
            assert key not in got
    assert all(v >= 0.005 * n for v in got.values())


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 200000).select((F.col("id") % 50000).alias("a"), (F.col("id") % 7).alias("b"))
    est = approx_distinct(df, ["a", "b"]).first().est_keys
    exact = df.distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_keys_on_base_tables(spark, data_root):
    import os

    from tideview.jobs.checks import approx_distinct_keys
    from tideview.sources.tables import read_base_tables

    folder = os.path.join(data_root, "sf0.01")
    got = {r.table_name: r.est_keys for r in approx_distinct_keys(spark, folder).collect()}
    tables = read_base_tables(spark, folder)
    keys = {"nation": ["n_nationkey"], "supplier": ["s_suppkey"], "customer": ["c_custkey"],
            "orders": ["o_orderkey"], "lineitem": ["l_orderkey", "l_partkey"]}
    for t, cols in keys.items():
        exact = tables[t].select(*cols).distinct().count()
        assert abs(got[f"base_{t}"] - exact) <= 0.05 * exact
