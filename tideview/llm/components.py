"""Connected components of a table of links, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each linked node, as (id, component).

    ``links`` has longs ``a`` and ``b`` in any direction.  Each step links the
    larger neighbours of a node, then its smaller ones, to the smallest of them,
    until only stars are left (after a logarithmic number of steps).  Every step is
    a partial aggregate and a join, stored in the shared folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges, before = links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a <> b").distinct(), None
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before, step = now, step + 1
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        larger = both.where("b > a").join(smallest, "a").selectExpr("b as a", "m as b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        edges = smaller.where("b <> m").selectExpr("b as a", "m as b").unionByName(lowest.selectExpr("a", "m as b")).distinct()
