"""Joins and sums over signed change sets (the counting method of view maintenance).

A change set carries a ``weight``: +1 for an INSERT, -1 for a DELETE.  Filters
keep weights, a join multiplies them and an aggregate sums them, so an insert
and its delete cancel in whatever order they arrive.  The join pairs every
version of one side with every version of the other, which is exactly the
change of the join when both inputs change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signed_join(left: DataFrame, right: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Inner join of two change sets with ``weight = l.weight * r.weight`` and
    ``seq = greatest(l.seq, r.seq)``.

    Both inputs carry ``seq`` and ``weight``; all their other columns pass
    through, so callers rename what they need to keep apart first.
    """
    l = left.withColumnRenamed("seq", "_l_seq").withColumnRenamed("weight", "_l_w")
    r = right.withColumnRenamed("seq", "_r_seq").withColumnRenamed("weight", "_r_w")
    return (
        l.join(r, on, how)
        .withColumn("weight", (F.col("_l_w") * F.col("_r_w")).cast("int"))
        .withColumn("seq", F.greatest("_l_seq", "_r_seq"))
        .drop("_l_seq", "_r_seq", "_l_w", "_r_w")
    )


def net_weights(changes: DataFrame, keys: list[str], value: str | None = None) -> DataFrame:
    """One row per key group: the sum of ``weight`` and, if named, of ``value``.

    ``value`` is a sum that already carries its weight.  Groups whose sums are all
    zero change nothing and leave.
    """
    sums = [F.sum("weight").cast("long").alias("weight")]
    left = F.col("weight") != 0
    if value is not None:
        sums.append(F.sum(value).cast("decimal(38,4)").alias(value))
        left = left | (F.col(value) != 0)
    return changes.groupBy(*keys).agg(*sums).where(left)
