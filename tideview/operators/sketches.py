"""Approximate aggregates with stated error bounds.

``approx_distinct`` is Spark's HyperLogLog++ (``approx_count_distinct``);
with a relative standard deviation of 1% an estimate is within 5% of the
exact count with overwhelming probability.

``heavy_hitters`` takes its candidates from Spark's frequent-items sketch
(``approx_top_k``) and counts them exactly in a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters of the sketch per reported key: an estimate is then off by less than a tenth of the share.
COUNTERS_PER_KEY = 64


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """One row: ``est_keys``, the estimated number of distinct values of ``cols``."""
    key = F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_keys"))


def heavy_hitters(df: DataFrame, key: str, report_share: float) -> DataFrame:
    """Keys holding at least ``report_share`` of the rows, with their exact counts (``est_rows``).

    At most ``1 / report_share`` keys hold that share.  The sketch hands out twice
    as many candidates, so its error can't push one of them out.
    """
    candidates = 2 * math.ceil(1 / report_share)
    top = F.expr(f"approx_top_k(`{key}`, {candidates}, {candidates * COUNTERS_PER_KEY})")
    keys = df.select(key).where(F.col(key).isNotNull())
    frequent = keys.agg(top.alias("top")).select(F.explode("top.item").alias(key))
    counted = keys.join(frequent, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    return counted.where(F.col("est_rows") >= F.lit(df.count() * report_share)).select(key, "est_rows")
