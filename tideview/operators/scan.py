"""Ordered scans that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the log would run in a single task.
These scans split each key's rows into ranges of the ordering column
(``bucket = floor(order / width)``):

1. a window per (key, bucket) computes the local result, so no task holds more
   than one bucket of one key;
2. a per-(key, bucket) summary, built with a partial (map-side) aggregate, is
   scanned per key -- it has one row per bucket, so it stays small;
3. the summary's carry-in is joined back on (key, bucket), a many-to-one join.

With the default width, data sets that fit in one bucket per key behave like
the plain window plus one small join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key that may share a window partition, counted in units of the
# ordering column.  Positions are dense integers, so this caps the rows a
# single task holds for one key.
DEFAULT_BUCKET_WIDTH = 1 << 20
# Different hashes by which rows are counted before their keys are.
KEY_HASHES = 1 << 14


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: dict[str, Column | str],
    inclusive: bool = False,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add, per key, running sums of ``values`` ordered by the integer ``order``.

    ``inclusive=False`` sums rows whose order is strictly smaller than the
    current row's; ``inclusive=True`` also counts rows with an equal order.
    ``values`` maps output column names to the summed expressions.
    """
    keys = list(keys)
    tmp = {name: f"_v_{name}" for name in values}
    b = "_bucket"
    base = df.withColumn(b, _bucket(order, width))
    for name, expr in values.items():
        base = base.withColumn(tmp[name], F.col(expr) if isinstance(expr, str) else expr)

    upper = 0 if inclusive else -1
    local_w = Window.partitionBy(*keys, b).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, upper)
    local = base
    for name in values:
        local = local.withColumn(f"_local_{name}", F.coalesce(F.sum(tmp[name]).over(local_w), F.lit(0)))

    totals = base.groupBy(*keys, b).agg(*[F.sum(tmp[n]).alias(f"_total_{n}") for n in values])
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, b, *[F.coalesce(F.sum(f"_total_{n}").over(carry_w), F.lit(0)).alias(f"_carry_{n}") for n in values]
    )
    joined = local.join(carry, on=[*keys, b], how="inner") if keys else local.join(carry, on=[b], how="inner")
    out = joined
    for name in values:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.col(f"_carry_{name}"))
    drop = [b, *tmp.values(), *[f"_local_{n}" for n in values], *[f"_carry_{n}" for n in values]]
    return out.drop(*drop)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add, per key, the largest ``value`` among rows with a strictly smaller order."""
    keys = list(keys)
    b = "_bucket"
    base = df.withColumn(b, _bucket(order, width))
    local_w = Window.partitionBy(*keys, b).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local", F.max(value).over(local_w))
    totals = base.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, F.max("_bmax").over(carry_w).alias("_carry"))
    joined = local.join(carry, on=[*keys, b], how="inner")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(b, "_local", "_carry")


def next_values(
    df: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column], width: int = DEFAULT_BUCKET_WIDTH,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add, per key, the smallest of each of ``values`` among rows with a strictly larger order.

    ``values`` must not fall as the order rises, so the smallest is the next one; null
    where no later row has one.  Only keys with more than ``width`` rows are split into
    ranges; all others need one window and no join.  Rows are counted in ``counted``, if given:
    the keys of ``df`` and maybe more, where these are cheaper to read than ``df`` is.
    """
    keys = list(keys)
    hot = frequent_keys(df if counted is None else counted, keys, width)
    if hot is None:
        return _next_in_window(df, keys, order, values)
    usual = _next_in_window(df.join(hot, keys, "left_anti").select(*df.columns), keys, order, values)
    return usual.unionByName(_next_over_ranges(df.join(hot, keys, "left_semi").select(*df.columns), keys, order, values, width))


def frequent_keys(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame | None:
    """Keys with more than ``width`` rows; None if there are none.

    Rows are first counted by a short hash of their key.  Keys themselves are counted only
    where so many rows share a hash, so mostly nothing but a few counts is moved.
    """
    hashed = df.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES)).alias("_hash"))
    crowded = hashed.groupBy("_hash").count().where(F.col("count") > width).select("_hash")
    if crowded.isEmpty():
        return None
    found = hashed.join(crowded, "_hash", "left_semi").groupBy(*keys).count().where(F.col("count") > width).select(*keys)
    return None if found.isEmpty() else found


def _next_in_window(df: DataFrame, keys: list[str], order: str, values: dict[str, Column]) -> DataFrame:
    later = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, -1)
    return df.select("*", *[F.min(v).over(later).alias(n) for n, v in values.items()])


def _next_over_ranges(df: DataFrame, keys: list[str], order: str, values: dict[str, Column], width: int) -> DataFrame:
    b = "_bucket"
    base = df.select("*", _bucket(order, width).alias(b), *[v.alias(f"_v_{n}") for n, v in values.items()])
    later = Window.partitionBy(*keys, b).orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, -1)
    local = base.select("*", *[F.min(f"_v_{n}").over(later).alias(f"_next_{n}") for n in values])
    behind = Window.partitionBy(*keys).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = base.groupBy(*keys, b).agg(*[F.min(f"_v_{n}").alias(f"_v_{n}") for n in values]).select(
        *keys, b, *[F.min(f"_v_{n}").over(behind).alias(f"_carry_{n}") for n in values]
    )
    joined = local.join(carry, [*keys, b])
    return joined.select(*df.columns, *[F.least(f"_next_{n}", f"_carry_{n}").alias(n) for n in values])


def number_rows(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column | str],
    out: str = "position",
    start: int = 1,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` without gaps in the total ``order``.

    ``bucket`` must be a non-decreasing function of ``order`` (for example a
    range of the leading sort column); each bucket is numbered by its own
    task and offset by the counts of the buckets before it.  ``order`` should
    be a total order so that the numbering repeats on every run.
    """
    b = "_bucket"
    base = df.withColumn(b, bucket)
    local = base.withColumn("_local", F.row_number().over(Window.partitionBy(b).orderBy(*order)))
    counts = base.groupBy(b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        b, F.coalesce(F.sum("_n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, on=b, how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long"))
        .drop(b, "_local", "_offset")
    )
