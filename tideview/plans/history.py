"""The shipping-volume view at every log position.

Every inserted row is present during ``[start_seq, end_seq)`` (key mode).  A
joined row -- one version of each of line item, supplier, supplier nation,
order, customer and customer nation -- exists while all six are present:
from the latest start to the earliest end.  Overlaps are checked at each join
step, so pairs of versions that never coexist are dropped early.

Each joined row contributes ``+volume, +1`` to its group at its start and
``-volume, -1`` at its end.  Summing these steps per (group, position) gives
the change of the view caused by the change at that position; a running sum
gives the view's history; a sum up to a position gives the view as of it.
Nothing is replayed line by line, so the work is a fixed number of joins and
aggregates whatever the log's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideview.functions.predicates import DEFAULT_NATIONS, nation_in, shipdate_between
from tideview.functions.text import volume
from tideview.operators.scan import DEFAULT_BUCKET_WIDTH, prefix_sums
from tideview.plans import replay as rp
from tideview.sources.changelog import ChangeLog

GROUP = ["supp_nation", "cust_nation", "l_shipdate"]


def _overlap(df: DataFrame, a: str, b: str) -> DataFrame:
    """Intersect intervals ``a`` and ``b`` into ``start``/``end``; drop empty ones.

    A null end means the row is still present; ``least`` skips nulls, so the
    intersection ends at the earliest known end.
    """
    start = F.greatest(F.col(f"{a}_start"), F.col(f"{b}_start"))
    end = F.least(F.col(f"{a}_end"), F.col(f"{b}_end"))
    return (
        df.withColumn("start", start)
        .withColumn("end", end)
        .where(F.col("end").isNull() | (F.col("start") < F.col("end")))
        .drop(f"{a}_start", f"{a}_end", f"{b}_start", f"{b}_end")
    )


def _spans(log: ChangeLog, table: str, prefix: str) -> DataFrame:
    iv = rp.intervals(log, table)
    return iv.withColumnRenamed("start_seq", f"{prefix}_start").withColumnRenamed("end_seq", f"{prefix}_end")


def joined_intervals(
    log: ChangeLog,
    nations: tuple[str, ...] | list[str] | None = DEFAULT_NATIONS,
    date_filter: Column | None = None,
) -> DataFrame:
    """Joined rows of the view with the positions during which each exists."""
    date_filter = shipdate_between() if date_filter is None else date_filter
    nation = _spans(log, "nation", "n").where(nation_in("n_name", nations)).select(
        "n_nationkey", "n_name", "n_start", "n_end"
    )
    n1 = nation.select(
        F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("supp_nation"),
        F.col("n_start").alias("n1_start"), F.col("n_end").alias("n1_end"),
    )
    n2 = nation.select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("cust_nation"),
        F.col("n_start").alias("n2_start"), F.col("n_end").alias("n2_end"),
    )
    sn = _overlap(
        _spans(log, "supplier", "s").select("s_suppkey", "s_nationkey", "s_start", "s_end").join(n1, "s_nationkey"),
        "s", "n1",
    ).select("s_suppkey", "supp_nation", F.col("start").alias("sn_start"), F.col("end").alias("sn_end"))
    cn = _overlap(
        _spans(log, "customer", "c").select("c_custkey", "c_nationkey", "c_start", "c_end").join(n2, "c_nationkey"),
        "c", "n2",
    ).select("c_custkey", "cust_nation", F.col("start").alias("cn_start"), F.col("end").alias("cn_end"))
    ocn = _overlap(
        _spans(log, "orders", "o").select("o_orderkey", "o_custkey", "o_start", "o_end")
        .join(cn, F.col("o_custkey") == F.col("c_custkey")),
        "o", "cn",
    ).select("o_orderkey", "cust_nation", F.col("start").alias("ocn_start"), F.col("end").alias("ocn_end"))
    items = _spans(log, "lineitem", "l").where(date_filter).select(
        "l_orderkey", "l_suppkey", "l_shipdate", volume().alias("volume"), "l_start", "l_end"
    )
    lsn = _overlap(items.join(sn, F.col("l_suppkey") == F.col("s_suppkey")), "l", "sn").select(
        "l_orderkey", "supp_nation", "l_shipdate", "volume",
        F.col("start").alias("lsn_start"), F.col("end").alias("lsn_end"),
    )
    joined = lsn.join(ocn, F.col("l_orderkey") == F.col("o_orderkey")).where(
        F.col("supp_nation") != F.col("cust_nation")
    )
    return _overlap(joined, "lsn", "ocn").select(*GROUP, "volume", "start", "end")


def view_steps(joined: DataFrame) -> DataFrame:
    """Per (group, position): the change of volume and count caused at that position."""
    starts = joined.select(*GROUP, F.col("start").alias("seq"), F.col("volume").alias("d_volume"), F.lit(1).alias("d_cnt"))
    ends = joined.where(F.col("end").isNotNull()).select(
        *GROUP, F.col("end").alias("seq"), (-F.col("volume")).alias("d_volume"), F.lit(-1).alias("d_cnt")
    )
    return (
        starts.unionByName(ends)
        .groupBy(*GROUP, "seq")
        .agg(F.sum("d_volume").cast("decimal(38,4)").alias("volume"), F.sum("d_cnt").cast("long").alias("cnt"))
        .where((F.col("volume") != 0) | (F.col("cnt") != 0))
    )


def running_totals(steps: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each group's new totals after every position that changes it (zero when emptied)."""
    summed = prefix_sums(
        steps.withColumnRenamed("volume", "d_volume").withColumnRenamed("cnt", "d_cnt"),
        GROUP,
        "seq",
        {"volume": "d_volume", "cnt": "d_cnt"},
        inclusive=True,
        width=width,
    )
    return summed.select(*GROUP, "seq", F.col("volume").cast("decimal(38,4)"), F.col("cnt").cast("long"))


def view_as_of(steps: DataFrame, position: int) -> DataFrame:
    """The view after every change at positions up to ``position``; empty groups absent."""
    return (
        steps.where(F.col("seq") <= F.lit(position))
        .groupBy(*GROUP)
        .agg(F.sum("volume").cast("decimal(38,4)").alias("volume"), F.sum("cnt").cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
    )


def view_change_between(steps: DataFrame, after: int, upto: int) -> DataFrame:
    """Per group, the view at ``upto`` minus the view at ``after``; unchanged groups absent."""
    return (
        steps.where((F.col("seq") > F.lit(after)) & (F.col("seq") <= F.lit(upto)))
        .groupBy(*GROUP)
        .agg(F.sum("volume").cast("decimal(38,4)").alias("volume"), F.sum("cnt").cast("long").alias("cnt"))
        .where((F.col("volume") != 0) | (F.col("cnt") != 0))
    )


def changes_caused_by(steps: DataFrame, ops: DataFrame, op: str, tables: list[str]) -> DataFrame:
    """View changes at the positions of ``op`` changes to ``tables``."""
    chosen = ops.where((F.col("op") == op) & F.col("table_name").isin(*tables)).select("seq")
    return steps.join(chosen, "seq").select("seq", *GROUP, "volume", "cnt")


def view_at_each(steps: DataFrame, positions: list[int]) -> DataFrame:
    """The view as of each of the given positions, with the position as first column.

    Steps are first summed between neighbouring positions; only these sums, at most
    one per group and position, count for all later positions.
    """
    asked = sorted(set(positions))
    if not asked:
        return steps.limit(0).select(F.lit(0).cast("long").alias("position"), *GROUP, "volume", "cnt")
    points = F.array(*[F.lit(p).cast("long") for p in asked])
    earlier = F.size(F.filter(points, lambda p: p < F.col("seq")))
    between = (
        steps.where(F.col("seq") <= F.lit(asked[-1])).withColumn("earlier", earlier).groupBy("earlier", *GROUP)
        .agg(F.sum("volume").alias("volume"), F.sum("cnt").alias("cnt"))
    )
    later = between.withColumn("position", F.explode(F.slice(points, F.col("earlier") + 1, F.lit(len(asked)))))
    return (
        later.groupBy("position", *GROUP)
        .agg(F.sum("volume").cast("decimal(38,4)").alias("volume"), F.sum("cnt").cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
    )


def valid_positions(log: ChangeLog, parts: int) -> list[int]:
    """The seqs at ranks ``floor(n * k / parts)``, k < parts, and the last, among the n valid positions.

    Only these few numbers reach the driver; the ranking itself runs distributed.
    """
    from tideview.jobs.changelog import sequence

    seqs = log.valid.select("seq")
    n = seqs.count()
    if n == 0:
        return []
    ranks = [n * k // parts for k in range(parts)] + [n - 1]
    found = sequence(seqs).where(F.col("position").isin(*set(ranks))).select("position", "seq").collect()
    seq_at = {r["position"]: int(r["seq"]) for r in found}
    return [seq_at[r] for r in ranks]


def valid_position(log: ChangeLog, fraction_num: int, fraction_den: int) -> int | None:
    """The seq at rank ``floor(n * num / den)`` among the n valid positions.

    Returns one scalar to the driver; the ranking itself runs distributed.
    """
    from tideview.jobs.changelog import sequence

    seqs = log.valid.select("seq")
    n = seqs.count()
    if n == 0:
        return None
    rank = (n * fraction_num) // fraction_den
    row = sequence(seqs).where(F.col("position") == F.lit(rank)).select("seq").first()
    return None if row is None else int(row["seq"])
