"""When line items wait for a referenced row that is missing.

A chain is one complete set of referenced rows of an item: its supplier with the nation,
and its order with the customer and the nation.  An item is live while it has a chain
and waits while it has none.  The number of chains is a view like any other, so it
follows the log change by change (see ``tideview.plans.defined_view``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideview.plans.defined_view import DefinedView

CHAINS = DefinedView(
    name="chains",
    tables={"l": "lineitem", "s": "supplier", "n1": "nation", "o": "orders", "c": "customer", "n2": "nation"},
    joins=[
        ("l.l_suppkey", "s.s_suppkey"), ("s.s_nationkey", "n1.n_nationkey"), ("l.l_orderkey", "o.o_orderkey"),
        ("o.o_custkey", "c.c_custkey"), ("c.c_nationkey", "n2.n_nationkey"),
    ],
    groups={"item_seq": "l.seq"},
    positions=True,
)


def waiting_changes(items: DataFrame, chains: DataFrame) -> DataFrame:
    """Every start and end of an item's waiting, at the log position that causes it.

    ``items`` has the changes of the line item table (seq, at, w and its columns), ``chains``
    those of ``CHAINS``.  ``state`` is 'waiting' at a start; at an end it is 'released', or
    'deleted' if the item itself goes.  The window spans the changes of one item only.
    """
    keys = ["l_orderkey", "l_partkey"]
    own = items.select(F.col("seq").alias("item_seq"), "at", *keys, F.col("w").cast("long").alias("present"), F.lit(0).cast("long").alias("chains"))
    nothing = [F.lit(None).cast("long").alias(k) for k in keys]
    steps = own.unionByName(chains.select("item_seq", "at", *nothing, F.lit(0).cast("long").alias("present"), F.col("cnt").alias("chains")))
    changes = steps.groupBy("item_seq", "at").agg(*[F.max(k).alias(k) for k in keys], F.sum("present").alias("present"), F.sum("chains").alias("chains"))
    in_order = Window.partitionBy("item_seq").orderBy("at")
    now = F.when(F.sum("present").over(in_order) == 0, "deleted").when(F.sum("chains").over(in_order) == 0, "waiting").otherwise("released")
    # An item's first change is its own arrival, which has its keys.
    states = changes.select("item_seq", "at", now.alias("state"), *[F.first(k, ignorenulls=True).over(in_order).alias(k) for k in keys])
    before = F.coalesce(F.lag("state").over(in_order), F.lit("deleted"))
    moved = states.withColumn("before", before).where("state <> before and 'waiting' in (state, before)")
    return moved.select("item_seq", F.col("at").alias("seq"), "state", *keys)
