"""The shipping view's join chain over signed change sets.

The chain has a bushy shape: supplier with its nation, line items with
that branch; customer with its nation, orders with that branch; then the two
branches on the order key with the nation-pair filter.  Every output row
names the change (``*_seq``) each side came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.functions.predicates import DEFAULT_NATIONS, nation_in, shipdate_between
from tideview.functions.text import volume
from tideview.operators.signed import net_weights, signed_join
from tideview.sources.changelog import ChangeLog


def _nation(log: ChangeLog, nations) -> DataFrame:
    return log.decoded("nation").where(nation_in("n_name", nations)).select("seq", "weight", "n_nationkey", "n_name")


def supplier_nation(log: ChangeLog, nations=None) -> DataFrame:
    s = log.decoded("supplier").select("seq", "weight", "s_suppkey", "s_nationkey", F.col("seq").alias("s_seq"))
    n = _nation(log, nations).select("seq", "weight", "n_nationkey", F.col("n_name").alias("supp_nation"),
                                     F.col("seq").alias("n_seq"))
    return signed_join(s, n, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_seq", "n_seq", "s_suppkey", "supp_nation", "weight", "seq"
    )


def customer_nation(log: ChangeLog, nations=None) -> DataFrame:
    c = log.decoded("customer").select("seq", "weight", "c_custkey", "c_nationkey", F.col("seq").alias("c_seq"))
    n = _nation(log, nations).select("seq", "weight", "n_nationkey", F.col("n_name").alias("cust_nation"),
                                     F.col("seq").alias("n_seq"))
    return signed_join(c, n, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_seq", "n_seq", "c_custkey", "cust_nation", "weight", "seq"
    )


def lineitem_supplier(log: ChangeLog, nations=None) -> DataFrame:
    items = log.decoded("lineitem").where(shipdate_between()).select(
        "seq", "weight", "l_orderkey", "l_suppkey", F.col("seq").alias("l_seq")
    )
    sn = supplier_nation(log, nations)
    return signed_join(items, sn, F.col("l_suppkey") == F.col("s_suppkey")).select(
        "l_seq", "s_seq", "n_seq", "l_orderkey", "supp_nation", "weight", "seq"
    )


def orders_customer(log: ChangeLog, nations=None) -> DataFrame:
    o = log.decoded("orders").select("seq", "weight", "o_orderkey", "o_custkey", F.col("seq").alias("o_seq"))
    cn = customer_nation(log, nations)
    return signed_join(o, cn, F.col("o_custkey") == F.col("c_custkey")).select(
        "o_seq", "c_seq", "n_seq", "o_orderkey", "cust_nation", "weight", "seq"
    )


def lineitem_orders(log: ChangeLog, nations=DEFAULT_NATIONS) -> DataFrame:
    """Both branches joined on the order key, keeping pairs of different nations in the set."""
    items = log.decoded("lineitem").where(shipdate_between()).select(
        "seq", "weight", "l_orderkey", "l_suppkey", "l_shipdate", volume().alias("volume"), F.col("seq").alias("l_seq")
    )
    sn = supplier_nation(log, nations).withColumnRenamed("n_seq", "n1_seq")
    left = signed_join(items, sn, F.col("l_suppkey") == F.col("s_suppkey")).select(
        "seq", "weight", "l_seq", "s_seq", "n1_seq", "l_orderkey", "supp_nation", "l_shipdate", "volume"
    )
    right = orders_customer(log, nations).withColumnRenamed("n_seq", "n2_seq").select(
        "seq", "weight", "o_seq", "c_seq", "n2_seq", "o_orderkey", "cust_nation"
    )
    joined = signed_join(left, right, F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.where(F.col("supp_nation") != F.col("cust_nation")).select(
        "l_seq", "s_seq", "n1_seq", "o_seq", "c_seq", "n2_seq", "supp_nation", "cust_nation", "l_shipdate",
        "volume", "weight", "seq",
    )


def _net_branch(log: ChangeLog, table: str, key: str, nation_key: str, name: str, nations) -> DataFrame:
    """Net weight of each key of ``table`` per name of its nation."""
    rows = net_weights(log.decoded(table), [key, nation_key])
    named = net_weights(_nation(log, nations), ["n_nationkey", "n_name"]).select(
        F.col("n_nationkey").alias(nation_key), F.col("n_name").alias(name), F.col("weight").alias("n_weight")
    )
    paired = rows.join(named, nation_key).withColumn("weight", F.col("weight") * F.col("n_weight"))
    return net_weights(paired, [key, name])


def net_volume(log: ChangeLog, nations=DEFAULT_NATIONS) -> DataFrame:
    """Volume and count per nation pair and ship day, summed over ``lineitem_orders``.

    Weights are summed per key on both sides before each join.  Multiplication
    distributes over these sums, so the result is the same, but a key that changed
    a thousand times meets the other side once.
    """
    suppliers = _net_branch(log, "supplier", "s_suppkey", "s_nationkey", "supp_nation", nations)
    customers = _net_branch(log, "customer", "c_custkey", "c_nationkey", "cust_nation", nations)
    orders = net_weights(log.decoded("orders"), ["o_orderkey", "o_custkey"]).join(
        customers.withColumnRenamed("weight", "c_weight"), F.col("o_custkey") == F.col("c_custkey")
    )
    orders = net_weights(orders.withColumn("weight", F.col("weight") * F.col("c_weight")), ["o_orderkey", "cust_nation"])
    items = log.decoded("lineitem").where(shipdate_between()).withColumn("volume", F.col("weight") * volume())
    items = net_weights(items, ["l_orderkey", "l_suppkey", "l_shipdate"], "volume")
    pairs = (
        items.join(suppliers.withColumnRenamed("weight", "s_weight"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders.withColumnRenamed("weight", "o_weight"), F.col("l_orderkey") == F.col("o_orderkey"))
        .where(F.col("supp_nation") != F.col("cust_nation"))
        .withColumn("times", F.col("s_weight") * F.col("o_weight"))
        .withColumn("weight", F.col("weight") * F.col("times"))
        .withColumn("volume", F.col("volume") * F.col("times"))
    )
    summed = net_weights(pairs, ["supp_nation", "cust_nation", "l_shipdate"], "volume").where("weight <> 0")
    return summed.select("supp_nation", "cust_nation", "l_shipdate", "volume", F.col("weight").alias("cnt"))
