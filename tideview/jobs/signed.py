"""Jobs over the signed change sets of the log: the join chain's change feeds.

Each job joins every version (insert or delete) of one side with every version
of the other, in any order of arrival; weights multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.jobs.changelog import load
from tideview.operators.signed import signed_join as join_signed
from tideview.plans import signed_view as sv
from tideview.session import run_folder


def _log(spark: SparkSession, folder: str, name: str):
    return load(spark, folder, store=run_folder(spark, name))


def signed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Line item changes paired with supplier changes of the same supplier key."""
    log = load(spark, folder)
    items = log.decoded("lineitem").select("seq", "weight", "l_suppkey", F.col("seq").alias("l_seq"))
    supp = log.decoded("supplier").select("seq", "weight", "s_suppkey", F.col("seq").alias("s_seq"))
    return join_signed(items, supp, F.col("l_suppkey") == F.col("s_suppkey")).select(
        "l_seq", "s_seq", "l_suppkey", "weight", "seq"
    )


def join_supplier_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier changes paired with nation changes on the nation key."""
    return sv.supplier_nation(load(spark, folder))


def join_customer_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes paired with nation changes on the nation key."""
    return sv.customer_nation(load(spark, folder))


def join_lineitem_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Dated line item changes paired with the supplier-nation change pairs."""
    return sv.lineitem_supplier(_log(spark, folder, "lineitem-supplier"))


def join_orders_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Order changes paired with the customer-nation change pairs."""
    return sv.orders_customer(_log(spark, folder, "orders-customer"))


def join_lineitem_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The two branches joined on the order key, FRANCE-GERMANY pairs only."""
    return sv.lineitem_orders(_log(spark, folder, "lineitem-orders"))


def signed_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping volume summed over the signed join: inserts add, deletes subtract."""
    return sv.net_volume(_log(spark, folder, "signed-sum"))


# --- the same results stated in SQL over the stored log --------------------------

_DATES = "l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'"
_SN = (
    "SELECT s.seq AS s_seq, n.seq AS n_seq, s.s_suppkey, n.n_name AS supp_nation, "
    "CAST(s.weight * n.weight AS INTEGER) AS weight, greatest(s.seq, n.seq) AS seq "
    "FROM d_supplier s JOIN d_nation n ON s.s_nationkey = n.n_nationkey"
)
_CN = (
    "SELECT c.seq AS c_seq, n.seq AS n_seq, c.c_custkey, n.n_name AS cust_nation, "
    "CAST(c.weight * n.weight AS INTEGER) AS weight, greatest(c.seq, n.seq) AS seq "
    "FROM d_customer c JOIN d_nation n ON c.c_nationkey = n.n_nationkey"
)
_LS = (
    f"SELECT l.seq AS l_seq, sn.s_seq, sn.n_seq, l.l_orderkey, sn.supp_nation, "
    f"CAST(l.weight * sn.weight AS INTEGER) AS weight, greatest(l.seq, sn.seq) AS seq "
    f"FROM d_lineitem l JOIN ({_SN}) sn ON l.l_suppkey = sn.s_suppkey WHERE {_DATES}"
)
_OC = (
    f"SELECT o.seq AS o_seq, cn.c_seq, cn.n_seq, o.o_orderkey, cn.cust_nation, "
    f"CAST(o.weight * cn.weight AS INTEGER) AS weight, greatest(o.seq, cn.seq) AS seq "
    f"FROM d_orders o JOIN ({_CN}) cn ON o.o_custkey = cn.c_custkey"
)
_LO = (
    f"SELECT ls.l_seq, ls.s_seq, ls.n_seq AS n1_seq, oc.o_seq, oc.c_seq, oc.n_seq AS n2_seq, ls.supp_nation, "
    f"oc.cust_nation, l.l_shipdate, CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(38,4)) AS volume, "
    f"CAST(ls.weight * oc.weight AS INTEGER) AS weight, greatest(ls.seq, oc.seq) AS seq "
    f"FROM ({_LS}) ls JOIN d_lineitem l ON l.seq = ls.l_seq JOIN ({_OC}) oc ON ls.l_orderkey = oc.o_orderkey "
    "WHERE ls.supp_nation IN ('FRANCE', 'GERMANY') AND oc.cust_nation IN ('FRANCE', 'GERMANY') "
    "AND ls.supp_nation <> oc.cust_nation"
)
SIGNED_JOIN_SQL = dsql.over_replayed(
    "SELECT l.seq AS l_seq, s.seq AS s_seq, l.l_suppkey, CAST(l.weight * s.weight AS INTEGER) AS weight, "
    "greatest(l.seq, s.seq) AS seq FROM d_lineitem l JOIN d_supplier s ON l.l_suppkey = s.s_suppkey"
)
JOIN_SUPPLIER_NATION_SQL = dsql.over_replayed(_SN)
JOIN_CUSTOMER_NATION_SQL = dsql.over_replayed(_CN)
JOIN_LINEITEM_SUPPLIER_SQL = dsql.over_replayed(_LS)
JOIN_ORDERS_CUSTOMER_SQL = dsql.over_replayed(_OC)
JOIN_LINEITEM_ORDERS_SQL = dsql.over_replayed(_LO)
SIGNED_SUM_SQL = dsql.over_replayed(
    "SELECT supp_nation, cust_nation, l_shipdate, CAST(sum(weight * volume) AS DECIMAL(38,4)) AS volume, "
    f"CAST(sum(weight) AS BIGINT) AS cnt FROM ({_LO}) GROUP BY ALL HAVING sum(weight) <> 0"
)
