"""Data checks over the stored base snapshot: sizes, skew, key quality, live rows.

They plan joins and partitioning: which supplier keys are hot, how many
distinct delete keys each table holds, which references dangle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.operators.sketches import approx_distinct, heavy_hitters
from tideview.plans import replay as rp
from tideview.sources.tables import read_base_tables

BASE_NAMES = {t: f"base_{t}" for t in ("nation", "supplier", "customer", "orders", "lineitem")}
# Keys reported by the top-k skew check.
TOP_KEYS = 10


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored base table, copies counted."""
    tables = read_base_tables(spark, folder)
    return rp.row_counts({BASE_NAMES[t]: df for t, df in tables.items()})


def hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten supplier keys with the most line items and their share of all items.

    Counting is a partial aggregate; the top ten are taken with a bounded
    per-partition heap (a limit after a sort), never a global sort.
    """
    items = read_base_tables(spark, folder)["lineitem"].select("l_suppkey")
    total = items.count()
    per_key = items.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("rows"))
    top = per_key.orderBy(F.desc("rows"), F.asc("l_suppkey")).limit(TOP_KEYS)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("l_suppkey"))).cast("int").alias("rank"),
        "l_suppkey",
        "rows",
        (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"),
    )


def approx_hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier keys holding at least 1% of line items (none under 0.5%), with counts."""
    items = read_base_tables(spark, folder)["lineitem"].select("l_suppkey")
    return heavy_hitters(items, "l_suppkey", report_share=0.0075).select(
        "l_suppkey", F.col("est_rows").cast("double")
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct delete keys per base table (HyperLogLog++, about 1% error)."""
    t = read_base_tables(spark, folder)
    keys = {
        "base_nation": ["n_nationkey"],
        "base_supplier": ["s_suppkey"],
        "base_customer": ["c_custkey"],
        "base_orders": ["o_orderkey"],
        "base_lineitem": ["l_orderkey", "l_partkey"],
    }
    parts = [
        approx_distinct(t[name.removeprefix("base_")], cols).select(F.lit(name).alias("table_name"), "est_keys")
        for name, cols in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def linenumber_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """(order, line number) pairs held by several parts: the TPC-H key does not identify items."""
    items = read_base_tables(spark, folder)["lineitem"]
    return (
        items.groupBy("l_orderkey", "l_linenumber")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("l_partkey").alias("parts"))
        .where(F.col("parts") > 1)
    )


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Referenced keys absent from their table, with how many rows wait on each."""
    t = read_base_tables(spark, folder)
    edges = [
        ("lineitem.l_suppkey", t["lineitem"], "l_suppkey", t["supplier"], "s_suppkey"),
        ("lineitem.l_orderkey", t["lineitem"], "l_orderkey", t["orders"], "o_orderkey"),
        ("orders.o_custkey", t["orders"], "o_custkey", t["customer"], "c_custkey"),
        ("supplier.s_nationkey", t["supplier"], "s_nationkey", t["nation"], "n_nationkey"),
        ("customer.c_nationkey", t["customer"], "c_nationkey", t["nation"], "n_nationkey"),
    ]
    parts = []
    for name, child, fk, parent, pk in edges:
        waiting = child.groupBy(F.col(fk).cast("long").alias("missing_key")).agg(F.count(F.lit(1)).alias("waiting_rows"))
        present = parent.select(F.col(pk).cast("long").alias("missing_key")).distinct()
        parts.append(
            waiting.join(present, "missing_key", "left_anti").select(F.lit(name).alias("edge"), "missing_key", "waiting_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _live_flags(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Keys of suppliers and orders whose chain of references is present."""
    nations = t["nation"].select("n_nationkey")
    live_suppliers = (
        t["supplier"].select("s_suppkey", "s_nationkey")
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
        .select(F.col("s_suppkey").alias("l_suppkey"))
    )
    live_customers = (
        t["customer"].select("c_custkey", "c_nationkey")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left_semi")
        .select("c_custkey")
    )
    live_orders = (
        t["orders"].select("o_orderkey", "o_custkey")
        .join(live_customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        .select(F.col("o_orderkey").alias("l_orderkey"))
    )
    return live_suppliers, live_orders


def live(t: dict[str, DataFrame]) -> DataFrame:
    """Line items whose whole chain of referenced rows is present (semi joins never multiply)."""
    suppliers, orders = _live_flags(t)
    items = t["lineitem"]
    kept = items.join(suppliers, "l_suppkey", "left_semi").join(orders, "l_orderkey", "left_semi")
    return kept.select(*items.columns)


def waiting(t: dict[str, DataFrame]) -> DataFrame:
    """Line items missing some referenced row in their chain.

    Semi and anti joins need no distinct keys, so a hot supplier's items can be
    split over several tasks.
    """
    suppliers, orders = _live_flags(t)
    items = t["lineitem"]
    no_supplier = items.join(suppliers, "l_suppkey", "left_anti")
    no_order = items.join(suppliers, "l_suppkey", "left_semi").join(orders, "l_orderkey", "left_anti")
    return no_supplier.select(*items.columns).unionByName(no_order.select(*items.columns))


def live_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Base line items whose supplier, order, customer and both nations are present."""
    return live(read_base_tables(spark, folder))


def waiting_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Base line items held back because a referenced row is missing."""
    return waiting(read_base_tables(spark, folder))


# --- the same results stated in SQL over the stored tables ----------------------

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in BASE_NAMES.values()
)
HOT_JOIN_KEYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rows DESC, l_suppkey) AS INTEGER) AS rank, l_suppkey, rows, "
    "rows / (SELECT count(*) FROM base_lineitem) AS share FROM "
    "(SELECT l_suppkey, count(*) AS rows FROM base_lineitem GROUP BY l_suppkey) "
    f"ORDER BY rows DESC, l_suppkey LIMIT {TOP_KEYS}"
)
LINENUMBER_COLLISIONS_SQL = (
    "SELECT l_orderkey, l_linenumber, count(*) AS rows, count(DISTINCT l_partkey) AS parts "
    "FROM base_lineitem GROUP BY ALL HAVING count(DISTINCT l_partkey) > 1"
)
MISSING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{edge}' AS edge, CAST({fk} AS BIGINT) AS missing_key, count(*) AS waiting_rows FROM base_{child} "
    f"WHERE {fk} NOT IN (SELECT {pk} FROM base_{parent}) GROUP BY {fk}"
    for edge, child, fk, parent, pk in (
        ("lineitem.l_suppkey", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
        ("lineitem.l_orderkey", "lineitem", "l_orderkey", "orders", "o_orderkey"),
        ("orders.o_custkey", "orders", "o_custkey", "customer", "c_custkey"),
        ("supplier.s_nationkey", "supplier", "s_nationkey", "nation", "n_nationkey"),
        ("customer.c_nationkey", "customer", "c_nationkey", "nation", "n_nationkey"),
    )
)
_LIVE = (
    "EXISTS (SELECT 1 FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey WHERE s.s_suppkey = l.l_suppkey) "
    "AND EXISTS (SELECT 1 FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey "
    "JOIN nation n ON c.c_nationkey = n.n_nationkey WHERE o.o_orderkey = l.l_orderkey)"
)
LIVE_ROWS_SQL = dsql.over_base(f"SELECT l.* FROM lineitem l WHERE {_LIVE}")
WAITING_ROWS_SQL = dsql.over_base(f"SELECT l.* FROM lineitem l WHERE NOT ({_LIVE})")
STREAM_WAITING_ROWS_SQL = dsql.over_replayed(f"SELECT l.* FROM lineitem l WHERE NOT ({_LIVE})")
