"""The shipping-volume view over table snapshots.

Each line item is joined to its supplier's nation and, through its order, to
its customer's nation.  Items shipped in the date range whose two nations are
in the chosen set and differ are grouped by (supplier nation, customer
nation, ship date or year) with the exact discounted-price sum and the count.

Plan shape: the nation filter runs first on both nation roles, so supplier,
customer and orders shrink to the rows of the chosen nations before they meet
the line items; the date filter reaches the line-item scan.  The aggregate is
a partial plus final hash aggregate on the few group keys.  A hot supplier
(one key holding a large share of items) is one join key on the line-item
side; adaptive execution splits that skewed partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideview.functions.predicates import (
    DEFAULT_FIRST_DAY,
    DEFAULT_LAST_DAY,
    DEFAULT_NATIONS,
    nation_in,
    shipdate_between,
)
from tideview.functions.text import volume
from tideview.plans.defined_view import DefinedView

GROUP_COLUMNS = ["supp_nation", "cust_nation", "l_shipdate"]
JOINED_COLUMNS = [
    "l_orderkey",
    "l_partkey",
    "l_linenumber",
    "l_suppkey",
    "o_custkey",
    "supp_nation",
    "cust_nation",
    "l_shipdate",
    "l_extendedprice",
    "l_discount",
]


def supplier_nations(tables: dict[str, DataFrame], nations=DEFAULT_NATIONS) -> DataFrame:
    """(s_suppkey, supp_nation) for suppliers whose nation is in the set."""
    n1 = tables["nation"].where(nation_in("n_name", nations)).select(
        F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("supp_nation")
    )
    return tables["supplier"].select("s_suppkey", "s_nationkey").join(n1, "s_nationkey").drop("s_nationkey")


def customer_nations(tables: dict[str, DataFrame], nations=DEFAULT_NATIONS) -> DataFrame:
    """(c_custkey, cust_nation) for customers whose nation is in the set."""
    n2 = tables["nation"].where(nation_in("n_name", nations)).select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("cust_nation")
    )
    return tables["customer"].select("c_custkey", "c_nationkey").join(n2, "c_nationkey").drop("c_nationkey")


def order_nations(tables: dict[str, DataFrame], nations=DEFAULT_NATIONS) -> DataFrame:
    """(o_orderkey, o_custkey, cust_nation) for orders of customers in the set."""
    cn = customer_nations(tables, nations)
    return (
        tables["orders"]
        .select("o_orderkey", "o_custkey")
        .join(cn, F.col("o_custkey") == F.col("c_custkey"))
        .drop("c_custkey")
    )


def joined_items(
    tables: dict[str, DataFrame],
    nations: tuple[str, ...] | list[str] | None = DEFAULT_NATIONS,
    date_filter: Column | None = None,
    item_filter: Column | None = None,
    distinct_nations: bool = True,
) -> DataFrame:
    """The six-way join: one row per (item, supplier, nation, order, customer, nation) match.

    Repeated rows in any table multiply matches, as in SQL.  ``nations=None``
    keeps every nation; ``distinct_nations`` drops pairs of equal names.
    """
    items = tables["lineitem"]
    if date_filter is not None:
        items = items.where(date_filter)
    if item_filter is not None:
        items = items.where(item_filter)
    items = items.select(
        "l_orderkey", "l_partkey", "l_linenumber", "l_suppkey", "l_shipdate", "l_extendedprice", "l_discount"
    )
    sn = supplier_nations(tables, nations)
    on = order_nations(tables, nations)
    joined = items.join(sn, F.col("l_suppkey") == F.col("s_suppkey")).drop("s_suppkey")
    joined = joined.join(on, F.col("l_orderkey") == F.col("o_orderkey")).drop("o_orderkey")
    if distinct_nations:
        joined = joined.where(F.col("supp_nation") != F.col("cust_nation"))
    return joined.select(*JOINED_COLUMNS)


def aggregate_volume(joined: DataFrame, grain: str = "day") -> DataFrame:
    """Group joined rows by nation pair and ship day (or year): exact volume and count."""
    if grain == "day":
        period = F.col("l_shipdate")
    elif grain == "year":
        period = F.year("l_shipdate").alias("l_year")
    else:
        raise ValueError(f"grain must be 'day' or 'year', not {grain!r}")
    return joined.groupBy("supp_nation", "cust_nation", period).agg(
        F.sum(volume()).cast("decimal(38,4)").alias("volume"),
        F.count(F.lit(1)).alias("cnt"),
    )


def shipping_volume(
    tables: dict[str, DataFrame],
    nations: tuple[str, ...] | list[str] | None = DEFAULT_NATIONS,
    lo: dt.date = DEFAULT_FIRST_DAY,
    hi: dt.date = DEFAULT_LAST_DAY,
    bounds: str = "closed",
    grain: str = "day",
    item_filter: Column | None = None,
) -> DataFrame:
    """Shipping volume and line count between nations per ship day or year."""
    joined = joined_items(
        tables,
        nations=nations,
        date_filter=shipdate_between("l_shipdate", lo, hi, bounds),
        item_filter=item_filter,
    )
    return aggregate_volume(joined, grain)


def shipping_view(positions: bool = False) -> DefinedView:
    """The view as a definition that a stream can keep current."""
    nations = ", ".join(f"'{n}'" for n in DEFAULT_NATIONS)
    return DefinedView(
        name="shipping",
        tables={"n1": "nation", "s": "supplier", "n2": "nation", "c": "customer", "o": "orders", "l": "lineitem"},
        joins=[
            ("l.l_suppkey", "s.s_suppkey"), ("s.s_nationkey", "n1.n_nationkey"), ("l.l_orderkey", "o.o_orderkey"),
            ("o.o_custkey", "c.c_custkey"), ("c.c_nationkey", "n2.n_nationkey"),
        ],
        groups={"supp_nation": "n1.n_name", "cust_nation": "n2.n_name", "l_shipdate": "l.l_shipdate"},
        measure="l.l_extendedprice * (1 - l.l_discount)",
        where=f"n1.n_name in ({nations}) and n2.n_name in ({nations}) and n1.n_name <> n2.n_name "
        f"and l.l_shipdate between date'{DEFAULT_FIRST_DAY}' and date'{DEFAULT_LAST_DAY}'",
        positions=positions,
    )


def shipping_sql(
    nations: tuple[str, ...] | None = DEFAULT_NATIONS,
    bounds: str = "closed",
    grain: str = "day",
    item_predicate: str | None = None,
    money_cast: bool = False,
) -> str:
    """The view in SQL over tables named nation, supplier, customer, orders, lineitem."""
    price = "CAST(l.l_extendedprice AS DECIMAL(15,2))" if money_cast else "l.l_extendedprice"
    discount = "CAST(l.l_discount AS DECIMAL(15,2))" if money_cast else "l.l_discount"
    ship = "CAST(l.l_shipdate AS DATE)" if money_cast else "l.l_shipdate"
    lo, hi = (">=", "<=") if bounds == "closed" else (">", "<")
    period = f"{ship} AS l_shipdate" if grain == "day" else f"CAST(year({ship}) AS INTEGER) AS l_year"
    where = [
        "s.s_suppkey = l.l_suppkey", "o.o_orderkey = l.l_orderkey", "c.c_custkey = o.o_custkey",
        "s.s_nationkey = n1.n_nationkey", "c.c_nationkey = n2.n_nationkey", "n1.n_name <> n2.n_name",
        f"{ship} {lo} DATE '1995-01-01'", f"{ship} {hi} DATE '1996-12-31'",
    ]
    if nations is not None:
        names = ", ".join(f"'{n}'" for n in nations)
        where += [f"n1.n_name IN ({names})", f"n2.n_name IN ({names})"]
    if item_predicate:
        where.append(item_predicate)
    return (
        f"SELECT n1.n_name AS supp_nation, n2.n_name AS cust_nation, {period}, "
        f"CAST(sum({price} * (1 - {discount})) AS DECIMAL(38,4)) AS volume, CAST(count(*) AS BIGINT) AS cnt "
        f"FROM supplier s, lineitem l, orders o, customer c, nation n1, nation n2 "
        f"WHERE {' AND '.join(where)} GROUP BY ALL"
    )


# Joined rows of the six-way join (no filters), in SQL.
JOINED_ROWS_SQL = (
    "SELECT l.l_orderkey, l.l_partkey, l.l_linenumber, l.l_suppkey, o.o_custkey, n1.n_name AS supp_nation, "
    "n2.n_name AS cust_nation, l.l_shipdate, l.l_extendedprice, l.l_discount "
    "FROM lineitem l JOIN supplier s ON s.s_suppkey = l.l_suppkey JOIN nation n1 ON s.s_nationkey = n1.n_nationkey "
    "JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey "
    "JOIN nation n2 ON c.c_nationkey = n2.n_nationkey"
)
