"""Jobs over stored table snapshots: the shipping view, its variants and checks.

Each job takes the session and the folder holding the stored tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions.duckdb_sql import over_base
from tideview.functions.predicates import shipdate_between
from tideview.functions.text import volume
from tideview.plans import shipping
from tideview.sources.tables import read_base_tables, read_star_tables

# The shared star-schema tables name their nations NATION_0 .. NATION_24.
STAR_NATIONS = ("NATION_9", "NATION_19")


def shipping_volume(spark: SparkSession, folder: str) -> DataFrame:
    """FRANCE-GERMANY shipping volume per ship date over the base snapshot."""
    return shipping.shipping_volume(read_base_tables(spark, folder))


def shipping_volume_star(spark: SparkSession, folder: str) -> DataFrame:
    """The same view over the star-schema tables, for NATION_9 and NATION_19."""
    return shipping.shipping_volume(read_star_tables(spark, folder), nations=STAR_NATIONS)


def shipping_volume_open_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The view with both boundary ship dates excluded."""
    return shipping.shipping_volume(read_base_tables(spark, folder), bounds="open")


def shipping_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The view grouped by ship year, as the standard volume-shipping query."""
    return shipping.shipping_volume(read_base_tables(spark, folder), grain="year")


def shipping_volume_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per ship year between every ordered pair of different nations."""
    return shipping.shipping_volume(read_base_tables(spark, folder), nations=None, grain="year")


def shipping_volume_air(spark: SparkSession, folder: str) -> DataFrame:
    """The view with a caller-supplied line-item predicate: items shipped by AIR."""
    return shipping.shipping_volume(read_base_tables(spark, folder), item_filter=F.col("l_shipmode") == "AIR")


def join_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The six-way join over the base snapshot, no date or nation filter."""
    return shipping.joined_items(read_base_tables(spark, folder), nations=None, distinct_nations=False)


def filter_nation_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Joined items whose two nations are FRANCE and GERMANY, one each."""
    return shipping.joined_items(read_base_tables(spark, folder))


def filter_shipdate_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Base line items shipped 1995-01-01 .. 1996-12-31, both ends included."""
    return read_base_tables(spark, folder)["lineitem"].where(shipdate_between(bounds="closed"))


def filter_shipdate_open(spark: SparkSession, folder: str) -> DataFrame:
    """Base line items shipped strictly between 1995-01-01 and 1996-12-31."""
    return read_base_tables(spark, folder)["lineitem"].where(shipdate_between(bounds="open"))


def project_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each base line item's keys, ship date and exact discounted price."""
    items = read_base_tables(spark, folder)["lineitem"]
    return items.select("l_orderkey", "l_partkey", "l_suppkey", "l_shipdate", volume().alias("volume"))


# --- the same results stated in SQL over the stored tables --------------------

SHIPPING_VOLUME_SQL = over_base(shipping.shipping_sql())
SHIPPING_VOLUME_STAR_SQL = shipping.shipping_sql(nations=STAR_NATIONS, money_cast=True)
SHIPPING_VOLUME_OPEN_BOUNDS_SQL = over_base(shipping.shipping_sql(bounds="open"))
SHIPPING_VOLUME_BY_YEAR_SQL = over_base(shipping.shipping_sql(grain="year"))
SHIPPING_VOLUME_ALL_PAIRS_SQL = over_base(shipping.shipping_sql(nations=None, grain="year"))
SHIPPING_VOLUME_AIR_SQL = over_base(shipping.shipping_sql(item_predicate="l.l_shipmode = 'AIR'"))
JOIN_SNAPSHOT_SQL = over_base(shipping.JOINED_ROWS_SQL)
FILTER_NATION_PAIR_SQL = over_base(
    f"SELECT * FROM ({shipping.JOINED_ROWS_SQL}) WHERE supp_nation IN ('FRANCE', 'GERMANY') "
    "AND cust_nation IN ('FRANCE', 'GERMANY') AND supp_nation <> cust_nation"
)
FILTER_SHIPDATE_CLOSED_SQL = (
    "SELECT * FROM base_lineitem WHERE l_shipdate >= DATE '1995-01-01' AND l_shipdate <= DATE '1996-12-31'"
)
FILTER_SHIPDATE_OPEN_SQL = (
    "SELECT * FROM base_lineitem WHERE l_shipdate > DATE '1995-01-01' AND l_shipdate < DATE '1996-12-31'"
)
PROJECT_VOLUME_SQL = (
    "SELECT l_orderkey, l_partkey, l_suppkey, l_shipdate, "
    "CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,4)) AS volume FROM base_lineitem"
)
