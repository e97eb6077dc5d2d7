"""Jobs that read, check and route the mixed change log.

``folder`` holds ``change_log.parquet``.  Every job counts a redelivered
position (``seq``) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.operators.scan import DEFAULT_BUCKET_WIDTH, number_rows, running_max
from tideview.session import run_folder
from tideview.sources import changelog as cl

# One hour, in seconds: producer times further behind are reported as late.
LATE_AFTER_SECONDS = 3600


def log_path(folder: str) -> str:
    return f"{folder}/change_log.parquet"


def load(spark: SparkSession, folder: str, store: str | None = None, **layout) -> cl.ChangeLog:
    """The folder's change log; with ``store``, its valid changes are materialized there (in ``layout``)."""
    log = cl.ChangeLog.read(spark, log_path(folder))
    return log.materialize(store, **layout) if store is not None else log


def changelog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The log with its declared schema, one row per position, stored values untouched."""
    return cl.distinct_positions(cl.read_change_log(spark, log_path(folder)))


def sequence(positions: DataFrame, interval_ms: int = 0, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Gap-free 0-based positions in ``seq`` order and a logical time of position x interval."""
    numbered = number_rows(
        positions.select("seq"), F.floor(F.col("seq") / F.lit(width)), [F.col("seq")], out="position", start=0
    )
    return numbered.select(
        "seq",
        "position",
        F.timestamp_millis(F.col("position") * F.lit(interval_ms)).alias("event_time"),
    )


def changelog_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each position's rank among distinct positions, and its logical time (interval 0)."""
    return sequence(changelog_scan(spark, folder))


def changelog_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Op, table name and positional fields of every non-blank line."""
    return load(spark, folder).parsed.select("seq", "op", "table_name", "fields")


def changelog_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Well-typed INSERTs and DELETEs of the five tables, with their signed weight."""
    return load(spark, folder).valid.select("seq", "op", "table_name", F.col("weight").cast("int"))


def changelog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines failing validation, with the first failing check; blank lines are skipped."""
    out = run_folder(spark, "rejects")
    cl.rejects(load(spark, folder).parsed).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def changelog_route(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes counted per table and operation."""
    return load(spark, folder).valid.groupBy("table_name", "op").agg(F.count(F.lit(1)).alias("changes"))


def decoder(table: str):
    def decode_table(spark: SparkSession, folder: str) -> DataFrame:
        return load(spark, folder).decoded(table)

    decode_table.__name__ = f"decode_{table}"
    decode_table.__doc__ = f"Typed {table} rows of the valid changes, with their signed weight."
    return decode_table


decode_nation = decoder("nation")
decode_supplier = decoder("supplier")
decode_customer = decoder("customer")
decode_orders = decoder("orders")
decode_lineitem = decoder("lineitem")


def nation_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every nation change fed, unfiltered, to the supplier and the customer role."""
    nations = load(spark, folder).decoded("nation")
    return nations.select(
        F.explode(F.array(F.lit("supplier"), F.lit("customer"))).alias("role"),
        "seq",
        "weight",
        "n_nationkey",
        "n_name",
    )


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once, with the number of copies."""
    raw = cl.read_change_log(spark, log_path(folder))
    return raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose producer time lags more than an hour behind any earlier position."""
    timed = changelog_scan(spark, folder).where(F.col("logged_at").isNotNull()).select("seq", "logged_at")
    with_max = running_max(timed, [], "seq", "logged_at", "_latest_before")
    behind = F.floor(
        (F.unix_micros("_latest_before") - F.unix_micros("logged_at")) / F.lit(1_000_000)
    ).cast("long")
    return (
        with_max.where(F.col("_latest_before").isNotNull())
        .withColumn("behind_seconds", behind)
        .where(F.unix_micros("_latest_before") - F.unix_micros("logged_at") > F.lit(LATE_AFTER_SECONDS * 1_000_000))
        .select("seq", "logged_at", "behind_seconds")
    )


# --- the same results stated in SQL over the stored log ------------------------

CHANGELOG_SCAN_SQL = (
    "SELECT seq, any_value(feed) AS feed, any_value(line) AS line, any_value(logged_at) AS logged_at "
    "FROM change_log GROUP BY seq"
)
CHANGELOG_SEQUENCE_SQL = (
    "SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS position, to_timestamp(0) AS event_time "
    "FROM (SELECT DISTINCT seq FROM change_log)"
)
CHANGELOG_PARSE_SQL = f"WITH {dsql.CHECKED_CHANGES_CTE} SELECT seq, op, table_name, f AS fields FROM split"
CHANGELOG_VALIDATE_SQL = (
    f"WITH {dsql.CHECKED_CHANGES_CTE} SELECT seq, op, table_name, "
    "CAST(CASE WHEN op = 'INSERT' THEN 1 ELSE -1 END AS INTEGER) AS weight FROM checked WHERE reason IS NULL"
)
CHANGELOG_REJECTS_SQL = f"WITH {dsql.CHECKED_CHANGES_CTE} SELECT seq, line, reason FROM checked WHERE reason IS NOT NULL"
CHANGELOG_ROUTE_SQL = (
    f"WITH {dsql.CHECKED_CHANGES_CTE} SELECT table_name, op, count(*) AS changes "
    "FROM checked WHERE reason IS NULL GROUP BY ALL"
)
def _decode_sql(table: str) -> str:
    return dsql.decoded_sql(table).replace(" AS weight,", "::INTEGER AS weight,", 1)


DECODE_NATION_SQL = _decode_sql("nation")
DECODE_SUPPLIER_SQL = _decode_sql("supplier")
DECODE_CUSTOMER_SQL = _decode_sql("customer")
DECODE_ORDERS_SQL = _decode_sql("orders")
DECODE_LINEITEM_SQL = _decode_sql("lineitem")
NATION_ROLES_SQL = (
    f"WITH {dsql.CHECKED_CHANGES_CTE}, d AS ({dsql.decode_select('nation')}) "
    "SELECT r.role, d.seq, CAST(d.weight AS INTEGER) AS weight, d.n_nationkey, d.n_name "
    "FROM d, (VALUES ('supplier'), ('customer')) r(role)"
)
REDELIVERED_LINES_SQL = "SELECT seq, count(*) AS copies FROM change_log GROUP BY seq HAVING count(*) > 1"
LATE_LINES_SQL = (
    "SELECT seq, logged_at, (epoch_us(m) - epoch_us(logged_at)) // 1000000 AS behind_seconds FROM ("
    " SELECT seq, logged_at, max(logged_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m"
    " FROM (SELECT seq, any_value(logged_at) AS logged_at FROM change_log GROUP BY seq) WHERE logged_at IS NOT NULL)"
    f" WHERE epoch_us(m) - epoch_us(logged_at) > {LATE_AFTER_SECONDS * 1_000_000}"
)
