"""Jobs that keep tables and views current from the streamed log.

Each job streams ``change_log*.parquet`` from the folder with ``Trigger.AvailableNow``
through a ``ViewMaintainer``, then returns what the maintainer serves once every line
is processed.  State stays under the shared checkpoint folder: a job that was stopped,
or that runs again after more files arrived, goes on where it was.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.functions.text import view_line
from tideview.jobs.changelog import load
from tideview.jobs.checks import waiting
from tideview.operators.scan import number_rows
from tideview.plans import shipping
from tideview.plans.defined_view import DefinedView
from tideview.plans.waiting import CHAINS, waiting_changes
from tideview.schemas import TABLES, columns
from tideview.session import run_folder, stable_folder
from tideview.sources.changelog import parse, valid_changes
from tideview.sources.tables import read_base_tables
from tideview.streaming.changefeed import ViewMaintainer, follow_text_log, row_counts, stream_change_log

EPOCHS = 5
LOG_FILES = "change_log*.parquet"


def state_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job keeps its state for the log in ``folder``.

    The first log file is part of the name: if it was replaced, so was the log, and the
    job starts afresh.
    """
    # One row per file: as binary files they are listed, and their content isn't read.
    file = spark.read.format("binaryFile").load(f"{folder}/{LOG_FILES}").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    first = file.groupBy().agg(F.min(F.struct("*")).cast("string")).first()[0]
    return stable_folder(spark, name, f"{folder} {first}")


def _streamed(spark: SparkSession, folder: str, name: str, serve_as: str | None = None, base: bool = False, **kept) -> ViewMaintainer:
    """Stream the log through a maintainer that keeps only what the job returns."""
    maintainer = ViewMaintainer(spark, state_folder(spark, folder, name), **kept)
    if base:
        maintainer.seed(read_base_tables(spark, folder))
    stream_change_log(spark, folder, maintainer, LOG_FILES, serve_as=serve_as)
    return maintainer


# Name under which the streamed view is served to SQL users of the session.
SERVED_VIEW = "shipping_volume_current"


def stream_shipping_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The FRANCE-GERMANY view maintained incrementally while the log streams in.

    Each committed view is also served as the temporary view
    ``shipping_volume_current``, so SQL users read the current state.
    """
    return _streamed(spark, folder, "stream-view", serve_as=SERVED_VIEW).view()


def stream_table_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five tables maintained from the stream."""
    return row_counts(_streamed(spark, folder, "stream-tables", keep_view=False).tables())


def stream_lineitem_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line item table kept current by appends and key deletes."""
    return _streamed(spark, folder, "stream-lineitem", tables=("lineitem",), keep_view=False).tables()["lineitem"].select(*columns("lineitem"))


def stream_waiting_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Line items still waiting for a missing referenced row after the stream."""
    tables = _streamed(spark, folder, "stream-waiting", keep_view=False).tables()
    return waiting({t: tables[t].select(*columns(t)) for t in TABLES})


def stream_changelog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines quarantined continuously, each position once."""
    return _streamed(spark, folder, "stream-rejects", tables=(), keep_view=False).quarantine()


def stream_running_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The per-change history of each group, kept while the log streams in."""
    return _streamed(spark, folder, "stream-history", keep_history=True).history()


def epoch_bounds(valid_seqs: DataFrame, epochs: int = EPOCHS) -> list[int]:
    """The last valid seq of each epoch: epoch k holds positions floor(k*n/E) .. floor((k+1)*n/E)-1."""
    n = valid_seqs.count()
    if n == 0:
        return []
    lasts = [((k + 1) * n) // epochs - 1 for k in range(epochs)]
    numbered = number_rows(valid_seqs, F.floor(F.col("seq") / F.lit(1 << 20)).cast("long"), [F.col("seq")], start=0)
    found = {
        int(r["position"]): int(r["seq"])
        for r in numbered.where(F.col("position").isin(*[p for p in lasts if p >= 0])).collect()
    }
    return [found.get(p, -1) for p in lasts]


def epoch_views(spark: SparkSession, folder: str) -> DataFrame:
    """The view after each of five epochs, each derived from the previous view and the epoch's changes."""
    out = run_folder(spark, "epochs")
    raw = load(spark, folder).raw.select("seq", "line")
    # Copies of a line are alike, so only the positions of valid ones meet.
    valid_changes(parse(raw)).select("seq").distinct().write.parquet(f"{out}/positions")
    bounds = epoch_bounds(spark.read.parquet(f"{out}/positions"))
    maintainer = ViewMaintainer(spark, f"{out}/maintained")
    previous, views = None, []
    for k, last in enumerate(bounds):
        lo = F.lit(True) if previous is None else F.col("seq") > F.lit(previous)
        maintainer.apply(raw.where(lo & (F.col("seq") <= F.lit(last))), k)
        # Each committed version keeps its view; the epoch reads it there.
        views.append(maintainer.view().where(F.col("cnt") > 0).withColumn("epoch", F.lit(k)))
        previous = last
    if not views:
        return spark.createDataFrame(
            [], "epoch int, supp_nation string, cust_nation string, l_shipdate date, volume decimal(38,4), cnt bigint"
        )
    out_df = views[0]
    for v in views[1:]:
        out_df = out_df.unionByName(v)
    return out_df.select(F.col("epoch").cast("int"), "supp_nation", "cust_nation", "l_shipdate", "volume", "cnt")


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed view's change feed: new totals of every group each micro-batch touched."""
    feed = _streamed(spark, folder, "stream-feed").feed()
    return feed.select(F.col("batch").cast("long"), "supp_nation", "cust_nation", "l_shipdate", "volume", "cnt")


def stream_view_from_base(spark: SparkSession, folder: str) -> DataFrame:
    """The view kept from the stored base tables on, with the log streamed on top of them.

    The temporary view ``shipping_volume_current`` shows the base tables' view before the first change.
    """
    return _streamed(spark, folder, "stream-from-base", serve_as=SERVED_VIEW, base=True).view()


# Views given as definitions: sales within one nation, and open orders by market.
LOCAL_VOLUME = DefinedView(
    name="local_volume",
    tables={"n": "nation", "s": "supplier", "c": "customer", "o": "orders", "l": "lineitem"},
    joins=[
        ("l.l_suppkey", "s.s_suppkey"), ("l.l_orderkey", "o.o_orderkey"), ("o.o_custkey", "c.c_custkey"),
        ("s.s_nationkey", "n.n_nationkey"), ("c.c_nationkey", "s.s_nationkey"),
    ],
    groups={"group_1": "n.n_name", "group_2": "l.l_shipmode"},
    measure="l.l_extendedprice * (1 - l.l_discount)",
)
OPEN_ORDERS = DefinedView(
    name="open_orders",
    tables={"c": "customer", "o": "orders"},
    joins=[("o.o_custkey", "c.c_custkey")],
    groups={"group_1": "c.c_mktsegment", "group_2": "o.o_orderpriority"},
    measure="o.o_totalprice",
    where="o.o_orderstatus = 'O'",
)


def stream_defined_views(spark: SparkSession, folder: str, views: tuple[DefinedView, ...] = (LOCAL_VOLUME, OPEN_ORDERS)) -> DataFrame:
    """Several views with the same group columns, kept from one stream and one stored state."""
    name = "stream-defined-" + "-".join(v.name for v in views)
    maintainer, out = _streamed(spark, folder, name, views=list(views)), None
    for view in views:
        rows = maintainer.current(view.name).select(F.lit(view.name).alias("view_name"), *view.groups, "total", "cnt")
        out = rows if out is None else out.unionByName(rows)
    return out


JOINED_ROW = {
    "l_orderkey": "l.l_orderkey", "l_partkey": "l.l_partkey", "l_linenumber": "l.l_linenumber", "l_suppkey": "l.l_suppkey",
    "o_custkey": "o.o_custkey", "supp_nation": "n1.n_name", "cust_nation": "n2.n_name", "l_shipdate": "l.l_shipdate",
    "l_extendedprice": "l.l_extendedprice", "l_discount": "l.l_discount",
}


def stream_joined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Signed changes of the whole shipping join by log position, for tables that follow it."""
    join = shipping.shipping_view()
    view = DefinedView("joined", join.tables, join.joins, JOINED_ROW, positions=True)
    changes = view.totals(_streamed(spark, folder, "stream-joined", views=[view]).changes_of("joined"))
    return changes.where("cnt <> 0").select(F.col("at").alias("seq"), F.col("cnt").alias("weight"), *JOINED_ROW)


def stream_group_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes and distinct counts per supplier and customer nation, kept under inserts and deletes.

    The stream keeps how often each combination of values is joined.  A value counts as
    long as one of its combinations is left, so a delete can bring back an earlier extreme.
    """
    join = shipping.shipping_view()
    values = {k: JOINED_ROW[k] for k in ("supp_nation", "cust_nation", "l_shipdate", "l_suppkey", "o_custkey", "l_orderkey")}
    volume = f"cast({join.measure} as decimal(38,4))"
    view = DefinedView("values", join.tables, join.joins, values | {"volume": volume})
    held = _streamed(spark, folder, "stream-statistics", views=[view]).current("values")
    return held.groupBy("supp_nation", "cust_nation").agg(
        F.min("l_shipdate").alias("first_ship"), F.max("l_shipdate").alias("last_ship"),
        F.min("volume").alias("min_volume"), F.max("volume").alias("max_volume"),
        F.countDistinct("l_suppkey").alias("suppliers"), F.countDistinct("o_custkey").alias("customers"), F.countDistinct("l_orderkey").alias("orders"),
    )


def stream_item_releases(spark: SparkSession, folder: str) -> DataFrame:
    """When each line item starts to wait for a missing referenced row, and when that ends."""
    maintainer = _streamed(spark, folder, "stream-releases", views=[CHAINS])
    return waiting_changes(maintainer.table_changes("lineitem"), maintainer.changes_of("chains"))


def print_updates(updates: DataFrame, batch_id: int, out=None) -> None:
    """Print a micro-batch's updates in log order, one line each."""
    for row in updates.orderBy("seq", *shipping.GROUP_COLUMNS).select(view_line().alias("line")).toLocalIterator():
        print(row["line"], file=out or sys.stdout)


def text_log_updates(spark: SparkSession, path: str, state: str, publish=print_updates) -> DataFrame:
    """Follow the text log files in ``path`` up to the last one there and return all updates so far.

    Each update of the view is published as soon as its micro-batch is stored, and
    returned as its log position and line.  For a log without an end, keep the query of
    ``follow_text_log`` running.
    """
    maintainer = ViewMaintainer(spark, state, keep_history=True)
    query = follow_text_log(spark, path, maintainer, publish)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return maintainer.history().select(F.col("seq").alias("position"), view_line().alias("line"))


# --- the same results stated in SQL over the stored tables ----------------------

_REFERENCES = "JOIN supplier ON l_suppkey = s_suppkey JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey "
STREAM_DEFINED_VIEWS_SQL = dsql.over_replayed(
    "SELECT 'local_volume' AS view_name, n_name AS group_1, l_shipmode AS group_2, "
    "CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS total, count(*) AS cnt "
    f"FROM lineitem {_REFERENCES} JOIN nation ON s_nationkey = n_nationkey WHERE c_nationkey = s_nationkey GROUP BY ALL UNION ALL "
    "SELECT 'open_orders', c_mktsegment, o_orderpriority, CAST(sum(o_totalprice) AS DECIMAL(38,4)), count(*) "
    "FROM orders JOIN customer ON o_custkey = c_custkey WHERE o_orderstatus = 'O' GROUP BY ALL"
)


STREAM_GROUP_STATISTICS_SQL = dsql.over_replayed(
    "SELECT a.n_name AS supp_nation, b.n_name AS cust_nation, min(l_shipdate) AS first_ship, max(l_shipdate) AS last_ship, "
    "CAST(min(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS min_volume, "
    "CAST(max(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS max_volume, "
    "count(DISTINCT l_suppkey) AS suppliers, count(DISTINCT o_custkey) AS customers, count(DISTINCT l_orderkey) AS orders "
    f"FROM lineitem {_REFERENCES} JOIN nation a ON s_nationkey = a.n_nationkey JOIN nation b ON c_nationkey = b.n_nationkey GROUP BY ALL"
)


STREAM_VIEW_FROM_BASE_SQL = dsql.over_replayed(
    "SELECT * FROM (WITH " + ", ".join(f"after_{t} AS ({dsql.after_log_sql(t)})" for t in TABLES) + ", "
    + ", ".join(f"{t} AS (SELECT * FROM after_{t})" for t in TABLES) + f" {shipping.shipping_sql()})"
)
