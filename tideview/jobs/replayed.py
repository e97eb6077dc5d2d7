"""Jobs over the tables the change log replays into, and the stores they write.

Writes go to a fresh folder under the cluster's shared checkpoint folder, so a
rerun never reads a half-written earlier run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.functions.text import change_line, row_text, view_line, volume, volume_text
from tideview.jobs.changelog import load, log_path
from tideview.operators.replay import held_counts, previous_change
from tideview.plans import replay as rp
from tideview.plans import shipping
from tideview.schemas import DELETE_KEYS, TABLES, columns
from tideview.session import run_folder, stable_folder
from tideview.sources import changelog as cl
from tideview.sources.tables import read_base_tables

# Layout version of the merge store; a new layout starts a new store.
MERGE_STORE_FORMAT = 2
MANIFEST_DDL = "version int, path string, last_seq long, base_files string, applied_lines string"

VIEW_DDL = "supp_nation string, cust_nation string, l_shipdate date, volume decimal(38,4), cnt bigint"


def _stored_log(spark: SparkSession, folder: str, name: str):
    """The folder's log with its valid changes materialized in a fresh run folder."""
    out = run_folder(spark, name)
    return load(spark, folder, store=out), out


def _store(spark: SparkSession, folder: str, name: str, mode: str = "key"):
    """Replay, quarantine rejects and write the five tables; return the read-back tables."""
    log, out = _stored_log(spark, folder, name)
    cl.rejects(log.parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    rp.write_tables(rp.replay(log, mode), f"{out}/tables")
    return rp.read_tables(spark, f"{out}/tables"), out


def replay_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the log by delete key into five stored tables and report their sizes."""
    tables, _ = _store(spark, folder, "replay")
    return rp.row_counts(tables)


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the replayed tables under their names and list them from the catalog.

    Names are given with their database, so a temporary view of the same name
    neither hides a stored table nor is counted as one.
    """
    log, out = _stored_log(spark, folder, "snapshot")
    tables = rp.replay(log)
    named = {t: f"`{spark.catalog.currentDatabase()}`.{t}" for t in TABLES}
    for t in TABLES:
        tables[t].write.mode("overwrite").option("path", f"{out}/{t}").saveAsTable(named[t])
    listed = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    parts = [
        spark.table(named[t]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit(len(spark.table(named[t]).columns)).alias("column_count"), "row_count"
        )
        for t in TABLES
        if t in listed
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _write_view_csv(view: DataFrame, path: str) -> None:
    (
        view.select(
            "supp_nation",
            "cust_nation",
            F.date_format("l_shipdate", "yyyy-MM-dd").alias("l_shipdate"),
            volume_text("volume").alias("volume"),
            "cnt",
        )
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def _read_view_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VIEW_DDL).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def changelog_shipping_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the log, compute the FRANCE-GERMANY view and export it as CSV with a header."""
    tables, out = _store(spark, folder, "shipping-csv")
    _write_view_csv(shipping.shipping_volume(tables), f"{out}/view_csv")
    return _read_view_csv(spark, f"{out}/view_csv")


def result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the base-snapshot view as CSV with a header and read it back."""
    out = run_folder(spark, "result-csv")
    _write_view_csv(shipping.shipping_volume(read_base_tables(spark, folder)), f"{out}/view_csv")
    return _read_view_csv(spark, f"{out}/view_csv")


def result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed view rendered as ``|supp|cust|date|volume|`` text lines."""
    tables, out = _store(spark, folder, "result-lines")
    view = shipping.shipping_volume(tables)
    lines = view.select(view_line().alias("line"))
    lines.write.mode("overwrite").text(f"{out}/lines")
    return spark.read.text(f"{out}/lines").select(F.col("value").alias("line"))


def custom_join_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The join chain reused on other tables: orders and order value per customer nation."""
    t = rp.replay(_stored_log(spark, folder, "join-chain")[0])
    nations = t["nation"].select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("cust_nation"))
    customers = t["customer"].select("c_custkey", "c_nationkey").join(nations, "c_nationkey")
    orders = t["orders"].select("o_custkey", "o_totalprice").join(
        customers, F.col("o_custkey") == F.col("c_custkey")
    )
    return orders.groupBy("cust_nation").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("decimal(38,2)").alias("total")
    )


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Line items now contributing to each FRANCE-GERMANY group, with their join multiplicity."""
    from tideview.functions.predicates import shipdate_between

    t = rp.replay(_stored_log(spark, folder, "members")[0])
    joined = shipping.joined_items(t, date_filter=shipdate_between())
    keys = ["supp_nation", "cust_nation", "l_shipdate", "l_orderkey", "l_partkey", "l_suppkey",
            "l_linenumber", "l_extendedprice", "l_discount"]
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("joined_rows"))


def shipping_volume_row_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed view when deletes match whole rows and repeated inserts count once."""
    return shipping.shipping_volume(rp.replay(_stored_log(spark, folder, "row-mode")[0], mode="row"))


def shipping_volume_open_bounds_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed view without the first and the last ship day of its range."""
    return shipping.shipping_volume(rp.replay(_stored_log(spark, folder, "open-bounds")[0]), bounds="open")


def apply_lineitem_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Line item changes replayed by (l_orderkey, l_partkey): one row per surviving copy."""
    return rp.replay_table(load(spark, folder), "lineitem").drop("seq")


def apply_lineitem_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Line item changes replayed as a set of whole rows."""
    return rp.replay_table(load(spark, folder), "lineitem", mode="row").drop("seq")


def merged_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """The base line items after the log is merged in by delete key."""
    return rp.merge_into(read_base_tables(spark, folder), load(spark, folder))["lineitem"]


def merge_changelog_into_base(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log into the base snapshot by delete key and store the merged tables.

    The merged tables live in a store kept per input folder.  Each run writes
    a new version folder (the previous one is never modified), quarantines the
    rejected lines it read, and then writes a manifest naming the version and
    the last applied position; that manifest is the commit, so readers see the
    old or the new version whole.  A rerun starts from the last committed
    version and applies only lines after its position.  It starts afresh from the
    base tables when their files changed, or when the lines up to that position
    are no longer those applied (a replaced log, or a line that came late).
    """
    store = stable_folder(spark, f"merged-base-v{MERGE_STORE_FORMAT}", folder)
    last = _last_manifest(spark, f"{store}/manifests")
    log = load(spark, folder)
    raw = log.raw
    base_files = _files_digest(spark, [f"{folder}/base_{t}.parquet" for t in TABLES])
    version = 1 if last is None else last["version"] + 1
    if last and last["base_files"] == base_files and last["applied_lines"] == _lines_digest(raw, last["last_seq"]):
        base, after = rp.read_tables(spark, last["path"]), last["last_seq"]
    else:
        base, after = read_base_tables(spark, folder), None
    if after is not None:
        log = cl.ChangeLog(log.raw.where(F.col("seq") > F.lit(after)))
    out = f"{store}/v{version}"
    log = log.materialize(out)
    cl.rejects(log.parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    rp.write_tables(rp.merge_into(base, log), f"{out}/tables")
    newest = log.valid.agg(F.max("seq").alias("m")).first()["m"]
    last_seq = after if newest is None else max(newest, after or newest)
    spark.createDataFrame(
        [(version, f"{out}/tables", last_seq, base_files, _lines_digest(raw, last_seq))], MANIFEST_DDL
    ).coalesce(1).write.mode("overwrite").json(f"{store}/manifests/v{version}")
    return rp.row_counts(rp.read_tables(spark, f"{out}/tables"))


def _files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files under ``paths``."""
    digests = []
    for path in paths:
        file = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        row = file.distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
        digests.append(f"{row[0]}:{row[1]}")
    return " ".join(digests)


def _lines_digest(raw: DataFrame, last_seq: int | None) -> str:
    """Digest of the log's lines up to a position, redelivered ones counted once."""
    lines = raw.where(F.col("seq") <= F.lit(last_seq)).select("seq", F.xxhash64("seq", "line").alias("hash")).distinct()
    row = lines.agg(F.count(F.lit(1)), F.sum(F.col("hash").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def _last_manifest(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.schema(MANIFEST_DDL).json(f"{path}/*")
    except AnalysisException:
        return None
    row = rows.orderBy(F.desc("version")).first()
    return None if row is None else row.asDict()


def compact_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """An insert-only log of the current table contents, to restart from."""
    log, out = _stored_log(spark, folder, "compact")
    tables = rp.replay(log)
    rp.write_tables(tables, f"{out}/snapshot")
    stored = rp.read_tables(spark, f"{out}/snapshot")
    lines = None
    for t in TABLES:
        part = stored[t].select(F.lit(t).alias("table_name"), change_line("INSERT", t).alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    lines.write.mode("overwrite").parquet(f"{out}/log")
    log.valid.agg(F.max("seq").alias("last_seq")).write.mode("overwrite").json(f"{out}/covered")
    return spark.read.parquet(f"{out}/log")


def effective_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid INSERT with the positions during which its row is present."""
    log, _ = _stored_log(spark, folder, "effective")
    parts = None
    for t in TABLES:
        part = rp.intervals(log, t).select(
            F.lit(t).alias("table_name"), "start_seq", "end_seq", row_text(t).alias("row")
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts.withColumn("row", F.regexp_replace("row", r"\|$", ""))


# --- diagnostics of log well-formedness ---------------------------------------


def _held_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid change of all tables with the rows held before it: by key and identical to its row."""
    out = run_folder(spark, "held")
    cl.keyed_changes(cl.read_change_log(spark, log_path(folder)).select("seq", "line")).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    return held_counts(changes, ["table_name", "key_1", "key_2"], F.col("row"), more=["table_name"])


def duplicate_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """INSERTs whose key is already present; key mode keeps them as extra copies."""
    held = _held_all(spark, folder)
    return held.where((F.col("weight") > 0) & (F.col("present_rows") > 0)).select(
        "seq", "table_name", "present_rows", (F.col("same_rows") > 0).alias("same_row")
    )


def absent_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """DELETEs that find no row with their key."""
    held = _held_all(spark, folder)
    return held.where((F.col("weight") < 0) & (F.col("present_rows") == 0)).select("seq", "table_name")


def delete_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """DELETEs whose key is present but whose row equals none of the present rows."""
    held = _held_all(spark, folder)
    return held.where(
        (F.col("weight") < 0) & (F.col("present_rows") > 0) & (F.col("same_rows") == 0)
    ).select("seq", "table_name", F.col("present_rows").alias("removed_rows"))


def changelog_well_formed(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: inserts, deletes, and the three kinds of change where key and row matching differ."""
    held = _held_all(spark, folder)
    ins = F.col("weight") > 0
    dele = F.col("weight") < 0
    counts = held.groupBy("table_name").agg(
        F.count(F.when(ins, 1)).alias("inserts"),
        F.count(F.when(dele, 1)).alias("deletes"),
        F.count(F.when(ins & (F.col("present_rows") > 0), 1)).alias("repeated_inserts"),
        F.count(F.when(dele & (F.col("present_rows") == 0), 1)).alias("absent_deletes"),
        F.count(F.when(dele & (F.col("present_rows") > 0) & (F.col("same_rows") == 0), 1)).alias("mismatched_deletes"),
    )
    # Every table appears, also one without valid changes.
    names = spark.createDataFrame([(t,) for t in TABLES], "table_name string")
    zero = F.lit(0).cast("long")
    return (
        names.join(counts, "table_name", "left")
        .select(
            "table_name",
            *[F.coalesce(F.col(c), zero).alias(c) for c in
              ("inserts", "deletes", "repeated_inserts", "absent_deletes", "mismatched_deletes")],
        )
        .withColumn(
            "well_formed",
            (F.col("repeated_inserts") == 0) & (F.col("absent_deletes") == 0) & (F.col("mismatched_deletes") == 0),
        )
    )


def foreign_key_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers and customers reinserted with another nation than their previous change."""
    log, _ = _stored_log(spark, folder, "fk-moves")
    parts = []
    for table, key, nation in (("supplier", "s_suppkey", "s_nationkey"), ("customer", "c_custkey", "c_nationkey")):
        changes = log.decoded(table).select("seq", "weight", key, nation)
        prev = previous_change(changes, [key], [nation])
        parts.append(
            prev.where((F.col("weight") > 0) & F.col(f"prev_{nation}").isNotNull() & (F.col(f"prev_{nation}") != F.col(nation)))
            .select(
                "seq",
                F.lit(table).alias("table_name"),
                F.col(key).alias("key"),
                F.col(f"prev_{nation}").alias("old_nationkey"),
                F.col(nation).alias("new_nationkey"),
            )
        )
    return parts[0].unionByName(parts[1])


def price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Line items deleted and reinserted with another price or discount."""
    changes = load(spark, folder).decoded("lineitem").select(
        "seq", "weight", "l_orderkey", "l_partkey", "l_extendedprice", "l_discount"
    )
    prev = previous_change(changes, ["l_orderkey", "l_partkey"], ["weight", "l_extendedprice", "l_discount"])
    changed = (F.col("prev_l_extendedprice") != F.col("l_extendedprice")) | (F.col("prev_l_discount") != F.col("l_discount"))
    return prev.where((F.col("weight") > 0) & (F.col("prev_weight") < 0) & changed).select(
        "seq",
        "l_orderkey",
        "l_partkey",
        volume("prev_l_extendedprice", "prev_l_discount").alias("old_volume"),
        volume().alias("new_volume"),
    )




# --- the same results stated in SQL over the stored tables ----------------------


def _counts_sql(names: dict[str, str], with_columns: bool = False) -> str:
    parts = []
    for label, table in names.items():
        extra = f", CAST({len(columns(table))} AS INTEGER) AS column_count" if with_columns else ""
        parts.append(f"SELECT '{label}' AS table_name{extra}, count(*) AS row_count FROM {table}")
    return " UNION ALL ".join(parts)


_VIEW = shipping.shipping_sql()
REPLAY_CHANGELOG_SQL = dsql.over_replayed(_counts_sql({t: t for t in TABLES}))
SNAPSHOT_WRITE_SQL = dsql.over_replayed(_counts_sql({t: t for t in TABLES}, with_columns=True))
CHANGELOG_SHIPPING_CSV_SQL = dsql.over_replayed(_VIEW)
SHIPPING_VOLUME_OPEN_BOUNDS_REPLAYED_SQL = dsql.over_replayed(shipping.shipping_sql(bounds="open"))
RESULT_CSV_SQL = dsql.over_base(_VIEW)
RESULT_LINES_SQL = dsql.over_replayed(
    "SELECT '|' || supp_nation || '|' || cust_nation || '|' || strftime(l_shipdate, '%Y-%m-%d') || '|' "
    f"|| CAST(volume AS VARCHAR) || '|' AS line FROM ({_VIEW})"
)
CUSTOM_JOIN_CHAIN_SQL = dsql.over_replayed(
    "SELECT n.n_name AS cust_nation, count(*) AS orders, CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total "
    "FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey "
    "GROUP BY n.n_name"
)
GROUP_MEMBERS_SQL = dsql.over_replayed(
    f"SELECT supp_nation, cust_nation, l_shipdate, l_orderkey, l_partkey, l_suppkey, l_linenumber, l_extendedprice, "
    f"l_discount, count(*) AS joined_rows FROM ({shipping.JOINED_ROWS_SQL}) "
    "WHERE supp_nation IN ('FRANCE', 'GERMANY') AND cust_nation IN ('FRANCE', 'GERMANY') "
    "AND supp_nation <> cust_nation AND l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31' GROUP BY ALL"
)
SHIPPING_VOLUME_ROW_MODE_SQL = dsql.over_row_mode(_VIEW)
APPLY_BY_KEY_SQL = dsql.replayed_sql("lineitem")
APPLY_BY_ROW_SQL = dsql.over_row_mode("SELECT * FROM lineitem")


def _merged_sql(table: str) -> str:
    keys = DELETE_KEYS[table]
    match = " AND ".join(f"d.{k} = b.{k}" for k in keys)
    cols = ", ".join(columns(table))
    return (
        f"SELECT {cols} FROM base_{table} b WHERE NOT EXISTS "
        f"(SELECT 1 FROM d_{table} d WHERE d.weight = -1 AND {match}) "
        f"UNION ALL SELECT {cols} FROM {table}"
    )


MERGED_LINEITEM_SQL = dsql.over_replayed(_merged_sql("lineitem"))
MERGE_CHANGELOG_INTO_BASE_SQL = dsql.over_replayed(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({_merged_sql(t)})" for t in TABLES)
)
COMPACT_CHANGELOG_SQL = dsql.over_replayed(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, 'INSERT|{t}|' || {dsql.render_sql(t)} AS line FROM {t}" for t in TABLES)
)


def _effective_sql(table: str) -> str:
    keys = DELETE_KEYS[table]
    match = " AND ".join(f"d.{k} = i.{k}" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, i.seq AS start_seq, "
        f"(SELECT min(d.seq) FROM d_{table} d WHERE d.weight = -1 AND {match} AND d.seq > i.seq) AS end_seq, "
        f"regexp_replace({dsql.render_sql(table, 'i')}, '\\|$', '') AS row FROM d_{table} i WHERE i.weight = 1"
    )


EFFECTIVE_CHANGES_SQL = dsql.over_replayed(" UNION ALL ".join(_effective_sql(t) for t in TABLES))
DUPLICATE_INSERTS_SQL = (
    f"WITH {dsql.HELD_BEFORE_CTE} SELECT seq, table_name, present_rows, same_rows > 0 AS same_row "
    "FROM held WHERE weight = 1 AND present_rows > 0"
)
ABSENT_DELETES_SQL = f"WITH {dsql.HELD_BEFORE_CTE} SELECT seq, table_name FROM held WHERE weight = -1 AND present_rows = 0"
DELETE_MISMATCHES_SQL = (
    f"WITH {dsql.HELD_BEFORE_CTE} SELECT seq, table_name, present_rows AS removed_rows "
    "FROM held WHERE weight = -1 AND present_rows > 0 AND same_rows = 0"
)
CHANGELOG_WELL_FORMED_SQL = (
    f"WITH {dsql.HELD_BEFORE_CTE}, names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{t}')" for t in TABLES)
    + ") v(table_name)), agg AS (SELECT table_name, "
    "count(*) FILTER (WHERE weight = 1) AS inserts, count(*) FILTER (WHERE weight = -1) AS deletes, "
    "count(*) FILTER (WHERE weight = 1 AND present_rows > 0) AS repeated_inserts, "
    "count(*) FILTER (WHERE weight = -1 AND present_rows = 0) AS absent_deletes, "
    "count(*) FILTER (WHERE weight = -1 AND present_rows > 0 AND same_rows = 0) AS mismatched_deletes "
    "FROM held GROUP BY table_name) "
    "SELECT n.table_name, coalesce(inserts, 0) AS inserts, coalesce(deletes, 0) AS deletes, "
    "coalesce(repeated_inserts, 0) AS repeated_inserts, coalesce(absent_deletes, 0) AS absent_deletes, "
    "coalesce(mismatched_deletes, 0) AS mismatched_deletes, "
    "coalesce(repeated_inserts, 0) + coalesce(absent_deletes, 0) + coalesce(mismatched_deletes, 0) = 0 AS well_formed "
    "FROM names n LEFT JOIN agg USING (table_name)"
)
FOREIGN_KEY_MOVES_SQL = dsql.over_replayed(
    " UNION ALL ".join(
        f"SELECT seq, '{t}' AS table_name, {k} AS key, old_nationkey, {n} AS new_nationkey FROM ("
        f"SELECT seq, weight, {k}, {n}, lag({n}) OVER (PARTITION BY {k} ORDER BY seq) AS old_nationkey FROM d_{t}) "
        f"WHERE weight = 1 AND old_nationkey IS NOT NULL AND old_nationkey <> {n}"
        for t, k, n in (("supplier", "s_suppkey", "s_nationkey"), ("customer", "c_custkey", "c_nationkey"))
    )
)
PRICE_CORRECTIONS_SQL = dsql.over_replayed(
    "SELECT seq, l_orderkey, l_partkey, CAST(pp * (1 - pd) AS DECIMAL(38,4)) AS old_volume, "
    "CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,4)) AS new_volume FROM ("
    "SELECT *, lag(weight) OVER w AS pw, lag(l_extendedprice) OVER w AS pp, lag(l_discount) OVER w AS pd "
    "FROM d_lineitem WINDOW w AS (PARTITION BY l_orderkey, l_partkey ORDER BY seq)) "
    "WHERE weight = 1 AND pw = -1 AND (pp <> l_extendedprice OR pd <> l_discount)"
)
