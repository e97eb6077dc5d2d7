"""Jobs that bring tables already built in line with the log, by changing only what differs.

``catch_up_changelog`` reduces a log to its net difference from stored tables.
``reapply_repaired_lines`` repairs quarantined lines and corrects the keys they touch.
Rows are compared as their log text, so text compares exactly and a null comment equals
an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions import duckdb_sql as dsql
from tideview.functions.text import value_text
from tideview.jobs.changelog import load
from tideview.operators.replay import apply_by_key
from tideview.operators.scan import number_rows
from tideview.plans import replay as rp
from tideview.schemas import DELETE_KEYS, TABLES, WIRE_SCHEMAS, columns
from tideview.session import run_folder
from tideview.sources import changelog as cl
from tideview.sources.tables import read_base_tables, read_table

# Ranges of the hash order in which a written log is numbered.
NUMBERING_RANGES = 1 << 12
# Inserts and deletes of a table are looked up apart, so they are stored apart.
BY_WEIGHT = ("table_name", "weight")


def _fields(table: str) -> Column:
    """A typed row as its text fields in wire order."""
    return F.array(*[value_text(name, kind) for name, kind in WIRE_SCHEMAS[table]])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def copies_before_and_after(base: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Copies of each distinct row before and after the log, for the keys that it changes.

    A key that the log never deletes keeps its stored rows, so these are left out on both
    sides and only its new rows are counted.
    """
    keys = DELETE_KEYS[table]
    deleted = changes.where(F.col("weight") < 0).select(*keys).distinct()
    side = lambda rows, before: rows.select(*keys, _fields(table).alias("fields"), F.lit(before).alias("b"), F.lit(1 - before).alias("a"))
    both = side(base.join(deleted, keys, "left_semi"), 1).unionByName(side(apply_by_key(changes, keys), 0))
    return both.groupBy(*keys, "fields").agg(F.sum("b").alias("before"), F.sum("a").alias("after"))


def net_changes(copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fewest key deletes and inserts that lead from the rows before to those after.

    A key that lost nothing only gets its new copies.  Any other key is deleted, once for each
    distinct row it had, and all its rows from after are inserted.
    """
    keys = list(keys)
    lost = copies.where("before > after").select(*keys).distinct().withColumn("lost", F.lit(True))
    marked = copies.join(lost, keys, "left").withColumn("lost", F.coalesce("lost", F.lit(False)))
    deleted = F.when(F.col("lost") & (F.col("before") > 0), 1).otherwise(0).cast("long")
    added = F.when(F.col("lost"), F.col("after")).otherwise(F.col("after") - F.col("before"))
    # Both counts of a row come from one pass over the copies.
    counts = marked.select("fields", deleted.alias("DELETE"), added.alias("INSERT")).unpivot(["fields"], ["DELETE", "INSERT"], "op", "n")
    return counts.where("n > 0").select("op", "fields", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))


def catch_up_log(base: dict[str, DataFrame], log: cl.ChangeLog, folder: str) -> DataFrame:
    """The net difference that ``log`` makes to ``base``, as changes numbered from 1.

    All deletes come first.  Applied by delete key to any copy of ``base``, the changes give
    the same tables as the whole log.  Counted rows are stored in ``folder``.
    """
    parts = []
    for t in TABLES:
        copies_before_and_after(base[t], log.decoded(t), t).write.parquet(f"{folder}/copies/{t}")
        copies = base[t].sparkSession.read.parquet(f"{folder}/copies/{t}")
        parts.append(net_changes(copies, DELETE_KEYS[t]).withColumn("table_name", F.lit(t)))
    changes = _union(parts).withColumn("place", F.xxhash64("table_name", "fields", "copy"))
    width = (1 << 64) // NUMBERING_RANGES
    bucket = F.struct("op", F.floor(F.col("place") / F.lit(float(width))).cast("long"))
    numbered = number_rows(changes, bucket, ["op", "place", "table_name", "fields", "copy"], out="seq")
    return numbered.select("seq", "op", "table_name", "fields")


def catch_up_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """A short log that brings any copy of the base tables up to date, written and read back."""
    out = run_folder(spark, "catch-up")
    catch_up_log(read_base_tables(spark, folder), load(spark, folder, store=out, parts=BY_WEIGHT), out).write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


# --- repairing quarantined lines --------------------------------------------------


def capital_op(parsed: DataFrame) -> DataFrame:
    """Write the operation in capitals (ASCII letters only)."""
    small = "abcdefghijklmnopqrstuvwxyz"
    return parsed.withColumn("op", F.translate("op", small, small.upper()))


def padded_dates(parsed: DataFrame) -> DataFrame:
    """Give one-digit months and days in date fields their leading zero."""
    dated = F.array().cast("array<int>")
    for t, schema in WIRE_SCHEMAS.items():
        places = [F.lit(k) for k, (_, kind) in enumerate(schema) if kind == "date"]
        if places:
            dated = F.when(F.col("table_name") == t, F.array(*places)).otherwise(dated)
    month = lambda text: F.regexp_replace(text, r"^([0-9]{4})-([0-9]-[0-9]{1,2})\z", "$1-0$2")
    day = lambda text: F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2})-([0-9])\z", "$1-0$2")
    padded = F.transform("fields", lambda text, k: F.when(F.array_contains("dated", k), day(month(text))).otherwise(text))
    return parsed.withColumn("dated", dated).withColumn("fields", padded).drop("dated")


Rule = Callable[[DataFrame], DataFrame]
REPAIRS: tuple[Rule, ...] = (capital_op, padded_dates)


def reapply_repaired(
    spark: SparkSession, log: cl.ChangeLog, built: str, out: str, rules: Sequence[Rule] = REPAIRS
) -> DataFrame:
    """Correct the tables under ``built`` by the quarantined lines that ``rules`` repair.

    ``built`` holds ``tables`` and ``quarantine`` as replaying ``log`` left them.  A repaired line
    counts at its own position, so only the rows of its key can change: these are
    replayed again, all others are taken over.  ``out`` gets the corrected ``tables``, the
    ``quarantine`` that is left, and the ``repaired`` lines.  Returns per table how many
    lines were repaired and how many rows came and went.
    """
    quarantine = spark.read.parquet(f"{built}/quarantine")
    parsed = cl.parse(quarantine)
    for rule in rules:
        parsed = rule(parsed)
    cl.valid_changes(parsed).write.parquet(f"{out}/repaired")
    repaired = spark.read.parquet(f"{out}/repaired")
    quarantine.join(repaired.select("seq"), "seq", "left_anti").write.parquet(f"{out}/quarantine")

    before, counts = rp.read_tables(spark, f"{built}/tables"), []
    for t in TABLES:
        keys, new = DELETE_KEYS[t], cl.decode(repaired, t)
        touched = new.select(*keys).distinct()
        changes = log.decoded(t).join(touched, keys, "left_semi").select(*new.columns).unionByName(new)
        apply_by_key(changes, keys).select(*columns(t)).write.parquet(f"{out}/replayed/{t}")
        replayed = read_table(spark, f"{out}/replayed/{t}", t)
        others = before[t].join(touched, keys, "left_anti").select(*columns(t))
        others.unionByName(replayed).write.parquet(f"{out}/tables/{t}")
        weighted = lambda rows, w: rows.select(_fields(t).alias("fields"), F.lit(w).alias("w"))
        moved = weighted(replayed, 1).unionByName(weighted(before[t].join(touched, keys, "left_semi"), -1))
        moved = moved.groupBy("fields").agg(F.sum("w").alias("n"))
        zero, n = F.lit(0).cast("long"), F.col("n")
        counts += [
            moved.select(F.lit(t).alias("table_name"), zero.alias("repaired"), F.greatest(n, zero).alias("added"), F.greatest(-n, zero).alias("removed")),
            new.select(F.lit(t).alias("table_name"), F.lit(1).cast("long").alias("repaired"), zero.alias("added"), zero.alias("removed")),
            # A table without any change has a row too.
            spark.createDataFrame([(t, 0, 0, 0)], "table_name string, repaired long, added long, removed long"),
        ]
    return _union(counts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("repaired", "added", "removed")])


def reapply_repaired_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the log, then repair quarantined lines and correct the stored tables by them."""
    out = run_folder(spark, "repair")
    log = load(spark, folder, store=out, parts=BY_WEIGHT, keep_rejected=True)
    cl.rejects(cl.parsed_positions(log.rejected)).write.parquet(f"{out}/built/quarantine")
    rp.write_tables(rp.replay(log), f"{out}/built/tables")
    return reapply_repaired(spark, log, f"{out}/built", f"{out}/corrected")


# --- the same results stated in SQL over the stored tables ----------------------


def _net_sql(table: str) -> str:
    """Changes of one table between all its rows before and after the log."""
    keys = ", ".join(DELETE_KEYS[table])
    counted = lambda rows: f"SELECT {keys}, {dsql.fields_sql(table)} AS fields, count(*) AS n FROM ({rows}) GROUP BY ALL"
    return (
        f"SELECT unnest(CASE WHEN lost THEN list_concat(CASE WHEN b > 0 THEN ['DELETE'] ELSE [] END, list_transform(range(a), lambda x: 'INSERT')) "
        f"ELSE list_transform(range(a - b), lambda x: 'INSERT') END) AS op, '{table}' AS table_name, fields FROM ("
        f"SELECT fields, coalesce(old.n, 0) AS b, coalesce(new.n, 0) AS a, bool_or(coalesce(old.n, 0) > coalesce(new.n, 0)) OVER (PARTITION BY {keys}) AS lost "
        f"FROM ({counted(f'SELECT * FROM base_{table}')}) old FULL JOIN ({counted(dsql.after_log_sql(table))}) new USING ({keys}, fields))"
    )


# Without seq, as the order of the changes is open.
CATCH_UP_CHANGES_SQL = dsql.over_replayed(" UNION ALL ".join(_net_sql(t) for t in TABLES))
