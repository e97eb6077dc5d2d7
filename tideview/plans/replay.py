"""Replaying the change log into the five typed tables.

Key mode is the default: INSERT appends (even a repeated row or key) and
DELETE removes every present row with its delete key.  Row mode treats each
table as a set of whole rows.  Both are computed in closed form (see
``tideview.operators.replay``), so the result does not depend on how the log
was split into files or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.operators.replay import apply_by_key, apply_by_row, key_intervals
from tideview.schemas import DELETE_KEYS, TABLES, columns
from tideview.sources.changelog import ChangeLog
from tideview.sources.tables import read_table


def replay_table(log: ChangeLog, table: str, mode: str = "key", as_of: int | None = None) -> DataFrame:
    """One table after replay, typed, with the ``seq`` that inserted each row."""
    changes = log.decoded(table)
    if mode == "key":
        rows = apply_by_key(changes, DELETE_KEYS[table], as_of=as_of)
    elif mode == "row":
        if as_of is not None:
            changes = changes.where(F.col("seq") <= F.lit(as_of))
        rows = apply_by_row(changes, columns(table))
    else:
        raise ValueError(f"mode must be 'key' or 'row', not {mode!r}")
    return rows.select("seq", *columns(table))


def replay(log: ChangeLog, mode: str = "key", as_of: int | None = None) -> dict[str, DataFrame]:
    """All five tables after replay, typed, without the position column."""
    return {t: replay_table(log, t, mode, as_of).select(*columns(t)) for t in TABLES}


def merge_into(base: dict[str, DataFrame], log: ChangeLog) -> dict[str, DataFrame]:
    """Base snapshot rows followed by the log, replayed by delete key.

    Base rows sit before every log position, so a logged DELETE of their key
    removes them and nothing else can.
    """
    merged = {}
    for t in TABLES:
        keys = DELETE_KEYS[t]
        changes = log.decoded(t)
        deleted_keys = changes.where(F.col("weight") < 0).select(*keys).distinct()
        survivors_log = apply_by_key(changes, keys).select(*columns(t))
        survivors_base = base[t].select(*columns(t)).join(deleted_keys, on=keys, how="left_anti")
        merged[t] = survivors_base.unionByName(survivors_log)
    return merged


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, copies counted, 0 for an empty one."""
    parts = [
        tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Store each table as Parquet under ``folder/<table>``, replacing earlier files."""
    for t, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{t}")


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, f"{folder}/{t}", t) for t in TABLES}


def intervals(log: ChangeLog, table: str) -> DataFrame:
    """Every valid INSERT of a table with the positions during which it is present."""
    return key_intervals(log.decoded(table), DELETE_KEYS[table])
