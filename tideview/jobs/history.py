"""Jobs over the shipping view's history along the change log.

``V(p)`` is the view over the key-mode replay of the valid changes at
positions up to ``p``.  The per-position steps of the view are computed once
per run and stored, then each job reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.jobs.changelog import load
from tideview.plans import history as hv
from tideview.session import run_folder
from tideview.sources.changelog import ChangeLog

REFERENCED_TABLES = ["nation", "supplier", "customer", "orders"]


def stored_steps(spark: SparkSession, folder: str, name: str) -> tuple[ChangeLog, DataFrame]:
    """The log (materialized) and the view's per-position steps, written once."""
    out = run_folder(spark, name)
    log = load(spark, folder, store=out)
    hv.view_steps(hv.joined_intervals(log)).write.mode("overwrite").parquet(f"{out}/steps")
    return log, spark.read.parquet(f"{out}/steps")


def running_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's new totals after every change that alters it, including a final zero."""
    _, steps = stored_steps(spark, folder, "running-volume")
    return hv.running_totals(steps)


def late_reference(spark: SparkSession, folder: str) -> DataFrame:
    """View changes when a referenced row arrives (late or again) and releases waiting items."""
    log, steps = stored_steps(spark, folder, "late-reference")
    return hv.changes_caused_by(steps, log.ops(), "INSERT", REFERENCED_TABLES)


def cascade_retraction(spark: SparkSession, folder: str) -> DataFrame:
    """View changes when a referenced row is deleted and everything built on it is retracted."""
    log, steps = stored_steps(spark, folder, "cascade")
    return hv.changes_caused_by(steps, log.ops(), "DELETE", REFERENCED_TABLES)


def fact_retraction(spark: SparkSession, folder: str) -> DataFrame:
    """View changes when a line item is deleted: only its own contribution is retracted."""
    log, steps = stored_steps(spark, folder, "fact-retraction")
    return hv.changes_caused_by(steps, log.ops(), "DELETE", ["lineitem"])


def shipping_volume_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The view as it stood at the middle valid position of the log."""
    log, steps = stored_steps(spark, folder, "as-of")
    p = hv.valid_position(log, 1, 2)
    return hv.view_as_of(steps, p if p is not None else -1)


def view_at_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The view before the first valid change, at 19 evenly ranked positions, and after the last."""
    log, steps = stored_steps(spark, folder, "at-positions")
    marks = hv.valid_positions(log, 20)
    return hv.view_at_each(steps, [marks[0] - 1, *marks[1:-1], marks[-1] + 1] if marks else [])


def view_delta_between(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the view between the first- and third-quarter valid positions."""
    log, steps = stored_steps(spark, folder, "delta-between")
    a = hv.valid_position(log, 1, 4)
    b = hv.valid_position(log, 3, 4)
    if a is None:
        return steps.limit(0).select(*hv.GROUP, "volume", "cnt")
    return hv.view_change_between(steps, a, b)
