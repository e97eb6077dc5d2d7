"""Applying decoded changes to tables, without replaying them one by one.

Key mode (a DELETE removes every present row with its key; an INSERT always
appends) has a closed form that does not depend on arrival order: an inserted
row survives exactly when no DELETE of its key comes later.  So a snapshot is
one partial aggregate (last delete per key) and one many-to-one join.

The same rule gives every inserted row the interval of positions during which
it is present, ``[start_seq, end_seq)``, where ``end_seq`` is the first later
DELETE of its key.  Intervals turn any log -- repeated inserts, deletes of
absent keys, deletes that differ in free text -- into paired, effective
inserts and deletes, which is what the weighted joins need.

Row mode (set semantics: INSERT adds an identical row only when absent, DELETE
removes the identical row) keeps a row exactly when its last change is an
INSERT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideview.operators.scan import DEFAULT_BUCKET_WIDTH, frequent_keys, prefix_sums

# Changes that one task sorts by key: few enough to stay in memory also on small executors.
CHANGES_PER_TASK = 1 << 17


def last_deletes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the position of its last DELETE (partial aggregate, skew-safe)."""
    return changes.where(F.col("weight") < 0).groupBy(*keys).agg(F.max("seq").alias("_last_delete"))


def apply_by_key(changes: DataFrame, keys: Sequence[str], as_of: int | None = None) -> DataFrame:
    """Rows present after key-mode replay, one row per copy, with their ``seq``.

    ``changes`` holds decoded changes (``seq``, ``weight`` and typed columns).
    With ``as_of``, only changes at positions up to it are applied.
    """
    if as_of is not None:
        changes = changes.where(F.col("seq") <= F.lit(as_of))
    inserts = changes.where(F.col("weight") > 0)
    return (
        inserts.join(last_deletes(changes, keys), on=list(keys), how="left")
        .where(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete")))
        .drop("_last_delete")
    )


def apply_by_row(changes: DataFrame, row_columns: Sequence[str]) -> DataFrame:
    """Rows present after set-semantics replay: those whose last change is an INSERT.

    Grouping by the whole row is a partial aggregate, so many copies of one
    row are combined map-side.
    """
    cols = list(row_columns)
    return (
        changes.groupBy(*cols)
        .agg(F.max_by("weight", "seq").alias("_last_weight"), F.max("seq").alias("seq"))
        .where(F.col("_last_weight") > 0)
        .drop("_last_weight")
    )


def key_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Every INSERT with ``start_seq`` (its own position) and ``end_seq``.

    ``end_seq`` is the position of the first later DELETE with the same key,
    or null while the row is still present.  The n-th DELETE of a key ends
    exactly the inserts that come after its (n-1)-th DELETE, so each insert
    looks up ``(key, deletes before it + 1)`` -- an equi-join on a key that is
    unique on the delete side.
    """
    keys = list(keys)
    counted = prefix_sums(
        changes,
        keys,
        "seq",
        {"_deletes_before": F.when(F.col("weight") < 0, F.lit(1)).otherwise(F.lit(0))},
        inclusive=False,
        width=width,
    ).withColumn("_ordinal", F.col("_deletes_before") + F.lit(1))
    inserts = counted.where(F.col("weight") > 0)
    deletes = counted.where(F.col("weight") < 0).select(*keys, "_ordinal", F.col("seq").alias("end_seq"))
    return (
        inserts.join(deletes, on=[*keys, "_ordinal"], how="left")
        .withColumnRenamed("seq", "start_seq")
        .drop("_deletes_before", "_ordinal", "weight")
    )


def _row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that stand for a whole row: the digest of its values, each led by its length."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])))


def held_counts(
    changes: DataFrame,
    keys: Sequence[str],
    row: Column | Sequence[str],
    width: int = DEFAULT_BUCKET_WIDTH,
    more: Sequence[str] = (),
) -> DataFrame:
    """Every change (``seq``, ``weight`` and ``more`` columns) with the rows held just before it.

    ``present_rows`` counts held rows with the change's key; ``same_rows``
    those also identical to the change's row (key mode).  ``row`` names the row's
    columns or is its digest; ``more`` names keys to return.  A DELETE removes all rows of its key, so both are
    running counts of the inserts since the key's last DELETE.  A position that is
    there several times counts once.  Changes travel once, and copies and counts of a
    key are settled where its changes meet.  The number of tasks follows the number of
    changes, so that none has to sort on disk.  Only keys with more than ``width``
    changes are counted in ranges of positions, over several tasks.
    """
    keys = list(keys)
    digest = row if isinstance(row, Column) else _row_digest(row)
    rows = changes.select(*keys, "seq", F.col("weight").cast("int").alias("weight"), digest.alias("_row"))
    tasks = max(changes.sparkSession.sparkContext.defaultParallelism, -(-changes.count() // CHANGES_PER_TASK))
    hot = frequent_keys(changes, keys, width)
    if hot is None:
        counted = _held_in_windows(rows.repartition(tasks, *keys), keys)
    else:
        usual = _held_in_windows(rows.join(hot, keys, "left_anti").repartition(tasks, *keys), keys)
        counted = usual.unionByName(_held_over_ranges(rows.join(hot, keys, "left_semi").distinct(), keys, width))
    return counted.select("seq", "weight", *more, F.col("present_rows").cast("long"), F.col("same_rows").cast("long"))


def _held_in_windows(rows: DataFrame, keys: list[str]) -> DataFrame:
    in_key = Window.partitionBy(*keys).orderBy("seq")
    before = in_key.rowsBetween(Window.unboundedPreceding, -1)
    inserts, deletes = F.count(F.when(F.col("weight") > 0, 1)), F.count(F.when(F.col("weight") < 0, 1))
    rows = rows.withColumn("_previous", F.lag("seq").over(in_key)).where("_previous is null or _previous <> seq").drop("_previous")
    rows = rows.withColumns({"_inserts": inserts.over(before), "_deletes": deletes.over(before)})
    removed = F.max(F.when(F.col("weight") < 0, F.col("_inserts"))).over(before)
    rows = rows.withColumn("present_rows", F.col("_inserts") - F.coalesce(removed, F.lit(0)))
    alike = Window.partitionBy(*keys, "_deletes", "_row").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("same_rows", inserts.over(alike)).drop("_inserts")


def _held_over_ranges(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    inserted, deleted = (F.when(c, F.lit(1)).otherwise(F.lit(0)) for c in (F.col("weight") > 0, F.col("weight") < 0))
    rows = prefix_sums(rows, keys, "seq", {"_deletes": deleted}, width=width)
    rows = prefix_sums(rows, [*keys, "_deletes"], "seq", {"present_rows": inserted}, width=width)
    return prefix_sums(rows, [*keys, "_deletes", "_row"], "seq", {"same_rows": inserted}, width=width)


def previous_change(
    changes: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Every change with ``prev_<c>`` for each ``carry`` column of the change
    just before it with the same key (null when it is the key's first).

    The ordinal of each change within its key is a running count; the
    previous change is found by an equi-join on ``(key, ordinal - 1)``.
    """
    keys = list(keys)
    numbered = prefix_sums(changes, keys, "seq", {"_ordinal": F.lit(1)}, inclusive=True, width=width)
    prev = numbered.select(
        *keys,
        (F.col("_ordinal") + F.lit(1)).alias("_ordinal"),
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    return numbered.join(prev, on=[*keys, "_ordinal"], how="left").drop("_ordinal")
