"""Keeping tables and caller-defined views current from a stream of change lines.

``ViewMaintainer`` applies one batch of raw log rows at a time.  It appends to stored
rows (see ``tideview.streaming.segments``) and never rewrites a table for a batch:

* ``lines`` -- every line once: valid changes by delete key, and the quarantine;
* ``changes`` -- what the lines do to the tables: a row comes (weight 1) or goes (-1) at
  a log position.  A row goes at the first DELETE of its key behind its INSERT.  A
  line that comes late corrects what it changes, so order of arrival is irrelevant;
* one row set per view -- the change of the view's sums by batch (and by position);
* ``commits`` -- written last; a batch counts only once committed.

Tables and views are sums over these rows.  A batch whose id is already committed is
skipped, so a micro-batch replayed after a failure changes nothing.  Structured
Streaming's checkpoint supplies the batch ids and source offsets, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideview.functions.text import date_text, money_text
from tideview.operators.scan import next_values
from tideview.plans.defined_view import DefinedView
from tideview.plans.history import GROUP, running_totals
from tideview.plans.shipping import shipping_view
from tideview.schemas import CHANGE_LOG_SCHEMA, DELETE_KEYS, TABLES, WIRE_SCHEMAS, columns, struct_type
from tideview.sources import changelog as cl
from tideview.streaming.segments import SegmentStore

# Folders that lines are spread over by their delete key; a batch reads those of its keys.
KEY_PARTS = 16
REJECTED = -1
# Batch id of the stored rows that a log starts from.
SEED = -1

LINES = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("seq", T.LongType()), ("line", T.StringType()), ("reason", T.StringType()), ("table_name", T.StringType()),
        ("key", T.StringType()), ("weight", T.IntegerType()), ("fields", T.ArrayType(T.StringType())), ("part", T.IntegerType()),
    ]]
)
CHANGES = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("at", T.LongType()), T.StructField("w", T.IntegerType())]
    + [f for t in TABLES for f in struct_type(t).fields]
    + [T.StructField("table_name", T.StringType())]
)


def _delete_key() -> Column:
    """Table and typed delete key of a valid change as text, so that 7 equals 07."""
    key = F.lit(None).cast("string")
    for t, names in DELETE_KEYS.items():
        parts = [F.get("fields", columns(t).index(k)).try_cast(dict(WIRE_SCHEMAS[t])[k]).cast("string") for k in names]
        key = F.when(F.col("table_name") == t, F.concat_ws("/", F.lit(t), *parts)).otherwise(key)
    return key


def _with_keys(lines: DataFrame) -> DataFrame:
    keyed = lines.withColumn("key", F.when(F.col("reason").isNull(), _delete_key()))
    part = F.when(F.col("reason").isNull(), F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS))).otherwise(REJECTED).cast("int")
    return keyed.withColumn("part", part).select(*LINES.names)


def _typed_columns() -> list[Column]:
    """Columns of all tables, filled for the row's own table."""
    typed = []
    for t in TABLES:
        for k, (name, kind) in enumerate(WIRE_SCHEMAS[t]):
            raw = F.when(F.col("table_name") == t, F.get("fields", k))
            typed.append((F.try_to_date(raw, "yyyy-MM-dd") if kind == "date" else raw.try_cast(kind)).alias(name))
    return typed


class ViewMaintainer:
    """Keeps ``tables`` and ``views`` under ``root``.

    The shipping view is kept unless ``views`` names others.  ``keep_history`` keeps it by
    log position.  Without ``keep_view`` only the named tables are kept, and with no tables
    only the lines and their quarantine.  Every table of a view is kept.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_history: bool = False, tables: tuple[str, ...] = tuple(TABLES),
        keep_view: bool = True, views: list[DefinedView] | None = None,
    ):
        self.views = {v.name: v for v in ((views or [shipping_view(keep_history)]) if keep_view else [])}
        missing = {t for v in self.views.values() for t in v.tables.values()} - set(tables)
        if missing:
            raise ValueError(f"the views need these tables too: {sorted(missing)}")
        self.spark, self.root, self.kept = spark, root.rstrip("/"), tables
        self.store = SegmentStore(spark, root)
        self._schemas: dict[str, T.StructType] = {}
        self._positions = any(v.positions for v in self.views.values())

    # --- what is stored ----------------------------------------------------------

    def last_commit(self) -> tuple[int, int]:
        """(version, batch id) of the last commit; (-1, -1) before any."""
        record = self.store.record()
        return record["version"], record["batch_id"]

    def _lines(self) -> DataFrame:
        return self.store.read("lines", LINES)

    def quarantine(self) -> DataFrame:
        """Rejected lines, each position once."""
        return self._lines().where(F.col("part") == REJECTED).select("seq", "line", "reason")

    def tables(self) -> dict[str, DataFrame]:
        """Present rows of the kept tables, with the position that inserted each."""
        changes = self.store.read("changes", CHANGES)
        return {t: self._present(changes.where(F.col("table_name") == t), t) for t in self.kept}

    def table_changes(self, table: str) -> DataFrame:
        """Rows of a kept table that come (w 1) or go (w -1), each at its log position ``at``.

        Corrections by late lines are rows too, so only sums over them count.
        """
        return self.store.read("changes", CHANGES).where(F.col("table_name") == table).select("seq", "at", "w", *columns(table))

    @staticmethod
    def _present(changes: DataFrame, table: str) -> DataFrame:
        gone = changes.groupBy("seq").agg(F.sum("w").alias("n")).where("n = 0").select("seq")
        arrived = changes.where((F.col("w") > 0) & (F.col("at") == F.col("seq")))
        return arrived.join(gone, "seq", "left_anti").select("seq", *columns(table))

    def _view_schema(self, view: DefinedView) -> T.StructType:
        """Group columns as the view's expressions give them, then sums by batch."""
        if view.name not in self._schemas:
            empty = self.spark.createDataFrame([], CHANGES)
            rows = dict.fromkeys(TABLES, empty)
            sums = view.change({}, rows, rows).schema
            self._schemas[view.name] = T.StructType([*sums.fields, T.StructField("batch", T.LongType())])
        return self._schemas[view.name]

    def changes_of(self, name: str) -> DataFrame:
        """Changes of a view's ``total`` and ``cnt`` per batch and group (and position, if kept)."""
        return self.store.read(f"view-{name}", self._view_schema(self.views[name]))

    def current(self, name: str) -> DataFrame:
        """A view's groups that have joined rows, with ``total`` and ``cnt``."""
        view = self.views[name]
        return view.totals(self.changes_of(name), [*view.groups]).where("cnt <> 0")

    def view(self) -> DataFrame:
        """The shipping view."""
        return self.current("shipping").withColumnRenamed("total", "volume").select(*GROUP, "volume", "cnt")

    def feed(self) -> DataFrame:
        """New totals of every group of the shipping view that a batch touched, cnt 0 included."""
        view = self.views["shipping"]
        changes = view.totals(self.changes_of("shipping"), [*GROUP, "batch"]).where("total <> 0 or cnt <> 0")
        upto = Window.partitionBy(*GROUP).orderBy("batch")
        return changes.select(
            *GROUP, F.sum("total").over(upto).cast("decimal(38,4)").alias("volume"), F.sum("cnt").over(upto).alias("cnt"), "batch"
        )

    def history(self) -> DataFrame:
        """New totals of the shipping view's groups after every log position that changes them."""
        return running_totals(self._steps(self.changes_of("shipping")))

    def updates(self, batch_id: int) -> DataFrame:
        """The part of ``history`` behind all positions of earlier batches, for logs that arrive in order.

        Reads only the groups that the batch changes, each as one sum and the batch's own steps.
        """
        changes = self.changes_of("shipping")
        new = self._steps(changes.where(F.col("batch") == batch_id))
        before = changes.where(F.col("batch") < batch_id).join(new.select(*GROUP).distinct(), GROUP, "left_semi")
        before = self._steps(before.withColumn("at", F.lit(0).cast("long")))
        return running_totals(before.unionByName(new)).where(F.col("seq") > 0)

    def _steps(self, changes: DataFrame) -> DataFrame:
        steps = self.views["shipping"].totals(changes).where("total <> 0 or cnt <> 0")
        return steps.select(*GROUP, F.col("at").alias("seq"), F.col("total").alias("volume"), "cnt")

    # --- changes ------------------------------------------------------------------

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Start from stored rows, each copy a row of its own; nothing to do if anything is committed.

        Stored rows have no log position.  They get distinct negative ones, so every
        line of the log comes later.
        """
        if self.last_commit()[0] >= 0:
            return
        rows = None
        for t in self.kept:
            text = {"date": date_text, "string": F.col}
            fields = [text.get(kind, money_text if kind.startswith("decimal") else lambda c: F.col(c).cast("string"))(c) for c, kind in WIRE_SCHEMAS[t]]
            part = tables[t].select(F.lit(t).alias("table_name"), F.array(*fields).alias("fields"))
            rows = part if rows is None else rows.unionByName(part)
        nothing = F.lit(None).cast("string")
        rows = rows.select((-1 - F.monotonically_increasing_id()).alias("seq"), nothing.alias("line"), nothing.alias("reason"), "table_name", F.lit(1).alias("weight"), "fields")
        self._advance(_with_keys(rows), SEED)

    def apply(self, batch: DataFrame, batch_id: int, **more) -> None:
        """Apply raw log rows (seq, line, ...) as batch ``batch_id``; idempotent.

        ``more`` is kept with the commit.
        """
        if batch_id <= self.last_commit()[1]:
            return
        lines = cl.classify(cl.parse(cl.distinct_positions(batch.select("seq", "line"))))
        lines = lines.withColumn("weight", F.when(F.col("op") == "INSERT", 1).when(F.col("op") == "DELETE", -1))
        # Stored rows of a seed have no position of the log.
        if self.last_commit()[1] > SEED:
            first, last = batch.agg(F.min("seq"), F.max("seq")).first()
            known = self._lines().where(F.col("seq").between(first, last)).select("seq")
            lines = lines.join(known, "seq", "left_anti")
        # The line says it all, so its fields are not stored beside it.
        self._advance(_with_keys(lines).withColumn("fields", F.lit(None).cast("array<string>")), batch_id, **more)

    def _advance(self, lines: DataFrame, batch_id: int, **more) -> None:
        """Store new lines and what follows from them, then commit."""
        store, segments = self.store, dict(self.store.record()["segments"])
        seen = set(self.store.record().get("tables", []))
        new_lines = store.write("lines", lines, ["part"])
        valid = store.read("lines", LINES, [new_lines]).where(F.col("part") != REJECTED)
        valid = valid.where(F.col("table_name").isin(*self.kept))
        if self.kept:
            rows = self._arrivals(valid) if batch_id == SEED else self._changes(valid, new_lines)
            new_changes = store.write("changes", rows, ["table_name"])
            touched = store.values("changes", CHANGES, new_changes, "table_name")
            if touched:
                self._change_views(new_changes, touched, seen, batch_id, segments)
                seen |= set(touched)
                segments["changes"] = store.extend("changes", CHANGES, new_changes, ["table_name"], self._net)
        segments["lines"] = store.extend("lines", LINES, new_lines, ["part"])
        store.commit(batch_id, segments, tables=sorted(seen), **more)

    @staticmethod
    def _arrivals(inserts: DataFrame) -> DataFrame:
        """Rows that come with a seed.  It deletes nothing, so none of them has to look for its end."""
        rows = inserts.select("seq", F.col("seq").alias("at"), F.lit(1).alias("w"), "table_name", "fields")
        return rows.select("seq", "at", "w", *_typed_columns(), "table_name")

    def _changes(self, valid: DataFrame, new_lines: list) -> DataFrame:
        """Rows that come or go because of new lines, at the positions where they do."""
        lines, keys = valid.withColumn("new", F.lit(True)), valid.select("key")
        if self.store.record()["segments"].get("lines"):
            parts = [int(p) for p in self.store.values("lines", LINES, new_lines, "part") if int(p) != REJECTED]
            stored = self._lines().where(F.col("part").isin(*parts))
            known = stored.join(valid.select("key").distinct(), "key", "left_semi")
            lines = lines.unionByName(known.withColumn("new", F.lit(False)))
            # Counted without the join, which would be worked out twice.
            keys = keys.unionByName(stored.select("key"))
        deleted = F.when(F.col("weight") < 0, F.col("seq"))
        ends = next_values(lines, ["key"], "seq", {"end": deleted, "old_end": F.when(~F.col("new"), deleted)}, counted=keys)
        moved = F.col("new") | ~F.col("end").eqNullSafe(F.col("old_end"))
        step = lambda at, w: F.struct(at.alias("at"), F.lit(w).alias("w"))
        steps = F.array(
            step(F.when(F.col("new"), F.col("seq")), 1), step(F.when(~F.col("new"), F.col("old_end")), 1), step(F.col("end"), -1),
        )
        rows = ends.where((F.col("weight") > 0) & moved).select("seq", "table_name", "line", "fields", F.inline(F.filter(steps, lambda s: s["at"].isNotNull())))
        return cl.line_fields(rows).select("seq", "at", "w", *_typed_columns(), "table_name")

    def _net(self, changes: DataFrame) -> DataFrame:
        """Drop changes that cancel: rows that came and went, unless views need to know when."""
        keys = ["table_name", "seq", "at"] if self._positions else ["table_name", "seq"]
        w = Window.partitionBy(*keys)
        one = F.row_number().over(w.orderBy(F.col("w").desc(), "at"))
        sums = changes.select("*", F.sum("w").over(w).cast("int").alias("left"), one.alias("k"))
        # The first row of each stands for the sum.
        return sums.where("k = 1 and left <> 0").withColumn("w", F.col("left")).select(*CHANGES.names)

    def _change_views(self, new: list, touched: list[str], seen: set[str], batch_id: int, segments: dict[str, list]) -> None:
        known = self.store.record()["segments"].get("changes", [])

        def rows(stored: list, tables) -> dict[str, DataFrame]:
            changes = self.store.read("changes", CHANGES, stored)
            return {t: changes.where(F.col("table_name") == t) for t in tables}

        old, both, delta = rows(known, seen), rows([*known, new], seen | set(touched)), rows([new], touched)
        for name, view in self.views.items():
            change = view.change(old, both, delta)
            if change is not None:
                stored = self.store.write(f"view-{name}", change.withColumn("batch", F.lit(batch_id).cast("long")), [])
                segments[f"view-{name}"] = self.store.extend(f"view-{name}", self._view_schema(view), stored, [])


def stream_change_log(
    spark: SparkSession,
    folder: str,
    maintainer: ViewMaintainer,
    file_glob: str = "change_log*.parquet",
    max_files_per_trigger: int | None = None,
    serve_as: str | None = None,
) -> None:
    """Run the change-log stream in ``folder`` to completion through ``maintainer``.

    Uses ``Trigger.AvailableNow``: every file present is processed in one or
    more micro-batches, then the query stops.  Rerunning with the same
    maintainer resumes from its checkpoint.  With ``serve_as``, the temporary view
    of that name shows the last committed view from the start and after every micro-batch.
    """
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern may match files or folders of part files.
    source = reader.parquet(f"{folder}/{file_glob}")

    def serve() -> None:
        if serve_as is not None:
            maintainer.view().createOrReplaceTempView(serve_as)

    def apply(batch: DataFrame, batch_id: int) -> None:
        maintainer.apply(batch, batch_id)
        serve()

    serve()
    query = (
        source.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{maintainer.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _number_lines(lines: DataFrame, start: int) -> DataFrame:
    """Number ``lines`` (line, block) from ``start`` in the order of the files, without moving or sorting them.

    One task reads a block of a file from its first line to its last, so ids rise by one
    within it.  Only the blocks are put in order: one row for many megabytes of text.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = blocks.select("block", (earlier + F.lit(start) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(shifts), "block").select((F.col("place") + F.col("shift")).alias("seq"), "line")


def follow_text_log(
    spark: SparkSession, path: str, maintainer: ViewMaintainer, publish: Callable[[DataFrame, int], None], **trigger
) -> StreamingQuery:
    """Follow a folder of plain-text log files until the returned query is stopped.

    The position of a line is its number in the whole log, from 1, blank lines included.
    Files count in the order of their names, so a new file must have a later name than
    those already read.  The number of lines read is part of each commit.  After every
    micro-batch ``publish`` gets its rows of ``maintainer.updates`` and its id; a batch that
    is repeated after a failure comes with the same rows and id.
    """
    lines = spark.readStream.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = maintainer.store.record()
        if batch_id > done["batch_id"]:
            count, first, last = batch.agg(F.count("*"), F.min("block.file_name"), F.max("block.file_name")).first()
            if count and first <= done.get("last_file", ""):
                raise ValueError(f"{first} arrived after {done['last_file']}: new log files need later names")
            before = done.get("lines_read", 0)
            maintainer.apply(_number_lines(batch, before + 1), batch_id, lines_read=before + count, last_file=last or done.get("last_file", ""))
        publish(maintainer.updates(batch_id), batch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{maintainer.root}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
