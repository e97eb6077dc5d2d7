"""Delete runs of lines that an earlier document, or an earlier place, already holds.

1. A window is a shortest stretch of lines with ``LEAST_WORDS`` words, so every longer
   run consists of windows.  The line with the smallest hash in a window is its
   fingerprint.  Equal windows have equal fingermarks.
2. The positions of equal fingermarks are joined.  Windows whose fingerprint stands at
   one place only are in no repeated run and leave here, most of them after one
   aggregate.
3. From its fingerprint a match extends to both sides by the windows around it, as far
   as they too stand at an earlier place.  Each is compared with its first place,
   never with all others.
4. The lines of the later places go.

The rule is the same for every size of the corpus: it counts words, not copies.  All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideview.session import run_folder

# Words that a repeated run must have within ``MOST_LINES`` lines.  Shorter ones, such as
# closing braces or a greeting, are no copies.
LEAST_WORDS = 8
MOST_LINES = 8
# A word has two letters or more; scripts without spaces count by character.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|\p{L}{2,}"
# Keys that hold a thousandth of all rows or more; there are at most this many.
HOT_KEYS = 1000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _windows(lines: Column) -> Column:
    """Windows of an array of (hash, words): fingerprint, its line, hash, first and last line."""

    def from_line(first: Column, i: Column) -> Column:
        def add(seen: Column, line: Column) -> Column:
            words, at = seen["words"] + line["words"], seen["at"] + 1
            mark = F.least(seen["mark"], F.struct(line["hash"].alias("hash"), at.alias("at")))
            content = F.xxhash64(seen["content"], line["hash"])
            # Shortest from its first line on, or shortest up to its last one.
            shortest = (words >= LEAST_WORDS) & ((seen["words"] < LEAST_WORDS) | (words - first["words"] < LEAST_WORDS))
            window = F.struct(mark.alias("mark"), content.alias("content"), i.alias("start"), at.alias("stop"))
            found = F.when(shortest, F.concat(seen["found"], F.array(window))).otherwise(seen["found"])
            return F.struct(words.alias("words"), at.alias("at"), mark.alias("mark"), content.alias("content"), found.alias("found"))

        kind = "array<struct<mark: struct<hash: bigint, at: int>, content: bigint, start: int, stop: int>>"
        none = F.struct(F.lit((1 << 63) - 1).alias("hash"), F.lit((1 << 31) - 1).alias("at"))
        start = F.struct(
            F.lit(0).alias("words"), (i - 1).alias("at"), none.alias("mark"), F.lit(0).cast("long").alias("content"),
            F.array().cast(kind).alias("found"),
        )
        return F.aggregate(F.slice(lines, i + 1, MOST_LINES), start, add, lambda seen: seen["found"])

    return F.flatten(F.transform(lines, from_line))


def _join_keys(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join on ``key`` that sends no hot key to a single task.

    ``keys`` has one row per key and ``held``, its number of rows.  Keys that hold a
    thousandth of all ``total`` rows number ``HOT_KEYS`` at most and are broadcast.
    """
    is_hot = F.col("held") * HOT_KEYS >= total
    marked = rows.join(F.broadcast(keys.where(is_hot)), key, "left")
    cold = marked.where("held is null").select(rows.columns).join(keys.where(~is_hot), key)
    return marked.where("held is not null").unionByName(cold).drop("held")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Line runs to delete, as (id, version, runs).

    ``documents`` has id, version (a hash of the text) and text.  ``runs`` has the first
    and last line of each, counted from 0 without blank lines.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "lines")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = F.filter(_lines(F.col("text")), lambda line: ~_is_blank(line))
    hashed = F.transform(filled, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    windows = stored(
        documents.where("text is not null").select("id", "version", hashed.alias("lines"))
        .select("id", "version", F.explode(_windows(F.col("lines"))).alias("window"))
        .select("id", "version", F.col("window.mark.hash").alias("mark"), F.col("window.mark.at").alias("at"), "window.content", "window.start", "window.stop"),
        "windows",
    )
    place = F.struct("id", "version", "at")
    marks = windows.groupBy("mark").agg(F.count("*").alias("held"), F.min(place).alias("low"), F.max(place).alias("high"))
    met = stored(_join_keys(windows, marks.where("low < high").select("mark", "held"), "mark", windows.count()), "met")

    start = F.struct("id", "version", "start")
    first = met.groupBy("content").agg(F.count("*").alias("held"), F.min(start).alias("first")).where("held > 1")
    later = _join_keys(met, first, "content", met.count()).where(start > F.col("first"))
    return later.groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))


def line_dedup(documents: DataFrame) -> DataFrame:
    """Delete later copies of repeated line runs from ``text``.

    A run is one line or several in a row, and has ``LEAST_WORDS`` words within
    ``MOST_LINES`` lines.

    ``documents`` has doc_id, text and any other columns, which stay.  Adds
    ``removed_lines``, the sorted numbers (from 0) of the deleted lines, in place of a
    column of that name.  The first copy, in order of doc_id, stays; rows without an id
    come last.  Null texts stay null, blank lines stay and don't interrupt a run.
    Repeated rows (equal id and text) count as one and are cut alike.  A text whose
    lines all go becomes empty.
    """
    names = [c for c in documents.columns if c != "removed_lines"]
    keyed = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("version"),
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
    )
    runs = repeated_lines(keyed.select("id", "version", "row.text"))
    # Line numbers of the runs, which may overlap, and then those of the whole text.
    inside = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["start"], run["stop"]))))
    filled = F.filter(F.transform(_lines(F.col("row.text")), lambda line, i: F.when(~_is_blank(line), i)), lambda i: i.isNotNull())
    removed = _bound(filled, lambda at: F.transform(F.array_sort(inside), lambda k: F.get(at, k)))
    cut = keyed.join(runs, ["id", "version"], "left").select("row", F.coalesce(removed, F.array().cast("array<int>")).alias("removed"))
    left = _bound(
        _lines(F.col("row.text")),
        lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"), lambda i: F.get(lines, i)), "\n"),
    )
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(left)
    return cut.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names), F.col("removed").alias("removed_lines"))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once per row although lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
