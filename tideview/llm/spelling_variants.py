"""Group words that differ by a single edit, and lead misspellings to the usual form.

Two words are one edit apart if their common prefix and common suffix together cover
the longer word but for one character.  That edit lies in the first, middle or last
third of the longer word, so the other two thirds are equal: words meet in tiles
by these two thirds.  Inside a tile the words stand as rows of padded code-point
matrices, compared block against block.  A tile with many words is cut into blocks,
and each pair of blocks is a tile of its own, so one task never holds a large tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.session import run_folder

# Letters that make up words; only A-Z count as capitals.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form occurs at least this many times as often as its misspelling.
DOMINANCE = 10

BLOCK = 512
# Characters that one comparison step holds.
STEP_CHARS = 1 << 21

NEAR_SCHEMA = "word string, n long, other string, other_n long"


def count_words(documents: DataFrame) -> DataFrame:
    """Words of at least seven letters that occur twice or more, with their count ``n``."""
    text = F.translate(F.col("text").cast("string"), CAPITALS, SMALL)
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def _keyed(words: DataFrame) -> DataFrame:
    """Each word once for every place where an edit of it may lie.

    A word of L letters is the longer one of a pair (``longest`` = L) or lacks a letter
    of the longer one (L + 1).
    """
    size = F.char_length("word")
    words = words.withColumn("longest", F.explode(F.array(size, size + 1)))
    a, b = F.floor(F.col("longest") / 3).cast("int"), F.floor(F.col("longest") * 2 / 3).cast("int")
    head = lambda k: F.substring("word", F.lit(1), k)
    tail = lambda k: F.substring("word", size - (F.col("longest") - k) + 1, F.col("longest") - k)
    equal = F.array(tail(a), F.concat(head(a), F.lit(" "), tail(b)), head(b))
    words = words.select("word", "n", "longest", F.posexplode(equal).alias("third", "equal"))
    return words.select("word", "n", "longest", "third", F.xxhash64("longest", "third", "equal").alias("tile"))


def _tiles(keyed: DataFrame, folder: str) -> DataFrame:
    """Cut large tiles into blocks; a row goes to each pair of blocks that holds its own."""
    counts = keyed.groupBy("tile").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
    counts.select("tile", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")).write.parquet(f"{folder}/large")
    large = keyed.sparkSession.read.parquet(f"{folder}/large")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    rows = keyed.join(large, "tile", "left").fillna(1, ["blocks"]).withColumn("block", own)
    rows = rows.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("tile", F.least("block", "facing"), F.greatest("block", "facing"))
    return rows.select("word", "n", "longest", "third", tile.alias("tile"), "block", (F.col("block") == F.col("facing")).alias("alone"))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of each word from its start and from its end, padded with 0, and its length."""
    sizes = np.array([len(w) for w in words])
    forward = np.array(words).view(np.uint32).reshape(len(words), -1)
    places = sizes[:, None] - 1 - np.arange(forward.shape[1])
    backward = np.where(places >= 0, np.take_along_axis(forward, np.maximum(places, 0), 1), 0)
    return forward, backward, sizes


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differs = np.ones((len(a), a.shape[1] + 1), bool)
    np.not_equal(a, b, out=differs[:, :-1])
    return differs.argmax(1)


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of one edit among sorted rows of whole tiles."""
    tile, longest, third, block = (rows[c].to_numpy() for c in ("tile", "longest", "third", "block"))
    alone = rows["alone"].to_numpy()
    forward, backward, sizes = _matrices(rows["word"].to_pylist())
    ends = np.searchsorted(tile, tile, side="right")
    partners = ends - np.arange(len(tile)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    start, step = 0, max(1, STEP_CHARS // forward.shape[1])
    while start < len(tile):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + step, side="right")) - 1)
        count = partners[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(total[start:stop] - total[start], count)
        # Words of one block meet in that block's own tile only; the longer word sets the thirds.
        longer = np.maximum(sizes[left], sizes[right])
        meet = (longer == longest[left]) & ((block[left] != block[right]) | alone[left])
        left, right, longer = left[meet], right[meet], longer[meet]
        prefix = np.minimum(_shared(forward[left], forward[right]), longer)
        shorter = np.minimum(sizes[left], sizes[right])
        suffix = np.minimum(_shared(backward[left], backward[right]), shorter - np.minimum(prefix, shorter))
        # The pair may share several tiles; it counts in the one of the edit behind its common prefix.
        place = (prefix >= longer // 3).astype(int) + (prefix >= longer * 2 // 3)
        near = (prefix + suffix == longer - 1) & (place == third[left])
        left, right = left[near], right[near]
        if len(left):
            one, other = np.concatenate([left, right]), np.concatenate([right, left])
            columns = [rows["word"].take(one), rows["n"].take(one), rows["word"].take(other), rows["n"].take(other)]
            yield from pa.table(columns, names=["word", "n", "other", "other_n"]).to_batches()
        start = stop


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Pairs of words that are one edit apart, in both directions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([rest, rows]) if rest is not None else rows).combine_chunks()
            tile = rows["tile"].to_numpy()
            whole = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            rest = rows.slice(whole)
            yield from _by_length(rows.slice(0, whole))
        if rest is not None:
            yield from _by_length(rest)

    tiles = _tiles(_keyed(words), folder)
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, NEAR_SCHEMA)


def _by_length(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare rows of whole tiles; a matrix holds words of up to twice its shortest length."""
    longest = rows["longest"].to_numpy()
    for power in np.unique(np.log2(longest).astype(int)) if len(rows) else ():
        yield from _compare(rows.filter(np.log2(longest).astype(int) == power).combine_chunks())


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """The last form that each word leads to, as (word, root).

    ``forms`` has word, form and form_n.  Each form occurs ten times as often as its
    word, so a chain has at most as many links as the largest count has digits.
    Every step doubles the links followed.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots0")
    roots = spark.read.parquet(f"{folder}/roots0")
    links, step = len(str(forms.agg(F.max("form_n")).first()[0] or 0)), 0
    while 1 << step < links:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1
    return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent word with its near words, its usual form and the root of its forms.

    Words are runs of letters in the texts, in small letters, with at least seven
    letters and two occurrences.  ``n_near`` counts the words one edit away.  The
    near word with the largest count (ties: the smallest word) is the ``form``, if it
    occurs at least ten times as often; else ``form`` and ``form_n`` are null.  ``root``
    is the last word in the chain of forms, or the word itself.  Null and empty texts
    add nothing; an empty table gives no rows; other columns are not read.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "spelling")
    count_words(documents).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words, folder).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
    usual = -F.col("best.minus_n") >= DOMINANCE * F.col("n")
    near.select(
        "word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")
    ).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = follow_forms(near.where("form is not null"), folder)
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
