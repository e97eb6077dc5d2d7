"""Quality rules: does a text read like trusted text or like the raw corpus?

Single tokens and pairs of tokens are hashed into a fixed table.  Two
multinomials are counted over it, one from trusted documents and one from all
documents.  A document's score is the mean log-likelihood ratio of its n-grams,
so long and short texts compare.  Every document whose score is below the
threshold is rejected.  All trusted documents are counted and all set the threshold,
each by its score against the counts of the others.  It lies well below the low quantile
of these scores, so that everything that reads like trusted text stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.tokens import SPACED, WORDS_AND_MARKS, Words, read_words, text_bytes, text_chunks
from tideview.session import run_folder

BUCKETS = 1 << 14
# The threshold lies below this quantile of trusted scores, by MARGIN times the quantile's distance from the median.
LOW_QUANTILE = 0.01
MARGIN = 4
MIN_WORDS = 50
# Bits per trusted id in the table that tells tasks which texts are trusted; the table ends at 32 MB.
BITS_PER_ID = 32
MOST_BITS = 1 << 28
BITMAP_BITS = 1 << 15

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def _ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every token and every pair of adjacent tokens."""
    words = read_words(data, offsets, WORDS_AND_MARKS)
    pairs, whole = words.phrases(2)
    rows = words.rows
    hashes = np.concatenate([words.hashes, pairs[whole]])
    return np.concatenate([rows, rows[: len(pairs)][whole]]), (hashes >> np.uint64(50)).astype(np.int64)


def mark_trusted(documents: DataFrame, trusted: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Tell which of ``documents`` (doc_id, text) are trusted without moving their texts.

    Returns text and ``bit`` of every document, and a table of bits.  A document is
    trusted when its bit is set.  Bits come from hashed ids, so other documents may meet
    a set bit; they are found by their ids alone, and their ``bit`` is null.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "trusted")
    ids = documents.select("doc_id").where("doc_id is not null").distinct()
    ids.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    wanted = min(MOST_BITS, BITS_PER_ID * ids.where("trusted").count())
    table = np.zeros((max(1, -(-wanted // BITMAP_BITS)), BITMAP_BITS // 8), np.uint8)
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(table.size * 8))
    set_bits = ids.where("trusted").select(bit.alias("bit"))
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bitmap")
    for row in set_bits.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("part")).agg(bitmap).collect():
        table[row["part"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    others = ids.where("trusted is null").select("doc_id", bit.alias("bit")).join(set_bits, "bit", "left_semi")
    # Read back from files, their size is known before the join, and a small table doesn't make the texts move.
    others.select("doc_id", F.lit(True).alias("other")).write.parquet(f"{folder}/others")
    marked = documents.join(spark.read.parquet(f"{folder}/others"), "doc_id", "left")
    return marked.select("text", F.when(F.expr("doc_id is not null and other is null"), bit).alias("bit")), table.ravel()


def _count(table: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            bits = batch["bit"].fill_null(0).to_numpy()
            flags = (table[bits >> 3] >> (bits & 7) & 1 == 1) & batch["bit"].is_valid().to_numpy(zero_copy_only=False)
            for start, stop in text_chunks(batch["text"]):
                rows, buckets = _ngram_buckets(*text_bytes(batch["text"].slice(start, stop - start)))
                raw += np.bincount(buckets, minlength=BUCKETS)
                trusted += np.bincount(buckets[flags[start:stop][rows]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], trusted[seen])], ["bucket", "raw", "trusted"])

    return count


def ngram_counts(documents: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Raw and trusted n-grams per bucket, each plus one, from all ``documents`` and the distinct ids of trusted ones."""
    marked, table = mark_trusted(documents, trusted)
    counts = marked.mapInArrow(_count(table), "bucket long, raw long, trusted long")
    sums = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums["bucket"]] += sums["raw"]
    trusted[sums["bucket"]] += sums["trusted"]
    return raw, trusted


def _unseen_scores(rows: np.ndarray, buckets: np.ndarray, n: np.ndarray, raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Scores of trusted texts as if they had not been counted: their own n-grams are taken off."""
    cells, own = np.unique(rows * BUCKETS + buckets, return_counts=True)
    rows, buckets = cells // BUCKETS, cells % BUCKETS
    others = np.maximum(trusted[buckets] - own, 1) / np.maximum(trusted.sum() - n, 1)[rows]
    return np.bincount(rows, own * np.log(others * raw.sum() / raw[buckets]), minlength=len(n)) / np.maximum(n, 1)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window of three words found twice or more."""
    n_rows = len(words.first) - 1
    windows, whole = words.phrases(3)
    at = np.flatnonzero(whole)
    rows = words.rows
    order = np.lexsort((windows[at], rows[at]))
    at = at[order]
    same = (windows[at][1:] == windows[at][:-1]) & (rows[at][1:] == rows[at][:-1])
    twice = np.zeros(len(at), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return np.bincount(rows[covered], minlength=n_rows)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(raw: np.ndarray, trusted: np.ndarray):
    ratios = np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                data, offsets = text_bytes(part["text"])
                words = read_words(data, offsets)
                ends = offsets[1:]
                total = lambda per_byte: np.diff(np.concatenate([[0], np.cumsum(per_byte)])[offsets])
                rows, buckets = _ngram_buckets(data, offsets)
                n = np.bincount(rows, minlength=len(ends))
                score = np.bincount(rows, ratios[buckets], minlength=len(ends)) / np.maximum(n, 1)
                columns = {
                    "n_words": np.diff(words.first),
                    "word_chars": total((SPACED[data] == 1) & ((data & 0xC0) != 0x80)),
                    "n_symbols": total(_SYMBOLS[data]),
                    "n_dup_lines": np.array([_repeated_lines(t) for t in part["text"].to_pylist()], np.int64),
                    "n_repeat_words": _repeated_words(words),
                    "score": score,
                    "unseen_score": _unseen_scores(rows, buckets, n, raw, trusted),
                }
                kept = [part[c] for c in part.schema.names if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns.values())], [*names, *columns])

    return measure


def quality_rules(documents: DataFrame, labels: DataFrame, low_quantile: float = LOW_QUANTILE) -> DataFrame:
    """Count, score and judge every row of ``documents`` (doc_id, text).

    ``labels`` (doc_id, quality) marks trusted documents with quality 1; other
    values, null included, mark none.
    Returns doc_id, the counts, ``base_failed`` (under 50 words, or over half of the
    words in repeated three-word windows), ``kept`` and ``score``.  Null
    and empty texts have no words and fail; repeated rows are judged alike.
    Without trusted documents the score decides nothing.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    counted = ngram_counts(documents, trusted)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double, unseen_score double"
    id_type = documents.schema["doc_id"].dataType.simpleString()
    folder = run_folder(spark, "quality")
    documents.mapInArrow(_measure(*counted), f"doc_id {id_type}, {counts}").write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")
    )
    known = measured.where("not base_failed").join(trusted, "doc_id", "left_semi")
    usual = known.agg(F.percentile_approx("unseen_score", [low_quantile, 0.5], 10_000)).first()[0]
    threshold = usual[0] - MARGIN * (usual[1] - usual[0]) if usual else float("-inf")
    passes = F.col("score") >= F.lit(threshold)
    judged = measured.withColumn("kept", ~F.col("base_failed") & passes).withColumn("ratio", F.col("score"))
    return judged.drop("unseen_score", "score").withColumnRenamed("ratio", "score")
