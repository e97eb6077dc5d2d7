"""Remove word passages that an earlier document already holds.

A repeat is a window of 13 words that an earlier document holds too; longer
repeats are runs of such windows.  Windows are compared by their hashes, in two
steps:

1. Windows are grouped by a short prefix of four words.  One prefix per window
   of 13 words is enough to find every repeat, so each window picks the prefix
   with the smallest hash among those inside it; equal windows pick equally.
2. A prefix that stands in one document only has no repeat and goes no further.
3. The other windows are grouped again by the hash of all 13 words.  Groups are
   sized to a task's memory, and sorting one group puts equal windows side by
   side.  Those behind the smallest document are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.shared_keys import id_column, key_groups, shared_keys
from tideview.llm.tokens import read_words, text_bytes, text_chunks
from tideview.session import run_folder

WINDOW = 13
SHORT_PREFIX = 4


def _window_prefixes(prefixes: np.ndarray, n_windows: int, window: int, size: int) -> np.ndarray:
    """Position of the smallest short prefix inside each window; the leftmost of equals."""
    best = prefixes[:n_windows].copy()
    at = np.arange(n_windows)
    for k in range(1, window - size + 1):
        other = prefixes[k : k + n_windows]
        less = other < best
        best[less] = other[less]
        at[less] = np.flatnonzero(less) + k
    return at


def _windows(texts: pa.Array, window: int, size: int) -> Iterator[tuple]:
    """Per chunk: first row, words, data, window hashes, whole-window flags and the short prefix of each window."""
    for start, stop in text_chunks(texts):
        data, offsets = text_bytes(texts.slice(start, stop - start))
        words = read_words(data, offsets)
        hashes, whole = words.phrases(window)
        prefixes, _ = words.phrases(size)
        picked = prefixes[_window_prefixes(prefixes, len(hashes), window, size)] if len(hashes) else hashes
        yield start, words, data, hashes.view(np.int64), whole, picked.view(np.int64)


def _key_table(ids: pa.Array, keys: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary())], ["id", "keys"])


def _joined(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or ()), np.int64)


def substring_dedup(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove words covered by a ``window`` that also starts in a document with a smaller id.

    ``documents`` has doc_id and text.  Returns doc_id, n_words, n_removed and
    ``kept``, the remaining words joined by single spaces.  Windows are judged on
    the input.  Null and empty texts have no words.  Rows with equal ids count as
    one document and don't remove each other's words; rows without an id come
    last.  Texts under ``window`` words are never cut.
    """
    spark = documents.sparkSession
    size = min(SHORT_PREFIX, window)
    source = documents.select("doc_id", id_column().alias("id"), "text")
    groups = key_groups(documents)
    folder = run_folder(spark, "substrings")

    def short_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for _, words, _, _, whole, picked in _windows(batch["text"], window, size):
                for a, b in zip(words.first[:-1], words.first[1:]):
                    keys.append(np.unique(picked[a:b][whole[a:b]]).tobytes())
            yield _key_table(batch["id"], keys)

    def long_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for start, words, _, hashes, whole, picked in _windows(batch["text"], window, size):
                for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    branching = np.isin(picked[a:b], _joined(batch["shared"][start + row].as_py()))
                    keys.append(np.unique(hashes[a:b][whole[a:b] & branching]).tobytes())
            yield _key_table(batch["id"], keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for start, words, data, hashes, whole, _ in _windows(batch["text"], window, size):
                raw = data.tobytes()
                for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    gone = np.zeros(b - a + window, bool)
                    repeats = _joined(batch["repeats"][start + row].as_py())
                    if len(repeats):
                        hits = np.flatnonzero(np.isin(hashes[a:b], repeats) & whole[a:b])
                        for k in range(window):
                            gone[hits + k] = True
                    stay = np.flatnonzero(~gone[: b - a]) + a
                    n_words.append(b - a)
                    n_removed.append(b - a - len(stay))
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    branches = shared_keys(source.select("id", "text").mapInArrow(short_prefixes, "id long, keys binary"), groups, earlier=False)
    marked = source.join(branches, "id", "left")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_words long, n_removed long, kept string"
    marked.withColumn("branching", F.col("shared").isNotNull()).write.partitionBy("branching").parquet(folder)
    stored = spark.read.schema(f"doc_id {id_type}, id long, text string, shared array<binary>, branching boolean").parquet(folder)
    branching = stored.where("branching")
    repeats = shared_keys(
        branching.select("id", "text", "shared").mapInArrow(long_prefixes, "id long, keys binary"), groups, earlier=True
    ).withColumnRenamed("shared", "repeats")
    alone = stored.where("not branching").select("doc_id", "text", F.lit(None).cast("array<binary>").alias("repeats"))
    judged = branching.join(repeats, "id", "left").select("doc_id", "text", "repeats")
    return judged.mapInArrow(cut, columns).unionByName(alone.mapInArrow(cut, columns))
