"""Find stretches of a text that repeat the same few words over and over.

A run is a longest stretch of words that equals itself shifted by its period.  Its
repeated unit, rotated to the smallest one, is a Lyndon word, under the order of the
words or under the reverse order.  So the longest Lyndon word at every position,
taken under both orders, shows all runs.  The first phase of Baier's suffix sorter
groups positions by exactly these words: a chain of equal groups is a repeated
unit, and comparing the words before and after it gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.tokens import mix, read_words, text_bytes, text_chunks

LEAST_WORDS = 6
LEAST_COPIES = 4

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_units(ranks: list[int]) -> Iterator[tuple[int, int, int]]:
    """Units that stand three or more times in a row, as (start, period, end).

    ``ranks`` are the words as numbers 0, 1, ... in the order used.  Groups leave from
    the highest to the lowest.  When one leaves, each position in it knows its longest
    Lyndon word: it ends where the next position still present begins.  The position
    before takes the words over, which moves it into a higher group of its own.
    """
    n, group = len(ranks), list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, g in enumerate(ranks):
        members[g].append(i)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 1))
    top = len(members) - 1
    while top >= 0:
        longer = defaultdict(list)
        for i in members[top]:
            before = left[i]
            if group[i] != top or (before >= 0 and group[before] == top):
                continue
            end, copies = right[i], 1
            while end < n and group[end] == top:
                end, copies = right[end], copies + 1
            if copies > 2:
                yield i, (end - i) // copies, end
            left[end] = before
            if before >= 0:
                right[before] = end
                longer[group[before], copies].append(before)
        # A new group stands right above the one it comes from; more copies stand higher.
        for old, copies in sorted(longer, reverse=True):
            new, moved = len(members), longer[old, copies]
            for i in moved:
                group[i] = new
            members.append(moved)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
        top = below[top]


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Runs of at least six words and four periods, as sorted (start, length, period)."""
    numbers = {w: k for k, w in enumerate(sorted(set(words)))}
    ranks, n, runs = [numbers[w] for w in words], len(words), set()
    for order in (ranks, [len(numbers) - 1 - r for r in ranks]):
        for start, period, end in repeated_units(order):
            while end < n and words[end] == words[end - period]:
                end += 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            if end - start >= max(LEAST_WORDS, LEAST_COPIES * period):
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def dense_stretches(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words that hold every run of the texts, as (start, stop).

    In a run of period q each word but the last q comes again within q words.  At
    least 3q neighbouring words do so, which is rare outside runs.  Periods are
    tried in classes up to 1, 2, 4, 8, ... words.
    """
    n, sizes = len(hashes), np.diff(first)
    if not n:
        return []
    keys = mix(hashes ^ np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    gap = np.full(n + 1, n + 1)
    gap[order[:-1][same]] = np.diff(order)[same]
    gap[first[1:][sizes > 0] - 1] = n + 1
    last, depth, period = np.repeat(first[1:], sizes), np.zeros(n + 1, np.int64), 1
    while LEAST_COPIES * (period // 2 + 1) <= sizes.max():
        least = period // 2 + 1
        near = np.flatnonzero(np.diff(gap <= period, prepend=False))
        starts, stops = near[::2], near[1::2]
        long = stops - starts >= max(LEAST_WORDS, LEAST_COPIES * least) - least
        starts, stops = starts[long], stops[long]
        np.add.at(depth, starts, 1)
        np.add.at(depth, np.minimum(stops + period, last[starts]), -1)
        period *= 2
    inside, new_text = np.cumsum(depth) > 0, np.zeros(n + 1, bool)
    new_text[first] = True
    before = np.concatenate([[False], inside[:-1]])
    starts, stops = np.flatnonzero(inside & (new_text | ~before)), np.flatnonzero(before & (new_text | ~inside))
    return list(zip(starts.tolist(), stops.tolist()))


def _read_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["text"])
    words = read_words(data, offsets)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in dense_stretches(words.hashes, words.first):
        row = int(np.searchsorted(words.first, a, side="right")) - 1
        shift = a - int(words.first[row])
        found.setdefault(row, []).extend((shift + s, n, p) for s, n, p in find_runs(words.hashes[a:b].tolist()))
    collapsed = []
    for row in range(len(batch)):
        kept = data[offsets[row] : offsets[row + 1]].tobytes().split()
        if found.get(row):
            repeated = np.zeros(len(kept), bool)
            for start, length, period in found[row]:
                repeated[start + period : start + length] = True
            kept = [kept[k] for k in np.flatnonzero(~repeated)]
        collapsed.append(b" ".join(kept).decode())
    runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(row, [])] for row in range(len(batch))]
    kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    counts = pa.array(np.diff(words.first), pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], counts, pa.array(runs, kinds), pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"]
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All runs of every text, and the text with one period left of each.

    A run has at least six words and four periods of its smallest period; its words are
    numbered from 0, and its period is in words.  ``collapsed`` holds the words that
    no run covers after its first period, joined by one space.  A text that is null or
    without words has no runs and an empty ``collapsed``.  Every row gives one row;
    columns other than doc_id and text are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_chunks(batch["text"]):
                yield _read_chunk(batch.slice(a, b - a))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, SCHEMA)
