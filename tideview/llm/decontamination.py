"""Benchmark decontamination: find benchmark items inside documents, edits allowed.

An item of ``n`` characters that stands in a text with at most ``e`` edits shares
at least ``n + 1 - (e + 1) * q`` of its q-grams with it, and their places differ
by a shift that stays within ``e``.  Shared q-grams are therefore counted in
overlapping bands of shifts.  Bands that reach the bound are aligned with the
item, computing only the cells inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.tokens import LOWER, mix, text_bytes, text_chunks

Q = 10
EDIT_SHARE = 0.08
# Shorter items are no evidence of a leak.
MIN_ITEM = 20
# Characters of benchmark items that one pass over the documents looks for.
ITEMS_PER_PASS = 8 << 20
# Shared q-grams that are counted at once; bounds the memory on repetitive texts.
MATCHES_AT_ONCE = 1 << 20
_FILTER_BITS = 22


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented Latin-1 letters of UTF-8 bytes."""
    data = LOWER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] < 0x9F) & (data[second] != 0x97)]
    data[second] += 0x20
    return data


def _qgrams(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each position."""
    n = max(0, len(data) - Q + 1)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    view = lambda at: np.ndarray((n,), "<u8", buffer=padded, strides=(1,), offset=at)
    return mix(view(0) * np.uint64(0x9E3779B97F4A7C15) + view(Q - 8))


def band_distance(item: np.ndarray, text: np.ndarray, width: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text`` on shifts ``0..width``.

    ``text`` starts where shift 0 puts the item's first character.
    """
    shifts = np.arange(width + 1)
    padded = np.concatenate([text, np.full(len(item) + width + 1, 256)])
    cost = np.zeros(width + 1, np.int64)
    for i, char in enumerate(item):
        step = cost + (padded[i : i + width + 1] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        # Skipped text characters add one each along the row.
        cost = np.minimum.accumulate(step - shifts) + shifts
    return int(cost.min())


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal rows starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _add_up(rows: np.ndarray, items: np.ndarray, bands: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum of the counts of each (row, item, band)."""
    order = np.lexsort((bands, items, rows))
    rows, items, bands = rows[order], items[order], bands[order]
    first = _first_of_runs(rows, items, bands)
    sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return rows[first], items[first], bands[first], sums


class ItemIndex:
    """Q-grams of benchmark items, and the items found in a chunk of texts."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.items = [fold_case(np.frombuffer(t.encode(), np.uint8)).astype(np.int64) for t in texts]
        sizes = np.array([len(x) for x in self.items], np.int64)
        # The largest budget that still leaves a q-gram to share.
        self.edits = np.minimum((EDIT_SHARE * sizes).astype(np.int64), sizes // Q - 1)
        self.least = sizes + 1 - (self.edits + 1) * Q
        grams = [_qgrams(x.astype(np.uint8)) for x in self.items]
        keys, owner = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        # Places of one q-gram that lie within one band of an item make one entry, from ``low`` to ``high``.
        block = place // (self.edits[owner] + 1)
        order = np.lexsort((place, owner, keys))
        first = _first_of_runs(keys[order], owner[order], block[order])
        self.keys, self.owner, self.low = keys[order][first], owner[order][first], place[order][first]
        self.high = place[order][np.append(first[1:], len(order)) - 1]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def _count_bands(self, at: np.ndarray, first: np.ndarray, n: np.ndarray, offsets: np.ndarray, room: int) -> tuple[np.ndarray, ...]:
        """(text row, item, band, shared q-grams) for text places whose q-gram has ``n`` entries from ``first`` on."""
        entry = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        row = np.searchsorted(offsets, at, side="right") - 1
        whole = at + Q <= offsets[row + 1]
        at, entry, row = at[whole], entry[whole], row[whole]
        owner = self.owner[entry]
        step = self.edits[owner] + 1
        # A shift counts in two bands, so that each range of shifts lies in one band whole.
        band = (at - self.high[entry] + room) // step
        wide = (at - self.low[entry] + room) // step > band
        bands = np.concatenate([band, band + 1, band[wide] + 2])
        rows, owners = np.concatenate([row, row, row[wide]]), np.concatenate([owner, owner, owner[wide]])
        return _add_up(rows, owners, bands, np.ones(len(rows), np.int64))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text row, item id) of every item that stands in a text within its edit budget."""
        data = fold_case(data)
        grams = _qgrams(data)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.keys, grams[at]), np.searchsorted(self.keys, grams[at], side="right")
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        # Shifts are counted from the start of the chunk, and are never negative once len(item) is added.
        room = max(len(x) for x in self.items)
        total, parts, start = np.cumsum(n), [], 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(total, total[start] - n[start] + MATCHES_AT_ONCE, side="right")))
            parts.append(self._count_bands(at[start:stop], low[start:stop], n[start:stop], offsets, room))
            start = stop
        found: set[tuple[int, int]] = set()
        if not parts:
            return found
        r, o, b, shared = _add_up(*(np.concatenate(column) for column in zip(*parts)))
        for i in np.flatnonzero(shared >= self.least[o]):
            text_row, item, width = int(r[i]), int(o[i]), int(self.edits[o[i]]) + 1
            if (text_row, int(self.ids[item])) in found:
                continue
            begin = (int(b[i]) - 1) * width - room
            start, stop = int(offsets[text_row]), int(offsets[text_row + 1])
            text = data[max(begin, start) : min(begin + len(self.items[item]) + 3 * width, stop)]
            near = self.items[item].astype(np.uint8).tobytes() in text.tobytes()
            if not near:
                text = np.concatenate([np.full(max(0, start - begin), 256), text])
                near = band_distance(self.items[item], text, 2 * width) <= self.edits[item]
            if near:
                found.add((text_row, int(self.ids[item])))
        return found


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in each row of ``documents`` (doc_id, text).

    ``benchmark`` has item_id and text; items without id or under 20 bytes are
    passed over.  Latin letters match in either case.  Returns all columns of
    ``documents`` and ``items``, the sorted ids of the items found (empty for null
    and empty texts).  Repeated rows are judged alike.  The documents are read
    once for every 8 MB of benchmark text, so no task or driver holds more.
    """
    usable = benchmark.where(f"item_id is not null and octet_length(text) >= {MIN_ITEM}").select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // ITEMS_PER_PASS)
    result = documents.withColumn("items", F.array().cast("array<long>"))
    for k in range(passes):
        items = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if items:
            result = _find_items(result, ItemIndex([r[0] for r in items], [r[1] for r in items]))
    return result


def _find_items(documents: DataFrame, index: ItemIndex) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [set(x) for x in batch["items"].to_pylist()]
            for start, stop in text_chunks(batch["text"]):
                for row, item in index.find(*text_bytes(batch["text"].slice(start, stop - start))):
                    items[start + row].add(item)
            at = batch.schema.get_field_index("items")
            yield batch.set_column(at, "items", pa.array([sorted(x) for x in items], pa.list_(pa.int64())))

    return documents.mapInArrow(find, documents.schema)
