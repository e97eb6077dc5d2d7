"""License scans: known notices as phrases, and whole notices by set similarity.

Phrases are matched word by word.  Longer notices may be reworded, so every block
that contains enough of a notice's words is found by an exact set-similarity
join.  Blocks are the lines of a text and, for notices that are wrapped over
several lines, overlapping groups of words whatever the line breaks among them.
The notice words are ordered by how often the corpus uses them, rarest first.  A
block that contains a share ``t`` of a notice of ``n`` words must hold
one of the first ``n - ceil(t * n) + 1`` words (prefix filter), must have enough
words (length filter), and must have enough left after the first shared word
(position filter).  Blocks that pass are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.tokens import ALNUM, Words, hash_phrase, read_words, text_bytes, text_chunks

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices in common use, by label.
NOTICES = {
    "agpl-3": "this program is licensed under the gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl-2": "this work is licensed under the gnu general public license version 2",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "lgpl": "this library is licensed under the gnu lesser general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

THRESHOLD = 0.9


class _Matcher:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str], threshold: float):
        split = lambda text: hash_phrase(text, ALNUM, lower=True)
        self.phrases = [(split(text), label) for text, label in phrases.items()]
        self.notices = [(np.unique(split(text)), label) for label, text in notices.items()]
        self.threshold = threshold
        # Notices so alike that one passes for the other.
        enough = lambda words: math.ceil(threshold * len(words) - 1e-9)
        self.rivals = {
            label: {b for other, b in self.notices if b != label and len(np.intersect1d(words, other)) >= min(enough(words), enough(other))}
            for words, label in self.notices
        }
        # A wrapped notice may have as many words again put in.
        self.reach = 2 * max((len(split(text)) for text in notices.values()), default=1)
        self.vocabulary = np.unique(np.concatenate([words for words, _ in self.notices]))
        self.set_order(np.zeros(len(self.vocabulary)))

    def set_order(self, counts: np.ndarray) -> None:
        """Order notice words by corpus frequency, then by hash."""
        rank = np.empty(len(self.vocabulary), np.int64)
        rank[np.lexsort((self.vocabulary, counts))] = np.arange(len(rank))
        self.rank = rank
        self.ordered = [(np.sort(rank[np.searchsorted(self.vocabulary, words)]), label) for words, label in self.notices]

    def best(self, found: dict[str, tuple[float, int]]) -> set[str]:
        """Labels whose notice fits a text at least as well as every notice that is much alike.

        ``found`` has the largest share and number of each notice's words in one block.
        """
        return {label for label, fit in found.items() if all(found.get(rival, fit) <= fit for rival in self.rivals[label])}

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word in the notice vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.rank[at], -1)


def _notice_blocks(matcher: _Matcher, words: Words, lines: np.ndarray) -> Iterator[tuple[int, str, float, int]]:
    """Text row, label, and share and number of the notice's words of every block that holds enough of a notice."""
    ranks, rows = matcher.ranks(words.hashes), words.rows
    # Every word lies in its line and in two groups, so any ``reach`` words in a row share a group.
    groups = np.diff(words.first) // matcher.reach + 2
    group = (np.cumsum(groups) - groups)[rows] + (np.arange(len(rows)) - words.first[rows]) // matcher.reach
    group += lines.max(initial=0) + 1
    block_rows = np.zeros(group.max(initial=0) + 2, np.int64)
    for blocks in (lines, group, group + 1):
        block_rows[blocks] = rows
    at = np.flatnonzero(ranks >= 0)
    # One entry per block and distinct notice word, words in global order.
    pairs = np.unique(np.concatenate([blocks[at] * len(matcher.vocabulary) + ranks[at] for blocks in (lines, group, group + 1)]))
    block, rank = pairs // len(matcher.vocabulary), pairs % len(matcher.vocabulary)
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(block)))
    for notice, label in matcher.ordered:
        least = math.ceil(matcher.threshold * len(notice) - 1e-9)
        prefix = notice[: len(notice) - least + 1]
        hit = np.isin(rank, prefix)
        candidates = np.unique(np.searchsorted(starts, np.flatnonzero(hit), side="right") - 1)
        for c in candidates[sizes[candidates] >= least]:
            own = rank[starts[c] : starts[c] + sizes[c]]
            shared_at = np.searchsorted(own, prefix[np.isin(prefix, own)][0])
            if len(own) - shared_at < least:
                continue
            shared = len(np.intersect1d(own, notice, assume_unique=True))
            if shared >= least:
                yield int(block_rows[block[starts[c]]]), label, shared / len(notice), shared


def license_scan(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """License labels of every row of ``documents`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Returns doc_id, n_words, n_base (places where a phrase stands word by word),
    first_word and last_word (the smallest and largest such place, else null),
    base_labels, labels (with notices found by similarity; sorted, joined by
    commas) and score (1 for a phrase, else the largest share of a notice found in
    one line or in neighbouring lines, else 0).  Of notices that differ in a word or two,
    the one that fits best gives its label; if they fit equally, all do.  Null and empty
    texts have no words and no labels.
    """
    matcher = _Matcher(phrases, notices, threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(matcher.vocabulary), np.int64)
        for batch in batches:
            for start, stop in text_chunks(batch["text"]):
                words = read_words(*text_bytes(batch["text"].slice(start, stop - start)), ALNUM, lower=True)
                at = np.minimum(np.searchsorted(matcher.vocabulary, words.hashes), len(totals) - 1)
                totals += np.bincount(at[matcher.vocabulary[at] == words.hashes], minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(matcher.vocabulary))
    for word, n in counted.collect():
        counts[word] = n
    matcher.set_order(counts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                data, offsets = text_bytes(part["text"])
                words = read_words(data, offsets, ALNUM, lower=True)
                places: list[list[int]] = [[] for _ in range(len(part))]
                base: list[set[str]] = [set() for _ in range(len(part))]
                rows = words.rows
                for phrase, label in matcher.phrases:
                    found = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        found = found[words.hashes[found + k] == phrase[k]]
                    for i in found[rows[found] == rows[found + len(phrase) - 1]].tolist():
                        places[rows[i]].append(i - int(words.first[rows[i]]))
                        base[rows[i]].add(label)
                labels, scores = [set(b) for b in base], [1.0 if b else 0.0 for b in base]
                breaks = (data == 10).astype(np.int64)
                breaks[offsets[:-1][offsets[:-1] < len(data)]] += 1
                fits: dict[int, dict[str, tuple[float, int]]] = {}
                for row, label, share, shared in _notice_blocks(matcher, words, np.cumsum(breaks)[words.starts]):
                    found = fits.setdefault(row, {})
                    found[label] = max(found.get(label, (0.0, 0)), (share, shared))
                    scores[row] = max(scores[row], share)
                for row, found in fits.items():
                    labels[row] |= matcher.best(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], pa.array(np.diff(words.first)), pa.array([len(p) for p in places], pa.int64()),
                        pa.array([min(p, default=None) for p in places], pa.int64()),
                        pa.array([max(p, default=None) for p in places], pa.int64()),
                        pa.array([",".join(sorted(b)) for b in base], pa.string()),
                        pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(scores, pa.float64()),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {columns}")
