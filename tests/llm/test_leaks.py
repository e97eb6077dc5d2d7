"""Benchmark items in texts against the full edit distance, and pipeline stages on clashing column names."""

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tideview.llm.decontamination import ItemIndex
from tideview.llm.tokens import text_bytes


def least_edits(item, text):
    """Fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(text, n, draw):
    chars = list(text)
    for _ in range(n):
        k = draw.randrange(len(chars))
        chars[k : k + 1] = draw.choice([[], ["x"], [chars[k], "y"]])
    return "".join(chars)


def test_items_equal_full_alignment():
    draw = random.Random(4)
    items = ["".join(draw.choice("abc ") for _ in range(draw.randrange(20, 120))) for _ in range(8)] + ["-" * 60, "ab" * 30]
    texts = [draw.choice(["", "zz ", "-" * 30]) + edited(draw.choice(items), draw.randrange(12), draw) + "ab" * draw.randrange(20) for _ in range(60)]
    index = ItemIndex(list(range(len(items))), items)
    expected = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if least_edits(item, text) <= index.edits[i]}
    assert index.find(*text_bytes(pa.array(texts))) == expected and 20 < len(expected) < 200


def test_repeated_characters_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr("tideview.llm.decontamination.MATCHES_AT_ONCE", 1000)
    index = ItemIndex([1, 2], ["-" * 300, "ab " * 100])
    # Places of one q-gram within a band are one entry, not one each.
    assert np.count_nonzero(index.owner == 0) <= 291 // (index.edits[0] + 1) + 1
    assert index.find(*text_bytes(pa.array(["-" * 9000, "ab " * 300, "-" * 200]))) == {(0, 1), (1, 2)}


def test_stages_keep_clashing_columns(spark, scratch):
    words = lambda k: " ".join(f"{chr(97 + k)}{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60))
    rows = [(k, words(k), 0.5, [7], "gone", [3], 1) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double, items array<int>, `row` string, removed_lines array<int>, `a.b` int")
    spark.createDataFrame([(k, k % 2, 0) for k in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "a question that no document holds")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, scratch).collect())) == rows, name
