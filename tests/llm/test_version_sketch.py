"""Fingerprints of text versions on made-up texts, compared with plain sets of paragraphs."""

import hashlib
import random

import pytest

from tideview.llm.version_sketch import compare_fingerprints


def lines(draw, n):
    return [" ".join(draw.choice("abcdefgh") * draw.randrange(1, 6) for _ in range(5)) for _ in range(n)]


def rows():
    """Made up: copies, small and large edits, nulls, empty, long and repeated texts."""
    draw = random.Random(8)
    out = [(1, None, None), (2, "", "x"), (3, "x", "x"), (3, "x", "x"), (None, "\n\n", None), (4, "a\na\nb", "b\na")]
    for k in range(5, 60):
        text = lines(draw, draw.randrange(1, 80))
        other = [x for x in text if draw.random() > 0.1 * (k % 10)] + lines(draw, k % 7)
        out.append((k, "\n".join(text), "\n".join(other)))
    long = lines(draw, 6000)
    return out + [(90, "\n".join(long), "\n".join(long[3000:] + lines(draw, 3000))), (91, "\n".join(long), "\n".join([*long, "one more"]))]


def test_likeness_equals_sets_of_paragraphs(spark):
    data = [(i, a, b, a, 7) for i, a, b in rows()]
    documents = spark.createDataFrame(data, "doc_id long, text string, new string, same string, row int")
    got = compare_fingerprints(documents, ["new", "same"]).collect()
    want = []
    for i, a, b in rows():
        a, b = a or "", b or ""
        x, y = ({p for p in t.split("\n") if p} for t in (a, b))
        near = 1 - len(x ^ y) / (len(x) + len(y)) if x or y else 1.0
        want.append((i, len(a), hashlib.sha256(b.encode()).hexdigest(), pytest.approx(near), 1.0))
    key = lambda r: str(r[:3])
    assert sorted(((r.doc_id, r.n_chars, r.new_sha256, r.near_new, r.near_same) for r in got), key=key) == sorted(want, key=key)
    assert all(r.fingerprint == r.same_fingerprint for r in got)
    assert all((r.fingerprint == r.new_fingerprint) == (r.near_new == 1) for r in got)


def test_long_lines_are_cut_at_sentences(spark):
    start = " ".join(f"Sentence {k} is long enough to stand alone, since it has more than a hundred characters of made-up text here." for k in range(10))
    documents = spark.createDataFrame([(1, start, start[: len(start) // 2] + "z" * 500)], "doc_id long, text string, new string")
    assert 0.4 < compare_fingerprints(documents, ["new"]).first().near_new < 0.8


def test_no_texts_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, new string")
    assert compare_fingerprints(empty, ["new"]).count() == 0
