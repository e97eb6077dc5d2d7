"""Spelling variants on made-up words, compared with a plain double loop."""

import random
import re
from collections import Counter

import pytest

from tideview.llm import spelling_variants as sv


def by_hand(texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c < "\x80" else c for c in w) for w in runs)
    words = {w: n for w, n in counts.items() if len(w) > 6 and n > 1}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    rows = {}
    for w, n in words.items():
        others = sorted((-m, o) for o, m in words.items() if near(w, o))
        usual = others and -others[0][0] >= 10 * n
        rows[w] = (others[0][1] if usual else None, n, len(others), -others[0][0] if usual else None)
    want = set()
    for w, (form, *rest) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        want.add((w, form, root, *rest))
    return want


def texts():
    """Made up: words misspelt once or twice, in chains of counts, in several scripts and lengths."""
    draw = random.Random(3)
    letters = "abcéÿ"
    out = []
    for _ in range(60):
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(7, 13)))
        for count in (300, 25, 2):
            out += [word] * count
            k = draw.randrange(len(word) + 1)
            word = word[:k] + draw.choice(["", "b", "ba"]) + word[k + draw.randrange(2) :]
    out += ["StraßenÉ", "straßenÉ", "straßené", "straßené"] + ["x" * 5000, "x" * 5001] * 2 + ["short", "sharp"] * 9
    draw.shuffle(out)
    return [" 7,".join(out[k::40]) for k in range(40)] + [None, "", "12 !"]


@pytest.mark.parametrize("block", [512, 4])
def test_variants_equal_a_double_loop(spark, monkeypatch, block):
    monkeypatch.setattr(sv, "BLOCK", block)
    rows = texts()
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, word string")
    got = [tuple(r) for r in sv.spelling_variants(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows)


def test_no_texts_give_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
