"""Periodic runs on made-up texts, compared with a search over all periods."""

import random

from tideview.llm.periodic_runs import find_runs, periodic_runs


def by_hand(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            length = k + period - start
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            k += k == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def word_lists():
    """Made up: few different words, so that runs nest, touch and overlap."""
    draw = random.Random(2)
    for _ in range(3000):
        words = [draw.choice("abcde"[: draw.randrange(1, 6)]) for _ in range(draw.randrange(45))]
        if len(words) > 8 and draw.random() < 0.5:
            start, period = draw.randrange(len(words) - 6), draw.randrange(1, 5)
            for k in range(start + period, len(words)):
                words[k] = words[k - period]
        yield words


def test_runs_equal_a_search_over_periods():
    for words in word_lists():
        assert find_runs([ord(w) for w in words]) == by_hand(words)


def test_texts_keep_one_period_of_each_run(spark):
    lists = list(word_lists())[:400]
    long = [f"w{k % 700}" for k in range(40_000)]
    rows = [(k, " \n".join(w) + "\t" * (k % 3), "x") for k, w in enumerate([*lists, long, ["no-break space"] * 7])]
    rows += [(None, None, None), (None, " ", "y"), (0, rows[0][1], "z")]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    want = []
    for i, text, _ in rows:
        words = [] if text is None else [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 40_000, 700)] if len(words) == 40_000 else by_hand(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)


def test_no_texts_give_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
