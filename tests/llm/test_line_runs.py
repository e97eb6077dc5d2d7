"""Repeated line runs against a comparison of all stretches of lines."""

import random

from tideview.llm.line_dedup import LEAST_WORDS, MOST_LINES, line_dedup

LINES = ["}", "  }", "return value", "one two three four", "alpha beta gamma delta epsilon", "a longer line with eight words or even more", "", " \t", "中文一行文字", "x = 1"]


def repeated(texts):
    """Line numbers of every stretch with enough words that also starts at an earlier place."""
    size = lambda line: sum(len(w) if "中" in w else len(w) > 1 for w in line.split())
    seen, gone = set(), {}
    for doc_id, text in sorted(texts.items()):
        filled = [(k, line) for k, line in enumerate(text.split("\n")) if line.strip()]
        found = set()
        for start in range(len(filled)):
            for stop in range(start + 1, min(start + MOST_LINES, len(filled)) + 1):
                stretch = tuple(line for _, line in filled[start:stop])
                if sum(map(size, stretch)) >= LEAST_WORDS:
                    if stretch in seen:
                        found |= {k for k, _ in filled[start:stop]}
                    seen.add(stretch)
        gone[doc_id] = sorted(found)
    return gone


def test_repeated_runs_equal_brute_force(spark):
    draw = random.Random(8)
    own = lambda: "".join(draw.choice("abcdefgh") for _ in range(9))
    texts = {k: "\n".join(draw.choice(LINES) if draw.random() < 0.6 else f"{own()} {own()}" for _ in range(draw.randrange(25))) for k in range(150)}
    got = {r.doc_id: r for r in line_dedup(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    expected = repeated(texts)
    assert {k: r.removed_lines for k, r in got.items()} == expected and sum(map(len, expected.values())) > 200
    for k, text in texts.items():
        assert got[k].text == "\n".join(line for i, line in enumerate(text.split("\n")) if i not in expected[k])


def test_code_keeps_its_closing_lines(spark):
    function = "int {0}() {{\n  if ({0}) {{\n    {0}();\n  }}\n}}"
    rows = [(k, function.format(name)) for k, name in enumerate(["open", "close", "read", "write"] * 3)]
    rows = [(k, f"{text}\n// {k}") for k, text in rows]
    got = {r.doc_id: r.text for r in line_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows)


def test_columns_of_the_caller_stay(spark):
    line = "one line that has more than eight words in it"
    rows = [(1, line, 5, 6, "x", 7), (2, line, 5, 6, "y", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id int, version int, `row` string, `run.s` int")
    got = sorted(line_dedup(table).collect())
    assert [tuple(r) for r in got] == [(*rows[0], []), (2, "", *rows[1][2:], [0])]
