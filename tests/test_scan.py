"""The skew-tolerant scans agree with a plain in-memory computation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tideview.operators import replay
from tideview.operators.replay import held_counts
from tideview.operators.scan import next_values, number_rows, prefix_sums, running_max
from tideview.sources.changelog import keyed_changes


def test_prefix_sums_across_buckets_and_hot_key(spark):
    rng = random.Random(7)
    # One hot key holds a third of the rows; positions are sparse and unsorted.
    rows = [(0 if i % 3 == 0 else rng.randint(1, 20), i * 3 + rng.randint(0, 2), rng.randint(-5, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, seq long, v int")
    got = prefix_sums(df, ["k"], "seq", {"s": "v"}, inclusive=False, width=16).collect()
    got_incl = prefix_sums(df, ["k"], "seq", {"s": "v"}, inclusive=True, width=16).collect()
    for result, inclusive in ((got, False), (got_incl, True)):
        for r in result:
            expect = sum(v for k, s, v in rows if k == r.k and (s < r.seq or (inclusive and s == r.seq)))
            assert r.s == expect


def test_running_max_and_number_rows(spark):
    rng = random.Random(3)
    rows = [(i * 2 + 1, rng.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    for r in running_max(df, [], "seq", "v", "m", width=10).collect():
        before = [v for s, v in rows if s < r.seq]
        assert r.m == (max(before) if before else None)
    numbered = number_rows(df, F.floor(F.col("seq") / 25), [F.col("seq")], start=0).collect()
    ranks = {r.seq: r.position for r in numbered}
    assert ranks == {s: i for i, (s, _) in enumerate(sorted(rows))}


@pytest.mark.parametrize("width", [4, 1 << 20])
def test_next_values_look_behind_each_row(spark, width):
    draw = random.Random(6)
    rows = [(draw.choice("ab"), k, draw.random() < 0.3) for k in range(-10, 60)]
    df = spark.createDataFrame(rows, "k string, seq long, marked boolean")
    got = next_values(df, ["k"], "seq", {"next": F.when(F.col("marked"), F.col("seq"))}, width=width)
    want = {(k, s, min((t for j, t, m in rows if m and j == k and t > s), default=None)) for k, s, _ in rows}
    assert {(r.k, r.seq, r.next) for r in got.collect()} == want


def test_next_values_stay_the_same_when_more_rows_are_counted(spark):
    df = spark.range(12).selectExpr("id as seq", "id % 2 as k")
    more = spark.range(40).selectExpr("id % 4 as k")
    got = next_values(df, ["k"], "seq", {"next": F.col("seq")}, width=8, counted=more)
    assert sorted((r.seq, r.next) for r in got.collect()) == [(s, s + 2 if s < 10 else None) for s in range(12)]


@pytest.mark.parametrize("width", [4, 12, 1 << 20])
def test_held_counts_by_key_and_row(spark, width):
    rng = random.Random(11)
    # Key 0 has a third of the changes; rows of a key differ in their text, which may be null.
    rows = [(s, 1 if rng.random() < 0.7 else -1, rng.choice([0, *range(12)] if s % 3 else [0]), rng.choice(["a", "b", None])) for s in range(1, 200)]
    held, want = [], set()
    for seq, weight, key, text in rows:
        same_key = [r for r in held if r[0] == key]
        want.add((seq, weight, len(same_key), same_key.count((key, text))))
        held = [*held, (key, text)] if weight > 0 else [r for r in held if r[0] != key]
    changes = spark.createDataFrame(rows, "seq long, weight int, k int, text string")
    got = held_counts(changes, ["k"], ["k", "text"], width)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("width", [2, 1 << 20])
def test_held_counts_count_a_repeated_position_once(spark, width):
    rows = [(1, 1, 7, "a"), (2, 1, 7, "a"), (2, 1, 7, "a"), (3, -1, 7, "b"), (3, -1, 7, "b"), (4, 1, 7, "a")]
    changes = spark.createDataFrame(rows, "seq long, weight int, k int, text string")
    got = held_counts(changes, ["k"], ["k", "text"], width)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 0), (2, 1, 1, 1), (3, -1, 2, 0), (4, 1, 0, 0)]


def test_held_counts_move_each_change_once(spark):
    changes = spark.range(10).selectExpr("id as seq", "1 as weight", "id % 3 as k", "repeat('x', 50) as text")
    plan = held_counts(changes, ["k"], ["k", "text"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_held_counts_sort_a_bounded_number_of_changes_per_task(spark, monkeypatch):
    monkeypatch.setattr(replay, "CHANGES_PER_TASK", 10, raising=False)
    changes = spark.range(5000).selectExpr("id as seq", "1 as weight", "id % 999 as k", "'x' as text")
    plan = held_counts(changes, ["k"], ["k", "text"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(k#\d+L, 500\), REPARTITION_BY_NUM", plan)


def test_next_values_move_each_row_once(spark):
    rows = spark.range(10).selectExpr("id as seq", "id % 3 as k")
    plan = next_values(rows, ["k"], "seq", {"next": F.col("seq")})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_changes_of_equal_rows_are_alike_without_their_text(spark):
    # Lines made up for the test: the second is the first with other spellings of its numbers.
    lines = ["INSERT|nation|7|GERMANY|3|note|", " DELETE|nation|07|GERMANY|03|note", "INSERT|nation|7|GERMANY|3|Note|", "INSERT|nation|x|GERMANY|3|note|"]
    changes = keyed_changes(spark.createDataFrame([*enumerate(lines)], "seq long, line string"))
    assert changes.columns == ["seq", "table_name", "key_1", "key_2", "weight", "row"]
    first, second, third = changes.orderBy("seq").collect()
    assert {(r.table_name, r.key_1, r.key_2) for r in (first, second, third)} == {("nation", 7, 0)}
    assert (first.weight, second.weight) == (1, -1) and first.row == second.row != third.row
