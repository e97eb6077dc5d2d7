"""The short log that catches tables up, and quarantined lines applied once repaired."""

import os
import re
from collections import Counter

import pytest

from brute import decoded_changes
from compare import diff, duck_connection, duck_rows, spark_rows
from logs import BAKERY, BASE_LOG, FRANCE, MAKER, ORDER, OVENS, SPARES, TRAYS, delete, item, write_log
from tideview.functions import duckdb_sql as dsql
from tideview.functions.text import change_line
from tideview.jobs import corrections
from tideview.jobs.changelog import load
from tideview.plans import replay as rp
from tideview.schemas import TABLES
from tideview.session import run_folder
from tideview.sources.tables import read_base_tables

STORED = ["change_log", *(f"base_{t}" for t in TABLES)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_catch_up_log_holds_the_net_difference(spark, data_root, name):
    folder = os.path.join(data_root, name)
    log = corrections.catch_up_changelog(spark, folder)
    got, want = spark_rows(log.drop("seq")), duck_rows(duck_connection(folder, STORED), corrections.CATCH_UP_CHANGES_SQL)
    assert got == want, diff(got, want)
    numbers = [r.seq for r in log.select("seq").collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_catch_up_log_applied_to_the_base_gives_the_merged_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    base = read_base_tables(spark, folder)
    changes = corrections.catch_up_changelog(spark, folder).selectExpr("seq", "op || '|' || table_name || '|' || array_join(fields, '|') || '|' as line")
    merged, caught_up = rp.merge_into(base, load(spark, folder)), None
    changes.write.parquet(f"{scratch}/change_log.parquet")
    caught_up = rp.merge_into(base, load(spark, scratch))
    for t in TABLES:
        # Compared as text: a null comment equals an empty one.
        got, want = (spark_rows(x[t].select(change_line("INSERT", t))) for x in (caught_up, merged))
        assert got == want, f"{t}: {diff(got, want)}"


def test_net_changes_of_a_key_come_from_one_pass_over_its_rows(spark, scratch):
    # Made up: keys that gain, keep, lose and replace rows, with repeated and null texts.
    rows = [(1, ["a"], 1, 3), (1, ["b"], 0, 1), (2, ["a"], 2, 2), (3, ["a"], 2, 0), (4, ["a"], 2, 1), (4, [None], 1, 1), (4, ["c"], 0, 2), (None, ["a"], 2, 1)]
    spark.createDataFrame(rows, "k long, fields array<string>, before long, after long").write.parquet(f"{scratch}/copies")
    changes = corrections.net_changes(spark.read.parquet(f"{scratch}/copies"), ["k"])
    inserts = [("INSERT", "a", 1), ("INSERT", "a", 2), ("INSERT", "b", 1), ("INSERT", "a", 1), ("INSERT", None, 1), ("INSERT", "c", 1), ("INSERT", "c", 2)]
    assert Counter((r.op, r.fields[0], r.copy) for r in changes.collect()) == Counter([*inserts, ("DELETE", "a", 1), ("DELETE", "a", 1), ("DELETE", None, 1)])
    # One scan finds the keys that lost rows, the other gives the changes.
    assert changes._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


# Made up: damaged lines that can be repaired, and some that can't.
DAMAGED = [
    OVENS, MAKER, TRAYS.replace("INSERT", "insert"), BAKERY, ORDER.replace("1996-03-11", "1996-3-11"),
    item(8, shipdate="1995-6-1"), delete(OVENS).replace("DELETE", "Delete"), OVENS, item(8), delete(item(8)), SPARES, item(9),
    delete(item(9)).replace("1995-06-01", "1995-6-01"), item(10, shipdate="01.06.1995"), FRANCE.replace("nation", "Nation"), "insert|nation|6|", MAKER,
    delete(MAKER).replace("DELETE", "delete"),
]


def _mended(line):
    op, rest = line.split("|", 1)
    return op.upper() + "|" + re.sub(r"(?<=\|)(\d{4})-(\d\d?)-(\d\d?)(?=\|)", lambda m: f"{m[1]}-{int(m[2]):02}-{int(m[3]):02}", rest)


def test_repaired_lines_count_at_their_own_positions(spark, scratch):
    write_log(scratch, DAMAGED)
    write_log(f"{scratch}/mended", [_mended(x) for x in DAMAGED])
    out = run_folder(spark, "repair-test")
    log = load(spark, scratch, store=out)
    corrections.cl.rejects(log.parsed).write.parquet(f"{out}/built/quarantine")
    rp.write_tables(rp.replay(log), f"{out}/built/tables")
    report = {r.table_name: (r.repaired, r.added, r.removed) for r in corrections.reapply_repaired(spark, log, f"{out}/built", f"{out}/new").collect()}

    corrected, want = rp.read_tables(spark, f"{out}/new/tables"), {}
    connections = [duck_connection(f, ["change_log"]) for f in (scratch, f"{scratch}/mended")]
    valid = [{c[:2] for c in decoded_changes(f)} for f in (scratch, f"{scratch}/mended")]
    for t in TABLES:
        before, after = (duck_rows(c, dsql.replayed_sql(t)) for c in connections)
        got = spark_rows(corrected[t])
        assert got == after, f"{t}: {diff(got, after)}"
        lines = sum(table == t for _, table in valid[1] - valid[0])
        want[t] = (lines, (after - before).total(), (before - after).total())
    assert report == want and want["lineitem"] == (4, 1, 2) and want["supplier"] == (1, 0, 2)
    left = spark.read.parquet(f"{out}/new/quarantine").select("seq").collect()
    assert sorted(r.seq for r in left) == [14, 15, 16]


def test_rejected_lines_are_stored_in_the_pass_that_stores_valid_ones(spark, scratch):
    # Made up: lines without a table, with white space around them, blank, or delivered twice.
    write_log(scratch, [*DAMAGED, "", "INSERT", "|", f"  {OVENS}\r", "DELETE|region|1|"], copies={3: 2, 4: 3, 8: 2})
    plain, whole = load(spark, scratch), load(spark, scratch, store=f"{scratch}/kept", parts=corrections.BY_WEIGHT, keep_rejected=True)
    texts = spark_rows(plain.parsed.join(corrections.cl.rejects(plain.parsed).select("seq"), "seq").select("seq", "line"))
    assert spark_rows(whole.rejected) == texts and texts.total() == 12
    names = ["seq", "op", "table_name", "fields", "weight"]
    assert spark_rows(whole.valid.select(*names)) == spark_rows(plain.valid.select(*names))
    # Apart, so that no insert is read to find deletes.
    stored = f"{scratch}/kept/valid_changes/table_name=lineitem"
    assert {name for name in os.listdir(stored) if name.startswith("weight")} == {"weight=1", "weight=-1"}


def test_a_log_without_damage_changes_nothing(spark, scratch):
    write_log(scratch, BASE_LOG)
    rows = corrections.reapply_repaired_lines(spark, scratch).collect()
    assert sorted(tuple(r) for r in rows) == sorted((t, 0, 0, 0) for t in TABLES)
