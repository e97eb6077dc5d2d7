"""Caller-defined views, stored rows as a start, text logs, and how much a batch writes."""

import os
import time
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brute import decoded_changes, history_rows, views_by_position
from compare import diff, duck_connection, duck_rows, spark_rows
from logs import BAKERY, BASE_LOG, FRANCE, GERMANY, MAKER, ORDER, OVENS, SPARES, TRAYS, delete, item, write_log
from tideview.jobs import checks, dumps, streams
from tideview.plans.defined_view import DefinedView
from tideview.schemas import DELETE_KEYS, TABLES, columns, struct_type
from tideview.streaming import changefeed, segments
from tideview.streaming.changefeed import CHANGES, ViewMaintainer, _number_lines, follow_text_log, stream_change_log

# Made up: the oven maker and the bakery now share a nation; rows leave, return and arrive late.
LOCAL = MAKER.replace("|7|", "|6|", 1)
LOCAL_LOG = [
    ([OVENS, TRAYS, ORDER, FRANCE], [10, 11, 12, 13]), ([LOCAL, BAKERY, delete(LOCAL)], [2, 3, 20]),
    ([delete(BAKERY), LOCAL, "UPDATE|nation|1|X|1|c|"], [21, 22, 23]), ([BAKERY, item(9), TRAYS, delete(TRAYS)], [24, 25, 11, 5]),
    ([delete(ORDER), ORDER.replace("|O|", "|F|"), delete(OVENS)], [26, 27, 9]),
]


def test_defined_views_follow_the_log_over_restarts_and_merges(spark, scratch, monkeypatch):
    monkeypatch.setattr(segments, "MERGED_AT_ONCE", 2)
    views = [streams.LOCAL_VOLUME, streams.OPEN_ORDERS]
    seen = {}
    for k, (lines, seqs) in enumerate(LOCAL_LOG):
        # A new maintainer for every file: the stream stops and goes on.
        write_log(f"{scratch}/stream", lines, name=f"change_log-{k}.parquet", seqs=seqs)
        maintainer = ViewMaintainer(spark, f"{scratch}/state", views=views)
        stream_change_log(spark, f"{scratch}/stream", maintainer)
        seen |= dict(zip(seqs, lines))
        write_log(f"{scratch}/whole{k}", [seen[s] for s in sorted(seen)], seqs=sorted(seen))
        want = duck_rows(duck_connection(f"{scratch}/whole{k}", ["change_log"]), streams.STREAM_DEFINED_VIEWS_SQL)
        rows = [maintainer.current(v.name).selectExpr(f"'{v.name}' as view_name", "group_1", "group_2", "total", "cnt") for v in views]
        got = spark_rows(rows[0].unionByName(rows[1]))
        assert got == want, f"after file {k}: {diff(got, want)}"
    assert {t: df.count() for t, df in maintainer.tables().items()} == {"nation": 1, "supplier": 1, "customer": 1, "orders": 1, "lineitem": 3}
    assert [tuple(r) for r in maintainer.quarantine().select("seq", "reason").collect()] == [(23, "op")]


def _joined(tables):
    """Every joined row of the shipping chain, by nested loops."""
    return Counter(
        (i["l_partkey"], i["l_discount"], n["n_name"], m["n_name"])
        for i in tables["lineitem"] for s in tables["supplier"] for n in tables["nation"]
        for o in tables["orders"] for c in tables["customer"] for m in tables["nation"]
        if (i["l_suppkey"], s["s_nationkey"], i["l_orderkey"], o["o_custkey"], c["c_nationkey"])
        == (s["s_suppkey"], n["n_nationkey"], o["o_orderkey"], c["c_custkey"], m["n_nationkey"])
    )


def test_joined_changes_stand_at_the_position_that_causes_them(spark, scratch):
    # Made up: repeated rows, a returning supplier, and files out of log order.
    log = [*BASE_LOG, MAKER, OVENS, delete(MAKER), MAKER, item(5, discount="0.50"), delete(TRAYS), delete(FRANCE), FRANCE, delete(item(99))]
    for k in (2, 0, 1):
        write_log(scratch, log[k::3], name=f"change_log-{2 - k}.parquet", seqs=list(range(k + 1, len(log) + 1, 3)))
    got = {(r.seq, r.l_partkey, r.l_discount, r.supp_nation, r.cust_nation): r.weight for r in streams.stream_joined_changes(spark, scratch).collect()}
    write_log(f"{scratch}/whole", log)
    tables, before, want = {t: [] for t in TABLES}, Counter(), {}
    for seq, table, weight, row in decoded_changes(f"{scratch}/whole"):
        same = lambda r: all(r[k] == row[k] for k in DELETE_KEYS[table])
        tables[table] = [*tables[table], row] if weight > 0 else [r for r in tables[table] if not same(r)]
        now = _joined(tables)
        want |= {(seq, *key): now[key] - before[key] for key in now.keys() | before.keys() if now[key] != before[key]}
        before = now
    assert got == want and len(want) > 10


def test_epoch_views_equal_a_replay_up_to_each_epoch(spark, scratch):
    log = [*BASE_LOG, delete(MAKER), MAKER, OVENS, delete(TRAYS)]
    write_log(scratch, log)
    views = views_by_position(decoded_changes(scratch))
    want = set()
    for epoch in range(5):
        last = views[(epoch + 1) * len(views) // 5 - 1][3]
        want |= {(epoch, *group[:2], str(group[2]), volume, cnt) for group, (volume, cnt) in last.items()}
    got = [(r.epoch, r.supp_nation, r.cust_nation, str(r.l_shipdate), r.volume, r.cnt) for r in streams.epoch_views(spark, scratch).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_a_definition_must_connect_known_tables():
    with pytest.raises(ValueError, match="unknown"):
        DefinedView("v", {"a": "parts"}, [], {"g": "a.x"})
    with pytest.raises(ValueError, match="connect"):
        DefinedView("v", {"o": "orders", "c": "customer"}, [], {"g": "o.o_orderkey"})


def _size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_a_batch_writes_what_it_changes(spark, scratch):
    lines = [*BASE_LOG, *(item(k, comment=f"note {k * 7919 % 100_003} {k * 104_729 % 1_000_003}") for k in range(10, 20_000))]
    write_log(scratch, lines)
    maintainer = ViewMaintainer(spark, f"{scratch}/state")
    maintainer.apply(spark.read.parquet(f"{scratch}/change_log.parquet"), 0)
    large = _size(f"{scratch}/state")
    one = spark.createDataFrame([(99_999, delete(item(12)))], "seq long, line string")
    maintainer.apply(one, 1)
    assert 0 < _size(f"{scratch}/state") - large < large / 10
    rows = {str(r.l_shipdate): (r.volume, r.cnt) for r in maintainer.view().collect()}
    assert rows["1995-06-01"] == (Decimal("1998900.0000"), 19_989)


def _typed(spark, table, lines):
    """Log lines of one table as stored rows."""
    con, fields = duckdb.connect(), [x.split("|")[2:-1] for x in lines if x.split("|")[1] == table]
    kinds = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "date": "DATE", "decimal(15,2)": "DECIMAL(15,2)"}
    types = [kinds[f.dataType.simpleString()] for f in struct_type(table).fields]
    cast = [con.execute("SELECT " + ", ".join(f"CAST(? AS {t})" for t in types), row).fetchone() for row in fields]
    return spark.createDataFrame(cast, struct_type(table)).select(*columns(table))


def test_a_stream_starts_from_stored_rows_and_their_copies(spark, scratch):
    stored = {t: _typed(spark, t, [*BASE_LOG, OVENS, item(8)]) for t in TABLES}
    view = lambda m: {str(r.l_shipdate): (r.volume, r.cnt) for r in m.view().collect()}
    for _ in range(2):
        maintainer = ViewMaintainer(spark, f"{scratch}/state")
        maintainer.seed(stored)
        start = {"1995-06-01": (Decimal("100.0000"), 1), "1996-04-20": (Decimal("2410.5000"), 3), "1996-05-02": (Decimal("60.0000"), 1)}
        assert view(maintainer) == start
    # The delete removes both stored copies; the new item joins stored rows.
    write_log(scratch, [delete(OVENS), item(9)])
    stream_change_log(spark, scratch, maintainer)
    assert view(maintainer) == start | {"1995-06-01": (Decimal("200.0000"), 2), "1996-04-20": (Decimal("250.5000"), 1)}


def test_stored_rows_start_a_stream_without_a_search_for_deletes(spark, scratch, monkeypatch):
    monkeypatch.setattr(changefeed, "next_values", lambda *args, **more: pytest.fail("stored rows were searched for deletes"))
    maintainer = ViewMaintainer(spark, f"{scratch}/state")
    maintainer.seed({t: _typed(spark, t, [*BASE_LOG, OVENS]) for t in TABLES})
    assert maintainer.table_changes("lineitem").where("w = 1 and at = seq and seq < 0").count() == 4


def test_lines_delivered_again_count_once_after_a_start_from_stored_rows(spark, scratch):
    maintainer = ViewMaintainer(spark, f"{scratch}/state")
    maintainer.seed({t: _typed(spark, t, BASE_LOG) for t in TABLES})
    batches = [[(1, item(9)), (1, item(9)), (2, delete(OVENS))], [(2, delete(OVENS)), (3, OVENS), (1, item(9))]]
    for k, rows in enumerate(batches):
        maintainer.apply(spark.createDataFrame(rows, "seq long, line string"), k)
    assert {r.l_partkey: r.n for r in maintainer.tables()["lineitem"].groupBy("l_partkey").agg(F.count("*").alias("n")).collect()} == {5: 1, 6: 1, 7: 1, 9: 1}


def test_partition_values_are_known_without_reading_rows(spark, scratch):
    store = segments.SegmentStore(spark, scratch)
    segment = store.write("rows", spark.sql("select id, id % 2 as part from range(4)"), ["part"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("part", T.LongType())])
    spark.sparkContext.setJobGroup(scratch, "partition values")
    assert store.values("rows", schema, segment, "part") == ["0", "1"]
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) == []


def test_text_log_is_followed_until_stopped(spark, scratch):
    folder, printed = f"{scratch}/log", []
    os.makedirs(folder)
    files = [[*BASE_LOG[:4], "", "UPDATE|x|"], [*BASE_LOG[4:], delete(TRAYS)], [delete(GERMANY), GERMANY]]

    def add(k):
        with open(f"{scratch}/{k}", "w") as f:
            f.write("".join(f"{line}\n" for line in files[k]))
        os.rename(f"{scratch}/{k}", f"{folder}/log-{k}")

    def follow():
        maintainer = ViewMaintainer(spark, f"{scratch}/state", keep_history=True)
        publish = lambda rows, batch: printed.extend((r.seq, str(r.l_shipdate), r.volume, r.cnt) for r in rows.collect())
        return follow_text_log(spark, folder, maintainer, publish), maintainer

    add(0)
    query, _ = follow()
    query.processAllAvailable()
    add(1)
    while not printed:
        assert query.isActive and time.sleep(0.2) is None
    query.stop()
    add(2)
    query, maintainer = follow()
    query.processAllAvailable()
    query.stop()
    write_log(scratch, [line for lines in files for line in lines])
    want = sorted((s, str(d), v, c) for _, _, d, s, v, c in history_rows(views_by_position(decoded_changes(scratch))))
    assert sorted(printed) == want and len(want) == 7
    assert sorted((r.seq, str(r.l_shipdate), r.volume, r.cnt) for r in maintainer.history().collect()) == want


def test_a_dump_replaces_rows_by_key_once(spark, scratch):
    stored = {t: _typed(spark, t, [*BASE_LOG, OVENS]) for t in TABLES}
    os.makedirs(f"{scratch}/dump")
    row = lambda line: line.split("|", 2)[2]
    with open(f"{scratch}/dump/lineitem.tbl.3", "w") as f:
        f.write(f"  {row(item(5))}\n\n{row(item(5))}\r\nshort|row|\n")
    with open(f"{scratch}/dump/parts.tbl", "w") as f:
        f.write("1|2|\n")
    for k in range(2):
        view = dumps.load_dump(spark, f"{scratch}/dump", stored, f"{scratch}/loaded{k}")
        assert sorted((str(r.l_shipdate), r.volume, r.cnt) for r in view.collect()) == [
            ("1995-06-01", Decimal("200.0000"), 2), ("1996-04-20", Decimal("250.5000"), 1), ("1996-05-02", Decimal("60.0000"), 1),
        ]
        rejected = spark.read.parquet(f"{scratch}/loaded{k}/quarantine").select("line", "reason").collect()
        assert sorted(map(tuple, rejected)) == [("1|2|", "table"), ("short|row|", "short")]
        stored = {t: spark.read.parquet(f"{scratch}/loaded{k}/tables/{t}") for t in TABLES}


def _item_states(tables):
    """State of every present item, by its position."""
    chains = lambda i: [
        1 for s in tables["supplier"] for n in tables["nation"] for o in tables["orders"] for c in tables["customer"] for m in tables["nation"]
        if (i["l_suppkey"], s["s_nationkey"], i["l_orderkey"], o["o_custkey"], c["c_nationkey"])
        == (s["s_suppkey"], n["n_nationkey"], o["o_orderkey"], c["c_custkey"], m["n_nationkey"])
    ]
    return {i["seq"]: "released" if chains(i) else "waiting" for i in tables["lineitem"]}


def test_items_wait_and_are_released_whatever_order_files_arrive_in(spark, scratch):
    # Made up: items before their references, references that leave and return, items deleted while they wait.
    log = [*BASE_LOG, delete(MAKER), OVENS, delete(SPARES), MAKER, MAKER, delete(FRANCE), delete(TRAYS), TRAYS, FRANCE, delete(item(99)), delete(ORDER), item(8)]
    for k in (2, 0, 1):
        write_log(scratch, log[k::3], name=f"change_log-{2 - k}.parquet", seqs=list(range(k + 1, len(log) + 1, 3)), copies={4: 2})
    got = sorted(tuple(r) for r in streams.stream_item_releases(spark, scratch).collect())
    write_log(f"{scratch}/whole", log)
    tables, before, want = {t: [] for t in TABLES}, {}, []
    keys = {}
    for seq, table, weight, row in decoded_changes(f"{scratch}/whole"):
        row = row | {"seq": seq}
        keys |= {seq: (row["l_orderkey"], row["l_partkey"])} if table == "lineitem" else {}
        same = lambda r: all(r[k] == row[k] for k in DELETE_KEYS[table])
        tables[table] = [*tables[table], row] if weight > 0 else [r for r in tables[table] if not same(r)]
        now = _item_states(tables)
        for i in now.keys() | before.keys():
            old, new = before.get(i, "deleted"), now.get(i, "deleted")
            if old != new and "waiting" in (old, new):
                want.append((i, seq, new, *keys[i]))
        before = now
    assert got == sorted(want) and {state for _, _, state, *_ in want} == {"waiting", "released", "deleted"}


def test_items_that_wait_at_the_end_are_the_waiting_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    last = {}
    for r in sorted(streams.stream_item_releases(spark, folder).collect(), key=lambda r: r.seq):
        last[r.item_seq] = (r.state, r.l_orderkey, r.l_partkey)
    waiting = duck_rows(duck_connection(folder, ["change_log"]), checks.STREAM_WAITING_ROWS_SQL)
    got = Counter((order, part) for state, order, part in last.values() if state == "waiting")
    assert got == Counter(row[:2] for row in waiting.elements())


def test_a_view_over_one_changed_part_is_summed_once(spark):
    rows = spark.createDataFrame([], CHANGES)
    plan = streams.OPEN_ORDERS.change({}, {"customer": rows, "orders": rows}, {"customer": rows, "orders": rows})._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate [") == 1


def test_lines_are_stored_without_a_copy_of_their_fields(spark, scratch):
    maintainer = ViewMaintainer(spark, f"{scratch}/state")
    write_log(f"{scratch}/log", BASE_LOG)
    maintainer.apply(spark.read.parquet(f"{scratch}/log/change_log.parquet"), 0)
    stored = spark.read.parquet(f"{scratch}/state/lines")
    assert stored.count() == len(BASE_LOG) and stored.where("fields is not null").isEmpty()
    assert maintainer.view().count() == 2


def test_text_lines_are_numbered_in_file_order_without_being_moved(spark):
    # Blocks made up for the test: the second file's lines are read first.
    lines = [("b", 0, "b1"), ("b", 0, "b2"), ("a", 9, "a3"), ("a", 0, "a1"), ("a", 0, "a2")]
    rows = spark.createDataFrame(lines, "file string, start long, line string").coalesce(1)
    numbered = _number_lines(rows.selectExpr("line", "struct(file, start) as block"), 11)
    assert {r.line: r.seq for r in numbered.collect()} == {"a1": 11, "a2": 12, "a3": 13, "b1": 14, "b2": 15}
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
