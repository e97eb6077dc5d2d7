"""The streamed maintenance equals batch replay, however lines are split and restarted."""

from decimal import Decimal

from brute import decoded_changes, history_rows, views_by_position
from logs import BAKERY, BASE_LOG, FRANCE, GERMANY, MAKER, ORDER, OVENS, TRAYS, delete, item, write_log
from tideview.jobs import history, replayed, streams
from tideview.streaming.changefeed import ViewMaintainer, row_counts, stream_change_log

# Made up for the tests.  File order is not seq order: later files carry
# smaller positions, and one line is delivered in two files.
FILES = [
    ([OVENS, TRAYS, delete(TRAYS)], [10, 11, 30]),
    ([GERMANY, FRANCE, ORDER], [1, 2, 3]),
    ([MAKER, BAKERY, "UPDATE|nation|1|X|1|c|", TRAYS], [4, 5, 6, 12]),
    ([TRAYS, item(8), delete(item(8))], [12, 40, 20]),
]


def _write_parts(folder, parts):
    for i, (lines, seqs) in enumerate(parts):
        write_log(folder, lines, name=f"change_log-{i:03d}.parquet", seqs=seqs)


def _whole_log(folder, parts):
    seen = {}
    for lines, seqs in parts:
        seen.update(zip(seqs, lines))
    order = sorted(seen)
    write_log(folder, [seen[s] for s in order], seqs=order)


def _view(df):
    return sorted((r.supp_nation, r.cust_nation, str(r.l_shipdate), r.volume, r.cnt) for r in df.collect())


def test_stream_matches_batch_and_survives_restart(spark, scratch):
    source, batch_folder = f"{scratch}/stream", f"{scratch}/batch"
    _write_parts(source, FILES[:2])
    maintainer = ViewMaintainer(spark, f"{scratch}/state", keep_history=True)
    stream_change_log(spark, source, maintainer, max_files_per_trigger=1)
    first_version = maintainer.last_commit()[0]
    assert first_version >= 1

    # A restart with no new files applies nothing; new files are picked up.
    stream_change_log(spark, source, maintainer, max_files_per_trigger=1)
    assert maintainer.last_commit()[0] == first_version
    _write_parts(source, FILES)
    stream_change_log(spark, source, maintainer, max_files_per_trigger=1)

    _whole_log(batch_folder, FILES)
    want = _view(replayed.changelog_shipping_csv(spark, batch_folder))
    # The delete at 30 also removes the copy re-inserted at 12; the delete at
    # 20 precedes its insert at 40 and removes nothing.
    assert want == [
        ("GERMANY", "FRANCE", "1995-06-01", Decimal("100.0000"), 1),
        ("GERMANY", "FRANCE", "1996-04-20", Decimal("1080.0000"), 1),
    ]
    assert _view(maintainer.view()) == want
    assert {r.table_name: r.row_count for r in row_counts(maintainer.tables()).collect()} == {
        r.table_name: r.row_count for r in replayed.replay_changelog(spark, batch_folder).collect()
    }
    assert [(r.seq, r.reason) for r in maintainer.quarantine().collect()] == [(6, "op")]

    # A replayed batch id changes nothing.
    version = maintainer.last_commit()[0]
    maintainer.apply(spark.read.parquet(f"{source}/change_log-000.parquet"), maintainer.last_commit()[1])
    assert maintainer.last_commit()[0] == version

    # The history is keyed by position, not by arrival.
    got = {
        (r.supp_nation, r.cust_nation, str(r.l_shipdate), r.seq, r.volume, r.cnt)
        for r in maintainer.history().collect()
    }
    expected = {(a, b, str(d), s, v, c) for a, b, d, s, v, c in history_rows(views_by_position(decoded_changes(batch_folder)))}
    assert got == expected


def test_feed_reports_new_totals_including_zero(spark, scratch):
    source = f"{scratch}/stream"
    parts = [(BASE_LOG, list(range(1, 9))), ([delete(FRANCE)], [9])]
    _write_parts(source, parts)
    maintainer = ViewMaintainer(spark, f"{scratch}/state")
    stream_change_log(spark, source, maintainer, max_files_per_trigger=1)
    feed = sorted((int(r.batch), r.volume, r.cnt) for r in maintainer.feed().collect())
    assert feed == [
        (0, Decimal("60.0000"), 1), (0, Decimal("1330.5000"), 2), (1, Decimal("0.0000"), 0), (1, Decimal("0.0000"), 0),
    ]
    assert maintainer.view().count() == 0


def test_stream_jobs_read_a_log_stored_as_a_folder(spark, scratch):
    # Made up: a bad line, a blank line that is skipped, and an item whose supplier is missing.
    lines = [*BASE_LOG, "UPDATE|nation|1|X|1|c|", "", item(8).replace("|31|", "|32|")]
    for k in range(2):
        write_log(scratch, lines[k::2], name=f"change_log.parquet/part-{k}.parquet", seqs=list(range(k + 1, len(lines) + 1, 2)))
    rows = lambda df: sorted(map(str, df.collect()))
    want = _view(replayed.changelog_shipping_csv(spark, scratch))
    assert want and _view(streams.stream_shipping_volume(spark, scratch)) == want
    assert _view(spark.table(streams.SERVED_VIEW)) == want
    assert rows(streams.stream_table_snapshots(spark, scratch)) == rows(replayed.replay_changelog(spark, scratch))
    assert sorted(r.l_partkey for r in streams.stream_lineitem_upsert(spark, scratch).collect()) == [5, 6, 7, 8]
    assert [(r.seq, r.reason) for r in streams.stream_changelog_rejects(spark, scratch).collect()] == [(9, "op")]
    assert [r.l_partkey for r in streams.stream_waiting_rows(spark, scratch).collect()] == [8]
    assert rows(streams.stream_running_volume(spark, scratch)) == rows(history.running_volume(spark, scratch))
    assert streams.stream_change_feed(spark, scratch).count() == len(want)
