"""Jobs on a small log and its tables, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from brute import decoded_changes, views_by_position
from logs import BAKERY, BASE_LOG, FRANCE, MAKER, TRAYS, delete, item, write_log
from tideview.jobs import changelog, checks, history, replayed, signed
from tideview.plans import replay as rp
from tideview.plans.history import view_at_each

APRIL, MAY = dt.date(1996, 4, 20), dt.date(1996, 5, 2)
VIEW = {("GERMANY", "FRANCE", APRIL, Decimal("1330.5000"), 2), ("GERMANY", "FRANCE", MAY, Decimal("60.0000"), 1)}


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def write_base(spark, folder, lines):
    """Store the tables that these lines replay into as the base snapshot of ``folder``."""
    for table, frame in rp.replay(changelog.load(spark, write_log(f"{folder}/base", lines))).items():
        frame.write.mode("overwrite").parquet(f"{folder}/base_{table}.parquet")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The bakery's log with the trays taken back at position 9."""
    return write_log(str(tmp_path_factory.mktemp("log")), [*BASE_LOG, delete(TRAYS)])


def test_signed_joins_pair_every_change(spark, folder):
    assert rows(signed.signed_join(spark, folder)) == [(1, 2, 31, 1, 2), (4, 2, 31, 1, 4), (7, 2, 31, 1, 7), (9, 2, 31, -1, 9)]
    assert rows(signed.join_supplier_nation(spark, folder)) == [(2, 3, 31, "GERMANY", 1, 3)]
    assert rows(signed.join_customer_nation(spark, folder)) == [(5, 8, 81, "FRANCE", 1, 8)]
    assert rows(signed.join_orders_customer(spark, folder)) == [(6, 5, 8, 900, "FRANCE", 1, 8)]
    assert rows(signed.join_lineitem_supplier(spark, folder)) == [
        (at, 2, 3, 900, "GERMANY", weight, seq) for at, weight, seq in ((1, 1, 3), (4, 1, 4), (7, 1, 7), (9, -1, 9))
    ]


def test_signed_sum_nets_repeated_changes(spark, folder, scratch):
    left = [("GERMANY", "FRANCE", APRIL, Decimal("1080.0000"), 1), ("GERMANY", "FRANCE", MAY, Decimal("60.0000"), 1)]
    assert rows(signed.signed_sum(spark, folder)) == left
    # A supplier that comes twice counts twice; one that leaves and returns counts once.
    twice = write_log(f"{scratch}/twice", [*BASE_LOG, delete(TRAYS), MAKER])
    assert rows(signed.signed_sum(spark, twice)) == [(*r[:3], 2 * r[3], 2) for r in left]
    back = write_log(f"{scratch}/back", [*BASE_LOG, delete(TRAYS), delete(MAKER), MAKER, delete(FRANCE), FRANCE])
    assert rows(signed.signed_sum(spark, back)) == left


def test_decoded_rows(spark, folder):
    assert rows(changelog.decode_supplier(spark, folder)) == [
        (2, 1, 31, "oven maker", "address", 7, "phone", Decimal("15.00"), "note")
    ]
    order = rows(changelog.decode_orders(spark, folder))[0]
    assert order[:7] == (6, 1, 900, 81, "O", Decimal("1530.50"), dt.date(1996, 3, 11))


def test_rejects_are_quarantined(spark, scratch):
    lines = ["INSERT|nation|1\n|X|0|c|", "UPSERT|nation|1|X|0|c|", "INSERT|planet|1|", "INSERT|nation|1|X|", "  ", FRANCE]
    found = changelog.changelog_rejects(spark, write_log(scratch, lines))
    assert rows(found.select("seq", "reason")) == [(1, "value"), (2, "op"), (3, "table"), (4, "short")]
    assert all("quarantine" in file for file in found.inputFiles())


def test_stored_tables_are_not_hidden_by_views(spark, folder):
    spark.range(3).createOrReplaceTempView("nation")
    try:
        got = rows(replayed.snapshot_write(spark, folder))
    finally:
        spark.catalog.dropTempView("nation")
    assert got == [("customer", 8, 1), ("lineitem", 16, 2), ("nation", 4, 2), ("orders", 9, 1), ("supplier", 7, 1)]


def test_merge_follows_changed_inputs(spark, scratch):
    def merged():
        return dict(rows(replayed.merge_changelog_into_base(spark, scratch)))

    write_base(spark, scratch, BASE_LOG)
    write_log(scratch, [item(11), delete(TRAYS)])
    assert merged()["lineitem"] == merged()["lineitem"] == 3
    # The log grows: only the new line is applied.
    write_log(scratch, [item(11), delete(TRAYS), item(12)])
    assert merged()["lineitem"] == 4
    # Another log, then another base, at the same path.
    write_log(scratch, [item(21), item(22), item(23)])
    assert merged()["lineitem"] == 6
    write_base(spark, scratch, [*BASE_LOG, item(31), item(32), BAKERY])
    assert merged() == {"customer": 2, "lineitem": 8, "nation": 2, "orders": 1, "supplier": 1}


def test_checks_of_the_base_tables(spark, scratch):
    stray = item(40).replace("|40|31|40|", "|40|32|5|")
    write_base(spark, scratch, [*BASE_LOG, stray])
    assert rows(checks.table_counts(spark, scratch)) == [
        ("base_customer", 1), ("base_lineitem", 4), ("base_nation", 2), ("base_orders", 1), ("base_supplier", 1)
    ]
    parts = lambda frame: [r[0] for r in rows(frame.select("l_partkey"))]
    assert parts(checks.live_rows(spark, scratch)) == [5, 6, 7]
    assert parts(checks.waiting_rows(spark, scratch)) == [40]
    assert rows(checks.linenumber_collisions(spark, scratch)) == [(900, 5, 2, 2)]
    assert rows(checks.approx_hot_join_keys(spark, scratch)) == [(31, 3.0), (32, 1.0)]
    assert {tuple(r) for r in replayed.result_csv(spark, scratch).collect()} == VIEW
    # Without the bakery's nation its order can't be placed, so every item waits, once.
    write_base(spark, scratch, [*BASE_LOG, stray, delete(FRANCE)])
    assert parts(checks.waiting_rows(spark, scratch)) == [5, 6, 7, 40]
    assert parts(checks.live_rows(spark, scratch)) == []


def test_view_at_positions(spark, folder):
    views = views_by_position(decoded_changes(folder))
    n = len(views)
    asked = {views[n * k // 20][0] for k in range(1, 20)} | {views[0][0] - 1, views[-1][0] + 1}
    want = {
        (p, *group[:2], group[2], volume, count)
        for p in asked for seq, _, _, view in views if seq == min(p, n)
        for group, (volume, count) in view.items()
    }
    got = {(*r[:3], str(r[3]), *r[4:]) for r in map(tuple, history.view_at_positions(spark, folder).collect())}
    assert got == want and {r[0] for r in got} == {8, 9, 10}
    _, steps = history.stored_steps(spark, folder, "test")
    assert view_at_each(steps, []).count() == 0
    assert rows(view_at_each(steps, [8, 8, 3])) == [(8, *r) for r in sorted(VIEW)]


def test_replayed_view_without_boundary_days(spark, scratch):
    edges = [item(50, shipdate="1995-01-01"), item(51, shipdate="1995-01-02"), item(52, shipdate="1996-12-31")]
    found = replayed.shipping_volume_open_bounds_replayed(spark, write_log(scratch, [*BASE_LOG, *edges]))
    assert {tuple(r) for r in found.collect()} == VIEW | {("GERMANY", "FRANCE", dt.date(1995, 1, 2), Decimal("100.0000"), 1)}
