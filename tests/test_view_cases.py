"""The view after small hand-made logs: inserts, deletes, cascades and edge cases."""

from decimal import Decimal

import pytest

from logs import BAKERY, BASE_LOG, FRANCE, GERMANY, MAKER, ORDER, OVENS, SPARES, TRAYS, delete, item, write_log
from tideview.jobs import changelog, replayed


def view(spark, folder):
    rows = replayed.changelog_shipping_csv(spark, folder).collect()
    return sorted((r.supp_nation, r.cust_nation, str(r.l_shipdate), r.volume, r.cnt) for r in rows)


def volume(day, amount, cnt):
    return ("GERMANY", "FRANCE", day, Decimal(amount), cnt)


# Ovens 1200.00 less a tenth are 1080.00, and trays 250.50; spares 80.00 less a quarter are 60.00.
APRIL = volume("1996-04-20", "1330.5000", 2)
MAY = volume("1996-05-02", "60.0000", 1)


def test_items_wait_for_late_references(spark, scratch):
    assert view(spark, write_log(f"{scratch}/early", BASE_LOG[:-1])) == []
    assert view(spark, write_log(f"{scratch}/late", BASE_LOG)) == [APRIL, MAY]


@pytest.mark.parametrize("line,left", [
    (OVENS, [volume("1996-04-20", "250.5000", 1), MAY]),
    (TRAYS, [volume("1996-04-20", "1080.0000", 1), MAY]),
    (SPARES, [APRIL]),
])
def test_deleted_item_leaves_its_day(spark, scratch, line, left):
    assert view(spark, write_log(scratch, [*BASE_LOG, delete(line)])) == left


@pytest.mark.parametrize("line", [MAKER, BAKERY, ORDER, GERMANY, FRANCE])
def test_deleted_reference_empties_the_view_until_it_returns(spark, scratch, line):
    assert view(spark, write_log(f"{scratch}/gone", [*BASE_LOG, delete(line)])) == []
    assert view(spark, write_log(f"{scratch}/back", [*BASE_LOG, delete(line), line])) == [APRIL, MAY]


def test_arrival_order_does_not_matter(spark, scratch):
    assert view(spark, write_log(scratch, sorted(BASE_LOG))) == [APRIL, MAY]


def test_customer_moves_to_the_suppliers_nation(spark, scratch):
    moved = BAKERY.replace("|6|phone|", "|7|phone|")
    assert view(spark, write_log(scratch, [*BASE_LOG, delete(BAKERY), moved])) == []


def test_price_correction(spark, scratch):
    log = [*BASE_LOG, delete(SPARES), SPARES.replace("|0.25|", "|0.50|")]
    assert view(spark, write_log(scratch, log)) == [APRIL, volume("1996-05-02", "40.0000", 1)]


def test_boundary_dates_are_included(spark, scratch):
    outside = [item(1, shipdate="1994-12-31"), item(4, shipdate="1997-01-01")]
    log = [*BASE_LOG, item(2, shipdate="1995-01-01"), item(3, shipdate="1996-12-31"), *outside]
    ends = volume("1995-01-01", "100.0000", 1), volume("1996-12-31", "100.0000", 1)
    assert view(spark, write_log(scratch, log)) == [ends[0], APRIL, MAY, ends[1]]


def test_negative_and_zero_sums(spark, scratch):
    log = [*BASE_LOG, item(1, price="-100.00"), item(2, shipdate="1995-07-01", discount="1.00")]
    assert view(spark, write_log(scratch, log))[:2] == [volume("1995-06-01", "-100.0000", 1), volume("1995-07-01", "0.0000", 1)]


def test_delete_matches_key_not_row(spark, scratch):
    folder = write_log(scratch, [*BASE_LOG, delete(SPARES).replace("|note|", "|other|")])
    assert view(spark, folder) == [APRIL]
    rows = replayed.shipping_volume_row_mode(spark, folder).collect()
    assert sorted((r.volume, r.cnt) for r in rows) == [(Decimal("60.0000"), 1), (Decimal("1330.5000"), 2)]


def test_repeated_insert(spark, scratch):
    folder = write_log(scratch, [*BASE_LOG, SPARES])
    assert view(spark, folder) == [APRIL, volume("1996-05-02", "120.0000", 2)]
    rows = replayed.shipping_volume_row_mode(spark, folder).collect()
    assert sorted((r.volume, r.cnt) for r in rows) == [(Decimal("60.0000"), 1), (Decimal("1330.5000"), 2)]


def test_harmless_input(spark, scratch):
    quoted = TRAYS.replace("|note|", '|say "hi"|')
    log = [delete(item(9)), "", "   ", *[quoted if line == TRAYS else line for line in BASE_LOG]]
    assert view(spark, write_log(scratch, log)) == [APRIL, MAY]


def test_bad_lines_are_rejected_with_reasons(spark, scratch):
    # Made-up damaged lines.
    bad = [
        "UPDATE|nation|1|X|1|c|",
        "INSERT|part|1|x|",
        "INSERT|nation|1|X|",
        OVENS.replace("1996-04-20", "1996-4-20"),
        OVENS.replace("|1200.00|", "||"),
        "insert|nation|1|X|1|c|",
        OVENS.replace("1996-04-20", "20.04.1996"),
        "INSERT|nation|1\n|X|1|c|",
    ]
    folder = write_log(scratch, BASE_LOG + bad)
    got = {r.seq: r.reason for r in changelog.changelog_rejects(spark, folder).collect()}
    assert got == {9: "op", 10: "table", 11: "short", 12: "value", 13: "value", 14: "op", 15: "value", 16: "value"}
    assert view(spark, folder) == [APRIL, MAY]


def test_parse_keeps_empty_and_extra_fields(spark, scratch):
    folder = write_log(scratch, [GERMANY + "extra|", "INSERT|nation|5|X|1||", "ONEPIECE", "INSERT|nation|4|Y|1|c| "])
    rows = {r.seq: r for r in changelog.changelog_parse(spark, folder).collect()}
    assert rows[1].fields == ["7", "GERMANY", "3", "note", "extra"]
    assert rows[2].fields == ["5", "X", "1", ""]
    assert rows[3].table_name is None and rows[3].fields == []
    # Only a '|' that closes the line is dropped.
    assert rows[4].fields == ["4", "Y", "1", "c", " "]
    decoded = changelog.decode_nation(spark, folder).collect()
    assert sorted((r.n_nationkey, r.n_comment) for r in decoded) == [(4, "c"), (5, ""), (7, "note")]
