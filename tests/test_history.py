"""The view's history along the log agrees with a line-by-line Python replay."""

import os
from decimal import Decimal

import pytest

from brute import decoded_changes, deltas_at, history_rows, views_by_position
from logs import BAKERY, FRANCE, GERMANY, MAKER, ORDER, OVENS, SPARES, TRAYS, delete, item, write_log
from tideview.jobs import history, streams

# Made up for the tests: late references, cascades, returns, price corrections,
# repeated inserts and absent deletes, in one log.
TRICKY_LOG = (
    [SPARES, TRAYS, item(9, shipdate="1996-02-02"), ORDER, MAKER, FRANCE, BAKERY, GERMANY]
    + [delete(GERMANY), GERMANY, delete(TRAYS), TRAYS.replace("|0.00|0.00|", "|0.05|0.00|"), OVENS, OVENS]
    + [delete(item(77)), delete(MAKER), MAKER, delete(BAKERY), BAKERY, item(8, price="-20.00"), delete(SPARES)]
)


def _rows(df):
    return {tuple(str(x) if hasattr(x, "isoformat") else x for x in r) for r in df.collect()}


def _norm(rows):
    return {tuple(str(x) if hasattr(x, "isoformat") else x for x in r) for r in rows}


@pytest.fixture(scope="module")
def tricky(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tricky"))
    write_log(folder, TRICKY_LOG)
    return folder, views_by_position(decoded_changes(folder))


@pytest.fixture(scope="module")
def small_log(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, views_by_position(decoded_changes(folder))


@pytest.mark.parametrize("which", ["tricky", "small_log"])
def test_running_volume(spark, request, which):
    folder, views = request.getfixturevalue(which)
    got = _rows(history.running_volume(spark, folder).select(
        "supp_nation", "cust_nation", "l_shipdate", "seq", "volume", "cnt"))
    assert got == _norm(history_rows(views))


@pytest.mark.parametrize("job,op,tables", [
    (history.late_reference, "INSERT", ["nation", "supplier", "customer", "orders"]),
    (history.cascade_retraction, "DELETE", ["nation", "supplier", "customer", "orders"]),
    (history.fact_retraction, "DELETE", ["lineitem"]),
])
def test_change_feeds(spark, tricky, job, op, tables):
    folder, views = tricky
    assert _rows(job(spark, folder)) == _norm(deltas_at(views, op, tables))


def test_as_of_and_between(spark, tricky):
    folder, views = tricky
    n = len(views)
    mid = views[n // 2][3]
    want = {(*g, v.quantize(Decimal("0.0001")), c) for g, (v, c) in mid.items() if c > 0}
    assert _rows(history.shipping_volume_as_of(spark, folder)) == _norm(want)
    a, b = views[n // 4][3], views[(3 * n) // 4][3]
    want = set()
    for g in set(a) | set(b):
        va, ca = a.get(g, (Decimal(0), 0))
        vb, cb = b.get(g, (Decimal(0), 0))
        if (va, ca) != (vb, cb):
            want.add((*g, (vb - va).quantize(Decimal("0.0001")), cb - ca))
    assert _rows(history.view_delta_between(spark, folder)) == _norm(want)


def test_epoch_views(spark, tricky):
    folder, views = tricky
    n = len(views)
    want = set()
    for k in range(5):
        last = ((k + 1) * n) // 5 - 1
        for g, (v, c) in views[last][3].items():
            if c > 0:
                want.add((k, *g, v.quantize(Decimal("0.0001")), c))
    assert _rows(streams.epoch_views(spark, folder)) == _norm(want)
