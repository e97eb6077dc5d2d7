"""Options of the log sequence and of the rendered result lines."""

import datetime as dt
from decimal import Decimal

from tideview.functions.text import view_line
from tideview.jobs.changelog import sequence


def test_sequence_positions_and_logical_time(spark):
    seqs = spark.createDataFrame([(s,) for s in (7, 3, 40, 12)], "seq long")
    got = sorted((r.seq, r.position, r.event_time) for r in sequence(seqs, interval_ms=5, width=8).collect())
    epoch = dt.datetime(1970, 1, 1)
    assert [(s, p) for s, p, _ in got] == [(3, 0), (7, 1), (12, 2), (40, 3)]
    assert [t.replace(tzinfo=None) - epoch for _, _, t in got] == [dt.timedelta(milliseconds=5 * p) for p in range(4)]


def test_view_line_signed_and_absolute(spark):
    rows = spark.createDataFrame(
        [("FRANCE", "GERMANY", dt.date(1995, 6, 1), Decimal("-100.0000"), 1)],
        "supp_nation string, cust_nation string, l_shipdate date, volume decimal(38,4), cnt bigint",
    )
    assert rows.select(view_line().alias("l")).first().l == "|FRANCE|GERMANY|1995-06-01|-100.0000|"
    assert rows.select(view_line(absolute=True).alias("l")).first().l == "|FRANCE|GERMANY|1995-06-01|100.0000|"
