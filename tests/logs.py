"""Small change logs built by the tests, written as the stored log table."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq


def item(part: int, price: str = "100.00", discount: str = "0.00", shipdate: str = "1995-06-01",
         comment: str = "note", op: str = "INSERT") -> str:
    """A line item of the bakery's order from the oven maker."""
    return (f"{op}|lineitem|900|{part}|31|{part}|1|{price}|{discount}|0.00|N|O|{shipdate}|1996-06-30|1996-07-01|"
            f"none|truck|{comment}|")


# Made up for the tests: a French bakery orders from a German oven maker.  The
# ovens and trays leave on one day, the spare parts later.  Items come before the
# rows they refer to, and the bakery's nation comes last.
OVENS = item(5, price="1200.00", discount="0.10", shipdate="1996-04-20")
TRAYS = item(6, price="250.50", shipdate="1996-04-20")
SPARES = item(7, price="80.00", discount="0.25", shipdate="1996-05-02")
MAKER = "INSERT|supplier|31|oven maker|address|7|phone|15.00|note|"
BAKERY = "INSERT|customer|81|bakery|address|6|phone|-4.20|FURNITURE|note|"
ORDER = "INSERT|orders|900|81|O|1530.50|1996-03-11|2-HIGH|clerk|0|note|"
GERMANY = "INSERT|nation|7|GERMANY|3|note|"
FRANCE = "INSERT|nation|6|FRANCE|3|note|"
BASE_LOG = [OVENS, MAKER, GERMANY, TRAYS, BAKERY, ORDER, SPARES, FRANCE]


def delete(line: str) -> str:
    return "DELETE" + line[len("INSERT"):]


def write_log(folder: str, lines: list[str], name: str = "change_log.parquet", seqs: list[int] | None = None,
              copies: dict[int, int] | None = None) -> str:
    """Store lines as a change log table: seq 1..n unless given; ``copies`` redelivers positions."""
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    seqs = seqs or list(range(1, len(lines) + 1))
    rows = []
    for s, line in zip(seqs, lines):
        for _ in range((copies or {}).get(s, 1)):
            rows.append((s, "dims", line, dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)))
    table = pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "feed": pa.array([r[1] for r in rows], pa.string()),
            "line": pa.array([r[2] for r in rows], pa.string()),
            "logged_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, f"{folder}/{name}")
    return folder
