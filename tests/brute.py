"""A line-by-line replay in plain Python, used to check the view's history."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import duckdb

from tideview.functions import duckdb_sql as dsql
from tideview.schemas import DELETE_KEYS, TABLES

LO, HI = "1995-01-01", "1996-12-31"
NATIONS = ("FRANCE", "GERMANY")


def decoded_changes(folder: str) -> list[tuple[int, str, int, dict]]:
    """(seq, table, weight, row) of every valid change, in seq order, decoded by DuckDB."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW change_log AS SELECT * FROM read_parquet('{folder}/change_log.parquet')")
    out = []
    for t in TABLES:
        cur = con.execute(dsql.decoded_sql(t))
        names = [d[0] for d in cur.description]
        for row in cur.fetchall():
            rec = dict(zip(names, row))
            out.append((rec.pop("seq"), t, rec.pop("weight"), rec))
    return sorted(out, key=lambda c: c[0])


def view_of(tables: dict[str, list[dict]]) -> dict[tuple, tuple[Decimal, int]]:
    nations = defaultdict(list)
    for n in tables["nation"]:
        nations[n["n_nationkey"]].append(n["n_name"])
    suppliers, customers, orders = defaultdict(list), defaultdict(list), defaultdict(list)
    for s in tables["supplier"]:
        suppliers[s["s_suppkey"]].append(s["s_nationkey"])
    for c in tables["customer"]:
        customers[c["c_custkey"]].append(c["c_nationkey"])
    for o in tables["orders"]:
        orders[o["o_orderkey"]].append(o["o_custkey"])
    totals: dict[tuple, list] = {}
    for li in tables["lineitem"]:
        day = str(li["l_shipdate"])
        if not (LO <= day <= HI):
            continue
        vol = li["l_extendedprice"] * (1 - li["l_discount"])
        for snk in suppliers.get(li["l_suppkey"], []):
            for n1 in nations.get(snk, []):
                for ck in orders.get(li["l_orderkey"], []):
                    for cnk in customers.get(ck, []):
                        for n2 in nations.get(cnk, []):
                            if n1 in NATIONS and n2 in NATIONS and n1 != n2:
                                acc = totals.setdefault((n1, n2, day), [Decimal(0), 0])
                                acc[0] += vol
                                acc[1] += 1
    return {k: (v[0], v[1]) for k, v in totals.items()}


def views_by_position(changes) -> list[tuple[int, str, str, dict]]:
    """(seq, table, op, view after the change) for every valid change, replayed by key."""
    tables: dict[str, list[dict]] = {t: [] for t in TABLES}
    out = []
    for seq, table, weight, row in changes:
        if weight > 0:
            tables[table].append(row)
        else:
            keys = DELETE_KEYS[table]
            tables[table] = [r for r in tables[table] if any(r[k] != row[k] for k in keys)]
        out.append((seq, table, "INSERT" if weight > 0 else "DELETE", view_of(tables)))
    return out


def history_rows(views) -> set[tuple]:
    """(supp, cust, day, seq, volume, cnt) whenever a group's totals change."""
    rows, before = set(), {}
    for seq, _, _, v in views:
        for g in set(before) | set(v):
            old, new = before.get(g, (Decimal(0), 0)), v.get(g, (Decimal(0), 0))
            if old != new:
                rows.add((*g, seq, new[0].quantize(Decimal("0.0001")), new[1]))
        before = v
    return rows


def deltas_at(views, op: str, tables: list[str]) -> set[tuple]:
    rows, before = set(), {}
    for seq, table, change_op, v in views:
        if change_op == op and table in tables:
            for g in set(before) | set(v):
                old, new = before.get(g, (Decimal(0), 0)), v.get(g, (Decimal(0), 0))
                if old != new:
                    rows.add((seq, *g, (new[0] - old[0]).quantize(Decimal("0.0001")), new[1] - old[1]))
        before = v
    return rows
