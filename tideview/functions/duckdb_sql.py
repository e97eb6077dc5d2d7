"""SQL (DuckDB dialect) stating what the change-log jobs compute.

These statements are written from the log's rules, independently of the
DataFrame plans, and serve as checks of them: tests run them in DuckDB over
the same Parquet tables (registered as views under their table names) and
compare results.  Replay is stated directly -- an inserted row survives when
no DELETE of its key comes later -- rather than through intervals.
"""

from __future__ import annotations

from tideview.schemas import DELETE_KEYS, TABLES, WIRE_SCHEMAS


def _ok(expr: str, sql_type: str) -> str:
    if sql_type in ("int", "bigint"):
        cast = "INTEGER" if sql_type == "int" else "BIGINT"
        return f"(regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS {cast}) IS NOT NULL)"
    if sql_type.startswith("decimal"):
        return f"(regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]{{1,2}})?') AND TRY_CAST({expr} AS DECIMAL(15,2)) IS NOT NULL)"
    if sql_type == "date":
        return f"(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({expr} AS DATE) IS NOT NULL)"
    return "TRUE"


def _typed_check() -> str:
    branches = []
    for t, schema in WIRE_SCHEMAS.items():
        conds = [_ok(f"f[{i + 1}]", typ) for i, (_, typ) in enumerate(schema) if typ != "string"]
        branches.append(f"WHEN '{t}' THEN {' AND '.join(conds)}")
    return "CASE table_name " + " ".join(branches) + " END"


def _width() -> str:
    return "CASE table_name " + " ".join(f"WHEN '{t}' THEN {len(s)}" for t, s in WIRE_SCHEMAS.items()) + " END"


def _decode(table: str) -> str:
    cols = []
    for i, (name, typ) in enumerate(WIRE_SCHEMAS[table]):
        sql_type = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "date": "DATE"}.get(typ, "DECIMAL(15,2)")
        cols.append(f"CAST(f[{i + 1}] AS {sql_type}) AS {name}")
    return (
        f"SELECT seq, CASE WHEN op = 'INSERT' THEN 1 ELSE -1 END AS weight, {', '.join(cols)} "
        f"FROM checked WHERE reason IS NULL AND table_name = '{table}'"
    )


def _replayed(table: str) -> str:
    keys = DELETE_KEYS[table]
    match = " AND ".join(f"d.{k} = i.{k}" for k in keys)
    cols = ", ".join(f"i.{c}" for c, _ in WIRE_SCHEMAS[table])
    return (
        f"SELECT {cols} FROM d_{table} i WHERE i.weight = 1 AND NOT EXISTS "
        f"(SELECT 1 FROM d_{table} d WHERE d.weight = -1 AND {match} AND d.seq > i.seq)"
    )


# Parsed, checked log positions: one row per seq with op, table_name, fields
# (f) and the first failing check (reason, null when valid).
CHECKED_CHANGES_CTE = f"""
pos AS (SELECT seq, any_value(line) AS line FROM change_log GROUP BY seq),
stripped AS (SELECT seq, line, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t FROM pos),
pieces AS (SELECT seq, line, string_split(regexp_replace(t, '\\|$', ''), '|') AS p FROM stripped WHERE t <> ''),
split AS (
  SELECT seq, line, p[1] AS op, CASE WHEN len(p) >= 2 THEN p[2] END AS table_name,
         CASE WHEN len(p) > 2 THEN p[3:] ELSE []::VARCHAR[] END AS f
  FROM pieces),
checked AS (
  SELECT *, CASE
    WHEN op NOT IN ('INSERT', 'DELETE') THEN 'op'
    WHEN table_name IS NULL OR table_name NOT IN ('nation', 'supplier', 'customer', 'orders', 'lineitem') THEN 'table'
    WHEN len(f) < {_width()} THEN 'short'
    WHEN NOT ({_typed_check()}) THEN 'value'
  END AS reason
  FROM split)
"""

# Decoded changes per table (d_<table>) and the key-mode replay (<table>).
REPLAYED_TABLES_CTE = (
    CHECKED_CHANGES_CTE
    + ",\n"
    + ",\n".join(f"d_{t} AS ({_decode(t)})" for t in TABLES)
    + ",\n"
    + ",\n".join(f"{t} AS ({_replayed(t)})" for t in TABLES)
)


def _row_mode(table: str) -> str:
    cols = ", ".join(c for c, _ in WIRE_SCHEMAS[table])
    return (
        f"SELECT {cols} FROM (SELECT {cols}, arg_max(weight, seq) AS last_weight FROM d_{table} GROUP BY ALL) "
        f"WHERE last_weight = 1"
    )


# Decoded changes per table and the row-mode (set) replay (<table>).
ROW_MODE_TABLES_CTE = (
    CHECKED_CHANGES_CTE
    + ",\n"
    + ",\n".join(f"d_{t} AS ({_decode(t)})" for t in TABLES)
    + ",\n"
    + ",\n".join(f"{t} AS ({_row_mode(t)})" for t in TABLES)
)


def decode_select(table: str) -> str:
    """The decoded valid changes of one table, as a SELECT over ``checked``."""
    return _decode(table)


def decoded_sql(table: str) -> str:
    return f"WITH {CHECKED_CHANGES_CTE}, d AS ({_decode(table)}) SELECT * FROM d"


def replayed_sql(table: str) -> str:
    return f"WITH {REPLAYED_TABLES_CTE} SELECT * FROM {table}"


def over_replayed(select: str) -> str:
    """``select`` evaluated with the five key-mode replayed tables in scope."""
    return f"WITH {REPLAYED_TABLES_CTE} {select}"


def over_row_mode(select: str) -> str:
    return f"WITH {ROW_MODE_TABLES_CTE} {select}"


def over_base(select: str) -> str:
    """``select`` evaluated with the base snapshot's tables under their short names."""
    ctes = ", ".join(f"{t} AS (SELECT * FROM base_{t})" for t in TABLES)
    return f"WITH {ctes} {select}"


def after_log_sql(table: str) -> str:
    """Base rows whose key the log never deletes, and the rows that the log leaves."""
    keys = DELETE_KEYS[table]
    same = " AND ".join(f"d.{k} = b.{k}" for k in keys)
    return (
        f"SELECT * FROM base_{table} b WHERE NOT EXISTS (SELECT 1 FROM d_{table} d WHERE d.weight = -1 AND {same}) "
        f"UNION ALL SELECT * FROM {table}"
    )


def fields_sql(table: str) -> str:
    """A typed row as a list of its text fields in wire order."""
    text = {"date": "strftime({}, '%Y-%m-%d')", "string": "coalesce({}, '')"}
    return "[" + ", ".join(text.get(kind, "CAST({} AS VARCHAR)").format(name) for name, kind in WIRE_SCHEMAS[table]) + "]"


def render_sql(table: str, alias: str = "") -> str:
    """A typed row in wire order, each field followed by '|' (log text format)."""
    a = f"{alias}." if alias else ""
    parts = []
    for name, typ in WIRE_SCHEMAS[table]:
        if typ == "date":
            parts.append(f"strftime({a}{name}, '%Y-%m-%d')")
        elif typ == "string":
            parts.append(f"coalesce({a}{name}, '')")
        else:
            parts.append(f"CAST({a}{name} AS VARCHAR)")
    return " || ".join(f"{p} || '|'" for p in parts)


def held_before_sql(table: str) -> str:
    """Per valid change of a table: rows with its key held just before it, and those identical to its row."""
    keys = DELETE_KEYS[table]
    cols = [c for c, _ in WIRE_SCHEMAS[table]]
    key_match = " AND ".join(f"i.{k} = c.{k}" for k in keys)
    row_match = " AND ".join(f"i.{k} IS NOT DISTINCT FROM c.{k}" for k in cols)
    alive = (
        f"i.weight = 1 AND i.seq < c.seq AND NOT EXISTS (SELECT 1 FROM d_{table} d WHERE d.weight = -1 "
        + " ".join(f"AND d.{k} = i.{k}" for k in keys)
        + " AND d.seq > i.seq AND d.seq < c.seq)"
    )
    return (
        f"SELECT c.seq, '{table}' AS table_name, c.weight, "
        f"(SELECT count(*) FROM d_{table} i WHERE {key_match} AND {alive}) AS present_rows, "
        f"(SELECT count(*) FROM d_{table} i WHERE {row_match} AND {alive}) AS same_rows "
        f"FROM d_{table} c"
    )


# Every valid change with present_rows and same_rows (see held_before_sql).
HELD_BEFORE_CTE = (
    CHECKED_CHANGES_CTE
    + ",\n"
    + ",\n".join(f"d_{t} AS ({_decode(t)})" for t in TABLES)
    + ",\nheld AS ("
    + " UNION ALL ".join(held_before_sql(t) for t in TABLES)
    + ")"
)
