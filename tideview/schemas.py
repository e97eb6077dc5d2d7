"""Wire schemas of the five warehouse tables carried by the change log.

A change line lists a row's fields positionally, so each table's schema is an
ordered list of (column, Spark SQL type).  The same lists type the stored
snapshots, the decoded change sets and the rendered log lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire order of each table's fields, with their types.
WIRE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "nation": [
        ("n_nationkey", "int"),
        ("n_name", "string"),
        ("n_regionkey", "int"),
        ("n_comment", "string"),
    ],
    "supplier": [
        ("s_suppkey", "bigint"),
        ("s_name", "string"),
        ("s_address", "string"),
        ("s_nationkey", "int"),
        ("s_phone", "string"),
        ("s_acctbal", "decimal(15,2)"),
        ("s_comment", "string"),
    ],
    "customer": [
        ("c_custkey", "bigint"),
        ("c_name", "string"),
        ("c_address", "string"),
        ("c_nationkey", "int"),
        ("c_phone", "string"),
        ("c_acctbal", "decimal(15,2)"),
        ("c_mktsegment", "string"),
        ("c_comment", "string"),
    ],
    "orders": [
        ("o_orderkey", "bigint"),
        ("o_custkey", "bigint"),
        ("o_orderstatus", "string"),
        ("o_totalprice", "decimal(15,2)"),
        ("o_orderdate", "date"),
        ("o_orderpriority", "string"),
        ("o_clerk", "string"),
        ("o_shippriority", "int"),
        ("o_comment", "string"),
    ],
    "lineitem": [
        ("l_orderkey", "bigint"),
        ("l_partkey", "bigint"),
        ("l_suppkey", "bigint"),
        ("l_linenumber", "bigint"),
        ("l_quantity", "decimal(15,2)"),
        ("l_extendedprice", "decimal(15,2)"),
        ("l_discount", "decimal(15,2)"),
        ("l_tax", "decimal(15,2)"),
        ("l_returnflag", "string"),
        ("l_linestatus", "string"),
        ("l_shipdate", "date"),
        ("l_commitdate", "date"),
        ("l_receiptdate", "date"),
        ("l_shipinstruct", "string"),
        ("l_shipmode", "string"),
        ("l_comment", "string"),
    ],
}

# The five tables in the order the log's dimension/fact split lists them.
TABLES: tuple[str, ...] = ("nation", "supplier", "customer", "orders", "lineitem")

# A DELETE removes every present row whose delete key equals its own.
DELETE_KEYS: dict[str, list[str]] = {
    "nation": ["n_nationkey"],
    "supplier": ["s_suppkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_partkey"],
}

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TBL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def columns(table: str) -> list[str]:
    return [name for name, _ in WIRE_SCHEMAS[table]]


def field_count(table: str) -> int:
    return len(WIRE_SCHEMAS[table])


_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal(15,2)": T.DecimalType(15, 2),
}


def struct_type(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in WIRE_SCHEMAS[table]])


def ddl(table: str) -> str:
    return ", ".join(f"{n} {t}" for n, t in WIRE_SCHEMAS[table])
