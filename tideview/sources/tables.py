"""Readers for stored table snapshots.

Stored snapshots are read with the wire schema's names and types, so a
reader never infers types and every job sees ``decimal(15,2)`` money and
``date`` dates.  Only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.schemas import TABLES, TBL_LINES_SCHEMA, WIRE_SCHEMAS


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast a stored table to its wire schema, in wire order."""
    out = []
    for name, sql_type in WIRE_SCHEMAS[table]:
        col = F.col(name)
        if sql_type == "date":
            col = F.to_date(col)
        else:
            col = col.cast(sql_type)
        out.append(col.alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return typed(spark.read.parquet(path), table)


def read_snapshot(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, DataFrame]:
    """The five tables stored as ``{folder}/{prefix}{table}.parquet``."""
    return {t: read_table(spark, f"{folder}/{prefix}{t}.parquet", t) for t in TABLES}


def read_base_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored base snapshot taken before the change log starts."""
    return read_snapshot(spark, folder, prefix="base_")


def read_star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """TPC-H style tables whose money is stored as double and dates as timestamps.

    Only the view's columns are kept, cast to the wire types: money to
    ``decimal(15,2)`` (lossless for two-place values) and ship times to dates.
    """
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return {
        "nation": read("nation").select(
            F.col("n_nationkey").cast("int"), F.col("n_name").cast("string")
        ),
        "supplier": read("supplier").select(
            F.col("s_suppkey").cast("bigint"), F.col("s_nationkey").cast("int")
        ),
        "customer": read("customer").select(
            F.col("c_custkey").cast("bigint"), F.col("c_nationkey").cast("int")
        ),
        "orders": read("orders").select(
            F.col("o_orderkey").cast("bigint"), F.col("o_custkey").cast("bigint")
        ),
        "lineitem": read("lineitem").select(
            F.col("l_orderkey").cast("bigint"),
            F.col("l_partkey").cast("bigint"),
            F.col("l_suppkey").cast("bigint"),
            F.col("l_linenumber").cast("bigint"),
            F.col("l_extendedprice").cast("decimal(15,2)"),
            F.col("l_discount").cast("decimal(15,2)"),
            F.to_date("l_shipdate").alias("l_shipdate"),
        ),
    }


def read_tbl_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TBL_LINES_SCHEMA).parquet(path)

