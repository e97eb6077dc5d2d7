"""Loading plain-text dumps of the five tables over stored ones.

A dump is a folder of files named ``<table>.tbl`` or ``<table>.tbl.<chunk>``; a folder of that
name with part files in it counts as one file.  Each line is a row, its fields
closed by ``|``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions.text import split_pipes, strip_edges
from tideview.plans import replay as rp
from tideview.plans.shipping import shipping_volume
from tideview.schemas import DELETE_KEYS, TABLES, columns
from tideview.sources import changelog as cl

# The file name up to ".tbl", at the end of a path or of the folder that holds the part files.
TABLE_NAME = r"([^/=]+)\.tbl(?:\.[^/]*)?(?:/[^/]*)?$"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Checked rows of a dump: file, line, table_name, fields and the ``reason`` why a row is bad, or null.

    Only a line feed ends a line.  Blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    rows = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"), strip_edges("value").alias("row"))
    rows = rows.where("row <> ''").select(
        "file", "line", F.lit("INSERT").alias("op"), F.regexp_extract("file", TABLE_NAME, 1).alias("table_name"), split_pipes(F.col("row")).alias("fields")
    )
    return cl.classify(rows).drop("op")


def replace_by_key(tables: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Loaded rows take the place of all rows that share their delete key.

    Repeated loaded rows all stay.  Loading the same rows again changes nothing.
    """
    replaced = {}
    for t in TABLES:
        keys = loaded[t].select(*DELETE_KEYS[t]).distinct()
        kept = tables[t].select(*columns(t)).join(keys, DELETE_KEYS[t], "left_anti").select(*columns(t))
        replaced[t] = kept.unionByName(loaded[t].select(*columns(t)))
    return replaced


def load_dump(spark: SparkSession, path: str, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Load a dump over ``tables`` and return the shipping view of the result.

    Writes the five tables to ``out/tables`` and the rejected lines, with file and reason, to
    ``out/quarantine``.  ``out`` must be a new folder.
    """
    read_dump(spark, path).write.partitionBy("table_name").parquet(f"{out}/checked")
    checked = spark.read.schema("file string, line string, fields array<string>, reason string, table_name string").parquet(f"{out}/checked")
    checked.where("reason is not null").select("file", "line", "reason").write.parquet(f"{out}/quarantine")
    # A dump has no log positions; every row is an insert.
    valid = checked.where("reason is null").withColumn("seq", F.lit(0).cast("long")).withColumn("weight", F.lit(1))
    rp.write_tables(replace_by_key(tables, {t: cl.decode(valid, t) for t in TABLES}), f"{out}/tables")
    return shipping_volume(rp.read_tables(spark, f"{out}/tables"))
