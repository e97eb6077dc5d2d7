"""Reading, parsing, validating and decoding the mixed change log.

A change line is ``OP|table|field1|...|fieldN|`` with no quoting.  The log is
delivered at least once, so a position (``seq``) may arrive several times;
every reader here counts each ``seq`` once.

All steps are narrow column expressions except the de-duplication by ``seq``,
which is one hash aggregate whose map-side half already removes the copies of
a redelivered run that land in the same input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.functions.text import split_pipes, strip_edges
from tideview.schemas import CHANGE_LOG_SCHEMA, DELETE_KEYS, TABLES, WIRE_SCHEMAS, columns

OPS = ("INSERT", "DELETE")

# Validation failures, in the order they are checked.
REASONS = ("op", "table", "short", "value")


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log with its declared schema (no inference)."""
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, keep one."""
    return log.dropDuplicates(["seq"])


def parse(log: DataFrame) -> DataFrame:
    """Split each non-blank line into op, table name and positional fields.

    Surrounding white space is stripped and one closing '|' removed; nothing
    else is trimmed or recased.  A line with one piece has a null table name
    and no fields.
    """
    return (
        log.withColumn("_text", strip_edges("line"))
        .where(F.col("_text") != "")
        .withColumn("_pieces", split_pipes(F.col("_text")))
        .select("seq", "line", F.get("_pieces", 0).alias("op"), F.get("_pieces", 1).alias("table_name"), _fields("_pieces").alias("fields"))
    )


def _fields(pieces: Column | str) -> Column:
    """The pieces of a line behind its op and table name."""
    return F.when(F.size(pieces) > 2, F.slice(pieces, F.lit(3), F.size(pieces) - 2)).otherwise(F.array().cast("array<string>"))


def line_fields(changes: DataFrame) -> DataFrame:
    """``changes`` with ``fields`` read from ``line`` where they are null."""
    pieces = changes.withColumn("_text", strip_edges("line")).withColumn("_pieces", split_pipes(F.col("_text")))
    return pieces.withColumn("fields", F.coalesce("fields", _fields("_pieces"))).drop("_text", "_pieces")


# --- typed field checks -------------------------------------------------------

_INTEGER = r"^-?[0-9]+\z"
_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _field_ok(value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return value.isNotNull()
    if sql_type in ("int", "bigint"):
        return value.rlike(_INTEGER) & value.try_cast(sql_type).isNotNull()
    if sql_type.startswith("decimal"):
        return value.rlike(_MONEY) & value.try_cast(sql_type).isNotNull()
    if sql_type == "date":
        return value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    raise ValueError(sql_type)


def _typed_fields_ok(table: str) -> Column:
    checks = [
        _field_ok(F.get("fields", i), t)
        for i, (_, t) in enumerate(WIRE_SCHEMAS[table])
        if t != "string"
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def _reason() -> Column:
    """The first failing check, or null for a valid change."""
    table = F.col("table_name")
    width = F.lit(None).cast("int")
    typed = F.lit(None).cast("boolean")
    for name in TABLES:
        width = F.when(table == name, F.lit(len(WIRE_SCHEMAS[name]))).otherwise(width)
        typed = F.when(table == name, _typed_fields_ok(name)).otherwise(typed)
    return (
        F.when(~F.col("op").isin(*OPS) | F.col("op").isNull(), F.lit("op"))
        .when(~table.isin(*TABLES) | table.isNull(), F.lit("table"))
        .when(F.size("fields") < width, F.lit("short"))
        .when(~typed, F.lit("value"))
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Parsed changes with a ``reason`` column: null when the change is valid."""
    return parsed.withColumn("reason", _reason())


def valid_changes(parsed: DataFrame) -> DataFrame:
    """Well-typed INSERTs and DELETEs of the five tables, with a signed weight."""
    return (
        classify(parsed)
        .where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("weight", F.when(F.col("op") == "INSERT", F.lit(1)).otherwise(F.lit(-1)))
    )


def _valid_or_text(log: DataFrame) -> DataFrame:
    """One row per ``seq``: a valid change without its text, and of any other line only the text.

    Lines are checked before the de-duplication, so that their text and fields don't both travel.
    The weight stands for ``op``.
    """
    valid = F.col("reason").isNull()
    weight = F.when(F.col("op") == "INSERT", 1).otherwise(-1)
    row = F.struct(
        F.when(~valid, F.col("line")).alias("line"), F.when(valid, F.col("table_name")).alias("table_name"),
        F.when(valid, F.col("fields")).alias("fields"), F.when(valid, weight).alias("weight"),
    )
    return classify(parse(log)).select("seq", row.alias("row")).groupBy("seq").agg(F.first("row").alias("row")).select("seq", "row.*")


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that fail validation, verbatim, with the first failing reason."""
    return classify(parsed).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def route(valid: DataFrame, table: str) -> DataFrame:
    """The change set of one table."""
    return valid.where(F.col("table_name") == table)


def decode(valid: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table's valid changes: seq, weight, then wire columns.

    Fields beyond the wire count are ignored; text is kept verbatim and an
    empty field stays ''.  The casts are the non-throwing forms: the optimizer
    may move a filter on a decoded column below the validity filter, and a
    valid field parses the same either way.
    """
    weight = F.col("weight").cast("int").alias("weight")
    return route(valid, table).select("seq", weight, *[typed_field(table, name).alias(name) for name in columns(table)])


def typed_field(table: str, name: str) -> Column:
    """The typed value of one column in the ``fields`` of a valid change of ``table``."""
    raw, sql_type = F.get("fields", columns(table).index(name)), dict(WIRE_SCHEMAS[table])[name]
    if sql_type == "string":
        return raw
    return F.try_to_date(raw, "yyyy-MM-dd") if sql_type == "date" else raw.try_cast(sql_type)


def keyed_changes(log: DataFrame) -> DataFrame:
    """Every delivered valid change in a few bytes: seq, table_name, key_1, key_2, weight and row.

    The keys are the typed delete key, 0 where a table has one column only.  ``row`` is the
    digest of all typed columns.  A position delivered twice is here twice.
    """
    key_1, key_2, row = (F.lit(None).cast(kind) for kind in ("bigint", "bigint", "binary"))
    for t, names in DELETE_KEYS.items():
        keys = [typed_field(t, k).cast("bigint") for k in names] + [F.lit(0).cast("bigint")]
        own = F.col("table_name") == t
        key_1, key_2 = F.when(own, keys[0]).otherwise(key_1), F.when(own, keys[1]).otherwise(key_2)
        # A valid date has one spelling, and no field holds the separator.
        values = [F.get("fields", i) if kind in ("string", "date") else typed_field(t, c) for i, (c, kind) in enumerate(WIRE_SCHEMAS[t])]
        row = F.when(own, F.unhex(F.md5(F.concat_ws("|", *values)))).otherwise(row)
    weight = F.when(F.col("op") == "INSERT", 1).otherwise(-1)
    change = F.struct("table_name", key_1.alias("key_1"), key_2.alias("key_2"), weight.alias("weight"), row.alias("row"))
    # A filter on the reason would move below the split and repeat it for every check; one on the changes stays.
    found = F.inline_outer(F.when(F.col("reason").isNull(), F.array(change)))
    return classify(parse(log)).select("seq", found).where("table_name is not null")


def parsed_positions(log: DataFrame) -> DataFrame:
    """Parse every delivered line, then keep one row per ``seq``.

    Parsing before the de-duplication makes the aggregate the point where the
    parsed columns are materialized, so the validity checks that follow read
    the fields once instead of re-splitting the line for every check.
    """
    return (
        parse(log)
        .groupBy("seq")
        .agg(
            F.first("line").alias("line"),
            F.first("op").alias("op"),
            F.first("table_name").alias("table_name"),
            F.first("fields").alias("fields"),
        )
    )


class ChangeLog:
    """The log's derived views, built once and shared by the jobs that need them."""

    # Lines that fail validation (seq, line), if they were stored.
    rejected: DataFrame | None = None

    def __init__(self, log: DataFrame | None, valid: DataFrame | None = None):
        self.raw = log
        self.parsed = parsed_positions(log.select("seq", "line")) if log is not None else None
        self.valid = valid if valid is not None else valid_changes(self.parsed)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ChangeLog":
        return cls(read_change_log(spark, path))

    def materialize(self, folder: str, parts: Sequence[str] = ("table_name",), keep_rejected: bool = False) -> "ChangeLog":
        """Store the valid changes once, partitioned by table (or ``parts``), and read them back.

        Jobs that derive several tables from one log then start from a
        Parquet scan (each decoder reads only its table's partition) instead
        of re-parsing the text for every table, and their plans stay small.
        The fields hold all of a valid line, so its text is not stored again.
        With ``weight`` among the parts, inserts and deletes are read apart.  With
        ``keep_rejected`` the same pass stores the lines that fail validation, as ``rejected``.
        """
        path = f"{folder}/valid_changes"
        rows = _valid_or_text(self.raw.select("seq", "line")) if keep_rejected else self.valid.drop("line")
        rows.write.mode("overwrite").partitionBy(*parts).parquet(path)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        out = ChangeLog(None, valid=stored)
        if keep_rejected:
            op = F.when(F.col("weight") > 0, "INSERT").otherwise("DELETE")
            out.valid = stored.where(F.col("table_name").isNotNull()).drop("line").withColumn("op", op)
            out.rejected = stored.where(F.col("table_name").isNull()).select("seq", "line")
        out.raw, out.parsed = self.raw, self.parsed
        return out

    def decoded(self, table: str) -> DataFrame:
        return decode(self.valid, table)

    def ops(self) -> DataFrame:
        """seq, table_name, op of every valid change."""
        return self.valid.select("seq", "table_name", "op")
