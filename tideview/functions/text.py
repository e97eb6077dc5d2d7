"""Column expressions for the pipe-delimited text formats.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideview.schemas import WIRE_SCHEMAS

# Surrounding white space that framing strips: spaces, tabs, CR and LF.
_EDGE_WHITESPACE = " \t\r\n"


def strip_edges(col: Column | str) -> Column:
    """Remove surrounding spaces, tabs, CR and LF; inner text is untouched."""
    return F.btrim(col, F.lit(_EDGE_WHITESPACE))


def split_pipes(text: Column) -> Column:
    """Drop one closing '|' and split on every '|', keeping empty pieces."""
    opened = F.when(F.endswith(text, F.lit("|")), F.left(text, F.char_length(text) - 1)).otherwise(text)
    return F.split(opened, r"\|", -1)


def money_text(col: Column | str) -> Column:
    """A decimal(15,2) as plain text: two places, '-' when negative, no grouping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(15,2)").cast("string")


def date_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def value_text(name: str, sql_type: str) -> Column:
    """Render one typed column the way the change log writes it."""
    if sql_type == "date":
        return date_text(name)
    if sql_type.startswith("decimal"):
        return money_text(name)
    if sql_type == "string":
        return F.coalesce(F.col(name), F.lit(""))
    return F.col(name).cast("string")


def row_text(table: str) -> Column:
    """Fields of a typed row in wire order, each followed by '|'."""
    parts = []
    for name, sql_type in WIRE_SCHEMAS[table]:
        parts.append(value_text(name, sql_type))
        parts.append(F.lit("|"))
    return F.concat(*parts)


def change_line(op: Column | str, table: str) -> Column:
    """A whole change line: ``OP|table|f1|...|fN|``."""
    op_col = F.lit(op) if isinstance(op, str) else op
    return F.concat(op_col, F.lit("|" + table + "|"), row_text(table))


def volume(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Discounted price, exact: decimal(15,2) * (1 - decimal(15,2)) as decimal(38,4)."""
    return (F.col(price) * (F.lit(1) - F.col(discount))).cast("decimal(38,4)")


def volume_text(col: Column | str) -> Column:
    """A decimal(38,4) with exactly four places and a '-' sign; no grouping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,4)").cast("string")


def view_line(absolute: bool = False) -> Column:
    """A view row as ``|supp|cust|yyyy-MM-dd|volume|``; volume signed unless ``absolute``."""
    vol = F.abs(F.col("volume")) if absolute else F.col("volume")
    return F.concat(
        F.lit("|"), F.col("supp_nation"), F.lit("|"), F.col("cust_nation"), F.lit("|"),
        date_text("l_shipdate"), F.lit("|"), volume_text(vol), F.lit("|"),
    )
