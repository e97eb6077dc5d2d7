"""Filters of the shipping-volume view, as plain column predicates.

They are deterministic built-in expressions, so Catalyst pushes them into the
Parquet scan (dates) and below the joins (nation names).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The view's default nation pair and ship-date range (both ends included).
DEFAULT_NATIONS: tuple[str, ...] = ("FRANCE", "GERMANY")
DEFAULT_FIRST_DAY = dt.date(1995, 1, 1)
DEFAULT_LAST_DAY = dt.date(1996, 12, 31)


def shipdate_between(
    col: str = "l_shipdate",
    lo: dt.date = DEFAULT_FIRST_DAY,
    hi: dt.date = DEFAULT_LAST_DAY,
    bounds: str = "closed",
) -> Column:
    """``lo <= d <= hi`` when ``bounds='closed'``; ``lo < d < hi`` when ``'open'``."""
    d = F.col(col)
    if bounds == "closed":
        return (d >= F.lit(lo)) & (d <= F.lit(hi))
    if bounds == "open":
        return (d > F.lit(lo)) & (d < F.lit(hi))
    raise ValueError(f"bounds must be 'closed' or 'open', not {bounds!r}")


def nation_in(col: str, nations: tuple[str, ...] | list[str] | None) -> Column:
    """Exact, case-sensitive membership; ``None`` keeps every nation."""
    if nations is None:
        return F.lit(True)
    return F.col(col).isin(list(nations))


def nation_pair(
    supp_col: str = "supp_nation",
    cust_col: str = "cust_nation",
    nations: tuple[str, ...] | list[str] | None = DEFAULT_NATIONS,
) -> Column:
    """Both nations are in the set and they differ."""
    return nation_in(supp_col, nations) & nation_in(cust_col, nations) & (F.col(supp_col) != F.col(cust_col))
