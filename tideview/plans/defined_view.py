"""Views that a caller defines as a join and a grouped sum, and how they change.

The inputs are weighted: a row that comes has weight 1 and one that goes has -1, each
with the log position ``at`` which causes it.  Joins multiply weights, sums add them
up, and a joined row counts from the latest position of its parts.  So the change
of a view follows from the changes of its tables by one rule for every join graph::

    dV = sum_i V(new_1, ..., new_(i-1), d_i, old_(i+1), ..., old_n)

Each term starts from one table's changes and adds the other tables along the join
keys.  Deletes, returning rows and rows that come late need no cases of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.schemas import TABLES


@dataclass(frozen=True)
class DefinedView:
    """A view over inner joins of the five tables.

    ``tables`` gives each table an alias, which may use a table twice.  ``joins`` are
    pairs of equal columns, written ``alias.column``.  ``groups`` names the group columns
    and ``where`` and ``measure`` are SQL expressions over the joined row.  With
    ``positions`` the view also keeps the log position of every change.
    """

    name: str
    tables: dict[str, str]
    joins: list[tuple[str, str]]
    groups: dict[str, str]
    measure: str = "0"
    where: str = "true"
    positions: bool = False
    columns: list[str] = field(init=False)

    def __post_init__(self):
        unknown = set(self.tables.values()) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        object.__setattr__(self, "columns", [*self.groups, "at"] if self.positions else [*self.groups])
        first = next(iter(self.tables))
        if len(self._order(first)) < len(self.tables):
            raise ValueError(f"{self.name}: the joins don't connect all tables")

    def _order(self, start: str) -> list[tuple[str, list[str]]]:
        """Aliases in join order from ``start``, each with the equalities that it closes."""
        reached, order, left = {start}, [(start, [])], [tuple(j) for j in self.joins]
        while True:
            ends = [(a.split(".")[0], b.split(".")[0]) for a, b in left]
            found = next((b if a in reached else a for a, b in ends if (a in reached) != (b in reached)), None)
            if found is None:
                return order
            reached.add(found)
            closed = [j for j, (a, b) in zip(left, ends) if a in reached and b in reached]
            left = [j for j in left if j not in closed]
            order.append((found, [f"{a} = {b}" for a, b in closed]))

    def _summed(self, sources: dict[str, DataFrame], start: str) -> DataFrame:
        order = self._order(start)
        joined = sources[start].alias(start)
        for alias, equal in order[1:]:
            joined = joined.join(sources[alias].alias(alias), F.expr(" and ".join(equal)))
        weight = F.lit(1)
        for alias in self.tables:
            weight = weight * F.col(f"{alias}.w")
        groups = [F.expr(sql).alias(name) for name, sql in self.groups.items()]
        if self.positions:
            at = [F.col(f"{alias}.at") for alias in self.tables]
            groups.append((F.greatest(*at) if len(at) > 1 else at[0]).alias("at"))
        value = F.expr(self.measure).cast("decimal(38,4)")
        rows = joined.where(self.where).select(*groups, weight.cast("long").alias("w"), value.alias("value"))
        return rows.groupBy(*self.columns).agg(F.sum(F.col("value") * F.col("w")).cast("decimal(38,4)").alias("total"), F.sum("w").alias("cnt"))

    def change(self, old: dict[str, DataFrame], new: dict[str, DataFrame], delta: dict[str, DataFrame]) -> DataFrame | None:
        """Change of the view's sums and counts; None if no joined row can have changed.

        ``old`` and ``new`` have the weighted rows of each table before and after the changes,
        ``delta`` only the changes.  Tables without rows are left out.
        """
        aliases, parts = list(self.tables), []
        for k, alias in enumerate(aliases):
            sources = {a: (new if j < k else delta if j == k else old).get(self.tables[a]) for j, a in enumerate(aliases)}
            if any(rows is None for rows in sources.values()):
                continue
            parts.append(self._summed(sources, alias))
        if not parts:
            return None
        # One part is summed per group already.
        total = parts[0] if len(parts) == 1 else self.totals(reduce(DataFrame.unionByName, parts))
        return total.where("cnt <> 0 or total <> 0")

    def totals(self, changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Sum changes of the view per group."""
        sums = F.sum("total").cast("decimal(38,4)").alias("total"), F.sum("cnt").cast("long").alias("cnt")
        return changes.groupBy(*(self.columns if columns is None else columns)).agg(*sums)
