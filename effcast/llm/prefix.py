"""Running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_totals(rows: DataFrame, group: list[str], cell: str, order: list[str | Column],
                   totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: column}``, the sum over all earlier rows of the group.

    Rows of a group are ordered by ``cell``, then ``order``.  Only the rows of
    one cell are sorted together; the totals of the cells before it come from
    a table with one row per cell, so a group of any size spreads over tasks.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    sums = rows.groupBy(*group, cell).agg(*(F.sum(c).alias(new) for new, c in totals.items()))
    cells = before(Window.partitionBy(*(group or [F.lit(0)])).orderBy(cell))
    offsets = sums.select(*group, cell, *(F.coalesce(F.sum(new).over(cells), zero).alias(f"before_{new}") for new in totals))
    within = before(Window.partitionBy(*group, cell).orderBy(*order))
    joined = rows.join(offsets, [*group, cell])
    for new, column in totals.items():
        joined = joined.withColumn(new, F.coalesce(F.sum(column).over(within), zero) + F.col(f"before_{new}"))
    return joined.drop(*(f"before_{new}" for new in totals))
