"""Scalar column expressions.

Everything here builds a ``Column`` from built-in functions so that it stays
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(used: str | Column, requested: str | Column) -> Column:
    """Used over requested, null when either side is null or the request is 0.

    ``try_divide`` already gives null for a zero divisor, which is the wanted
    meaning of "no usable request"; values above 1 are kept.
    """
    return F.try_divide(F.col(used) if isinstance(used, str) else used,
                        F.col(requested) if isinstance(requested, str) else requested)


def mean_of_present(cols: list[str | Column]) -> Column:
    """Row-wise mean of the non-null values; a zero counts, all-null is null."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cs])
    count = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cs])
    return F.try_divide(total, count.cast("double"))


def snake_case(col: str | Column) -> Column:
    """Catalog name to column name: lower case, '/' removed, other runs of
    non-alphanumerics become one underscore, outer underscores dropped."""
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.replace(F.lower(c), F.lit("/"), F.lit(""))
    joined = F.regexp_replace(lowered, r"[^a-z0-9]+", "_")
    return F.regexp_replace(joined, r"^_+|_+$", "")


def rank_quantile(col: str, q: float, n: Column, small: int = 100, accuracy: int = 10_000) -> Column:
    """A value of the group whose 0-based rank is within ``n / 100`` of ``floor(q (n - 1))``.

    ``percentile_approx`` is a mergeable sketch (partial aggregation, so a hot
    group costs one sketch per task).  While a group holds fewer than
    ``accuracy`` values the sketch is exact and returns the value of rank
    ``ceil(p n) - 1``; for groups of up to ``small`` values, where the rank
    must be exact, a percentage ``p`` is asked for each possible size so that
    this rank is exactly ``floor(q (n - 1))``.  Larger groups use ``q``
    itself, whose rank is off by at most one plus the sketch's ``n /
    accuracy``.
    """
    import math

    ps = [(math.floor(q * (m - 1)) + 0.5) / m for m in range(1, small + 1)] + [q]
    qs = F.percentile_approx(col, [float(p) for p in ps], accuracy)
    return F.when(n <= small, F.element_at(qs, n.cast("int"))).otherwise(F.element_at(qs, len(ps)))
