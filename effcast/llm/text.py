"""Words of a text, and functions on single values as Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: The white space that ends a word; also what ``bytes.split()`` splits on.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs of anything but ASCII white space; none for null."""
    return text.encode().split() if text else []


def value_function(fn: Callable, returns: str, columns: int = 1) -> Callable:
    """Function of so many columns that applies ``fn`` to one row's values at a time.

    Columns travel as Arrow batches of bounded size and only one row's values
    are Python objects at any time.  ``fn`` gets None for null and returns a
    value or, for a struct, a dict.  Spark evaluates it once per row, however
    often the result is used.
    """
    kind = T._parse_datatype_string(returns)
    arrow_kind = to_arrow_type(kind)

    def batch(rows) -> pa.Array:
        return pa.array((fn(*(value.as_py() for value in row)) for row in rows), type=arrow_kind)

    def of_one(a):
        return batch(zip(a))

    def of_two(a, b):
        return batch(zip(a, b))

    return F.arrow_udf((of_one, of_two)[columns - 1], kind).asNondeterministic()
