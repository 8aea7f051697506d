"""The trace's column catalog: ordered names, formats and mandatory flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effcast.columns import usage_pattern
from effcast.functions.exprs import snake_case


@dataclass(frozen=True)
class Field:
    number: int
    name: str
    source_name: str
    format: str
    mandatory: bool


def read_trace_schema(catalog: DataFrame, table: str = "task_usage") -> DataFrame:
    """Catalog rows whose file pattern equals ``<table>/part-?????-of-?????.csv.gz`` exactly.

    Adds ``column_name``, the snake-case name the jobs use.
    """
    rows = catalog.where(F.col("file_pattern") == F.lit(usage_pattern(table)))
    return rows.select(F.col("field_number").cast("int"), "content", snake_case("content").alias("column_name"))


def table_layout(catalog: DataFrame, table: str) -> list[Field]:
    """A table's fields in order (a few dozen rows reach the driver)."""
    rows = (catalog.where(F.col("file_pattern") == F.lit(usage_pattern(table)))
            .select(F.col("field_number").cast("int").alias("n"), snake_case("content").alias("name"), "content",
                    "format", "mandatory").distinct().orderBy("n").collect())
    return [Field(r.n, r.name, r.content, r.format, bool(r.mandatory)) for r in rows]


def check_layout(layout: list[Field], expected: list[str], table: str) -> None:
    """Fail unless the catalog lists exactly ``expected``, in order, numbered 1..n."""
    names = [f.name for f in layout]
    numbers = [f.number for f in layout]
    if names != list(expected) or numbers != list(range(1, len(expected) + 1)):
        raise ValueError(f"catalog layout of {table} is {names}, expected {list(expected)}")
