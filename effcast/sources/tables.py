"""Access to the Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effcast.columns import EVENT_COLUMNS, JOB_EVENT_COLUMNS, USAGE_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def task_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage").select(*USAGE_COLUMNS)


def task_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events").select(*EVENT_COLUMNS)


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events").select(*JOB_EVENT_COLUMNS)
