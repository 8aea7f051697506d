"""Trace ingestion: validated, clustered, restartable loads of usage and events.

Raw trace shards are headerless CSV files laid out by the catalog; the
project's tables hold the same columns in Parquet.  Both are read with an
explicit schema built from the catalog, checked against the layout the
jobs expect, validated (rows missing a mandatory field, or ending before
they start, go to a quarantine with a reason) and written in ranges of
shards that a rerun resumes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effcast.columns import ENRICHED_COLUMNS, EVENT_COLUMNS, EVENT_FIELDS, USAGE_COLUMNS, USAGE_FIELDS
from effcast.sources import staged
from effcast.sources.catalog import Field, check_layout, table_layout

TYPES = dict(USAGE_FIELDS) | dict(EVENT_FIELDS)
VALID_EVENT_TYPES = list(range(0, 9))
#: A day in the trace's microseconds.
DAY = 86_400_000_000


def layout_schema(layout: list[Field]) -> T.StructType:
    return T.StructType([T.StructField(f.name, TYPES[f.name], True) for f in layout])


def read_shards(spark: SparkSession, paths: list[str], layout: list[Field], fmt: str = "parquet") -> DataFrame:
    """Read shards with the catalog's columns, in catalog order, with fixed types."""
    if fmt == "csv":  # flags are written as 0 and 1, which only a cast understands
        text = [T.StructField(f.name, T.StringType() if TYPES[f.name] == T.BooleanType() else TYPES[f.name]) for f in layout]
        df = spark.read.schema(T.StructType(text)).option("header", "false").csv(paths)
    else:
        df = spark.read.parquet(*paths)
    return df.select(*[F.col(f.name).cast(TYPES[f.name]).alias(f.name) for f in layout])


def _checks(layout: list[Field], extra: list[tuple[Column, str]]) -> list[tuple[Column, str]]:
    return [(F.col(f.name).isNull(), f"missing {f.name}") for f in layout if f.mandatory] + list(extra)


def problems(layout: list[Field], extra: list[tuple[Column, str]] = ()) -> Column:
    """Reasons a row is invalid (null when it is valid)."""
    return F.nullif(F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in _checks(layout, extra)]),
                    F.lit(""))


def is_valid(layout: list[Field], extra: list[tuple[Column, str]] = ()) -> Column:
    """True exactly when ``problems`` is null, as a plain conjunction.

    Catalyst pushes its not-null parts into the Parquet scan, which the
    string of reasons would hide.
    """
    return reduce(lambda a, b: a & b, [~F.coalesce(cond, F.lit(False)) for cond, _ in _checks(layout, extra)])


def _usage_extra() -> list[tuple[Column, str]]:
    return [(F.col("end_time") < F.col("start_time"), "end_time before start_time")]


def _event_extra() -> list[tuple[Column, str]]:
    return [(~F.col("event_type").isin(VALID_EVENT_TYPES), "event_type outside 0-8")]


def usage_problems(layout: list[Field]) -> Column:
    return problems(layout, _usage_extra())


def event_problems(layout: list[Field]) -> Column:
    return problems(layout, _event_extra())


def usage_layout(catalog: DataFrame) -> list[Field]:
    layout = table_layout(catalog, "task_usage")
    check_layout(layout, USAGE_COLUMNS, "task_usage")
    return layout


def event_layout(catalog: DataFrame) -> list[Field]:
    layout = table_layout(catalog, "task_events")
    check_layout(layout, EVENT_COLUMNS, "task_events")
    return layout


def validate(df: DataFrame, layout: list[Field], extra: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and a quarantine with a ``reason`` column."""
    quarantine = df.withColumn("reason", problems(layout, extra)).where(F.col("reason").isNotNull())
    return df.where(is_valid(layout, extra)), quarantine


def clustered(df: DataFrame, *prefix: str) -> DataFrame:
    """Range partition on (job_id, end_time) and sort, so files are clustered.

    Range boundaries come from a sample, so a job holding a third of all
    rows spreads over a third of the partitions instead of one task.
    """
    return df.repartitionByRange("job_id", "end_time").sortWithinPartitions(*prefix, "job_id", "end_time")


def input_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """The shards under a folder, or the file itself."""
    return list((spark.read.text if fmt == "csv" else spark.read.parquet)(path).inputFiles())


def ingest_task_usage(spark: SparkSession, source: str, catalog: DataFrame, out: str,
                      shards_per_range: int | None = None, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Load usage shards into one validated table clustered by job and end time.

    ``source`` is a folder or file of shards.  Each range of
    ``shards_per_range`` shards is one committed stage under ``out``, named by
    the shards it holds; a rerun after a stop writes only the missing ranges,
    also when shards were added or ranges cut differently.  Returns ``(table,
    quarantine)`` over all ranges.
    """
    layout = usage_layout(catalog)
    ranges = staged.shard_ranges(input_files(spark, source, fmt), shards_per_range)
    attempts = []
    for paths in ranges:
        def write(target, paths=paths):
            rows = read_shards(spark, paths, layout, fmt).withColumn("reason", usage_problems(layout))
            status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine").alias("status")
            clustered(rows.select("*", status), "status").write.partitionBy("status").parquet(target)

        attempts.append(staged.run_stage(spark, f"{out}/{staged.stage_name('range', paths)}", write))
    return (_read_part(spark, attempts, "valid", layout_schema(layout)).select(*USAGE_COLUMNS),
            _read_part(spark, attempts, "quarantine", layout_schema(layout).add("reason", T.StringType())))


def _read_part(spark: SparkSession, attempts: list[str], status: str, schema: T.StructType) -> DataFrame:
    paths = [f"{a}/status={status}" for a in attempts if staged.exists(spark, f"{a}/status={status}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_task_events(events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Task events under the catalog's layout: ``(valid, quarantine)``.

    Invalid rows miss a mandatory field or have an event type outside 0-8.
    """
    layout = event_layout(catalog)
    typed = events.select(*[F.col(f.name).cast(TYPES[f.name]).alias(f.name) for f in layout])
    return validate(typed, layout, _event_extra())


def validated_usage(usage: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usage rows split into valid rows and a quarantine, without writing."""
    layout = usage_layout(catalog)
    typed = usage.select(*[F.col(f.name).cast(TYPES[f.name]).alias(f.name) for f in layout])
    return validate(typed, layout, _usage_extra())


def extract_job_usage(spark: SparkSession, source: str, catalog: DataFrame, job_ids: list[int], out: str,
                      shards_per_range: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Every usage row of the chosen jobs, written as one output folder per job.

    Shard ranges are extracted (a pushed-down ``job_id IN`` filter) into
    committed stages; once all ranges are done they are stacked into the
    final per-job folders ``out/jobs-<name>/<attempt>/job_id=<id>``.  A rerun
    resumes at the first unfinished range.  Stages are named by their shards
    and job ids, so ``out`` can serve several requests.
    """
    layout = usage_layout(catalog)
    ids = sorted({int(j) for j in job_ids})
    ranges = staged.shard_ranges(input_files(spark, source, fmt), shards_per_range)
    attempts = []
    for paths in ranges:
        def write(target, paths=paths):
            rows = read_shards(spark, paths, layout, fmt).where(F.col("job_id").isin(ids))
            clustered(rows).write.parquet(target)

        attempts.append(staged.run_stage(spark, f"{out}/{staged.stage_name('range', paths, ids)}", write))
    schema = layout_schema(layout)

    def stack(target):
        parts = spark.read.schema(schema).parquet(*attempts) if attempts else _empty_usage(spark)
        clustered(parts).write.partitionBy("job_id").parquet(target)

    final = staged.run_stage(spark, f"{out}/{staged.stage_name('jobs', ranges, ids)}", stack)
    return read_partitioned_by_job(spark, final, USAGE_COLUMNS)


def _empty_usage(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(n, t, True) for n, t in USAGE_FIELDS]))


def read_partitioned_by_job(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written with ``partitionBy("job_id")``, columns in order."""
    if not staged.children(spark, path):
        fields = dict(USAGE_FIELDS) | {c: T.DoubleType() for c in ENRICHED_COLUMNS if c not in dict(USAGE_FIELDS)}
        return spark.createDataFrame([], T.StructType([T.StructField(c, fields[c], True) for c in columns]))
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c == "job_id" else F.col(c) for c in columns])


def by_job_and_day(df: DataFrame) -> DataFrame:
    """Bring a job's rows of one day into one task, so a write per job makes few files and a busy job spreads.

    Unlike a range partitioning it needs no sample, so the rows are computed once.
    """
    return df.repartition("job_id", F.floor(F.col("end_time") / DAY))


def write_partitioned_by_job(df: DataFrame, path: str) -> None:
    """Write one folder per job, each file sorted by end time."""
    by_job_and_day(df).sortWithinPartitions("job_id", "end_time").write.partitionBy("job_id").parquet(path)
