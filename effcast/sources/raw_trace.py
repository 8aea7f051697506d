"""Import of a whole raw trace: headerless gzip CSV shards of several tables, range by range.

Every table's shards lie in a folder of its name, named as the catalog's file
pattern says (``part-00012-of-00500.csv.gz``).  A range of shards is written in
one committed stage beside a list of the shards it holds, so an import that was
stopped goes on with the shards that no committed range lists, whatever size its
ranges have now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effcast.columns import EVENT_FIELDS, JOB_EVENT_FIELDS, USAGE_FIELDS
from effcast.sources import staged
from effcast.sources.catalog import Field, check_layout, table_layout
from effcast.sources.trace import VALID_EVENT_TYPES, problems

FIELDS = {"task_usage": USAGE_FIELDS, "task_events": EVENT_FIELDS, "job_events": JOB_EVENT_FIELDS}
SHARD = r"part-(\d+)-of-\d+\.csv\.gz$"


def table_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in FIELDS[table]])


def checks(table: str) -> list[tuple[Column, str]]:
    """What makes a row invalid besides a missing mandatory field."""
    if table == "task_usage":
        return [(F.col("end_time") < F.col("start_time"), "end_time before start_time")]
    return [(~F.col("event_type").isin(VALID_EVENT_TYPES), "event_type outside 0-8")]


def read_raw(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Rows of raw shards with the table's types, and the number of the ``shard`` each came from.

    Quoted fields may hold commas, quotes and line breaks; outer spaces stay.
    Empty texts become null, and so does what can't be read as its column's type.
    """
    is_text = {name: isinstance(kind, (T.StringType, T.BooleanType)) for name, kind in FIELDS[table]}
    schema = T.StructType([T.StructField(n, T.StringType() if is_text[n] else kind) for n, kind in FIELDS[table]])
    raw = spark.read.schema(schema).options(header=False, multiLine=True, quote='"', escape='"').csv(paths)
    typed = [F.nullif(n, F.lit("")).cast(kind).alias(n) if is_text[n] else F.col(n) for n, kind in FIELDS[table]]
    return raw.select(*typed, F.regexp_extract(F.col("_metadata.file_name"), SHARD, 1).cast("int").alias("shard"))


def import_table(spark: SparkSession, source: str, table: str, layout: list[Field], out: str,
                 shards_per_range: int = 50) -> DataFrame:
    """Import a table's shards into ``out``: all rows with ``shard`` and a ``reason``, null for accepted ones.

    A column ``accepted`` partitions them.  Shards are told apart by file name, so
    one that is already imported is never read again.
    """
    names = [name for name, _ in FIELDS[table]]
    check_layout(layout, names, table)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*-of-*.csv.gz").load(f"{source}/{table}").inputFiles()
    by_name = {path.rsplit("/", 1)[-1]: path for path in files}
    for stage in staged.children(spark, f"{out}/ranges"):
        if staged.committed_attempt(spark, f"{out}/ranges/{stage}"):
            listed = spark.read.text(staged.committed_attempt(spark, f"{out}/shards/{stage}")).collect()
            by_name = {name: path for name, path in by_name.items() if name not in {row.value for row in listed}}
    for part in staged.shard_ranges(list(by_name), shards_per_range):
        stage = staged.stage_name("range", part)
        staged.run_stage(spark, f"{out}/shards/{stage}", spark.createDataFrame([(n,) for n in part], "name string").write.text)
        rows = read_raw(spark, [by_name[name] for name in part], table).withColumn("reason", problems(layout, checks(table)))
        staged.run_stage(spark, f"{out}/ranges/{stage}",
                         rows.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet)
    schema = table_schema(table).add("shard", T.IntegerType()).add("reason", T.StringType()).add("accepted", T.BooleanType())
    done = [staged.committed_attempt(spark, f"{out}/ranges/{stage}") for stage in staged.children(spark, f"{out}/ranges")]
    parts = [spark.read.schema(schema).parquet(path) for path in done if path]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], schema))


def shard_report(rows: DataFrame, table: str) -> DataFrame:
    """Per shard that delivered rows: how many were accepted and rejected, their gaps and the time they span."""
    names = [name for name, _ in FIELDS[table]]
    gaps = reduce(lambda a, b: a + b, [F.col(n).isNull().cast("long") for n in names])
    accepted = lambda value: F.when(F.col("accepted"), value)
    return rows.groupBy(F.lit(table).alias("trace_table"), "shard").agg(
        F.count_if("accepted").alias("n_rows"), F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.coalesce(F.sum(accepted(gaps)), F.lit(0)).alias("n_nulls"),
        F.min(accepted(F.col(names[0]))).alias("first_time"), F.max(accepted(F.col(names[0]))).alias("last_time"))


def import_raw_trace(spark: SparkSession, source: str, catalog: DataFrame, out: str, shards_per_range: int = 50) -> DataFrame:
    """Import all tables from ``source`` into folders of ``out`` and report what each shard delivered."""
    reports = [shard_report(import_table(spark, source, table, table_layout(catalog, table), f"{out}/{table}",
                                         shards_per_range), table) for table in FIELDS]
    return reduce(DataFrame.unionAll, reports)


def imported(spark: SparkSession, table: str, out: str) -> DataFrame:
    """The accepted rows of an imported table, from its committed ranges."""
    stages = [staged.committed_attempt(spark, f"{out}/{table}/ranges/{s}") for s in staged.children(spark, f"{out}/{table}/ranges")]
    schema = table_schema(table)
    paths = [f"{path}/accepted=true" for path in stages if path and staged.exists(spark, f"{path}/accepted=true")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
