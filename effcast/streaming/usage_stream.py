"""Incremental efficiency over a live usage stream, exact under late and repeated rows.

Usage rows arrive as files.  Each micro-batch is enriched with the static
per-job requests (a stream-static join) and either appended to the
enriched table by Spark's exactly-once file sink, or reduced to partial
aggregates (row counts, sums and non-null counts per job and exact end
time) that are appended to a partials table.  Interval results are the
re-aggregation of all partials, so a row arriving hours late, or twice,
counts exactly as it would in a batch run, and no interval state is held
in memory between batches.

Progress lives in the stream's checkpoint; every batch's output is a
committed stage named by its batch id, so a batch replayed after a
restart finds its output already written and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effcast.columns import ENRICHED_COLUMNS, USAGE_COLUMNS, USAGE_SCHEMA
from effcast.operators.efficiency import enrich
from effcast.sources import staged
from effcast.sources.trace import by_job_and_day, usage_layout, usage_problems


def usage_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """Usage files as a stream, oldest file first, ``files_per_batch`` per micro-batch.

    ``source`` is a folder of files, or a single file (then its folder is
    watched for files of that name).
    """
    reader = spark.readStream.schema(USAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if staged.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader, source = reader.option("pathGlobFilter", name), folder
    return reader.parquet(source).select(*USAGE_COLUMNS)


def partial_aggregates(enriched: DataFrame, cols: list[str]) -> DataFrame:
    """Per job and end time: rows, and per column the sum and count of non-null values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.sum(c).alias(f"{c}__sum"), F.count(c).alias(f"{c}__cnt")]
    return enriched.groupBy("job_id", "end_time").agg(*aggs)


def merge_partials(partials: DataFrame, cols: list[str]) -> DataFrame:
    """Interval means from any number of partial aggregates of the same intervals."""
    aggs = [F.sum("n_rows").alias("n_rows")]
    for c in cols:
        aggs.append(F.try_divide(F.sum(f"{c}__sum"), F.sum(f"{c}__cnt").cast("double")).alias(c))
    return partials.groupBy("job_id", "end_time").agg(*aggs)


def read_stages(spark: SparkSession, folder: str) -> list[str]:
    """Committed batch outputs under ``folder``, in batch order."""
    out = []
    for name in staged.children(spark, folder):
        done = staged.committed_attempt(spark, f"{folder}/{name}")
        if done is not None:
            out.append(done)
    return out


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                mode: str = "append") -> None:
    """Process every available file (``availableNow``), resuming from ``checkpoint``."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_partials(spark: SparkSession, source: str, requests: DataFrame, cols: list[str], out: str,
                    files_per_batch: int = 100,
                    after: Callable[[DataFrame, int], None] | None = None) -> list[str]:
    """Append each batch's partial aggregates to ``out/partials`` exactly once."""
    reqs = requests.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch, reqs)
        stage = f"{out}/partials/batch-{batch_id:010d}"
        staged.run_stage(spark, stage, lambda p: partial_aggregates(rows, cols).write.parquet(p))
        if after is not None:
            after(batch, batch_id)

    run_batches(usage_stream(spark, source, files_per_batch), f"{out}/checkpoint", handle)
    return read_stages(spark, f"{out}/partials")


def interval_efficiency(spark: SparkSession, source: str, requests: DataFrame, out: str,
                        files_per_batch: int = 100) -> DataFrame:
    """Per job and exact end time: rows received and mean Efficiency, kept current by the stream."""
    stages = stream_partials(spark, source, requests, ["efficiency"], out, files_per_batch)
    if not stages:
        return spark.createDataFrame([], "job_id long, end_time long, n_rows long, mean_efficiency double")
    merged = merge_partials(spark.read.parquet(*stages), ["efficiency"])
    return merged.select("job_id", "end_time", F.col("n_rows").cast("bigint"),
                         F.col("efficiency").alias("mean_efficiency"))


def enrich_stream(spark: SparkSession, source: str, requests: DataFrame, catalog: DataFrame, out: str,
                  files_per_batch: int = 100) -> tuple[DataFrame, DataFrame]:
    """Append every arriving row, enriched, to a table partitioned by job, exactly once.

    Two file-sink queries share the source: all rows enriched into
    ``out/enriched`` (partitioned by ``job_id``) and, as in the batch job, a
    copy of each row that fails a check with a reason into ``out/quarantine``.  Spark's file sink commits each batch
    once in its metadata log, and readers see only committed files.
    """
    layout = usage_layout(catalog)
    reqs = requests.cache()
    arriving = usage_stream(spark, source, files_per_batch)
    failing = arriving.withColumn("reason", usage_problems(layout)).where(F.col("reason").isNotNull())
    for df, name, parts in ((by_job_and_day(enrich(arriving, reqs)), "enriched", ["job_id"]), (failing, "quarantine", [])):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint_{name}")
        if parts:
            w = w.partitionBy(*parts)
        w.trigger(availableNow=True).start(f"{out}/{name}").awaitTermination()
    table = spark.read.parquet(f"{out}/enriched")
    table = table.select(*[F.col(c).cast("bigint").alias(c) if c == "job_id" else F.col(c)
                           for c in ENRICHED_COLUMNS])
    return table, spark.read.parquet(f"{out}/quarantine")
