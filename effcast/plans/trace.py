"""Trace input and output jobs: catalog, ingestion, extraction, enriched tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effcast.columns import ENRICHED_COLUMNS
from effcast.operators import efficiency as eff
from effcast.session import work_dir
from effcast.sources import catalog as cat
from effcast.sources import trace
from effcast.sources.tables import read_table, task_events, task_usage


def _catalog(spark, root):
    return read_table(spark, root, "trace_schema")


def read_trace_schema(spark: SparkSession, root: str, table: str = "task_usage") -> DataFrame:
    """Ordered column names the catalog lists for one table's shards."""
    return cat.read_trace_schema(_catalog(spark, root), table)


def ingest_task_usage(spark: SparkSession, root: str, out: str | None = None,
                      shards_per_range: int | None = None) -> DataFrame:
    """Validated usage table clustered by job and end time (quarantine beside it)."""
    target = out or work_dir(spark, "ingest_task_usage")
    table, _ = trace.ingest_task_usage(spark, f"{root}/task_usage.parquet", _catalog(spark, root), target,
                                       shards_per_range)
    return table


def read_task_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Task events with explicit types; rows failing a check go to ``out/quarantine`` with a reason."""
    valid, failing = trace.read_task_events(task_events(spark, root), _catalog(spark, root))
    failing.write.parquet(f"{out or work_dir(spark, 'read_task_events')}/quarantine")
    return valid


def extract_job_usage(spark: SparkSession, root: str, job_ids: list[int] | None = None, top: int = 3,
                      out: str | None = None, shards_per_range: int | None = None) -> DataFrame:
    """Every usage row of the chosen jobs (default: the ``top`` busiest), one folder per job."""
    ids = eff.busiest_jobs(task_usage(spark, root), top) if job_ids is None else job_ids
    target = out or work_dir(spark, "extract_job_usage")
    return trace.extract_job_usage(spark, f"{root}/task_usage.parquet", _catalog(spark, root), ids, target,
                                   shards_per_range)


def build_job_efficiency(spark: SparkSession, root: str, job_ids: list[int] | None = None,
                         out: str | None = None) -> DataFrame:
    """Enrich every usage row and write the table partitioned by job, under ``out/jobs``.

    Checks only report: a copy of each row that fails one goes to
    ``out/failing_usage`` or ``out/failing_events`` with a reason.
    """
    catalog, target = _catalog(spark, root), out or work_dir(spark, "build_job_efficiency")
    usage, events = task_usage(spark, root), task_events(spark, root)
    trace.validated_usage(usage, catalog)[1].write.parquet(f"{target}/failing_usage")
    trace.read_task_events(events, catalog)[1].write.parquet(f"{target}/failing_events")
    trace.write_partitioned_by_job(eff.build_job_efficiency(usage, events, job_ids), f"{target}/jobs")
    return trace.read_partitioned_by_job(spark, f"{target}/jobs", ENRICHED_COLUMNS)
