"""Per-job enriched CSV extracts and their reassembly.

The extraction scripts exchange one CSV file per job: a header of the
trace's own column names, an unnamed leading row label, then the 24
enriched columns.  Fleet-wide tables use Parquet instead; these files are
for the few chosen jobs someone wants to inspect or hand over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effcast.columns import ENRICHED_COLUMNS, ENRICHED_FIELDS, ENRICHED_SOURCE_NAMES
from effcast.operators.ranking import rank_within

ROW_LABEL = "_row_label"


def write_job_usage(enriched: DataFrame, path: str) -> None:
    """Write headed CSV files per job under ``path/job=<id>/``.

    The row label numbers a job's rows 0, 1, 2, ... in time order.  Rows are
    range partitioned on the job and time, so a large job is labelled and
    written by many tasks, as several part files of its folder (each with
    the header), which ``read_job_usage`` reads back as one extract.
    """
    order = [F.col(c).asc_nulls_first() for c in ("end_time", "start_time", "task_index", "machine_id")]
    labelled = rank_within(enriched.select(*ENRICHED_COLUMNS), ["job_id"], order, ROW_LABEL)
    named = labelled.select(
        (F.col(ROW_LABEL) - 1).cast("long").alias(""),
        *[F.col(c).alias(s) for c, s in zip(ENRICHED_COLUMNS, ENRICHED_SOURCE_NAMES)],
        F.col("job_id").alias("job"))
    (named.sortWithinPartitions("job", "").write.partitionBy("job")
     .option("header", True).option("emptyValue", "").csv(path))


def read_job_usage(spark: SparkSession, path: str) -> DataFrame:
    """Read enriched CSV extracts with fixed names and types, dropping the row label.

    Empty fields become null.  ``path`` may name one job's file or folder,
    or a folder of several.
    """
    schema = T.StructType([T.StructField(ROW_LABEL, T.LongType(), True)]
                          + [T.StructField(n, t, True) for n, t in ENRICHED_FIELDS])
    df = (spark.read.option("header", True).option("recursiveFileLookup", True)
          .schema(schema).csv(path))
    return df.select(*ENRICHED_COLUMNS)


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Stack partial extracts by column name, keeping every duplicate."""
    if not extracts:
        raise ValueError("no extracts to stack")
    return reduce(lambda a, b: a.unionByName(b), extracts)
