"""Column layouts shared by every job.

Names are snake case versions of the trace catalog's names.  The lists
below fix the order in which columns appear; it is the order of the
trace's task usage table and of the two feature sets.
"""

from pyspark.sql import types as T

# Task usage table, fields 1-20 of the trace's shard layout.
USAGE_FIELDS = [
    ("start_time", T.LongType()),
    ("end_time", T.LongType()),
    ("job_id", T.LongType()),
    ("task_index", T.LongType()),
    ("machine_id", T.LongType()),
    ("cpu_rate", T.DoubleType()),
    ("canonical_memory_usage", T.DoubleType()),
    ("assigned_memory_usage", T.DoubleType()),
    ("unmapped_page_cache", T.DoubleType()),
    ("total_page_cache", T.DoubleType()),
    ("maximum_memory_usage", T.DoubleType()),
    ("disk_io_time", T.DoubleType()),
    ("local_disk_space_usage", T.DoubleType()),
    ("maximum_cpu_rate", T.DoubleType()),
    ("maximum_disk_io_time", T.DoubleType()),
    ("cycles_per_instruction", T.DoubleType()),
    ("memory_accesses_per_instruction", T.DoubleType()),
    ("sample_portion", T.DoubleType()),
    ("aggregation_type", T.IntegerType()),
    ("sampled_cpu_usage", T.DoubleType()),
]
USAGE_COLUMNS = [name for name, _ in USAGE_FIELDS]
USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in USAGE_FIELDS])

# Task events table, fields 1-13 of the trace's shard layout.
EVENT_FIELDS = [
    ("time", T.LongType()),
    ("missing_info", T.IntegerType()),
    ("job_id", T.LongType()),
    ("task_index", T.LongType()),
    ("machine_id", T.LongType()),
    ("event_type", T.IntegerType()),
    ("user", T.StringType()),
    ("scheduling_class", T.IntegerType()),
    ("priority", T.IntegerType()),
    ("cpu_request", T.DoubleType()),
    ("memory_request", T.DoubleType()),
    ("disk_space_request", T.DoubleType()),
    ("different_machines_restriction", T.BooleanType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Job events table, fields 1-8 of the trace's shard layout.
JOB_EVENT_FIELDS = [
    ("time", T.LongType()),
    ("missing_info", T.IntegerType()),
    ("job_id", T.LongType()),
    ("event_type", T.IntegerType()),
    ("user", T.StringType()),
    ("scheduling_class", T.IntegerType()),
    ("job_name", T.StringType()),
    ("logical_job_name", T.StringType()),
]
JOB_EVENT_COLUMNS = [name for name, _ in JOB_EVENT_FIELDS]
JOB_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in JOB_EVENT_FIELDS])

KEY_COLUMNS = ["start_time", "end_time", "job_id", "task_index", "machine_id"]
REQUEST_COLUMNS = ["cpu_request", "memory_request", "disk_space_request"]
RATIO_COLUMNS = ["cpu_ratio_usage", "memory_ratio_usage", "disk_ratio_usage"]
ENRICHED_COLUMNS = USAGE_COLUMNS + RATIO_COLUMNS + ["efficiency"]

TARGET = "efficiency"
ORDER = "end_time"

# The full feature set: fifteen measures, the target last.
FULL_FEATURES = [
    "cpu_rate",
    "canonical_memory_usage",
    "assigned_memory_usage",
    "unmapped_page_cache",
    "total_page_cache",
    "maximum_memory_usage",
    "disk_io_time",
    "local_disk_space_usage",
    "maximum_cpu_rate",
    "maximum_disk_io_time",
    "cycles_per_instruction",
    "memory_accesses_per_instruction",
    "cpu_ratio_usage",
    "memory_ratio_usage",
    "disk_ratio_usage",
]
FULL_SET = FULL_FEATURES + [TARGET]

# The reduced feature set: eight measures, the target last.
REDUCED_FEATURES = [
    "assigned_memory_usage",
    "unmapped_page_cache",
    "maximum_memory_usage",
    "disk_io_time",
    "local_disk_space_usage",
    "memory_accesses_per_instruction",
    "memory_ratio_usage",
    "disk_ratio_usage",
]
REDUCED_SET = REDUCED_FEATURES + [TARGET]

FEATURE_SETS = {"full": FULL_SET, "reduced": REDUCED_SET}

# Header of an enriched per-job CSV file as the extraction scripts write it:
# an unnamed row label, the trace's 20 usage names, three ratios, Efficiency.
ENRICHED_SOURCE_NAMES = [
    "start time",
    "end time",
    "job ID",
    "task index",
    "machine ID",
    "CPU rate",
    "canonical memory usage",
    "assigned memory usage",
    "unmapped page cache",
    "total page cache",
    "maximum memory usage",
    "disk I/O time",
    "local disk space usage",
    "maximum CPU rate",
    "maximum disk IO time",
    "cycles per instruction",
    "memory accesses per instruction",
    "sample portion",
    "aggregation type",
    "sampled CPU usage",
    "CPU ratio usage",
    "memory ratio usage",
    "disk ratio usage",
    "Efficiency",
]

ENRICHED_FIELDS = USAGE_FIELDS + [(c, T.DoubleType()) for c in RATIO_COLUMNS + [TARGET]]
ENRICHED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ENRICHED_FIELDS])


def usage_pattern(table: str) -> str:
    """File pattern the trace catalog uses for a table's shards."""
    return f"{table}/part-?????-of-?????.csv.gz"
