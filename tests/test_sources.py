"""Sources and sinks: resumable ingestion and extraction, config parsing, exports."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from effcast.columns import USAGE_COLUMNS
from effcast.sources import catalog as cat
from effcast.sources import extracts, staged
from effcast.sources import trace
from effcast.sources import trials as tsrc
from effcast.sources.tables import read_table, task_events, task_usage
from tests.helpers import assert_frames_match


@pytest.fixture()
def sharded(spark, odd, scratch):
    """The odd usage table written as six shard files."""
    path = f"{scratch}/shards"
    task_usage(spark, odd).repartition(6).write.parquet(path)
    return path


def _rows(df):
    return df.toPandas()


@pytest.fixture()
def stops_after(monkeypatch):
    """Make the next run fail before it writes its ``n + 1``-th stage."""
    run_stage = staged.run_stage

    def arm(n):
        done = []

        def stage(*args):
            if len(done) == n:
                raise KeyboardInterrupt
            done.append(args)
            return run_stage(*args)

        monkeypatch.setattr(staged, "run_stage", stage)

    yield arm


def test_ingest_resumes_after_a_stop(spark, odd, sharded, scratch, stops_after, monkeypatch):
    catalog = read_table(spark, odd, "trace_schema")
    out = f"{scratch}/ingest"
    stops_after(2)
    with pytest.raises(KeyboardInterrupt):
        trace.ingest_task_usage(spark, sharded, catalog, out, shards_per_range=2)
    monkeypatch.undo()
    assert len(staged.children(spark, out)) == 2
    full, quarantine = trace.ingest_task_usage(spark, sharded, catalog, out, shards_per_range=2)
    again, _ = trace.ingest_task_usage(spark, sharded, catalog, out, shards_per_range=2)
    once, _ = trace.ingest_task_usage(spark, sharded, catalog, f"{scratch}/once", shards_per_range=2)
    wider, _ = trace.ingest_task_usage(spark, sharded, catalog, out, shards_per_range=3)
    assert_frames_match(_rows(wider), _rows(once))
    assert_frames_match(_rows(full), _rows(once))
    assert_frames_match(_rows(again), _rows(once))
    src = task_usage(spark, odd)
    valid = src.where(F.col("end_time") >= F.col("start_time"))
    assert_frames_match(_rows(full), _rows(valid))
    q = quarantine.toPandas()
    assert len(q) == 3 and (q.reason == "end_time before start_time").all()


def test_headerless_csv_shards_equal_parquet_and_resume(spark, odd, sharded, scratch, stops_after, monkeypatch):
    catalog, raw = read_table(spark, odd, "trace_schema"), f"{scratch}/csv"
    spark.read.parquet(sharded).select(*USAGE_COLUMNS).repartition(6).write.csv(raw, compression="gzip")
    stops_after(2)
    with pytest.raises(KeyboardInterrupt):
        trace.ingest_task_usage(spark, raw, catalog, f"{scratch}/out", 2, "csv")
    monkeypatch.undo()
    table, failing = trace.ingest_task_usage(spark, raw, catalog, f"{scratch}/out", 2, "csv")
    assert len(staged.children(spark, f"{scratch}/out")) == 3
    expected, expected_failing = trace.ingest_task_usage(spark, sharded, catalog, f"{scratch}/parquet")
    assert_frames_match(_rows(table), _rows(expected))
    assert failing.count() == expected_failing.count()
    job = table.first().job_id
    got = trace.extract_job_usage(spark, raw, catalog, [job], f"{scratch}/job", 4, "csv")
    assert_frames_match(_rows(got), _rows(task_usage(spark, odd).where(F.col("job_id") == job)))


def test_csv_events_write_flags_as_digits(spark, odd, scratch):
    layout = trace.event_layout(read_table(spark, odd, "trace_schema"))
    events = task_events(spark, odd).select(*[f.name for f in layout])
    flag = "different_machines_restriction"
    events.withColumn(flag, F.col(flag).cast("int")).write.csv(f"{scratch}/events", compression="gzip")
    assert_frames_match(_rows(trace.read_shards(spark, [f"{scratch}/events"], layout, "csv")), _rows(events))


def test_catalog_names_and_unknown_table(spark, odd):
    catalog = read_table(spark, odd, "trace_schema")
    rows = cat.read_trace_schema(catalog, "task_usage").orderBy("field_number").collect()
    assert [r.column_name for r in rows] == USAGE_COLUMNS
    assert rows[11].content == "disk I/O time" and rows[11].column_name == "disk_io_time"
    assert cat.read_trace_schema(catalog, "no_such_table").count() == 0
    with pytest.raises(ValueError):
        cat.check_layout(cat.table_layout(catalog, "task_usage"), USAGE_COLUMNS[::-1], "task_usage")


def test_extract_matches_job_value_and_resumes(spark, odd, sharded, scratch, stops_after, monkeypatch):
    catalog = read_table(spark, odd, "trace_schema")
    usage = task_usage(spark, odd)
    ids = [r.job_id for r in usage.select("job_id").distinct().orderBy("job_id").limit(2).collect()]
    prefix = int(str(ids[0])[:5])
    out = f"{scratch}/extract"
    stops_after(1)
    with pytest.raises(KeyboardInterrupt):
        trace.extract_job_usage(spark, sharded, catalog, ids + [prefix], out, shards_per_range=2)
    monkeypatch.undo()
    got = trace.extract_job_usage(spark, sharded, catalog, ids + [prefix], out, shards_per_range=2)
    expected = usage.where(F.col("job_id").isin(ids))
    assert_frames_match(_rows(got), _rows(expected))
    stage, = [name for name in staged.children(spark, out) if name.startswith("jobs-")]
    folders = staged.children(spark, staged.committed_attempt(spark, f"{out}/{stage}"))
    assert sorted(folders) == sorted(f"job_id={i}" for i in ids)
    other = trace.extract_job_usage(spark, sharded, catalog, ids[:1], out, shards_per_range=2)
    assert_frames_match(_rows(other), _rows(usage.where(F.col("job_id") == ids[0])))


def test_every_row_is_enriched_and_failing_rows_are_copied(spark, odd, scratch):
    from effcast.plans import trace as jobs

    assert jobs.build_job_efficiency(spark, odd, out=scratch).count() == task_usage(spark, odd).count()
    failing = spark.read.parquet(f"{scratch}/failing_usage").collect()
    assert [r.reason for r in failing] == ["end_time before start_time"] * 3


def test_trial_settings_must_be_one_strict_json_object(spark):
    import json

    from effcast.sources.trials import INT_SETTINGS, REAL_SETTINGS, parse_trial_params

    good = json.dumps({k: 1 for k in INT_SETTINGS} | {k: 0.5 for k in REAL_SETTINGS})
    texts = [good, good.replace('"', "'"), good + " x", f"{good},{good}", good.replace("0.5", '"Infinity"'), "[]", None]
    rows = [(str(i), "e", "d", 1, text) for i, text in enumerate(texts)]
    valid, rejected = parse_trial_params(spark.createDataFrame(
        rows, "trial_id string, experiment string, trial_dir string, job_id long, params_json string"))
    assert [r.trial_id for r in valid.collect()] == ["0"]
    assert rejected.where("reason is not null").count() == len(texts) - 1


def test_enriched_csv_round_trip_with_nulls(spark, odd, scratch):
    from effcast.plans.fleet import enriched

    rows = enriched(spark, odd).where(F.col("job_id").isin(
        [r.job_id for r in task_usage(spark, odd).select("job_id").distinct().limit(3).collect()]))
    extracts.write_job_usage(rows, f"{scratch}/csv")
    header = spark.read.text(f"{scratch}/csv").first().value
    assert header.startswith(",start time,end time,job ID") and header.endswith("Efficiency")
    back = extracts.read_job_usage(spark, f"{scratch}/csv")
    assert_frames_match(_rows(back), _rows(rows))


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "job_id long, x double")
    b = spark.createDataFrame([(1, 2.0)], "job_id long, x double")
    assert extracts.union_extracts(a, b).count() == 3


def test_trial_params_validation(spark):
    # made-up trial configurations, some deliberately broken
    good = {k: 8 for k in tsrc.INT_SETTINGS} | {"gamma": 0.9, "lr": 0.001}
    cases = [
        ("ok", json.dumps(good, indent=4)),
        ("float_int", json.dumps(good | {"seq_len": 64.0})),
        ("extra_key", json.dumps(good | {"note": "x"})),
        ("string_int", json.dumps(good | {"seq_len": "64"})),
        ("fraction", json.dumps(good | {"seq_len": 64.5})),
        ("missing", json.dumps({k: v for k, v in good.items() if k != "lr"})),
        ("truncated", json.dumps(good)[:40]),
        ("array", "[1, 2]"),
    ]
    df = spark.createDataFrame([(t, "e", "d", 1, j) for t, j in cases],
                               "trial_id string, experiment string, trial_dir string, job_id long, params_json string")
    valid, quarantine = tsrc.parse_trial_params(df)
    assert sorted(r.trial_id for r in valid.collect()) == ["extra_key", "float_int", "ok"]
    assert valid.where("trial_id = 'float_int'").first().seq_len == 64
    reasons = {r.trial_id: r.reason for r in quarantine.collect()}
    assert set(reasons) == {"string_int", "fraction", "missing", "truncated", "array"}
    assert "seq_len" in reasons["string_int"] and "lr" in reasons["missing"]


def test_trial_losses_round_trip(spark, odd, scratch):
    losses = read_table(spark, odd, "trial_test_losses")
    tsrc.write_trial_losses(losses, f"{scratch}/losses")
    text = spark.read.text(f"{scratch}/losses", wholetext=True).collect()
    assert len(text) == 1
    obj = json.loads(text[0].value)
    src = {r.trial_id: r.test_loss for r in losses.collect()}
    assert set(obj) == set(src)
    for k, v in src.items():
        assert (obj[k] is None) if math.isnan(v) else obj[k] == pytest.approx(v)
    back = {r.trial_id: r.test_loss for r in tsrc.read_trial_losses(spark, f"{scratch}/losses").collect()}
    assert back == {k: (None if math.isnan(v) else v) for k, v in src.items()}


def test_csv_row_labels_number_each_job_in_time_order_across_part_files(spark, sf001, scratch):
    from effcast.plans.fleet import enriched

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        extracts.write_job_usage(enriched(spark, sf001), f"{scratch}/csv")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    raw = (spark.read.option("header", True).option("inferSchema", False).csv(f"{scratch}/csv")
           .select(F.col("_c0").cast("long").alias("label"), F.col("job").cast("long").alias("job"),
                   F.col("end time").cast("long").alias("end_time"), F.input_file_name().alias("file")))
    pdf = raw.toPandas()
    assert pdf.groupby("job").file.nunique().max() > 1
    for _, grp in pdf.groupby("job"):
        assert sorted(grp.label) == list(range(len(grp)))
        assert grp.sort_values("label").end_time.is_monotonic_increasing


def test_trial_text_must_be_one_object_and_nothing_else(spark):
    from effcast.sources.trials import SETTINGS, parse_trial_params

    good = "{" + ", ".join(f'"{name}": 1' for name in SETTINGS) + "}"
    texts = [good, f"\n {good}\t", good + "] junk", good + "} junk", good + ", " + good, good + ', "y": 2', good + " x", "[" + good + "]", good[:-1]]
    rows = [(str(n), "e", "d", 1, text) for n, text in enumerate(texts)]
    valid, rejected = parse_trial_params(spark.createDataFrame(
        rows, "trial_id string, experiment string, trial_dir string, job_id long, params_json string"))
    assert sorted(r.trial_id for r in valid.collect()) == ["0", "1"] and rejected.count() == len(texts) - 2
