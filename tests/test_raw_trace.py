"""Import of raw shards: texts of any content, rejected rows, and imports that stop half-way."""

import gzip

import pytest

from effcast.sources import raw_trace
from effcast.sources.catalog import table_layout

# Made up for the tests: job names that a careless reader would cut, trim or join.
NAMES = ['plain', 'a,b', 'say "so"', 'two\nlines', 'two\r\nlines', '  outer spaces  ', '"', '\\', "'", '#', 'a""b']


def write_shard(folder, number, rows):
    quoted = lambda v: "" if v is None else str(v) if isinstance(v, int) else '"' + v.replace('"', '""') + '"'
    path = folder / "job_events" / f"part-{number:05d}-of-00009.csv.gz"
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("".join(",".join(map(quoted, row)) + "\n" for row in rows).encode()))


@pytest.fixture()
def shards(tmp_path):
    rows = [(n, None, 7, 0, name, 1, "x", "") for n, name in enumerate(NAMES)]
    for number in range(4):
        write_shard(tmp_path, number, rows[number::4])
    write_shard(tmp_path, 5, [(None, None, 7, 0, "u", 1, "x", "y"), (3, None, 7, 9, "u", 1, "x", "y"), (4, None, 7, 8, "u", 1, "x", "y")])
    return tmp_path


def job_layout(spark, tiny):
    return table_layout(spark.read.parquet(f"{tiny}/trace_schema.parquet"), "job_events")


def test_texts_arrive_unchanged_and_bad_rows_with_a_reason(spark, tiny, shards, scratch):
    rows = raw_trace.import_table(spark, str(shards), "job_events", job_layout(spark, tiny), f"{scratch}/job_events").collect()
    assert sorted(r.user for r in rows if r.shard != 5) == sorted(NAMES)
    assert all(r.logical_job_name is None and r.missing_info is None for r in rows if r.shard != 5)
    assert {r.time: r.reason for r in rows if r.shard == 5} == {
        None: "missing time", 3: "event_type outside 0-8", 4: None}
    table = raw_trace.imported(spark, "job_events", scratch)
    assert table.count() == len(NAMES) + 1 and table.schema == raw_trace.table_schema("job_events")


def test_a_stopped_import_goes_on_with_other_ranges(spark, tiny, shards, scratch, monkeypatch):
    layout, read, seen = job_layout(spark, tiny), raw_trace.read_raw, []

    def stopping(session, paths, table):
        if len(seen) == 1:
            raise RuntimeError("stopped")
        seen.append(paths)
        return read(session, paths, table)

    monkeypatch.setattr(raw_trace, "read_raw", stopping)
    with pytest.raises(RuntimeError):
        raw_trace.import_table(spark, str(shards), "job_events", layout, scratch, 2)
    monkeypatch.setattr(raw_trace, "read_raw", lambda s, paths, t: (seen.append(paths), read(s, paths, t))[1])
    rows = raw_trace.import_table(spark, str(shards), "job_events", layout, scratch, 3)
    assert rows.count() == len(NAMES) + 3 and [len(paths) for paths in seen] == [2, 3]
    report = {r.shard: tuple(r)[2:] for r in raw_trace.shard_report(rows, "job_events").collect()}
    assert report[5] == (1, 2, 1, 4, 4) and report[0] == (3, 0, 6, 0, 8)
    raw_trace.import_table(spark, str(shards), "job_events", layout, scratch, 1)
    assert len(seen) == 2  # nothing is left to read
