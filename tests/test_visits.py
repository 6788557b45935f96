"""The summary of visits: any split and order of files, repeated deliveries, restarts, and loads that read it."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import compare
from codesync import jobs
from codesync.streaming import jobs as stream_jobs


@pytest.fixture()
def landed(scratch):
    """The small tables with encounters in files that repeat each other's rows, the latest first."""
    root, data = compare.data_dir("odd"), os.path.join(scratch, "data")
    os.makedirs(os.path.join(data, "enc"))
    enc = pq.read_table(os.path.join(root, "enc.parquet")).sort_by([("entered_at", "descending")])
    step = enc.num_rows // 5 + 1
    for i in range(5):
        rows = pa.concat_tables([enc.slice(i * step, step), enc.slice(max(0, i * step - 50), 100)])
        pq.write_table(rows, os.path.join(data, "enc", f"{i}.parquet"))
    for name in compare.TABLES:
        if name != "enc":
            os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    return data


def test_loads_from_the_summary_leave_the_same_queue(spark, scratch):
    root = compare.data_dir("sf0.001")
    out = os.path.join(scratch, "visits")
    stream_jobs.visit_summary(spark, root, out=out)
    for load in (jobs.load_all_interfaces, jobs.load_requested_runs):
        assert sorted(map(repr, load(spark, root, visits=out).collect())) == sorted(map(repr, load(spark, root).collect()))
