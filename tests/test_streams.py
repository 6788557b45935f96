"""Streaming jobs: a restart resumes from the checkpoint and the result equals a single run."""

import datetime as dt
import os

import pyarrow.parquet as pq

import builders as B
import compare
from codesync import config as C
from codesync.plans import apply as A
from codesync.plans import queue as Q
from codesync.sources import schemas as S
from codesync.sources.snapshots import RunStore
from codesync.sources.tables import Tables
from codesync.streaming import applying
from codesync.streaming import jobs as stream_jobs
from codesync.streaming import reference_sql as stream_sql


def _split_enc(src_root: str, dst: str, parts: int) -> list[str]:
    """Copies of the encounter file split by record time, as files arriving one after another."""
    table = pq.read_table(os.path.join(src_root, "enc.parquet")).sort_by("entered_at")
    step = (table.num_rows + parts - 1) // parts
    folder = os.path.join(dst, "enc")
    os.makedirs(folder)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_activity_stream_restart_neither_loses_nor_repeats(spark, scratch):
    root = compare.data_dir("sf0.001")
    con = compare.duck(root)
    data = os.path.join(scratch, "data")
    _split_enc(root, data, 4)
    out = os.path.join(scratch, "out")
    first = stream_jobs.encounter_activity_stream(spark, data, out=out, max_files_per_trigger=1)
    assert first.count() > 0
    again = stream_jobs.encounter_activity_stream(spark, data, out=out, max_files_per_trigger=1)
    assert compare.diff(again, con, stream_sql.ENCOUNTER_ACTIVITY_STREAM) is None


def test_detection_stream_over_many_batches_equals_batch_result(spark, scratch):
    root = compare.data_dir("sf0.001")
    con = compare.duck(root)
    data = os.path.join(scratch, "data")
    _split_enc(root, data, 3)
    for name in ("doctors", "users", "grouppermissions", "edi_facilities", "interfacemappinglog", "pmlist", "pmcodes"):
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    got = stream_jobs.pm_change_detection_stream(spark, data, out=os.path.join(scratch, "out"), max_files_per_trigger=1)
    assert compare.diff(got, con, stream_sql.PM_CHANGE_DETECTION_STREAM) is None


def test_watched_runs_over_many_batches_equal_one_batch(spark, scratch):
    """Runs with different windows; a restart merges nothing twice."""
    root = compare.data_dir("sf0.001")
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    _split_enc(root, data, 3)
    for name in compare.TABLES:
        if name != "enc":
            os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    for _ in range(2):
        got = stream_jobs.watch_requested_runs(spark, data, out=out, max_files_per_trigger=1)
        assert compare.diff(got, compare.duck(root), stream_sql.WATCH_REQUESTED_RUNS) is None
    store = RunStore(spark, out)
    merged = [n for n in os.listdir(out) if n.startswith("queue-")]
    queue = store.read(merged[0], "interfacemappinglog", S.QUEUE)
    before = spark.read.parquet(os.path.join(root, "interfacemappinglog.parquet"))
    assert len(merged) == 1 and before.count() < queue.count() == queue.select("id").distinct().count()


def _one_after_another(spark, tables, batches):
    """Code tables and providers after applying whole tables batch by batch."""
    now = {n: tables[n] for n in ("pmcodes", "labcodes", "doctors")}
    for batch in batches:
        for kind, codes in ((C.LAB, "labcodes"), (C.PM, "pmcodes")):
            pending = Q.pending_changes(batch, tables["users"], kind)
            now[codes] = A.apply_codes(now[codes], pending, kind)[0].checkpoint()
        now["doctors"] = A.sync_provider_ids(now["doctors"], pending).checkpoint()
    return {n: sorted(map(repr, df.collect())) for n, df in now.items()}


def _stored_tables(tables):
    return {n: sorted(map(repr, tables[n].collect())) for n in ("pmcodes", "labcodes", "doctors")}


def test_apply_stream_over_many_batches_equals_applies_one_after_another(spark, scratch):
    root = compare.data_dir("sf0.001")
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(data, "interfacemappinglog"))
    for name in ("users", "doctors", "pmcodes", "labcodes"):
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    tables = Tables.at(spark, data, ["users", "doctors", "pmcodes", "labcodes"])
    highest = tables.highest_id("pmcodes")
    later = dt.datetime(2026, 6, 2)
    rows = [  # made up: batches name rows that others insert, before and after these exist
        [B.queue_row(1, doctorid=1001, code="A"), B.queue_row(9, doctorid=1002, code_id=highest + 1, code="too early", hl7id="X")],
        [B.queue_row(2, doctorid=1001, code_id=highest + 1, code="B", hl7id=None), B.queue_row(3, "LabCodes", iface=1, code="C")],
        [B.queue_row(4, doctorid=1002, code_id=1, code=None, created=later), B.queue_row(5, doctorid=1003, code="D")]]
    given = spark.read.parquet(os.path.join(root, "interfacemappinglog.parquet")).select(*S.QUEUE.fieldNames())
    batches = [given, *(spark.createDataFrame(r, S.QUEUE) for r in rows)]

    for i, batch in enumerate(batches):  # each run finds the files that are new; the second one finds two
        batch.coalesce(1).write.mode("append").parquet(os.path.join(data, "interfacemappinglog"))
        if i != 1:
            queue = stream_jobs.queue_apply_stream(spark, data, out=out, max_files_per_trigger=1)
    assert queue.count() == given.count() + 6
    assert _stored_tables(applying.merge_batches(tables, RunStore(spark, out))) == _one_after_another(spark, tables, batches)
    assert len([n for n in os.listdir(out) if n.startswith(applying.MERGED)]) == 3
