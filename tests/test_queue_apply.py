"""Queue merge, apply and restart behaviour on hand-made tables."""

import datetime as dt

import pytest

from builders import queue_row, tables
from codesync import config as C
from codesync.sources import schemas as S
from codesync.sources.snapshots import RunStore

CLOCK = C.Clock()


def stored(spark, t, name):
    return spark.read.schema(S.TABLES[name]).parquet(*t.paths()[name])


def by_id(df):
    return {r.id: r for r in df.collect()}


def test_validation_writes_rejected_runs(spark, scratch):
    import compare
    from codesync import jobs
    from codesync.plans.runs import runs_frame
    from codesync.sources.snapshots import RunStore

    root = compare.data_dir("sf0.001")
    reqs = runs_frame(spark, [C.Run(3, 1, dt.date(2026, 5, 15), dt.date(2026, 7, 15)),
                              C.Run(None, 1, dt.date(2026, 5, 15), None),
                              C.Run(3, 2, dt.date(2026, 5, 15), None),
                              C.Run(3, 1, dt.date(2026, 7, 1), None),
                              C.Run(999, 1, dt.date(2026, 5, 15), None)])
    out = jobs.validate_runs(spark, root, C.PM, reqs, dt.date(2026, 6, 15), out=scratch)
    assert sorted((r.interface_id or 0, r.accepted, r.reason or "") for r in out.collect()) == [
        (0, False, "no_interface"), (3, False, "bad_method"), (3, False, "bad_start"), (3, True, ""),
        (999, False, "unknown_interface")]
    rejected = spark.read.parquet(RunStore(spark, scratch).table_paths("validate")["rejected_runs"])
    assert rejected.count() == 4
