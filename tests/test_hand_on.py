"""Separate loads and applies that hand their tables on through a published folder."""

import datetime as dt
import inspect

import pytest

import builders
import compare
from codesync import config as C
from codesync import jobs
from codesync.plans import queue as Q
from codesync.sources import published
from codesync.sources.tables import Tables

DAY = C.Clock.for_day(dt.date(2026, 6, 15))
STEPS = (jobs.load_all_interfaces, jobs.apply_lab_changes, jobs.apply_pm_changes)


def _log(spark, folder):
    return sorted(map(repr, Tables.at(spark, folder, ["interfacedashboardlogs"])["interfacedashboardlogs"].collect()))


def test_separate_jobs_equal_the_cycle_and_a_retry_adds_nothing(spark, scratch):
    root, folder = compare.data_dir("sf0.001"), f"{scratch}/shared"
    for job in STEPS:
        queue = job(spark, root, DAY, publish=folder)
    assert sorted(queue.collect()) == sorted(jobs.reconcile_cycle(spark, root, DAY).collect())
    loaded = f"{scratch}/loaded"  # the state before any apply
    published.add(spark, loaded, published.read(spark, folder, 1))
    batches = [r for job in (jobs.lab_audit_rows, jobs.pm_audit_rows) for r in job(spark, loaded, DAY).collect()]
    log = _log(spark, folder)
    assert log == sorted([*_log(spark, root), *map(repr, batches)])
    again = STEPS[2](spark, root, DAY, publish=folder)
    assert sorted(again.collect()) == sorted(queue.collect()) and _log(spark, folder) == log
    assert jobs.latest_audit_per_provider(spark, folder).count() >= jobs.latest_audit_per_provider(spark, root).count()


def test_schedule_continues_after_the_last_published_job(spark, scratch):
    root, first, last = compare.data_dir("sf0.001"), dt.date(2026, 4, 1), dt.date(2026, 6, 1)
    part = jobs.scheduled_operation(spark, root, first, first, out=f"{scratch}/a").count()
    resumed = sorted(map(repr, jobs.scheduled_operation(spark, root, first, last, out=f"{scratch}/a").collect()))
    assert len(published.newest(spark, f"{scratch}/a")["jobs"]) == 6 and len(resumed) > part
    assert resumed == sorted(map(repr, jobs.scheduled_operation(spark, root, first, last, out=f"{scratch}/b").collect()))


def test_two_changes_for_one_queue_row_fail_the_merge(spark):
    t = builders.tables(spark, interfacemappinglog=[builders.queue_row(7)])
    queue = t["interfacemappinglog"]
    change = queue.drop("id")
    assert Q.enqueue(queue, change).count() == 1
    with pytest.raises(Exception, match="two changes match row 7"):
        Q.enqueue(queue, change.unionByName(change)).collect()


def test_an_apply_for_one_interface_writes_its_parts_only(spark, scratch):
    """Pending changes of one PM interface leave the code rows and queue rows of all others where they are."""
    root, folder = compare.data_dir("sf0.001"), f"{scratch}/shared"
    run = C.Run(3, 1, jobs.WINDOW_START, jobs.WINDOW_END)
    jobs.apply_pm_changes(spark, root, DAY, publish=folder)  # leaves pending updates only
    before = published.newest(spark, folder)
    later = C.Clock.for_day(dt.date(2026, 6, 16))
    queue = jobs.load_pm_interface(spark, root, run, later, publish=folder)
    after = published.newest(spark, folder)
    new = set(after["tables"]["interfacemappinglog"]) - set(before["tables"]["interfacemappinglog"])
    assert [p.rsplit("/", 1)[1] for p in new] == ["part=PmCodes-3"]
    assert len(after["tables"]["interfacemappinglog"]) >= len(before["tables"]["interfacemappinglog"]) > 2
    assert after["highest"]["interfacemappinglog"] == max(r["id"] for r in queue.collect())


def test_a_small_part_is_one_file(spark, scratch):
    root, folder = compare.data_dir("sf0.001"), f"{scratch}/shared"
    for job in STEPS:
        job(spark, root, DAY, publish=folder)
    tables = published.newest(spark, folder)["tables"]
    for name in ("interfacemappinglog", "pmcodes", "labcodes"):
        assert [len(spark.read.parquet(path).inputFiles()) for path in tables[name]] == [1] * len(tables[name]), name


def test_cleaning_up_again_withdraws_nothing(spark, scratch):
    root, folder = compare.data_dir("odd"), f"{scratch}/shared"
    left = sorted(map(repr, jobs.clean_up_queue(spark, root, DAY, publish=folder).collect()))
    assert len(left) < Tables.at(spark, root, ["interfacemappinglog"])["interfacemappinglog"].count()
    again = jobs.clean_up_queue(spark, root, C.Clock(DAY.as_of, DAY.local + dt.timedelta(hours=1), DAY.utc), publish=folder)
    assert sorted(map(repr, again.collect())) == left


def test_audit_rows_join_the_stored_log_once(spark, scratch):
    root, folder = compare.data_dir("sf0.001"), f"{scratch}/shared"
    batch = sorted(map(repr, jobs.pm_audit_rows(spark, root, DAY, publish=folder).collect()))
    assert batch == sorted(map(repr, jobs.pm_audit_rows(spark, root, DAY).collect()))
    for _ in range(2):
        assert _log(spark, folder) == sorted([*_log(spark, root), *batch])
        jobs.pm_audit_rows(spark, root, DAY, publish=folder)


@pytest.mark.parametrize("job", ["enqueue_pm_changes", "enqueue_lab_changes", "sync_provider_hl7ids", "apply_pm_codes",
                                 "new_lab_code_ids", "pm_audit_rows", "lab_audit_rows", "close_pm_queue", "clean_up_queue"])
def test_a_used_run_folder_refuses_other_clocks_and_inputs(spark, scratch, job):
    root, step = compare.data_dir("sf0.001"), getattr(jobs, job)
    step(spark, root, out=scratch)
    with pytest.raises(ValueError, match="other parameters or inputs"):
        step(spark, compare.data_dir("sf0.01"), out=scratch)
    if "clock" in inspect.signature(step).parameters:
        with pytest.raises(ValueError, match="other parameters or inputs"):
            step(spark, root, C.Clock.for_day(dt.date(2025, 6, 15)), out=scratch)
