"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every function reads the tables it needs with their declared schemas, runs one job with
the given parameters (defaults shown in the signature) and returns the result as a
DataFrame.  Jobs that change tables write new snapshots into a run folder (``out``; by
default a new folder under the session's ``spark.checkpoint.dir``) and return the result
read back from the published snapshot; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesync import config as C
from codesync.config import Clock
from codesync.plans import apply as A
from codesync.plans import detect as D
from codesync.plans import pipeline as P
from codesync.plans import queue as Q
from codesync.plans import reports as Rp
from codesync.plans import runs as R
from codesync.plans.runset import RunSet
from codesync.sources import schemas as S
from codesync.sources import ingest as I
from codesync.sources.snapshots import RunStore
from codesync.sources.tables import Tables, table_path
from codesync.streaming import visits as V

AS_OF = Clock().as_of
WINDOW_START, WINDOW_END = dt.date(2026, 5, 15), dt.date(2026, 7, 15)


def _tables(spark: SparkSession, root: str, *names: str) -> Tables:
    return Tables.at(spark, root, names)


def _store(spark: SparkSession, job: str, out: str | None) -> RunStore:
    return RunStore(spark, out) if out else RunStore.fresh(spark, job)


def _pm_runs(t: Tables, as_of: dt.date) -> RunSet:
    return RunSet.collect(R.select_pm_runs(t["pmlist"], as_of))


def _lab_runs(t: Tables, as_of: dt.date) -> RunSet:
    return RunSet.collect(R.select_lab_runs(t["lablist"], as_of))


def _providers(t: Tables) -> DataFrame:
    return D.eligible_providers(t["doctors"], t["users"], t["grouppermissions"])


# ------------------------------------------------------------------ run selection

def select_pm_runs(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """PM interfaces the master load processes, each with its encounter window."""
    return R.select_pm_runs(_tables(spark, root, "pmlist")["pmlist"], as_of)


def select_lab_runs(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Lab interfaces the master load processes, each with its encounter window."""
    return R.select_lab_runs(_tables(spark, root, "lablist")["lablist"], as_of)


def validate_runs(spark: SparkSession, root: str, kind: str, requests: DataFrame, today: dt.date = AS_OF,
                  out: str | None = None) -> DataFrame:
    """Check requested runs of one kind; rejected runs are written with their reason as a side output."""
    registry = "pmlist" if kind == C.PM else "lablist"
    t = _tables(spark, root, registry)
    store = _store(spark, f"validate-{kind.lower()}", out)
    checked = R.validate_runs(requests, t[registry], kind, today if kind == C.PM else None)
    paths = store.run_phase("validate", lambda: {"runs": checked, "rejected_runs": R.rejected(checked)})
    return spark.read.parquet(paths["runs"])


# ------------------------------------------------------------------ detection

def pm_facility_status(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "edi_facilities", "pmcodes", "pmlist")
    return D.pm_facility_status(t["edi_facilities"], t["pmcodes"], _pm_runs(t, as_of))


def lab_facility_status(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "edi_facilities", "labinterfaceinfo", "lablist")
    return D.lab_facility_status(t["edi_facilities"], t["labinterfaceinfo"], t["lablist"], _lab_runs(t, as_of))


def eligible_providers(spark: SparkSession, root: str) -> DataFrame:
    return _providers(_tables(spark, root, "doctors", "users", "grouppermissions"))


def pm_provider_status(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "doctors", "users", "grouppermissions", "pmcodes", "pmlist")
    return D.pm_provider_status(_providers(t), t["pmcodes"], _pm_runs(t, as_of))


def lab_provider_status(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "doctors", "users", "grouppermissions", "labcodes", "lablist")
    return D.lab_provider_status(_providers(t), t["labcodes"], _lab_runs(t, as_of))


def encounter_activity(spark: SparkSession, root: str, start: dt.date | None = WINDOW_START,
                       end: dt.date | None = WINDOW_END) -> DataFrame:
    return D.encounter_activity(_tables(spark, root, "enc")["enc"], start, end)


def encounter_activity_by_run(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "enc", "pmlist", "lablist")
    return D.encounter_activity_by_run(t["enc"], _lab_runs(t, as_of), _pm_runs(t, as_of))


_PM_DETECT = ("doctors", "users", "grouppermissions", "edi_facilities", "enc", "pmlist", "pmcodes")
_LAB_DETECT = ("doctors", "users", "grouppermissions", "edi_facilities", "enc", "lablist", "labinterfaceinfo", "labcodes")
_ALL = _PM_DETECT + ("lablist", "labinterfaceinfo", "labcodes")


def pm_candidates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, *_PM_DETECT)
    return P.pm_candidates(t, _pm_runs(t, as_of))


def lab_candidates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, *_LAB_DETECT)
    return P.lab_candidates(t, _lab_runs(t, as_of))


def pm_interface_rules(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, *_PM_DETECT)
    return D.exclude_specialities(P.pm_candidates(t, _pm_runs(t, as_of)), t["pmlist"], C.PM)


def pm_change_rows(spark: SparkSession, root: str, as_of: dt.date = AS_OF, utc: dt.datetime = Clock().utc) -> DataFrame:
    """Which providers need a PM mapping inserted or corrected on each selected interface."""
    t = _tables(spark, root, *_PM_DETECT)
    return D.pm_change_rows(D.exclude_specialities(P.pm_candidates(t, _pm_runs(t, as_of)), t["pmlist"], C.PM), utc)


def lab_change_rows(spark: SparkSession, root: str, as_of: dt.date = AS_OF, utc: dt.datetime = Clock().utc) -> DataFrame:
    t = _tables(spark, root, *_LAB_DETECT)
    return D.lab_change_rows(P.lab_candidates(t, _lab_runs(t, as_of)), utc)


def all_interfaces_change_preview(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    """Dry run of the master load: every change it would queue, nothing written."""
    t = _tables(spark, root, *_ALL)
    sel = P.select_all(t, clock.as_of)
    return P.detect_changes(t, sel.lab, sel.pm, clock.utc, check=False)


# ------------------------------------------------------------------ queue and apply steps

def _enqueue(spark: SparkSession, root: str, kind: str, clock: Clock, out: str | None, publish: str | None) -> DataFrame:
    def step(t: Tables, store: RunStore) -> Tables:
        lab, pm = (_lab_runs(t, clock.as_of), P.EMPTY) if kind == C.LAB else (P.EMPTY, _pm_runs(t, clock.as_of))
        given = (kind, clock, t.paths())
        paths = store.run_phase("detect", lambda: {"changes": P.detect_changes(t, lab, pm, clock.utc, check=False)}, given=given)
        return P.enqueue(t, store, "enqueue", spark.read.schema(S.CHANGE_ROWS).parquet(paths["changes"]), given)

    names = _PM_DETECT if kind == C.PM else _LAB_DETECT
    return _change(spark, root, (*names, "interfacemappinglog"), f"enqueue-{kind.lower()}", clock, out, publish, step)


def enqueue_pm_changes(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                       publish: str | None = None) -> DataFrame:
    return _enqueue(spark, root, C.PM, clock, out, publish)


def enqueue_lab_changes(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                        publish: str | None = None) -> DataFrame:
    return _enqueue(spark, root, C.LAB, clock, out, publish)


def pending_pm_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "interfacemappinglog", "users")
    return Q.pending_changes(t["interfacemappinglog"], t["users"], C.PM)


def pending_lab_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "interfacemappinglog", "users")
    return Q.pending_changes(t["interfacemappinglog"], t["users"], C.LAB)


def _pending_snapshot(spark: SparkSession, t: Tables, store: RunStore, kind: str) -> DataFrame:
    paths = store.run_phase("pending", lambda: {"pending": Q.pending_changes(t["interfacemappinglog"], t["users"], kind)},
                            given=(kind, t.paths()))
    return spark.read.parquet(paths["pending"])


def sync_provider_hl7ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root, "doctors", "interfacemappinglog", "users")
    store = _store(spark, "sync-hl7ids", out)
    pending = _pending_snapshot(spark, t, store, C.PM)
    paths = store.run_phase("sync", lambda: {"doctors": A.sync_provider_ids(t["doctors"], pending)}, given=t.paths())
    return spark.read.parquet(paths["doctors"])


def _apply_codes(spark: SparkSession, root: str, kind: str, out: str | None) -> dict[str, str]:
    codes = "pmcodes" if kind == C.PM else "labcodes"
    t = _tables(spark, root, codes, "interfacemappinglog", "users")
    store = _store(spark, f"apply-{codes}", out)
    pending = _pending_snapshot(spark, t, store, kind)
    inserted = _inserted(spark, t, store, pending, kind)
    return store.run_phase("apply", lambda: {codes: A.with_inserted(t[codes], pending, inserted, kind),
                                             "new_ids": A.new_code_ids(inserted, kind)}, given=t.paths())


def _inserted(spark: SparkSession, t: Tables, store: RunStore, pending: DataFrame, kind: str) -> DataFrame:
    codes, schema = ("pmcodes", S.PMCODES) if kind == C.PM else ("labcodes", S.LABCODES)
    paths = store.run_phase("inserts", lambda: {"inserted": A.code_inserts(t[codes], pending, kind)}, given=t.paths())
    return spark.read.schema(schema).parquet(paths["inserted"])


def apply_pm_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return spark.read.parquet(_apply_codes(spark, root, C.PM, out)["pmcodes"])


def apply_lab_codes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return spark.read.parquet(_apply_codes(spark, root, C.LAB, out)["labcodes"])


def new_pm_code_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return spark.read.parquet(_apply_codes(spark, root, C.PM, out)["new_ids"])


def new_lab_code_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return spark.read.parquet(_apply_codes(spark, root, C.LAB, out)["new_ids"])


def _audit(spark: SparkSession, root: str, kind: str, clock: Clock, out: str | None, publish: str | None) -> DataFrame:
    log, names = "interfacedashboardlogs", ("interfacemappinglog", "users")

    def batch(t: Tables, store: RunStore) -> str:
        pending = _pending_snapshot(spark, t, store, kind)
        return store.run_phase("audit", lambda: {"audit": A.audit_rows(pending, kind, clock.local)}, given=(kind, clock, t.paths()))["audit"]

    if publish:
        after = P.hand_on(spark, publish, root, (*names, log), _named(f"audit-{kind.lower()}", clock),
                          lambda t, store: t.append(log, batch(t, store)))
        path = after.paths()[log][-1]
    else:
        path = batch(_tables(spark, root, *names), _store(spark, f"audit-{kind.lower()}", out))
    return spark.read.schema(S.AUDIT).parquet(path)


def pm_audit_rows(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                  publish: str | None = None) -> DataFrame:
    """Audit rows an apply of pending PM changes appends; with ``publish`` they join the stored log, once."""
    return _audit(spark, root, C.PM, clock, out, publish)


def lab_audit_rows(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                   publish: str | None = None) -> DataFrame:
    return _audit(spark, root, C.LAB, clock, out, publish)


def _close(spark: SparkSession, root: str, kind: str, clock: Clock, close_updates: bool, out: str | None) -> DataFrame:
    codes = "pmcodes" if kind == C.PM else "labcodes"
    t = _tables(spark, root, codes, "interfacemappinglog", "users")
    store = _store(spark, f"close-{kind.lower()}", out)
    pending = _pending_snapshot(spark, t, store, kind)
    new_ids = A.new_code_ids(_inserted(spark, t, store, pending, kind), kind)
    paths = store.run_phase("close", lambda: {
        "interfacemappinglog": Q.close_queue(t["interfacemappinglog"], pending, new_ids, clock.utc, kind, close_updates)},
        given=(clock, close_updates, t.paths()))
    return spark.read.parquet(paths["interfacemappinglog"])


def close_pm_queue(spark: SparkSession, root: str, clock: Clock = Clock(), close_updates: bool = False,
                   out: str | None = None) -> DataFrame:
    return _close(spark, root, C.PM, clock, close_updates, out)


def close_lab_queue(spark: SparkSession, root: str, clock: Clock = Clock(), close_updates: bool = False,
                    out: str | None = None) -> DataFrame:
    return _close(spark, root, C.LAB, clock, close_updates, out)


# ------------------------------------------------------------------ whole jobs

def _named(job: str, clock: Clock) -> str:
    """A published job's name: run again for the same clock, it counts as a retry."""
    return f"{job}-{clock.local:%Y-%m-%dT%H%M%S}"


def _queue(spark: SparkSession, t: Tables) -> DataFrame:
    return spark.read.schema(S.QUEUE).parquet(*t.paths()["interfacemappinglog"])


def _change(spark: SparkSession, root: str, names: tuple[str, ...], job: str, clock: Clock, out: str | None,
            publish: str | None, step: Callable[[Tables, RunStore], Tables], visits: str | None = None) -> DataFrame:
    """Run a job that changes tables and return the queue it left.

    With ``publish`` it continues from what earlier jobs published in that folder and publishes there;
    the same job for the same clock then counts as a retry.  ``visits`` is the run folder of a
    ``visit_summary``, read instead of the encounters.
    """
    if visits:
        parts, inner = V.current_parts(RunStore(spark, visits), "visits"), step
        step = lambda t, store: inner(t.replace(visits=parts), store)
    if publish:
        return _queue(spark, P.hand_on(spark, publish, root, names, _named(job, clock), step))
    return _queue(spark, step(_tables(spark, root, *names), _store(spark, job, out)))


def load_all_interfaces(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                        publish: str | None = None, visits: str | None = None) -> DataFrame:
    """Master load of every selected Lab and PM interface into the change queue."""
    return _change(spark, root, (*_ALL, "interfacemappinglog"), "load-all", clock, out, publish,
                   lambda t, store: P.load_all(t, store, clock), visits)


def _run_name(job: str, run: C.Run) -> str:
    return f"{job}-{run.interface_id}-{run.start_date}-{run.end_date}"


def load_pm_interface(spark: SparkSession, root: str, run: C.Run = C.Run(3, 1, WINDOW_START, WINDOW_END),
                      clock: Clock = Clock(), out: str | None = None, publish: str | None = None, visits: str | None = None) -> DataFrame:
    return _change(spark, root, (*_PM_DETECT, "interfacemappinglog"), _run_name("load-pm", run), clock, out, publish,
                   lambda t, store: P.load_one(t, store, C.PM, run, clock), visits)


def load_lab_interface(spark: SparkSession, root: str, run: C.Run = C.Run(1, 1, WINDOW_START, WINDOW_END),
                       clock: Clock = Clock(), out: str | None = None, publish: str | None = None, visits: str | None = None) -> DataFrame:
    return _change(spark, root, (*_LAB_DETECT, "interfacemappinglog"), _run_name("load-lab", run), clock, out, publish,
                   lambda t, store: P.load_one(t, store, C.LAB, run, clock), visits)


def load_requested_runs(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                        publish: str | None = None, visits: str | None = None) -> DataFrame:
    """Every interface run that staff requested, each with its own encounter window, in order of the requests."""
    return _change(spark, root, (*_ALL, "interfacemappinglog", "runrequests"), "load-requested", clock, out, publish,
                   lambda t, store: P.load_requested(t, store, clock), visits)


def load_with_rules_and_quarantine(spark: SparkSession, root: str, clock: Clock = Clock(), rules: C.InterfaceRules = C.ALL_RULES,
                                   out: str | None = None, publish: str | None = None, visits: str | None = None) -> DataFrame:
    """Load all requested runs under rules for any interface; candidates that would block a load are set aside."""
    return _change(spark, root, (*_ALL, "interfacemappinglog", "runrequests"), "load-with-rules", clock, out, publish,
                   lambda t, store: P.load_requested(t, store, clock, rules, set_aside=True), visits)


def apply_pm_changes(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                     publish: str | None = None) -> DataFrame:
    names = ("interfacemappinglog", "users", "doctors", "pmcodes", "interfacedashboardlogs")
    return _change(spark, root, names, "apply-pm", clock, out, publish,
                   lambda t, store: P.apply_kind(t, store, C.PM, clock))


def apply_lab_changes(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                      publish: str | None = None) -> DataFrame:
    names = ("interfacemappinglog", "users", "labcodes", "interfacedashboardlogs")
    return _change(spark, root, names, "apply-lab", clock, out, publish,
                   lambda t, store: P.apply_kind(t, store, C.LAB, clock))


def apply_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Code rows that applying all pending changes would insert or overwrite; no table is written."""
    t = _tables(spark, root, "interfacemappinglog", "pmcodes", "labcodes")
    planned = [A.planned_writes(t[codes], t["interfacemappinglog"].filter(Q.is_pending(kind)), kind)
               for kind, codes in ((C.PM, "pmcodes"), (C.LAB, "labcodes"))]
    return planned[0].unionByName(planned[1])


def scheduled_operation(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 1),
                        last: dt.date = dt.date(2026, 12, 1), every_months: int = 2, out: str | None = None) -> DataFrame:
    """Loads and applies as separate jobs on a schedule, each on what the one before published; returns the audit log.

    Running it again with the same ``out`` continues after the last published job.
    """
    folder = _store(spark, "scheduled", out).root
    for day in P.month_starts(first, last)[::every_months]:
        for job in (load_all_interfaces, apply_lab_changes, apply_pm_changes):
            job(spark, root, Clock.for_day(day), publish=folder)
    return _tables(spark, folder, "interfacedashboardlogs")["interfacedashboardlogs"]


def reconcile_cycle(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                    publish: str | None = None, visits: str | None = None) -> DataFrame:
    """Master load, then applies of Lab and PM changes, each on what the step before left."""
    return _change(spark, root, (*_ALL, "interfacemappinglog", "interfacedashboardlogs"), "cycle", clock, out, publish,
                   lambda t, store: P.reconcile_cycle(t, store, clock), visits)


def clean_up_queue(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                   publish: str | None = None) -> DataFrame:
    """Withdraw pending changes that are outdated or queued twice; they are written with the reason."""
    return _change(spark, root, (*_ALL, "interfacemappinglog"), "clean-up", clock, out, publish,
                   lambda t, store: P.clean_up(t, store, clock))


def backfill_monthly_loads(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 1),
                           last: dt.date = dt.date(2026, 12, 1), out: str | None = None,
                           publish: str | None = None) -> DataFrame:
    """Master loads on the first day of every month from ``first`` to ``last``, each on the queue the one before left."""
    return _change(spark, root, (*_ALL, "interfacemappinglog"), f"backfill-{first}", Clock.for_day(last), out, publish,
                   lambda t, store: P.backfill(t, store, P.month_starts(first, last)))


def go_live(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 1), start: dt.date = dt.date(2026, 6, 15),
            last: dt.date = dt.date(2026, 12, 15), out: str | None = None) -> DataFrame:
    """Take the automation into operation and return the code mappings that this leaves.

    Encounters are landed, everyone seen since ``first`` is queued, and monthly cycles run from ``start`` to ``last``: all
    separate jobs, each on the tables that those before it published.  The same ``out`` continues after the last one.
    """
    folder = _store(spark, "go-live", out).root
    ingest_encounters(spark, root, publish=folder)
    backfill_monthly_loads(spark, root, first, start.replace(day=1), publish=folder)
    for month in P.month_starts(start, last):
        reconcile_cycle(spark, root, Clock.for_day(month.replace(day=start.day)), publish=folder)
    return current_mappings(spark, folder)


def converge_reconciliation(spark: SparkSession, root: str, rounds: int = 3, clock: Clock = Clock(),
                            out: str | None = None) -> DataFrame:
    t = _tables(spark, root, *_ALL, "interfacemappinglog", "interfacedashboardlogs")
    return P.converge(t, _store(spark, "converge", out), rounds, clock)[1]


# ------------------------------------------------------------------ reports

def current_mappings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "pmcodes", "labcodes")
    return Rp.current_mappings(t["pmcodes"], t["labcodes"])


def duplicate_code_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "pmcodes", "labcodes")
    return Rp.duplicate_code_versions(t["pmcodes"], t["labcodes"])


def orphan_code_mappings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "pmcodes", "labcodes", "doctors")
    return Rp.orphan_code_mappings(t["pmcodes"], t["labcodes"], t["doctors"])


def npi_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Rp.npi_quality_report(_tables(spark, root, "doctors")["doctors"])


def shared_npi_providers(spark: SparkSession, root: str) -> DataFrame:
    return Rp.shared_npi_providers(_tables(spark, root, "doctors")["doctors"])


def queue_backlog(spark: SparkSession, root: str) -> DataFrame:
    return Rp.queue_backlog(_tables(spark, root, "interfacemappinglog")["interfacemappinglog"])


def duplicate_pending_rows(spark: SparkSession, root: str) -> DataFrame:
    return Rp.duplicate_pending_rows(_tables(spark, root, "interfacemappinglog")["interfacemappinglog"])


def stale_pending_changes(spark: SparkSession, root: str, clock: Clock = Clock()) -> DataFrame:
    t = _tables(spark, root, *_ALL, "interfacemappinglog")
    sel = P.select_all(t, clock.as_of)
    preview = P.detect_changes(t, sel.lab, sel.pm, clock.utc, check=False)
    return Rp.stale_pending_changes(t["interfacemappinglog"], preview, sel.lab, sel.pm)


def queue_audit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "interfacemappinglog", "interfacedashboardlogs")
    return Rp.queue_audit_mismatch(t["interfacemappinglog"], t["interfacedashboardlogs"])


def queue_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """How the queue evolved, from its rows and the live and archived audit log."""
    t = _tables(spark, root, "interfacemappinglog", "interfacedashboardlogs", "interfacedashboardlogs_archive")
    return Rp.queue_history(t["interfacemappinglog"],
                            t["interfacedashboardlogs"].unionByName(t["interfacedashboardlogs_archive"]))


def visits_by_code_state(spark: SparkSession, root: str) -> DataFrame:
    """What late mappings cost: visits held before a provider's code was pushed, under a wrong one and under the right one."""
    t = _tables(spark, root, "enc", "doctors", "interfacedashboardlogs", "interfacedashboardlogs_archive")
    audit = t["interfacedashboardlogs"].unionByName(t["interfacedashboardlogs_archive"])
    return Rp.visits_by_code_state(t["enc"], audit, t["doctors"])


def latest_audit_per_provider(spark: SparkSession, root: str) -> DataFrame:
    return Rp.latest_audit_per_provider(_tables(spark, root, "interfacedashboardlogs")["interfacedashboardlogs"])


def repeat_change_churn(spark: SparkSession, root: str) -> DataFrame:
    return Rp.repeat_change_churn(_tables(spark, root, "interfacedashboardlogs")["interfacedashboardlogs"])


def orphan_encounters(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "enc", "doctors")
    return Rp.orphan_encounters(t["enc"], t["doctors"])


def approx_active_providers_per_facility(spark: SparkSession, root: str, start: dt.date = WINDOW_START,
                                         end: dt.date = WINDOW_END) -> DataFrame:
    return Rp.approx_active_providers_per_facility(_tables(spark, root, "enc")["enc"], start, end)


def mapping_coverage_by_interface(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "doctors", "users", "grouppermissions", "pmlist", "lablist", "pmcodes", "labcodes")
    return Rp.mapping_coverage(_providers(t), t["pmcodes"], t["labcodes"], _lab_runs(t, as_of), _pm_runs(t, as_of))


def facility_config_gaps(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, "edi_facilities", "pmcodes", "pmlist", "lablist", "labinterfaceinfo")
    return Rp.facility_config_gaps(t["edi_facilities"], t["pmcodes"], t["labinterfaceinfo"], t["lablist"],
                                   _lab_runs(t, as_of), _pm_runs(t, as_of))


def blocked_by_facility(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, *_ALL)
    lab, pm = _lab_runs(t, as_of), _pm_runs(t, as_of)
    activity = D.encounter_activity_by_run(t["enc"], lab, pm, t["doctors"])
    return Rp.blocked_by_facility(_providers(t), t, activity, lab, pm)


def load_blockers(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _tables(spark, root, *_ALL)
    lab, pm = _lab_runs(t, as_of), _pm_runs(t, as_of)
    activity = D.encounter_activity_by_run(t["enc"], lab, pm, t["doctors"])
    return Rp.load_blockers(P.pm_candidates(t, pm, activity.filter(F.col("mapping_type") == C.PM)),
                            P.lab_candidates(t, lab, activity.filter(F.col("mapping_type") == C.LAB)))


# ------------------------------------------------------------------ landing

def ingest_encounters(spark: SparkSession, root: str, out: str | None = None, publish: str | None = None) -> DataFrame:
    """Land the raw encounter files as a clean table partitioned by visit date, quarantining unusable rows.

    With ``publish`` later jobs on that folder read the clean table.
    """
    def land(t: Tables, store: RunStore) -> Tables:
        I.ingest_encounters(spark, t.paths()["enc"], f"{store.root}/encounters", f"{store.root}/quarantine")
        return t.replace(enc=f"{store.root}/encounters")

    if publish:
        landed = P.hand_on(spark, publish, root, ("enc",), "ingest", land)
    else:
        landed = land(Tables(spark, {"enc": [table_path(spark, root, "enc")]}), _store(spark, "ingest-enc", out))
    return landed["enc"].select(*S.ENC.fieldNames())
