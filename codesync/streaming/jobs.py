"""Streaming jobs.  Each runs its query until the available input is processed (``availableNow``).

Progress and aggregation state live in the query's checkpoint inside the run folder; every
micro-batch publishes its outputs once (see ``foreach_epoch``), so a job restarted with the
same run folder resumes from the last committed batch without losing or repeating rows.
In production the same queries run with a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codesync import config as C
from codesync.config import Clock
from codesync.plans import detect as D
from codesync.plans import pipeline as P
from codesync.plans import queue as Q
from codesync.plans import requests as Rq
from codesync.plans import runs as R
from codesync.sources import schemas as S
from codesync.sources.snapshots import RunStore
from codesync.sources.tables import Tables
from codesync.streaming import applying as Ap
from codesync.streaming import sources as St
from codesync.streaming import visits as V
from codesync.streaming.activity import activity_updates, qualifying_stream

PROVIDER_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("interfacetype", T.IntegerType()),
                                T.StructField("interfaceid", T.LongType()), T.StructField("keyfield", T.LongType()),
                                T.StructField("changes", T.LongType())])


#: Days on which a provider was seen at home, and changes with the request that found them.
DAYS = T.StructType([T.StructField("doctorid", T.LongType()), T.StructField("facilityid", T.LongType()), T.StructField("day", T.DateType())])
FOUND = T.StructType([*S.CHANGE_ROWS, T.StructField("requestid", T.LongType())])
#: The day after a window's last one must be a date too.
LAST_DAY = dt.date.max - dt.timedelta(days=1)


def _store(spark: SparkSession, job: str, out: str | None) -> RunStore:
    return RunStore(spark, out) if out else RunStore.fresh(spark, job)


def _start(df: DataFrame, store: RunStore, name: str, write, mode: str = "update"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", f"{store.root}/_checkpoint-{name}")
            .foreachBatch(write).trigger(availableNow=True).start())


def encounter_activity_stream(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 5, 15),
                              end: dt.date = dt.date(2026, 7, 15), out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Earliest qualifying, non-late encounter per (doctorid, facilityid), maintained from the encounter stream."""
    store = _store(spark, "activity-stream", out)
    enc = St.read_stream(spark, root, "enc", S.ENC, max_files_per_trigger)
    updates = activity_updates(enc, start, end)
    St.run_to_end(_start(updates, store, "activity", St.foreach_epoch(store, lambda b, e: {"activity": b})))
    rows = St.read_epochs(store, "activity", updates.schema)
    return St.latest_by_epoch(rows, ["doctorid", "facilityid"])


def visit_summary(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits by provider, facility and day, brought up to date with the encounter files that are new since the last run.

    Loads take the run folder as ``visits`` and then read this summary instead of all encounters.
    """
    store = _store(spark, "visits", out)
    enc = St.read_stream(spark, root, "enc", S.ENC, max_files_per_trigger)
    write = St.foreach_epoch(store, lambda batch, epoch_id: V.add_visits(store, batch, epoch_id))
    St.run_to_end(_start(enc, store, "visits", write, mode="append"))
    return V.read_summary(store)


_BOTH = ("doctors", "users", "grouppermissions", "edi_facilities", "interfacemappinglog")
_OF_KIND = {C.PM: ("pmlist", "pmcodes"), C.LAB: ("lablist", "labinterfaceinfo", "labcodes")}
MERGED = "queue-"


def _watch(spark: SparkSession, root: str, tables: Tables, store: RunStore, runs: DataFrame, clock: Clock,
           max_files_per_trigger: int | None) -> DataFrame:
    """Detect changes for ``runs`` as encounters arrive, merge them into the queue and return them, each once.

    ``runs`` are accepted ones (mapping_type, interface_id, start_date, end_date, requestid), any number and with any
    windows.  The state holds each day on which a provider was seen at home, once, whatever runs cover it.  Micro-batches
    write the new days and the changes they bring; one merge at the end takes all of them to the queue.
    """
    lab, pm = (P.interfaces_of(runs, kind) for kind in (C.LAB, C.PM))
    asked = runs.filter("start_date <= end_date").agg(F.min("start_date"), F.max("end_date")).first()
    first, last = asked if asked[0] else Rq.NO_DAYS
    enc = St.read_stream(spark, root, "enc", S.ENC, max_files_per_trigger)
    days = D.at_home(qualifying_stream(enc, first, min(last, LAST_DAY)), tables["doctors"]).dropDuplicates(list(DAYS.fieldNames()))

    def build(batch: DataFrame, epoch_id: int):
        seen = batch.agg(F.min("day"), F.max("day")).first()
        found = Rq.first_request(Rq.windows_of(runs, *(seen if seen[0] else Rq.NO_DAYS)), batch)
        changes = P.detect_changes(tables, lab, pm, clock.utc, False, C.DEFAULT_RULES, found, ("requestid",))
        return {"days": batch.select(*DAYS.fieldNames()),
                "changes": changes if lab.ids or pm.ids else changes.withColumn("requestid", F.lit(None).cast("long"))}

    St.run_to_end(_start(days, store, "days", St.foreach_epoch(store, build), mode="append"))
    _merge_found(spark, tables, store)
    return _once(St.read_epochs(store, "changes", FOUND))


def _once(found: DataFrame) -> DataFrame:
    """Each change once, with the earliest request that found it, though several micro-batches did."""
    cols = ["requestid", *S.CHANGE_COLUMNS]
    first = found.groupBy("mapping_type", "pmlist_id", "lablist_id", "doctorid").agg(F.min(F.struct(*cols)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def _merge_found(spark: SparkSession, tables: Tables, store: RunStore) -> None:
    """Take the changes of all micro-batches since the last merge to the queue; a restart merges none twice."""
    merged, new = St.since_merge(store, MERGED)
    if new:
        found = spark.read.schema(FOUND).parquet(*[store.table_paths(n)["changes"] for n in new])
        queue = store.read(merged, "interfacemappinglog", S.QUEUE) if merged else tables["interfacemappinglog"]
        store.run_phase(f"{MERGED}{St.epoch_of(new[-1]):010d}", lambda: {
            "interfacemappinglog": Q.enqueue(queue, _once(found), ("requestid", "_rank", "_iface", "doctorid"))})


def _change_stream(spark: SparkSession, root: str, kind: str, clock: Clock, out: str | None,
                   max_files_per_trigger: int | None) -> DataFrame:
    tables = Tables.at(spark, root, [*_BOTH, *_OF_KIND[kind]])
    runs = R.select_pm_runs(tables["pmlist"], clock.as_of) if kind == C.PM else R.select_lab_runs(tables["lablist"], clock.as_of)
    runs = runs.select(F.lit(kind).alias("mapping_type"), "interface_id", "start_date", "end_date", F.lit(0).cast("long").alias("requestid"))
    store = _store(spark, f"{kind.lower()}-detect-stream", out)
    return _watch(spark, root, tables, store, runs, clock, max_files_per_trigger).drop("requestid")


def watch_requested_runs(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Providers that requested runs find as encounters arrive: the change for each, how many runs find it and the first.

    Every run keeps its own encounter window; rejected ones are written with their reason.
    """
    tables = Tables.at(spark, root, [*_BOTH, *_OF_KIND[C.PM], *_OF_KIND[C.LAB], "runrequests"])
    store = _store(spark, "watch-requested", out)

    def checked():
        runs = Rq.check_requests(tables["runrequests"], tables["lablist"], tables["pmlist"], clock.as_of)
        return {"runs": runs, "rejected_runs": R.rejected(runs)}

    runs = spark.read.parquet(store.run_phase("runs", checked, given=(clock, tables.paths()))["runs"]).filter("accepted")
    changes = _watch(spark, root, tables, store, runs, clock, max_files_per_trigger)
    found = changes.select(
        "mapping_type", F.coalesce("pmlist_id", "lablist_id").alias("interface_id"), "doctorid", "action_type",
        F.col("edi_facilities_id").alias("facility_id"), F.coalesce("pmcodes_id", "labcodes_id").alias("code_id"),
        F.coalesce("pmcodes_externalcode", "labcodes_code").alias("code"), F.col("requestid").alias("first_requestid"))
    days = St.read_epochs(store, "days", DAYS).drop("_epoch")
    seen = days.agg(F.min("day"), F.max("day")).first()
    key = ["mapping_type", "interface_id", "doctorid"]
    runs = Rq.runs_that_find(Rq.windows_of(runs, *(seen if seen[0] else Rq.NO_DAYS)),
                             found.select(*key, F.col("facility_id").alias("facilityid")), days).select(*key, "runs")
    return found.join(runs, key).select(*key, "action_type", "facility_id", "code_id", "code", "runs", "first_requestid")


def pm_change_detection_stream(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """PM change rows detected continuously as encounters arrive; each batch is merged into the queue."""
    return _change_stream(spark, root, C.PM, clock, out, max_files_per_trigger)


def lab_change_detection_stream(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lab change rows detected continuously as encounters arrive; each batch is merged into the queue."""
    return _change_stream(spark, root, C.LAB, clock, out, max_files_per_trigger)


def audit_daily_counts_stream(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes and distinct providers per day and interface, maintained from the audit-log stream."""
    store = _store(spark, "audit-stream", out)
    audit = St.read_stream(spark, root, "interfacedashboardlogs", S.AUDIT, max_files_per_trigger)
    # One state row for each provider of a day and interface, so that none grows with the log.
    counts = (audit.filter(F.col("updateddatetime").isNotNull())
              .groupBy(F.to_date("updateddatetime").alias("day"), "interfacetype", "interfaceid", "keyfield")
              .agg(F.count(F.lit(1)).alias("changes")))
    St.run_to_end(_start(counts, store, "audit", St.foreach_epoch(store, lambda b, e: {"counts": b})))
    keys = ["day", "interfacetype", "interfaceid"]
    newest = St.latest_by_epoch(St.read_epochs(store, "counts", PROVIDER_COUNTS), [*keys, "keyfield"])
    return newest.groupBy(*keys).agg(F.sum("changes").alias("changes"), F.count("keyfield").alias("providers"))


def queue_apply_stream(spark: SparkSession, root: str, clock: Clock = Clock(), out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply queue rows as they arrive: each batch's pending Lab then PM rows insert or overwrite codes.

    Micro-batches write only their own changes, with audit rows; one merge at the end takes them to the code tables and
    the providers (see ``applying``).  Returns each queue row as the stream left it (applied rows closed, others
    unchanged).
    """
    store = _store(spark, "apply-stream", out)
    tables = Tables.at(spark, root, ["users", "doctors", "pmcodes", "labcodes"])
    queue = St.read_stream(spark, root, "interfacemappinglog", S.QUEUE, max_files_per_trigger)
    write = St.foreach_epoch(store, lambda batch, epoch_id: Ap.apply_batch(tables, store, batch, clock))
    St.run_to_end(_start(queue, store, "apply", write, mode="append"))
    Ap.merge_batches(tables, store)
    return St.read_epochs(store, "interfacemappinglog", S.QUEUE).drop("_epoch")
