"""Loads that staff requested: checking them, and finding the first one that covers each provider's visit.

Any number of requests is accepted.  Interfaces come from small registries, so requests are first
reduced to the earliest one per interface and day; that table is bounded by interfaces times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesync import config as C
from codesync.plans import detect as D
from codesync.plans import runs as R


#: A span without any day.
NO_DAYS = dt.date(1970, 1, 2), dt.date(1970, 1, 1)


def check_requests(requests: DataFrame, lablist: DataFrame, pmlist: DataFrame, today: dt.date) -> DataFrame:
    """Every request with its ``mapping_type``, whether it is accepted, and the first reason against it."""
    kind = (F.when(F.col("interfacetype") == C.AUDIT_TYPE[C.PM], C.PM)
            .when(F.col("interfacetype") == C.AUDIT_TYPE[C.LAB], C.LAB))
    runs = requests.select("requestid", kind.alias("mapping_type"), F.col("interfaceid").alias("interface_id"),
                           "match_method", "start_date", "end_date")
    untyped = runs.filter(F.col("mapping_type").isNull()).select(
        "*", F.lit(False).alias("accepted"), F.lit("unknown_type").alias("reason"))
    return (R.validate_runs(runs.filter(F.col("mapping_type") == C.LAB), lablist, C.LAB)
            .unionByName(R.validate_runs(runs.filter(F.col("mapping_type") == C.PM), pmlist, C.PM, today))
            .unionByName(untyped))


def windows_of(accepted: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Usable windows of accepted runs, cut to the days from ``first`` to ``last``: how many share one, and the earliest."""
    start = F.greatest("start_date", F.lit(first)) if first else F.col("start_date")
    end = F.least("end_date", F.lit(last)) if last else F.col("end_date")
    usable = accepted.filter("start_date <= end_date")  # greatest and least would skip a missing date
    return (usable.select("mapping_type", "interface_id", start.alias("start_date"), end.alias("end_date"), "requestid")
            .filter("start_date <= end_date").groupBy("mapping_type", "interface_id", "start_date", "end_date")
            .agg(F.min("requestid").alias("requestid"), F.count(F.lit(1)).alias("runs")))


def _on_days(windows: DataFrame) -> DataFrame:
    return windows.withColumn("day", F.explode(F.sequence("start_date", "end_date")))


def first_request(windows: DataFrame, visits: DataFrame) -> DataFrame:
    """Earliest request per (mapping_type, interface_id, doctorid, facilityid) whose window holds one of the ``visits``."""
    by_day = _on_days(windows).groupBy("mapping_type", "interface_id", "day").agg(F.min("requestid").alias("requestid"))
    return (visits.join(by_day, "day").groupBy("mapping_type", "interface_id", "doctorid", "facilityid")
            .agg(F.min("requestid").alias("requestid")))


def span_of(accepted: DataFrame, enc: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day that both a window and an encounter can have."""
    asked = accepted.filter("start_date <= end_date").agg(F.min("start_date"), F.max("end_date")).first()
    day = F.col("visit_date") if "visits" in enc.columns else F.to_date("date")
    held = enc.agg(F.min(day), F.max(day)).first()
    return NO_DAYS if None in (*asked, *held) else (max(asked[0], held[0]), min(asked[1], held[1]))


def first_request_at_home(accepted: DataFrame, enc: DataFrame, doctors: DataFrame) -> DataFrame:
    """Earliest request per (mapping_type, interface_id, doctorid, facilityid) whose window holds a visit at home."""
    lo, hi = span_of(accepted, enc)
    return first_request(windows_of(accepted, lo, hi), D.at_home(D.qualifying_days(enc, lo, hi).distinct(), doctors))


def runs_that_find(windows: DataFrame, found: DataFrame, visits: DataFrame) -> DataFrame:
    """For each (mapping_type, interface_id, doctorid, facilityid) in ``found``: how many runs hold one of its visits.

    ``visits`` are distinct (doctorid, facilityid, day).  Each run is counted on the first visit in its window: those
    holding a day, less those that hold the visit before as well.  Both come from tables by calendar day, so no
    provider is compared with every run.
    """
    key = ["mapping_type", "interface_id", "day"]
    starts = _on_days(windows).groupBy(*key, "start_date").agg(F.sum("runs").alias("runs"))
    by_start = Window.partitionBy(*key).orderBy("start_date")
    # Runs on ``day`` that started by ``before``, for every day ``before`` from the first start on.
    until = F.coalesce(F.date_sub(F.lead("start_date").over(by_start), 1), F.col("day"))
    started = starts.withColumn("until", until).withColumn("earlier", F.sum("runs").over(by_start)).select(
        *key, F.explode(F.sequence("start_date", "until")).alias("before"), "earlier")
    on_day = starts.groupBy(*key).agg(F.sum("runs").alias("runs"))
    provider = ["doctorid", "facilityid"]
    days = visits.withColumn("before", F.lag("day").over(Window.partitionBy(*provider).orderBy("day")))
    return (found.join(days, provider).join(on_day, key).join(started, [*key, "before"], "left")
            .groupBy("mapping_type", "interface_id", *provider).agg(F.sum(F.col("runs") - F.coalesce("earlier", F.lit(0))).alias("runs")))
