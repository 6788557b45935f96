"""Encounter activity kept up to date as encounter rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesync.functions.dates import day_of
from codesync.functions.predicates import encounter_days, qualifying_encounter

LATE_AFTER_DAYS = 30


def not_late(days: int = LATE_AFTER_DAYS) -> Column:
    """False for rows recorded more than ``days`` after their date (rows without a record time are kept)."""
    return ~F.coalesce(F.col("entered_at") > F.col("date") + F.make_dt_interval(F.lit(days)), F.lit(False))


def qualifying_stream(enc: DataFrame, start: dt.date, end: dt.date, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Qualifying, non-late encounter rows in [start, end] as (doctorid, facilityid, day)."""
    return (enc.filter(encounter_days(enc, start, end) & qualifying_encounter() & not_late(late_days))
            .select("doctorid", "facilityid", day_of("date").alias("day")))


def activity_updates(enc_stream: DataFrame, start: dt.date | None, end: dt.date | None,
                     late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Streaming ``min`` of the qualifying day per (doctorid, facilityid), kept in the state store.

    Run in update mode, each micro-batch emits the keys whose earliest date changed.  The state
    holds one row per (provider, facility) seen in the window, so it is bounded by that pair
    count, not by the number of encounters; replayed rows cannot change a minimum.
    """
    if start is None or end is None or start > end:
        enc_stream = enc_stream.filter(F.lit(False))
        start = end = dt.date(1970, 1, 1)
    rows = qualifying_stream(enc_stream, start, end, late_days)
    return rows.groupBy("doctorid", "facilityid").agg(F.min("day").alias("first_date"))
