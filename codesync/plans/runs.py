"""Which interfaces a load processes, with their encounter windows, and the checks on requested runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.strings import eq_text, like_ci
from codesync.sources.schemas import RUNS


def _window(registry_ids: DataFrame, as_of: dt.date | Column) -> DataFrame:
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return registry_ids.select(
        F.col("id").alias("interface_id"),
        F.lit(C.MATCH_METHOD).cast("int").alias("match_method"),
        F.add_months(day, -C.WINDOW_MONTHS).alias("start_date"),
        F.add_months(day, C.WINDOW_MONTHS).alias("end_date"),
        *([F.col("as_of")] if "as_of" in registry_ids.columns else []),
    )


def select_pm_runs(pmlist: DataFrame, as_of: dt.date | Column, name: str = C.PM_INTERFACE_NAME) -> DataFrame:
    """Non-deleted PM interfaces named ``name`` (ignoring case and trailing spaces), window as_of ± 1 month."""
    return _window(pmlist.filter((F.col("deleteflag") == 0) & eq_text("name", name)), as_of)


def select_lab_runs(lablist: DataFrame, as_of: dt.date | Column, pattern: str = C.LAB_INTERFACE_PATTERN) -> DataFrame:
    """Non-deleted lab interfaces whose name is LIKE ``pattern`` ignoring case, window as_of ± 1 month."""
    return _window(lablist.filter((F.col("deleteflag") == 0) & like_ci("name", pattern)), as_of)


def runs_frame(spark: SparkSession, runs: list[C.Run]) -> DataFrame:
    """A runs table from explicit requests."""
    return spark.createDataFrame([(r.interface_id, r.match_method, r.start_date, r.end_date) for r in runs], RUNS)


def validate_runs(runs: DataFrame, registry: DataFrame, kind: str, today: dt.date | Column | None = None) -> DataFrame:
    """Check requested runs; one row per request (repeats kept) with ``accepted`` and the first failing ``reason``.

    Checks in order: the id is present; for PM only, the start date is present and not after
    ``today``; the id names a non-deleted registry row; the match method is 1.  The end date is
    never checked, so a NULL or inverted window is accepted and later finds no encounters.
    """
    known = registry.filter(F.col("deleteflag") == 0).select(F.col("id").alias("_known")).distinct()
    j = runs.join(known, runs["interface_id"] == F.col("_known"), "left")
    reason = F.when(F.col("interface_id").isNull(), F.lit("no_interface"))
    if kind == C.PM:
        if today is None:
            raise ValueError("PM runs are validated against today's date")
        day = today if isinstance(today, Column) else F.lit(today)
        reason = reason.when(F.col("start_date").isNull() | (F.col("start_date") > day), F.lit("bad_start"))
    reason = (reason.when(F.col("_known").isNull(), F.lit("unknown_interface"))
              .when(F.col("match_method").isNull() | (F.col("match_method") != C.MATCH_METHOD), F.lit("bad_method")))
    return j.select(*[F.col(c) for c in runs.columns], reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("accepted")).select("interface_id", "match_method", "start_date", "end_date")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted"))


def for_days(registry: DataFrame, days: list[dt.date]) -> DataFrame:
    """Registry rows repeated once per as_of day (column ``as_of``), to select runs for many days at once."""
    return registry.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in days])))
