"""Detection: which providers need a mapping inserted or corrected on which interface.

PM and Lab share the same shape: facility readiness, provider mapping status, encounter
activity at the provider's home office, candidates, and queue-shaped change rows.  Every
intermediate carries ``interface_id`` so one plan serves all selected interfaces at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.dates import day_of, ntz
from codesync.functions.predicates import (
    active_office, active_provider_user, encounter_days, qualifying_encounter, usable_npi, well_formed_npi,
)
from codesync.functions.strings import approx_eq, blank_to_null, eq_text, norm, trimmed, truncate
from codesync.operators.conform import Rule, conform
from codesync.operators.latest import latest_per_key
from codesync.operators.merge import delete_where
from codesync.plans.runset import RunSet
from codesync.sources.schemas import CHANGE_ROWS


# ---------------------------------------------------------------- facilities

def active_offices(facilities: DataFrame) -> DataFrame:
    return facilities.filter(active_office()).select(
        F.col("id").alias("facility_id"), F.col("code").alias("facility_code"), F.col("hl7id").alias("_fac_hl7id"))


def current_pm_mappings(pmcodes: DataFrame, runs: RunSet, flag: str) -> DataFrame:
    """Newest pmcodes row per (interface, item) among rows with the given flag, for the selected interfaces."""
    rows = pmcodes.filter(runs.id_filter("pmid") & eq_text("flag", flag)).select(
        "id", "pmid", "itemid", "ecwcode", "externalcode")
    return latest_per_key(rows, ["pmid", "itemid"], "id")


def current_lab_codes(labcodes: DataFrame, runs: RunSet, flag: str = "D") -> DataFrame:
    rows = labcodes.filter(runs.id_filter("labid") & eq_text("flag", flag)).select("labcodes_id", "labid", "itemid", "code")
    return latest_per_key(rows, ["labid", "itemid"], "labcodes_id")


def pm_facility_status(facilities: DataFrame, pmcodes: DataFrame, runs: RunSet) -> DataFrame:
    """Per run, each active office that has a current facility mapping, and whether it is correct.

    Correct means the office code equals both the mapping's external code and the office's
    hl7id (ignoring case and trailing spaces).  Blank hl7id and external code are shown as NULL.
    """
    maps = current_pm_mappings(pmcodes, runs, "F")
    j = maps.join(active_offices(facilities), F.col("itemid") == F.col("facility_id"))
    correct = F.coalesce(approx_eq("facility_code", "externalcode") & approx_eq("facility_code", "_fac_hl7id"), F.lit(False))
    return j.select(
        F.col("pmid").alias("interface_id"), "facility_id", "facility_code",
        blank_to_null("_fac_hl7id").alias("hl7id"), blank_to_null("externalcode").alias("external_code"),
        F.col("id").alias("pmcodes_id"), correct.cast("int").alias("is_correct"),
    )


def lab_links(labinterfaceinfo: DataFrame, lablist: DataFrame, runs: RunSet) -> DataFrame:
    """Distinct (facility, lab) links to non-deleted labs among the selected ones."""
    live = lablist.filter(F.col("deleteflag") == 0).select(F.col("id").alias("labid"))
    return (labinterfaceinfo.filter(runs.id_filter("labid"))
            .join(live, "labid", "left_semi").select("facilityid", "labid").distinct())


def lab_facility_status(facilities: DataFrame, labinterfaceinfo: DataFrame, lablist: DataFrame, runs: RunSet) -> DataFrame:
    """Per run, every active office and whether it sends to that (non-deleted) lab."""
    offices = runs.for_each_run(active_offices(facilities))
    links = lab_links(labinterfaceinfo, lablist, runs).withColumn("_linked", F.lit(1))
    j = offices.join(links, (F.col("facility_id") == F.col("facilityid")) & (F.col("interface_id") == F.col("labid")), "left")
    return j.select("interface_id", "facility_id", "facility_code", blank_to_null("_fac_hl7id").alias("hl7id"),
                    F.coalesce(F.col("_linked"), F.lit(0)).cast("int").alias("is_linked"))


# ----------------------------------------------------------------- providers

def eligible_providers(doctors: DataFrame, users: DataFrame, grouppermissions: DataFrame,
                       excluded_group: int = C.EXCLUDED_GROUP) -> DataFrame:
    """Active provider users with a home facility and a well-formed NPI, outside the excluded group."""
    active = users.filter(active_provider_user()).select(F.col("uid"), "ulname", "ufname")
    d = doctors.filter(F.col("facilityid").isNotNull() & (F.col("facilityid") != 0) & well_formed_npi("npi"))
    excluded = grouppermissions.filter((F.col("groupid") == excluded_group) & F.col("userid").isNotNull()).select("userid")
    return (d.join(active, F.col("doctorid") == F.col("uid"))
            .join(excluded, F.col("doctorid") == F.col("userid"), "left_anti")
            .select("doctorid", "facilityid", "npi", "hl7id", "speciality", "ulname", "ufname"))


def pm_status(base: DataFrame, maps: DataFrame) -> DataFrame:
    """Attach the current provider mapping to (interface_id, provider) rows and decide whether it is correct."""
    j = base.join(maps, (F.col("interface_id") == F.col("pmid")) & (F.col("doctorid") == F.col("itemid")), "left")
    correct = (approx_eq("externalcode", "hl7id") & approx_eq("externalcode", "npi") & usable_npi("npi"))
    return j.select(
        *[F.col(c) for c in base.columns], F.col("id").alias("pmcodes_id"), "ecwcode", "externalcode",
        F.col("ecwcode").isNotNull().cast("int").alias("has_existing"),
        F.coalesce(correct, F.lit(False)).cast("int").alias("is_correct"),
    )


def lab_status(base: DataFrame, maps: DataFrame) -> DataFrame:
    j = base.join(maps, (F.col("interface_id") == F.col("labid")) & (F.col("doctorid") == F.col("itemid")), "left")
    correct = approx_eq("code", "npi") & usable_npi("npi")
    return j.select(
        *[F.col(c) for c in base.columns], "labcodes_id", "code",
        F.col("labcodes_id").isNotNull().cast("int").alias("has_existing"),
        F.coalesce(correct, F.lit(False)).cast("int").alias("is_correct"),
    )


_PROVIDER_COLS = ["doctorid", "facilityid", "npi", "hl7id", "speciality"]


def pm_provider_status(providers: DataFrame, pmcodes: DataFrame, runs: RunSet) -> DataFrame:
    """Per run and eligible provider: the current provider mapping and whether it is correct."""
    base = runs.for_each_run(providers.select(*_PROVIDER_COLS)).select("interface_id", *_PROVIDER_COLS)
    return pm_status(base, current_pm_mappings(pmcodes, runs, "D"))


def lab_provider_status(providers: DataFrame, labcodes: DataFrame, runs: RunSet) -> DataFrame:
    """Per run and eligible provider: the current lab code and whether it is correct (hl7id not compared)."""
    base = runs.for_each_run(providers.select(*_PROVIDER_COLS)).select("interface_id", *_PROVIDER_COLS)
    return lab_status(base, current_lab_codes(labcodes, runs))


# ---------------------------------------------------------------- encounters

def qualifying_days(enc: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(doctorid, facilityid, day) of qualifying encounters in [start, end]; the bounds reach the scan.

    ``enc`` may also be the summary of visits, here and wherever activity is found: it holds the same days.
    """
    if "visits" in enc.columns:
        return (enc.filter(F.col("visit_date").between(F.lit(start), F.lit(end)))
                .select("doctorid", "facilityid", F.col("visit_date").alias("day")))
    return (enc.filter(encounter_days(enc, start, end) & qualifying_encounter())
            .select("doctorid", "facilityid", day_of("date").alias("day")))


def encounter_activity(enc: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Earliest qualifying encounter date per (doctorid, facilityid) inside [start, end].

    A plain grouped ``min``: Spark combines map-side, so a provider holding a large share of
    all encounters is reduced before the shuffle.  A NULL or inverted window gives no rows.
    """
    if start is None or end is None or start > end:
        day = dt.date(1970, 1, 1)
        return encounter_activity(enc, day, day).filter(F.lit(False))
    return qualifying_days(enc, start, end).groupBy("doctorid", "facilityid").agg(F.min("day").alias("first_date"))


def activity_by_window(enc: DataFrame, windows: list[tuple[dt.date, dt.date]], doctors: DataFrame | None = None) -> DataFrame:
    """Earliest qualifying date per (start_date, end_date, doctorid, facilityid) for several windows at once.

    ``enc`` is scanned once over the union of the windows.  Encounters are first reduced to
    distinct (provider, facility, day) rows, then matched to the windows covering each day by
    an equi-join on the day (a window expands to at most a few hundred days), so the range join
    never compares every encounter with every window.  With ``doctors`` only visits at home are kept,
    before they are repeated for each window.
    """
    home = lambda rows: at_home(rows, doctors) if doctors is not None else rows
    cols = ["start_date", "end_date", "doctorid", "facilityid", "first_date"]
    if not windows:
        return (encounter_activity(enc, None, None)
                .select(F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
                        "doctorid", "facilityid", "first_date"))
    if len(windows) == 1:
        s, e = windows[0]
        return home(encounter_activity(enc, s, e)).select(F.lit(s).alias("start_date"), F.lit(e).alias("end_date"),
                                                    "doctorid", "facilityid", "first_date")
    lo, hi = min(w[0] for w in windows), max(w[1] for w in windows)
    days = home(qualifying_days(enc, lo, hi).distinct())
    spark = enc.sparkSession
    win = spark.createDataFrame(windows, "start_date date, end_date date").select(
        "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    return (days.join(win, "day").groupBy("start_date", "end_date", "doctorid", "facilityid")
            .agg(F.min("day").alias("first_date")).select(*cols))


def activity_by_run(enc: DataFrame, runs: RunSet, doctors: DataFrame) -> DataFrame:
    """Per run (interface_id), the encounter activity at home over that run's window."""
    spark = enc.sparkSession
    act = activity_by_window(enc, runs.windows, doctors)
    run_windows = runs.frame(spark).select("interface_id", "start_date", "end_date").distinct()
    return act.join(run_windows, ["start_date", "end_date"]).select(
        "interface_id", "doctorid", "facilityid", "first_date")


def at_home(activity: DataFrame, doctors: DataFrame) -> DataFrame:
    """Activity of providers at their home office only."""
    return activity.join(doctors.select("doctorid", "facilityid"), ["doctorid", "facilityid"], "left_semi")


def encounter_activity_by_run(enc: DataFrame, lab_runs: RunSet, pm_runs: RunSet,
                              doctors: DataFrame | None = None) -> DataFrame:
    """Activity for every Lab and PM run in one scan of ``enc``.

    With ``doctors`` only visits at home are kept, before each is repeated for every run.
    """
    spark = enc.sparkSession
    act = activity_by_window(enc, sorted(set(lab_runs.windows) | set(pm_runs.windows)), doctors)
    run_windows = (lab_runs.frame(spark).withColumn("mapping_type", F.lit(C.LAB))
                   .unionByName(pm_runs.frame(spark).withColumn("mapping_type", F.lit(C.PM)))
                   .select("mapping_type", "interface_id", "start_date", "end_date").distinct())
    return act.join(run_windows, ["start_date", "end_date"]).select(
        "mapping_type", "interface_id", "doctorid", "facilityid", "first_date")


# ---------------------------------------------------------------- candidates

def seen_at_home(providers: DataFrame, activity: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(interface_id, provider) for providers with activity in the run's window at their home facility.

    ``extra`` activity columns (such as the as_of day of a backfill) are carried along as keys.
    """
    act = activity.select("interface_id", *extra, F.col("doctorid").alias("_a_doc"), F.col("facilityid").alias("_a_fac"))
    return (providers.select(*_PROVIDER_COLS)
            .join(act, (F.col("doctorid") == F.col("_a_doc")) & (F.col("facilityid") == F.col("_a_fac")))
            .select("interface_id", *extra, *_PROVIDER_COLS).distinct())


# Declared rules of the candidate tables, in the order they are checked.
CANDIDATE_RULES = [
    Rule("null_speciality", "speciality", not_null=True),
    Rule("speciality_over_60", "speciality", width=C.SPECIALITY_WIDTH),
    Rule("facility_code_over_10", "facility_code", not_null=True, width=C.FACILITY_CODE_WIDTH),
]


def fail_on_blockers(candidates: DataFrame, kind: str) -> DataFrame:
    """Fail the load when a candidate breaks a declared width or NULL rule (checked as rows stream by)."""
    who = F.concat(F.lit("candidate doctorid="), F.coalesce(F.col("doctorid").cast("string"), F.lit("NULL")),
                   F.lit(" interface="), F.coalesce(F.col("interface_id").cast("string"), F.lit("NULL")))
    return conform(candidates, CANDIDATE_RULES, f"{kind} load blocked", who)


def pm_candidates(providers: DataFrame, pmcodes: DataFrame, facilities: DataFrame, activity: DataFrame,
                  runs: RunSet, extra: tuple[str, ...] = ()) -> DataFrame:
    """Providers with a wrong or missing PM mapping, seen at home, whose home office is correctly configured."""
    at_home = seen_at_home(providers, activity, extra)
    ready = pm_facility_status(facilities, pmcodes, runs).filter(F.col("is_correct") == 1).select(
        F.col("interface_id").alias("_f_run"), "facility_id", "facility_code")
    status = pm_status(at_home, current_pm_mappings(pmcodes, runs, "D")).filter(F.col("is_correct") == 0)
    j = status.join(ready, (F.col("interface_id") == F.col("_f_run")) & (F.col("facilityid") == F.col("facility_id")))
    npi = trimmed("npi")
    return j.select(
        "interface_id", "facility_id", "facility_code", "doctorid", npi.alias("ecw_code"), npi.alias("external_code"),
        truncate(npi, C.HL7ID_WIDTH).alias("doctors_hl7id"), "speciality", "has_existing", "pmcodes_id", *extra,
    ).distinct()


def lab_candidates(providers: DataFrame, labcodes: DataFrame, facilities: DataFrame, labinterfaceinfo: DataFrame,
                   lablist: DataFrame, activity: DataFrame, runs: RunSet, extra: tuple[str, ...] = ()) -> DataFrame:
    """Providers with a wrong or missing lab code, seen at home, whose home office sends to the lab."""
    at_home = seen_at_home(providers, activity, extra)
    links = lab_links(labinterfaceinfo, lablist, runs)
    offices = active_offices(facilities).select("facility_id", "facility_code")
    ready = links.join(offices, F.col("facilityid") == F.col("facility_id")).select(
        F.col("labid").alias("_f_run"), "facility_id", "facility_code")
    status = lab_status(at_home, current_lab_codes(labcodes, runs)).filter(F.col("is_correct") == 0)
    j = status.join(ready, (F.col("interface_id") == F.col("_f_run")) & (F.col("facilityid") == F.col("facility_id")))
    npi = trimmed("npi")
    return j.select(
        "interface_id", "facility_id", "facility_code", "doctorid", npi.alias("code"),
        truncate(npi, C.HL7ID_WIDTH).alias("doctors_hl7id"), "speciality", "has_existing", "labcodes_id", *extra,
    ).distinct()


def exclude_specialities(candidates: DataFrame, registry: DataFrame, kind: str, rules: C.InterfaceRules = C.DEFAULT_RULES) -> DataFrame:
    """Drop candidates whose interface has the name, and who have the speciality, of a rule for this kind.

    Both compare ignoring case and trailing spaces; a NULL speciality is never excluded.
    """
    listed = [(r.interface_name, r.speciality) for r in rules if r.kind == kind]
    if not listed:
        return candidates
    ruled = candidates.sparkSession.createDataFrame(listed, "_name string, _speciality string")
    excluded = (registry.join(ruled, norm("name") == norm("_name"))
                .select(F.col("id").alias("_ruled"), norm("_speciality").alias("_speciality")).distinct())
    j = candidates.join(excluded, (F.col("interface_id") == F.col("_ruled")) & (norm("speciality") == F.col("_speciality")), "left")
    return delete_where(j, F.col("_ruled").isNotNull()).select(*candidates.columns)


# -------------------------------------------------------------- change rows

def _typed_nulls(present: dict[str, Column], extra: tuple[str, ...] = ()) -> list[Column]:
    return [present[f.name].cast(f.dataType).alias(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in CHANGE_ROWS.fields] + [F.col(c) for c in extra]


def _clock(utc: dt.datetime | Column) -> Column:
    return utc if isinstance(utc, Column) else ntz(utc)


def _action(has_existing: str, code_id: str) -> Column:
    return (F.when((F.col(has_existing) == 0) & F.col(code_id).isNull(), F.lit("Insert"))
            .when((F.col(has_existing) == 1) & F.col(code_id).isNotNull(), F.lit("Update")))


def pm_change_rows(candidates: DataFrame, utc: dt.datetime | Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Queue-shaped PM changes: Insert without a mapping, Update of the current one; a mapping with no eCW code is dropped."""
    rows = candidates.withColumn("_action", _action("has_existing", "pmcodes_id")).filter(F.col("_action").isNotNull())
    return rows.select(*_typed_nulls({
        "mapping_type": F.lit(C.PM), "action_type": F.col("_action"), "doctorid": F.col("doctorid"),
        "edi_facilities_id": F.col("facility_id"), "pmlist_id": F.col("interface_id"), "pmcodes_id": F.col("pmcodes_id"),
        "pmcodes_ecwcode": F.col("ecw_code"), "pmcodes_externalcode": F.col("ecw_code"), "pmcodes_flag": F.lit("D"),
        "doctors_hl7id": F.col("doctors_hl7id"), "is_implemented": F.lit(0), "createddate_utc": _clock(utc),
    }, extra))


def lab_change_rows(candidates: DataFrame, utc: dt.datetime | Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Queue-shaped Lab changes: Insert without a code row, Update of the current one."""
    rows = candidates.withColumn("_action", _action("has_existing", "labcodes_id")).filter(F.col("_action").isNotNull())
    return rows.select(*_typed_nulls({
        "mapping_type": F.lit(C.LAB), "action_type": F.col("_action"), "doctorid": F.col("doctorid"),
        "edi_facilities_id": F.col("facility_id"), "lablist_id": F.col("interface_id"), "labcodes_id": F.col("labcodes_id"),
        "labcodes_code": F.col("code"), "labcodes_flag": F.lit("D"), "doctors_hl7id": F.col("doctors_hl7id"),
        "is_implemented": F.lit(0), "createddate_utc": _clock(utc),
    }, extra))

