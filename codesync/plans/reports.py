"""Operational reports over the mapping tables, the queue and the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.predicates import encounter_days, qualifying_encounter, usable_npi
from codesync.functions.strings import approx_eq, concat_keep_separator, eq_text, is_blank, norm, text_len, trimmed
from codesync.operators.conform import violations
from codesync.operators.latest import latest_per_key
from codesync.plans import detect as D
from codesync.plans.queue import interface_of, kind_of, unsupported
from codesync.plans.runset import RunSet


def _codes_of_each_kind(pmcodes: DataFrame, labcodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """PM and lab code rows in one shape, keyed by kind, interface, item and normalised flag."""
    pm = pmcodes.select(F.lit(C.PM).alias("mapping_type"), F.col("pmid").alias("interface_id"), "itemid",
                        F.upper(F.rtrim("flag")).alias("flag_key"), F.col("id").alias("code_id"), "flag", "ecwcode",
                        F.col("externalcode").alias("code"))
    lab = labcodes.select(F.lit(C.LAB).alias("mapping_type"), F.col("labid").alias("interface_id"), "itemid",
                          F.upper(F.rtrim("flag")).alias("flag_key"), F.col("labcodes_id").alias("code_id"), "flag",
                          F.lit(None).cast("string").alias("ecwcode"), "code")
    return pm, lab


def _all_codes(pmcodes: DataFrame, labcodes: DataFrame) -> DataFrame:
    pm, lab = _codes_of_each_kind(pmcodes, labcodes)
    return pm.unionByName(lab)


KEY = ["mapping_type", "interface_id", "itemid", "flag_key"]


def current_mappings(pmcodes: DataFrame, labcodes: DataFrame) -> DataFrame:
    """Newest row per mapping key, with the number of versions the key holds.

    Each kind is reduced on its own, so that code tables bucketed by interface and item need no shuffle.
    """
    pm, lab = (latest_per_key(codes, KEY, "code_id", count_as="versions") for codes in _codes_of_each_kind(pmcodes, labcodes))
    return pm.unionByName(lab).select(*KEY, "code_id", "flag", "ecwcode", "code", F.col("versions").cast("long"))


def duplicate_code_versions(pmcodes: DataFrame, labcodes: DataFrame) -> DataFrame:
    """Keys holding several rows, their newest and oldest ids, and whether the stored codes differ."""
    n = norm("code")
    g = _all_codes(pmcodes, labcodes).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.max("code_id").alias("current_id"), F.min("code_id").alias("oldest_id"),
        F.min(n).alias("_lo"), F.max(n).alias("_hi"),
        F.max(F.col("code").isNull().cast("int")).alias("_has_null"),
        F.max(F.col("code").isNotNull().cast("int")).alias("_has_value"))
    differ = (F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
              | ((F.col("_has_null") == 1) & (F.col("_has_value") == 1)))
    return g.filter(F.col("versions") >= 2).select(*KEY, "versions", "current_id", "oldest_id",
                                                   differ.cast("int").alias("values_differ"))


def orphan_code_mappings(pmcodes: DataFrame, labcodes: DataFrame, doctors: DataFrame) -> DataFrame:
    """Provider mappings (flag 'D') whose item is no longer a provider."""
    codes = _all_codes(pmcodes, labcodes).filter(eq_text("flag", "D"))
    known = doctors.select(F.col("doctorid").alias("itemid"))
    return codes.join(known, "itemid", "left_anti").select("mapping_type", "code_id", "interface_id", "itemid")


def npi_problem(npi: str = "npi"):
    """First NPI problem that keeps a provider out of automation or re-queues it forever, else NULL."""
    c = F.col(npi)
    return (F.when(c.isNull(), F.lit("null"))
            .when(is_blank(npi), F.lit("blank"))
            .when(text_len(npi) != C.NPI_LENGTH, F.lit("length"))
            .when(c.startswith(C.PLACEHOLDER_NPI_PREFIXES[0]) | c.startswith(C.PLACEHOLDER_NPI_PREFIXES[1]),
                  F.lit("placeholder"))
            .when(c.startswith(" "), F.lit("leading_space")))


def npi_quality_report(doctors: DataFrame) -> DataFrame:
    return doctors.select("doctorid", "npi", npi_problem().alias("problem")).filter(F.col("problem").isNotNull())


def shared_npi_providers(doctors: DataFrame) -> DataFrame:
    """Providers whose trimmed NPI is held by two or more providers (counted first, then joined back)."""
    d = doctors.select("doctorid", trimmed("npi").alias("npi")).filter(F.col("npi").isNotNull() & (F.col("npi") != ""))
    counts = d.groupBy("npi").agg(F.count(F.lit(1)).alias("providers")).filter(F.col("providers") >= 2)
    return d.join(counts, "npi").select("npi", "doctorid", "providers")


def _pending_keyed(queue: DataFrame) -> DataFrame:
    key = norm("mapping_type")
    iface = F.when(key == "pmcodes", F.col("pmlist_id")).when(key == "labcodes", F.col("lablist_id"))
    return queue.filter(F.col("is_implemented") == 0).withColumn("_key", key).withColumn("_iface", iface)


def queue_backlog(queue: DataFrame) -> DataFrame:
    """Pending rows per normalised kind, interface and action: count and age."""
    return _pending_keyed(queue).groupBy(F.col("_key").alias("mapping_type"), F.col("_iface").alias("interface_id"),
                                         "action_type").agg(
        F.count(F.lit(1)).alias("pending"), F.min("createddate_utc").alias("oldest_created"),
        F.max("createddate_utc").alias("newest_created"))


def duplicate_pending_rows(queue: DataFrame) -> DataFrame:
    """Pending rows sharing a queue key (kind, interface, provider) with another pending row."""
    p = _pending_keyed(queue).filter(F.col("_key").isNotNull() & F.col("_iface").isNotNull() & F.col("doctorid").isNotNull())
    keys = ["_key", "_iface", "doctorid"]
    sizes = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return p.join(sizes, keys).select("id", F.col("_key").alias("mapping_type"), F.col("_iface").alias("interface_id"),
                                      "doctorid", "group_size")


def stale_pending_changes(queue: DataFrame, preview: DataFrame, lab: RunSet, pm: RunSet) -> DataFrame:
    """Pending rows of selected interfaces that today's detection no longer supports."""
    return unsupported(queue, preview, lab.ids, pm.ids).select(
        "id", F.col("_kind").alias("mapping_type"), F.col("_iface").alias("interface_id"), "doctorid", "action_type", "createddate_utc")


def queue_audit_mismatch(queue: DataFrame, audit: DataFrame) -> DataFrame:
    """(kind, interface, provider) where implemented queue rows and audit rows differ in number.

    Both sides are tagged and counted in one aggregation (no full outer join).
    """
    kind = kind_of()
    q = queue.filter(F.col("is_implemented") == 1).select(
        kind.alias("mapping_type"), F.when(kind == C.PM, F.col("pmlist_id")).when(kind == C.LAB, F.col("lablist_id"))
        .alias("interface_id"), "doctorid", F.lit(1).alias("_q"), F.lit(0).alias("_a"))
    a = audit.select(
        F.when(F.col("interfacetype") == C.AUDIT_TYPE[C.PM], F.lit(C.PM))
        .when(F.col("interfacetype") == C.AUDIT_TYPE[C.LAB], F.lit(C.LAB)).alias("mapping_type"),
        F.col("interfaceid").alias("interface_id"), F.col("keyfield").alias("doctorid"), F.lit(0).alias("_q"),
        F.lit(1).alias("_a"))
    both = q.unionByName(a).filter(F.col("mapping_type").isNotNull() & F.col("interface_id").isNotNull()
                                   & F.col("doctorid").isNotNull())
    g = both.groupBy("mapping_type", "interface_id", "doctorid").agg(
        F.sum("_q").cast("long").alias("implemented_rows"), F.sum("_a").cast("long").alias("audit_rows"))
    return g.filter(F.col("implemented_rows") != F.col("audit_rows"))


def logged_codes(audit: DataFrame, doctors: DataFrame) -> DataFrame:
    """From when until when each interface had which kind of code for a provider, by the audit log.

    ``state`` is 'not_yet_logged' before the first log row, 'right_code' while the logged value is the provider's usable
    NPI (for PM: on both sides of the first colon), else 'wrong_code'.  Open ends are NULL; of rows at one time the greatest text
    counts.
    """
    kind = (F.when(F.col("interfacetype") == C.AUDIT_TYPE[C.PM], F.lit(C.PM))
            .when(F.col("interfacetype") == C.AUDIT_TYPE[C.LAB], F.lit(C.LAB)))
    key = ["mapping_type", "interface_id", "doctorid"]
    log = (audit.select(kind.alias("mapping_type"), F.col("interfaceid").alias("interface_id"), F.col("keyfield").alias("doctorid"),
                        F.col("updateddatetime").alias("since"), "value").dropna(subset=[*key, "since"])
           .groupBy(*key, "since").agg(F.max("value").alias("value")))
    colon = F.instr("value", ":")
    parts = F.col("value").substr(F.lit(1), colon - 1), F.col("value").substr(colon + 1, F.length("value"))
    same = F.when(F.col("mapping_type") == C.LAB, approx_eq("value", "npi")).otherwise(
        (colon > 0) & approx_eq(parts[0], F.col("npi")) & approx_eq(parts[1], F.col("npi")))
    right = F.coalesce(same & usable_npi("npi"), F.lit(False))
    until = F.lead("since").over(Window.partitionBy(*key).orderBy("since"))
    held = log.withColumn("until", until).join(doctors.select("doctorid", "npi"), "doctorid", "left").select(
        *key, "since", "until", F.when(right, "right_code").otherwise("wrong_code").alias("state"))
    before = log.groupBy(*key).agg(F.min("since").alias("until"))
    return held.unionByName(before.withColumn("state", F.lit("not_yet_logged")), allowMissingColumns=True)


def visits_by_code_state(enc: DataFrame, audit: DataFrame, doctors: DataFrame) -> DataFrame:
    """Per interface and month, visits of its logged providers by the code that it had for them at that time.

    Each visit meets the few periods of its provider; a provider with a large share of the visits is split by the join.
    """
    visits = (enc.filter(qualifying_encounter()).select("encounterid", "doctorid", "date").dropDuplicates(["encounterid"]))
    codes = logged_codes(audit, doctors).withColumnRenamed("doctorid", "_doctor")
    inside = (F.coalesce(F.col("date") >= F.col("since"), F.lit(True)) & F.coalesce(F.col("date") < F.col("until"), F.lit(True)))
    month = F.trunc("date", "month").alias("month")
    return (visits.join(codes, (F.col("doctorid") == F.col("_doctor")) & inside).groupBy("mapping_type", "interface_id", month)
            .agg(F.count(F.lit(1)).alias("visits"), *[F.count_if(F.col("state") == c).alias(c) for c in ("not_yet_logged", "wrong_code", "right_code")]))


def queue_history(queue: DataFrame, audit: DataFrame, utc_ahead: dt.timedelta = C.UTC_AHEAD) -> DataFrame:
    """How the queue evolved: one row per queued, closed or audited change, in the queue's UTC time.

    ``open_rows`` counts the queue rows of the same kind, interface and provider that were open at that
    time; ``audits`` (closed rows only) counts audit rows with exactly the row's value from its creation
    to its closing.  0 means an apply that was not logged or logged another value.  Both are running
    counts over the ordered events, so work grows with the events, not with pairs of them.
    """
    key = ["mapping_type", "interface_id", "doctorid"]
    known = " AND ".join(f"{c} IS NOT NULL" for c in key)
    kind = kind_of()
    value = F.when(kind == C.PM, concat_keep_separator("pmcodes_externalcode", ":", "doctors_hl7id")).otherwise(
        F.col("labcodes_code"))
    rows = queue.select(kind.alias("mapping_type"), interface_of(kind).alias("interface_id"), "doctorid",
                        F.col("id").alias("queue_id"), value.alias("value"), F.col("createddate_utc").alias("opened"),
                        F.when(F.col("is_implemented") == 1, F.col("modifieddate_utc")).alias("closed"), "is_implemented")
    rows = rows.filter(known).filter((F.col("is_implemented") != 1) | F.col("closed").isNotNull())
    logged = audit.select(
        F.when(F.col("interfacetype") == C.AUDIT_TYPE[C.PM], F.lit(C.PM))
        .when(F.col("interfacetype") == C.AUDIT_TYPE[C.LAB], F.lit(C.LAB)).alias("mapping_type"),
        F.col("interfaceid").alias("interface_id"), F.col("keyfield").alias("doctorid"), "value",
        (F.col("updateddatetime") + F.lit(utc_ahead)).alias("event_at")).filter(known).filter("event_at IS NOT NULL")

    # At one time, step 0 comes before the events of step 1, and step 2 after them.
    def at(df: DataFrame, time: str, step: int, event: str | None, count: int) -> DataFrame:
        return df.select(*key, F.col("queue_id") if "queue_id" in df.columns else F.lit(None).cast("long").alias("queue_id"),
                         "value", F.col(time).alias("event_at"), F.lit(step).alias("_step"),
                         F.lit(event).cast("string").alias("event"), F.lit(count).alias("_count"))

    def running(keys: list[str]) -> Column:
        w = Window.partitionBy(*keys).orderBy("event_at", "_step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_count").over(w)

    # A row stamped as closed before its creation was never open.
    lived = rows.filter(F.col("opened") <= F.col("closed"))
    seen = (at(logged, "event_at", 1, None, 1).unionByName(at(lived, "opened", 0, "from", 0))
            .unionByName(at(lived, "closed", 2, "to", 0)).withColumn("_seen", running([*key, "value"])))
    audits = seen.filter(F.col("event").isNotNull()).groupBy(F.col("queue_id").alias("_id")).agg(
        F.sum(F.when(F.col("event") == "to", F.col("_seen")).otherwise(-F.col("_seen"))).alias("_audits"))

    ever = rows.filter(F.col("closed").isNull() | (F.col("opened") <= F.col("closed")))
    events = (at(rows, "opened", 1, "queued", 0).unionByName(at(rows.filter("closed IS NOT NULL"), "closed", 1, "closed", 0))
              .unionByName(at(logged, "event_at", 1, "audited", 0)).unionByName(at(ever, "opened", 0, None, 1))
              .unionByName(at(lived, "closed", 2, None, -1)).withColumn("open_rows", running(key))
              .filter(F.col("event").isNotNull()))
    closed = F.col("event") == "closed"
    return events.join(audits, closed & (F.col("queue_id") == F.col("_id")), "left").select(
        *key, "event_at", "event", "queue_id", "value", F.col("open_rows").cast("long"),
        F.when(closed, F.coalesce("_audits", F.lit(0))).cast("long").alias("audits"))


AUDIT_KEY = ["interfacetype", "interfaceid", "keyfield"]


def latest_audit_per_provider(audit: DataFrame) -> DataFrame:
    """Latest audit row per (type, interface, provider); ties go to the greatest value, then userid."""
    packed = F.struct("updateddatetime", "value", "userid", "flag", *AUDIT_KEY)
    g = audit.groupBy(*[F.col(k).alias(f"_k_{k}") for k in AUDIT_KEY]).agg(F.max(packed).alias("_r"))
    return g.select(*[F.col(f"_r.{c}").alias(c) for c in audit.columns])


def repeat_change_churn(audit: DataFrame) -> DataFrame:
    """Providers changed at least twice on one interface, with how many distinct values were pushed."""
    g = audit.groupBy(*AUDIT_KEY).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("value").alias("distinct_values"),
        F.min("updateddatetime").alias("first_at"), F.max("updateddatetime").alias("last_at"))
    return g.filter(F.col("changes") >= 2).select(*AUDIT_KEY, "changes", F.col("distinct_values").cast("long"),
                                                  "first_at", "last_at")


def orphan_encounters(enc: DataFrame, doctors: DataFrame) -> DataFrame:
    """Encounters naming an unknown provider, per provider id (repeated deliveries counted once)."""
    known = doctors.select("doctorid")
    orphans = enc.filter(F.col("doctorid").isNotNull()).select("doctorid", "encounterid", "date").join(
        known, "doctorid", "left_anti")
    return orphans.groupBy("doctorid").agg(
        F.countDistinct("encounterid").cast("long").alias("encounters"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def approx_active_providers_per_facility(enc: DataFrame, start: dt.date, end: dt.date, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct providers with a qualifying encounter per facility (HyperLogLog, ``rsd`` error)."""
    rows = enc.filter(encounter_days(enc, start, end) & qualifying_encounter() & F.col("facilityid").isNotNull())
    return rows.groupBy("facilityid").agg(F.approx_count_distinct("doctorid", rsd).cast("double").alias("providers"))


def mapping_coverage(providers: DataFrame, pmcodes: DataFrame, labcodes: DataFrame, lab: RunSet, pm: RunSet) -> DataFrame:
    """Per selected run: eligible providers and how many have a correct, a wrong or no current mapping.

    Only mapped providers are joined; ``eligible`` is the provider count, so the run × provider
    product is never built.
    """
    spark = providers.sparkSession
    base = providers.select("doctorid", "npi", "hl7id")
    eligible = base.count()
    pm_maps = D.current_pm_mappings(pmcodes, pm, "D")
    pm_st = D.pm_status(pm_maps.select(F.col("pmid").alias("interface_id"), F.col("itemid").alias("doctorid"))
                         .join(base, "doctorid"), pm_maps)
    lab_maps = D.current_lab_codes(labcodes, lab)
    lab_st = D.lab_status(lab_maps.select(F.col("labid").alias("interface_id"), F.col("itemid").alias("doctorid"))
                           .join(base, "doctorid"), lab_maps)
    counts = (pm_st.select(F.lit(C.PM).alias("mapping_type"), "interface_id", "is_correct")
              .unionByName(lab_st.select(F.lit(C.LAB).alias("mapping_type"), "interface_id", "is_correct"))
              .groupBy("mapping_type", "interface_id").agg(F.count(F.lit(1)).alias("_mapped"),
                                                          F.sum("is_correct").cast("long").alias("_correct")))
    runs = spark.createDataFrame([(C.PM, i) for i in pm.ids] + [(C.LAB, i) for i in lab.ids],
                                 "mapping_type string, interface_id bigint")
    j = runs.join(counts, ["mapping_type", "interface_id"], "left")
    mapped, correct = F.coalesce(F.col("_mapped"), F.lit(0)), F.coalesce(F.col("_correct"), F.lit(0))
    return j.select("mapping_type", "interface_id", F.lit(eligible).cast("long").alias("eligible"),
                    correct.cast("long").alias("correct"), (mapped - correct).cast("long").alias("wrong"),
                    (F.lit(eligible) - mapped).cast("long").alias("missing"))


def facility_config_gaps(facilities: DataFrame, pmcodes: DataFrame, labinterfaceinfo: DataFrame, lablist: DataFrame,
                         lab: RunSet, pm: RunSet) -> DataFrame:
    """Active offices whose own configuration blocks automation on a selected interface."""
    offices = pm.for_each_run(D.active_offices(facilities).select("facility_id", "facility_code"))
    status = D.pm_facility_status(facilities, pmcodes, pm).select(
        "interface_id", "facility_id", F.col("is_correct").alias("_ok"))
    pm_gaps = offices.join(status, ["interface_id", "facility_id"], "left").select(
        F.lit(C.PM).alias("mapping_type"), "interface_id", "facility_id", "facility_code",
        F.when(F.col("_ok").isNull(), F.lit("no_mapping")).when(F.col("_ok") == 0, F.lit("wrong_mapping")).alias("problem"))
    lab_gaps = D.lab_facility_status(facilities, labinterfaceinfo, lablist, lab).filter(F.col("is_linked") == 0).select(
        F.lit(C.LAB).alias("mapping_type"), "interface_id", "facility_id", "facility_code", F.lit("not_linked").alias("problem"))
    return pm_gaps.filter(F.col("problem").isNotNull()).unionByName(lab_gaps)


def blocked_by_facility(providers: DataFrame, tables, activity: DataFrame, lab: RunSet, pm: RunSet) -> DataFrame:
    """Per run and home facility, providers needing a change and seen at home whose office is not ready."""
    parts = []
    if pm.ids:
        at_home = D.seen_at_home(providers, activity.filter(F.col("mapping_type") == C.PM))
        st = D.pm_status(at_home, D.current_pm_mappings(tables["pmcodes"], pm, "D")).filter(F.col("is_correct") == 0)
        ready = D.pm_facility_status(tables["edi_facilities"], tables["pmcodes"], pm).filter(F.col("is_correct") == 1)
        parts.append(st.join(ready.select("interface_id", F.col("facility_id").alias("facilityid")),
                             ["interface_id", "facilityid"], "left_anti").withColumn("mapping_type", F.lit(C.PM)))
    if lab.ids:
        at_home = D.seen_at_home(providers, activity.filter(F.col("mapping_type") == C.LAB))
        st = D.lab_status(at_home, D.current_lab_codes(tables["labcodes"], lab)).filter(F.col("is_correct") == 0)
        ready = D.lab_facility_status(tables["edi_facilities"], tables["labinterfaceinfo"], tables["lablist"], lab).filter(
            F.col("is_linked") == 1)
        parts.append(st.join(ready.select("interface_id", F.col("facility_id").alias("facilityid")),
                             ["interface_id", "facilityid"], "left_anti").withColumn("mapping_type", F.lit(C.LAB)))
    if not parts:
        return tables.spark.createDataFrame(
            [], "mapping_type string, interface_id bigint, facility_id bigint, blocked_providers bigint")
    rows = parts[0].select("mapping_type", "interface_id", "facilityid", "doctorid")
    for p in parts[1:]:
        rows = rows.unionByName(p.select("mapping_type", "interface_id", "facilityid", "doctorid"))
    return rows.groupBy("mapping_type", "interface_id", F.col("facilityid").alias("facility_id")).agg(
        F.count(F.lit(1)).alias("blocked_providers"))


def load_blockers(pm_candidates: DataFrame, lab_candidates: DataFrame) -> DataFrame:
    """One row per candidate and broken declared rule (NULL speciality, widths), in rule order."""
    keys = ["mapping_type", "interface_id", "doctorid", "facility_id"]
    pm = violations(pm_candidates.withColumn("mapping_type", F.lit(C.PM)), D.CANDIDATE_RULES, keys)
    lab = violations(lab_candidates.withColumn("mapping_type", F.lit(C.LAB)), D.CANDIDATE_RULES, keys)
    return pm.unionByName(lab)
