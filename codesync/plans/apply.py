"""Applying pending changes: provider hl7ids, code tables and audit rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.dates import ntz
from codesync.functions.strings import concat_keep_separator
from codesync.operators.ids import assign_ids, max_id
from codesync.operators.latest import latest_per_key
from codesync.operators.merge import update_from

# Per kind: code table id column, interface column, and the queue columns that overwrite codes.
CODE_ID = {C.PM: "id", C.LAB: "labcodes_id"}
CODE_IFACE = {C.PM: "pmid", C.LAB: "labid"}
OVERWRITES = {C.PM: {"ecwcode": "pmcodes_ecwcode", "externalcode": "pmcodes_externalcode"},
              C.LAB: {"code": "labcodes_code"}}
QUEUE_CODE_ID = {C.PM: "pmcodes_id", C.LAB: "labcodes_id"}


def sync_provider_ids(doctors: DataFrame, pending_pm: DataFrame, order_col: str = "id") -> DataFrame:
    """Each provider with a pending PM row takes doctors_hl7id of its newest pending row (even NULL)."""
    return update_from(doctors, pending_pm, "doctorid", "doctorid", {"hl7id": "doctors_hl7id"}, order_col)


def _require(col: str, what: str):
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"pending insert without {what}"))).otherwise(F.col(col))


def _numbered_inserts(codes: DataFrame, pending: DataFrame, kind: str, highest: int | None = None) -> DataFrame:
    if kind == C.PM:
        rows = pending.filter(F.col("pmcodes_id").isNull()).select(
            F.col("id").alias("_queue_id"), _require("pmlist_id", "pmlist_id").alias("pmid"),
            _require("doctorid", "doctorid").alias("itemid"), F.col("pmcodes_ecwcode").alias("ecwcode"),
            F.col("pmcodes_externalcode").alias("externalcode"), F.col("pmcodes_flag").alias("flag"),
            F.lit("").alias("category"))
    else:
        rows = pending.filter(F.col("labcodes_id").isNull()).select(
            F.col("id").alias("_queue_id"), _require("lablist_id", "lablist_id").alias("labid"),
            _require("doctorid", "doctorid").alias("itemid"), F.col("labcodes_code").alias("code"),
            F.col("labcodes_flag").alias("flag"), F.lit("").alias("category"), F.lit("").alias("prevcode"),
            F.lit(None).cast("string").alias("abnpice"))
    id_col = CODE_ID[kind]
    return assign_ids(rows, ["_queue_id"], max_id(codes, id_col) if highest is None else highest, id_col)


def code_inserts(codes: DataFrame, pending: DataFrame, kind: str, highest: int | None = None) -> DataFrame:
    """Code rows for pending changes without a code id, numbered above the table's largest id in queue-id order.

    ``highest`` is that id, where it is known; else the table is scanned for it.

    A pending insert without interface or provider fails the job.
    """
    return _numbered_inserts(codes, pending, kind, highest).select(*codes.columns)


def planned_writes(codes: DataFrame, pending: DataFrame, kind: str) -> DataFrame:
    """Code rows an apply of ``pending`` would insert or overwrite, with old and new values and the deciding queue row.

    An existing row counts as overwritten when a pending row names its id, even if no value changes.
    """
    new = OVERWRITES[kind]
    code = "externalcode" if kind == C.PM else "code"
    none = F.lit(None).cast("string")

    def shown(change: str, queue_id: str, old, now) -> list:
        return [F.lit(kind).alias("mapping_type"), F.lit(change).alias("change"), F.col(CODE_ID[kind]).alias("code_id"),
                F.col(CODE_IFACE[kind]).alias("interface_id"), "itemid", "flag", F.col(queue_id).alias("queue_id"),
                (old("ecwcode") if kind == C.PM else none).alias("old_ecwcode"),
                (now("ecwcode") if kind == C.PM else none).alias("new_ecwcode"),
                old(code).alias("old_code"), now(code).alias("new_code")]

    named = pending.filter(F.col(QUEUE_CODE_ID[kind]).isNotNull())
    deciding = latest_per_key(named.select("id", QUEUE_CODE_ID[kind], *new.values()), [QUEUE_CODE_ID[kind]], "id").select(
        F.col("id").alias("_queue_id"), F.col(QUEUE_CODE_ID[kind]).alias("_code_id"),
        *[F.col(source).alias(f"_new_{target}") for target, source in new.items()])
    overwritten = codes.join(deciding, F.col(CODE_ID[kind]) == F.col("_code_id"))
    return _numbered_inserts(codes, pending, kind).select(*shown("insert", "_queue_id", lambda c: none, F.col)).unionByName(
        overwritten.select(*shown("overwrite", "_queue_id", F.col, lambda c: F.col(f"_new_{c}"))))


def with_overwritten(codes: DataFrame, pending: DataFrame, kind: str, order_col: str = "id") -> DataFrame:
    """Code rows whose id a pending change names take its codes (the newest pending row wins, NULL
    overwrites; routing uses the code id, never the action)."""
    return update_from(codes, pending, CODE_ID[kind], QUEUE_CODE_ID[kind], OVERWRITES[kind], order_col)


def with_inserted(codes: DataFrame, pending: DataFrame, inserted: DataFrame, kind: str) -> DataFrame:
    """The code table after an apply: existing rows with their new codes, plus the inserts."""
    return with_overwritten(codes, pending, kind).unionByName(inserted.select(*codes.columns))


def new_code_ids(inserted: DataFrame, kind: str) -> DataFrame:
    """(id, interface, item) of inserted code rows, as used to close queue rows."""
    return inserted.select(CODE_ID[kind], CODE_IFACE[kind], "itemid")


def apply_codes(codes: DataFrame, pending: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(new code table, new id rows) for one kind."""
    inserted = code_inserts(codes, pending, kind)
    return with_inserted(codes, pending, inserted, kind), new_code_ids(inserted, kind)


def apply_pm_codes(pmcodes: DataFrame, pending_pm: DataFrame) -> tuple[DataFrame, DataFrame]:
    return apply_codes(pmcodes, pending_pm, C.PM)


def apply_lab_codes(labcodes: DataFrame, pending_lab: DataFrame) -> tuple[DataFrame, DataFrame]:
    return apply_codes(labcodes, pending_lab, C.LAB)


def audit_rows(pending: DataFrame, kind: str, local: dt.datetime) -> DataFrame:
    """One dashboard-log row per pending change: PM logs 'externalcode:hl7id', Lab logs the code."""
    if kind == C.PM:
        iface, flag = "pmlist_id", "pmcodes_flag"
        value = concat_keep_separator("pmcodes_externalcode", ":", "doctors_hl7id")
    else:
        iface, flag, value = "lablist_id", "labcodes_flag", F.col("labcodes_code")
    return pending.select(
        F.col(iface).alias("interfaceid"), F.lit(C.AUDIT_TYPE[kind]).cast("int").alias("interfacetype"),
        F.col("userid_for_log").alias("userid"), ntz(local).alias("updateddatetime"), F.col(flag).alias("flag"),
        value.alias("value"), F.col("doctorid").alias("keyfield"))
