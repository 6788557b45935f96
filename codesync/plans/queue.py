"""The change queue: merging detected changes, snapshotting pending rows, closing applied ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.dates import ntz
from codesync.functions.strings import eq_text, norm
from codesync.operators.ids import assign_ids, max_id
from codesync.operators.merge import unmatched, update_matches, upsert

# Columns a merge refreshes on a matching pending row, per kind; all others are kept.
REFRESHED = {
    C.PM: ("edi_facilities_id", "pmcodes_ecwcode", "pmcodes_externalcode", "action_type", "pmcodes_id", "doctors_hl7id"),
    C.LAB: ("edi_facilities_id", "labcodes_code", "action_type", "labcodes_id", "doctors_hl7id"),
}
INTERFACE_COL = {C.PM: "pmlist_id", C.LAB: "lablist_id"}
CODE_ID_COL = {C.PM: "pmcodes_id", C.LAB: "labcodes_id"}
# New queue ids go to Lab rows before PM rows, then by interface and provider.
KIND_RANK = {C.LAB: 0, C.PM: 1}


def kind_of(mapping_type: str = "mapping_type") -> Column:
    """The kind of a queue row ('PmCodes' or 'LabCodes') by mapping_type ignoring case and trailing spaces."""
    n = norm(mapping_type)
    return F.when(n == C.PM.lower(), F.lit(C.PM)).when(n == C.LAB.lower(), F.lit(C.LAB))


def interface_of(kind: Column) -> Column:
    return F.when(kind == C.PM, F.col("pmlist_id")).when(kind == C.LAB, F.col("lablist_id"))


def is_pending(kind: str | None = None) -> Column:
    cond = F.col("is_implemented") == 0
    return cond & (eq_text("mapping_type", kind) if kind else kind_of().isNotNull())


#: What a change and a pending row of the queue must have in common to match.
KEYS = ["_kind", "_iface", "doctorid"]
TAKEN = sorted(set(REFRESHED[C.PM]) | set(REFRESHED[C.LAB]))


def _of_one_kind() -> dict[str, Column]:
    """Columns that only one kind refreshes, with the rows that take them."""
    kinds = {c: [k for k in C.KINDS if c in REFRESHED[k]] for c in TAKEN}
    return {c: F.col("_kind") == ks[0] for c, ks in kinds.items() if len(ks) == 1}


def _keyed(rows: DataFrame) -> DataFrame:
    """Queue or change rows with ``KEYS`` and the rank of their kind."""
    rank = F.when(F.col("_kind") == C.LAB, F.lit(KIND_RANK[C.LAB])).otherwise(F.lit(KIND_RANK[C.PM]))
    return rows.withColumn("_kind", kind_of()).withColumn("_iface", interface_of(F.col("_kind"))).withColumn("_rank", rank)


def enqueue(queue: DataFrame, changes: DataFrame, order: tuple[str, ...] = ("_rank", "_iface", "doctorid"),
            highest: int | None = None) -> DataFrame:
    """Upsert change rows of either kind into the queue; nothing is deleted.

    A change matches every pending queue row of its kind with equal interface and doctorid
    (NULL never matches); matched rows take the kind's refreshed columns and keep id and
    timestamps.  Unmatched changes become new rows with consecutive ids above the current
    maximum, Lab before PM, then by interface and doctorid, unless ``order`` names other columns of
    ``changes``.  Implemented rows and other kinds pass through without a shuffle; only pending rows
    meet the changes in the join.  With ``highest``, the largest id of the whole queue, ``queue`` may be a part of it.
    """
    merged = upsert(_keyed(queue), _keyed(changes), KEYS, TAKEN, is_pending(), "id", list(order), _of_one_kind(), highest)
    return merged.select(*queue.columns)


def replay_inserts(queue: DataFrame, changes: DataFrame, day_col: str) -> DataFrame:
    """New queue rows a sequence of merges (one per ``day_col`` value, in order) would add, with their ids.

    A change becomes a new row on the first day its key (kind, interface, doctorid) appears, unless
    a pending row already holds that key (a key with a NULL part never matches, so such a change is
    new every day); ids follow (day, kind rank, interface, doctorid) above the
    current maximum, exactly as merging day by day would number them.  Keeps ``day_col``.
    """
    fresh = unmatched(_keyed(changes), _keyed(queue.filter(is_pending())), KEYS)
    whole = F.col("_kind").isNotNull() & F.col("_iface").isNotNull() & F.col("doctorid").isNotNull()
    first = F.min(day_col).over(Window.partitionBy(*KEYS))
    firsts = fresh.filter(whole).withColumn("_first", first).filter(F.col(day_col) == F.col("_first")).drop("_first")
    # A change with a NULL key never matches a row, so every day that carries it inserts it again.
    firsts = firsts.unionByName(fresh.filter(~whole))
    numbered = assign_ids(firsts, [day_col, "_rank", "_iface", "doctorid"], max_id(queue, "id"), "id")
    return numbered.select(*queue.columns, day_col)


def one_change_per_key(changes: DataFrame) -> bool:
    """Whether no two ``changes`` can match the same queue row and each can match one."""
    keyed = _keyed(changes)
    repeated = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")).filter(
        "_n > 1 OR _kind IS NULL OR _iface IS NULL OR doctorid IS NULL")
    return repeated.isEmpty()


def by_first_change(queue: DataFrame, changes: DataFrame, day_col: str) -> DataFrame:
    """Queue rows with the day of the change that matches them in ``day_col``, NULL for rows that none matches.

    ``changes`` hold one change per key.
    """
    pending = F.coalesce(is_pending(), F.lit(False))
    days = _keyed(changes).select(*KEYS, day_col)
    matched = _keyed(queue.filter(pending)).join(days, KEYS, "left").select(*queue.columns, day_col)
    return queue.filter(~pending).withColumn(day_col, F.lit(None).cast("date")).unionByName(matched)


def merge_numbered(queue: DataFrame, inserts: DataFrame, changes: DataFrame) -> DataFrame:
    """The queue after merging one day's ``changes`` whose new rows, ``inserts``, have their ids already."""
    pending = F.coalesce(is_pending(), F.lit(False))
    updated = update_matches(_keyed(queue.filter(pending)), _keyed(changes), KEYS, TAKEN, "id", _of_one_kind())
    return queue.filter(~pending).unionByName(updated.select(*queue.columns)).unionByName(inserts)


PENDING_COLUMNS = {
    C.PM: ["id", "doctorid", "doctors_hl7id", "pmcodes_id", "pmcodes_ecwcode", "pmcodes_externalcode", "pmlist_id",
           "pmcodes_flag"],
    C.LAB: ["id", "doctorid", "labcodes_id", "labcodes_code", "labcodes_flag", "lablist_id"],
}


def system_user(users: DataFrame, uname: str = C.SYSTEM_USER) -> int | None:
    """Smallest uid of a non-deleted account named ``uname`` (ignoring case and trailing spaces), or None."""
    value = users.filter(eq_text("uname", uname) & (F.col("delflag") == 0)).agg(F.min("uid")).first()[0]
    return int(value) if value is not None else None


def pending_changes(queue: DataFrame, users: DataFrame, kind: str) -> DataFrame:
    """Pending queue rows of one kind (repeats kept), stamped with the system user logged as applying them."""
    uid = system_user(users)
    return queue.filter(is_pending(kind)).select(*PENDING_COLUMNS[kind], F.lit(uid).cast("long").alias("userid_for_log"))


def close_queue(queue: DataFrame, pending: DataFrame, new_ids: DataFrame, utc: dt.datetime, kind: str,
                close_updates: bool = False) -> DataFrame:
    """Mark applied rows implemented, back-fill the newly generated code id and stamp the time.

    A pending row closes when a new code row has its provider and interface (taking the highest
    such id).  With ``close_updates`` every pending row of the kind closes, keeping its code id
    when no new row exists.  Only pending rows of the kind meet the join; the rest pass through.
    """
    iface, code_id = INTERFACE_COL[kind], CODE_ID_COL[kind]
    new_id_col, new_iface = ("id", "pmid") if kind == C.PM else ("labcodes_id", "labid")
    best = new_ids.groupBy(F.col(new_iface).alias("_n_iface"), F.col("itemid").alias("_n_doc")).agg(
        F.max(new_id_col).alias("_new_id"))
    closing = pending.select(F.col("id").alias("_c_id"), F.col("doctorid").alias("_c_doc"), F.col(iface).alias("_c_iface"))
    closing = closing.join(best, (F.col("_c_doc") == F.col("_n_doc")) & (F.col("_c_iface") == F.col("_n_iface")), "left")
    if not close_updates:
        closing = closing.filter(F.col("_new_id").isNotNull())
    closing = closing.groupBy("_c_id").agg(F.max("_new_id").alias("_new_id"))
    candidate = F.coalesce(is_pending(kind), F.lit(False))
    touched = queue.filter(candidate).join(closing, F.col("id") == F.col("_c_id"), "left")
    hit = F.col("_c_id").isNotNull()
    out = {
        "is_implemented": F.when(hit, F.lit(1)).otherwise(F.col("is_implemented")),
        code_id: F.when(hit, F.coalesce(F.col("_new_id"), F.col(code_id))).otherwise(F.col(code_id)),
        "modifieddate_utc": F.when(hit, ntz(utc)).otherwise(F.col("modifieddate_utc")),
    }
    touched = touched.select(*[out[c].alias(c) if c in out else F.col(c) for c in queue.columns])
    return queue.filter(~candidate).unionByName(touched)


def unsupported(queue: DataFrame, supported: DataFrame, lab_ids: list[int], pm_ids: list[int]) -> DataFrame:
    """Pending rows of the given interfaces for whose kind, interface and provider ``supported`` holds no change."""
    rows = _keyed(queue.filter(is_pending()))
    watched = ((F.col("_kind") == C.PM) & F.col("_iface").isin(pm_ids)) | ((F.col("_kind") == C.LAB) & F.col("_iface").isin(lab_ids))
    return unmatched(rows.filter(watched), _keyed(supported), KEYS)


def withdrawals(queue: DataFrame, supported: DataFrame, lab_ids: list[int], pm_ids: list[int]) -> DataFrame:
    """Pending rows to withdraw, with the ``reason``: 'stale', or 'duplicate' if a newer row has the same key.

    Stale rows make no other one a duplicate, and rows with a NULL in their key are none.
    """
    stale = unsupported(queue, supported, lab_ids, pm_ids).select("id", F.lit("stale").alias("reason"))
    pending = queue.filter(F.col("is_implemented") == 0).join(stale, "id", "left")
    key = F.struct(norm("mapping_type").alias("kind"), interface_of(kind_of()).alias("interface"), "doctorid")
    rest = pending.filter("reason IS NULL").select("id", key.alias("_key")).filter(
        "_key.kind IS NOT NULL AND _key.interface IS NOT NULL AND _key.doctorid IS NOT NULL")
    newest = rest.groupBy("_key").agg(F.max("id").alias("_newest"))
    repeated = rest.join(newest, "_key").filter("id < _newest").select("id", F.lit("duplicate").alias("_repeated"))
    found = pending.join(repeated, "id", "left").withColumn("reason", F.coalesce("reason", "_repeated"))
    return found.filter("reason IS NOT NULL").select(*queue.columns, "reason")
