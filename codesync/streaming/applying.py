"""Applying queue rows as they arrive: small batches of changes, merged into the tables at the end of a run.

A micro-batch writes only what it brings: its pending rows, the code rows that they insert, audit rows and closed queue
rows.  What it costs does not depend on the size of the code tables.  One merge then takes the batches since the last
one to the tables, with the result of applying them one after another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codesync import config as C
from codesync.config import Clock
from codesync.operators.ids import max_id
from codesync.plans import apply as A
from codesync.plans import queue as Q
from codesync.sources import schemas as S
from codesync.sources.snapshots import RunStore
from codesync.sources.tables import Tables
from codesync.streaming import sources as St

MERGED = "tables-"
CODES = {C.LAB: "labcodes", C.PM: "pmcodes"}
HIGHEST = T.StructType([T.StructField(table, T.LongType()) for table in CODES.values()])


def _pending_schema(kind: str) -> T.StructType:
    return T.StructType([S.QUEUE[c] for c in Q.PENDING_COLUMNS[kind]] + [T.StructField("userid_for_log", T.LongType())])


def _highest_ids(tables: Tables, store: RunStore) -> dict[str, int]:
    """Largest id of each code table after the newest micro-batch; only the first one asks the tables."""
    done = St.published_epochs(store)
    if done:
        return store.read(done[-1], "highest", HIGHEST).first().asDict()
    return {table: tables.highest_id(table) for table in CODES.values()}


def apply_batch(tables: Tables, store: RunStore, queue: DataFrame, clock: Clock) -> Mapping[str, DataFrame]:
    """The changes that one micro-batch of queue rows brings, Lab before PM."""
    out, highest = {}, _highest_ids(tables, store)
    for kind, codes in CODES.items():
        pending = Q.pending_changes(queue, tables["users"], kind)
        inserted = A.code_inserts(tables[codes], pending, kind, highest[codes])
        highest[codes] = max(highest[codes], max_id(inserted, A.CODE_ID[kind]))
        out |= {f"pending_{codes}": pending, f"inserted_{codes}": inserted, f"audit_{codes}": A.audit_rows(pending, kind, clock.local)}
        queue = Q.close_queue(queue, pending, A.new_code_ids(inserted, kind), clock.utc, kind)
    return out | {"interfacemappinglog": queue, "highest": queue.sparkSession.createDataFrame([highest], HIGHEST)}


def _in_order(pending: DataFrame) -> DataFrame:
    """Pending rows with their order: by micro-batch, then by queue id."""
    return pending.withColumn("_order", F.struct("_epoch", "id"))


def codes_after(codes: DataFrame, pending: DataFrame, inserted: DataFrame, kind: str) -> DataFrame:
    """The code table after several micro-batches; rows of ``pending`` and ``inserted`` name theirs as ``_epoch``.

    A change can also name a code row that an earlier batch inserted, but none that came with it or later.
    """
    code_id, named = A.CODE_ID[kind], A.QUEUE_CODE_ID[kind]
    born = inserted.select(F.col(code_id).alias("_born"), F.col("_epoch").alias("_born_in"))
    able = pending.join(born, (F.col(named) == F.col("_born")) & (F.col("_epoch") <= F.col("_born_in")), "left_anti")
    return A.with_overwritten(codes.unionByName(inserted.select(*codes.columns)), _in_order(able), kind, "_order")


def merge_batches(tables: Tables, store: RunStore) -> Tables:
    """Take all micro-batches since the last merge to the code tables and the providers; a restart merges none twice."""
    merged, new = St.since_merge(store, MERGED)
    names = {"pmcodes": S.PMCODES, "labcodes": S.LABCODES, "doctors": S.DOCTORS}
    if merged:
        tables = tables.replace(**{name: store.table_paths(merged)[name] for name in names})
    if not new:
        return tables

    def build():
        out = {}
        for kind, codes in CODES.items():
            pending = St.read_epochs(store, f"pending_{codes}", _pending_schema(kind), new)
            out[codes] = codes_after(tables[codes], pending, St.read_epochs(store, f"inserted_{codes}", names[codes], new), kind)
        return out | {"doctors": A.sync_provider_ids(tables["doctors"], _in_order(pending), "_order")}  # of PM, the last kind

    return tables.replace(**store.run_phase(f"{MERGED}{St.epoch_of(new[-1]):010d}", build))
