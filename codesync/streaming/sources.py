"""Streaming reads of stored tables and exactly-once batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codesync.sources import fs
from codesync.sources.snapshots import RunStore
from codesync.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (a folder of files, or one ``name.parquet`` file)."""
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not fs.is_dir(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
    return reader.parquet(path)


EPOCH = "epoch-"


def epoch_phase(epoch_id: int) -> str:
    return f"{EPOCH}{epoch_id:010d}"


def epoch_of(phase: str) -> int:
    return int(phase.removeprefix(EPOCH))


def epoch_names(store: RunStore) -> list[str]:
    """Phases of all micro-batches, in order, also of those not published yet."""
    return [n for n in fs.list_names(store.spark, store.root) if n.startswith(EPOCH)]


def published_epochs(store: RunStore) -> list[str]:
    return [n for n in epoch_names(store) if store.published(n)]


def foreach_epoch(store: RunStore, build: Callable[[DataFrame, int], Mapping[str, DataFrame]]):
    """A ``foreachBatch`` function that publishes each micro-batch's outputs once.

    Outputs of epoch ``n`` go to phase ``epoch-n`` of the run folder, tagged with ``_epoch``.
    A replayed epoch (after a restart) finds its phase published and writes nothing, so the
    sink is exactly-once on top of the checkpointed offsets and state.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        phase = epoch_phase(epoch_id)
        if store.published(phase) is None:
            batch.persist()
            try:
                store.run_phase(phase, lambda: {k: v.withColumn("_epoch", F.lit(epoch_id).cast("long"))
                                                for k, v in build(batch, epoch_id).items()})
            finally:
                batch.unpersist()

    return write


def since_merge(store: RunStore, prefix: str) -> tuple[str | None, list[str]]:
    """The newest published merge, whose phase is ``prefix`` and the last epoch it covers, and the epochs after it."""
    merged = [n for n in fs.list_names(store.spark, store.root) if n.startswith(prefix) and store.published(n)]
    last = int(merged[-1].removeprefix(prefix)) if merged else -1
    return (merged[-1] if merged else None), [n for n in published_epochs(store) if epoch_of(n) > last]


def read_epochs(store: RunStore, table: str, schema: T.StructType, epochs: list[str] | None = None) -> DataFrame:
    """Outputs of ``table`` (with their ``_epoch``) of the given or all published epochs, empty when none."""
    spark = store.spark
    paths = [store.table_paths(p)[table] for p in (published_epochs(store) if epochs is None else epochs)]
    full = T.StructType(list(schema.fields) + [T.StructField("_epoch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def latest_by_epoch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the value of each key from the last epoch that emitted it."""
    cols = [c for c in rows.columns if c != "_epoch"]
    packed = F.max(F.struct(F.col("_epoch"), *[F.col(c) for c in cols])).alias("_r")
    return rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(packed).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
