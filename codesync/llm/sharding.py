"""Shards of equal size that all hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesync.llm.storage import stored


def _ranked(rows: DataFrame, group: list[str], order: list[str], rank: str, total: str) -> DataFrame:
    """Number ``rows`` from 0 within ``group`` by ``_part``, then ``order``; also add the group's row count.

    ``_part`` cuts every group into parts of bounded size, so that none is sorted whole; only their counts are summed up.
    """
    parts = rows.groupBy(*group, "_part").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        total, F.sum("_n").over(whole)).drop("_n")
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(parts, [*group, "_part"]).withColumn(
        rank, F.col("_before") + F.col("_place")).drop("_before", "_place", "_part")


def proportional_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                        source_col: str = "source", seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by one at most and whose sources are in proportion.

    Rows are shuffled by a seeded hash within their source; the fractional rank there, from 0 to 1, orders all rows, so
    that sources interleave evenly, and the order is cut into equal runs. Returns id, size (UTF-8 bytes plus 1),
    text_crc32, source, shard and slot (place in the shard, from 0). A null text counts as empty, null sources form one
    source, and repeated rows are dealt like any others. Each sort covers about the square root of the row count.
    """
    cuts = max(1, math.isqrt(docs.count()))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.xxhash64(F.lit(seed), "id", "text_crc32", "size")
    rows = stored(rows.withColumn("_key", key).withColumn("_part", F.pmod("_key", F.lit(cuts))), "shard-rows")
    order = ["_key", "id", "text_crc32", "size"]
    mixed = _ranked(rows, ["source"], order, "_rank", "_of")
    mixed = mixed.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_of"))
    mixed = mixed.withColumn("_part", F.floor(F.col("_share") * cuts)).withColumn("_all", F.lit(0)).drop("_rank", "_of")
    placed = _ranked(stored(mixed, "shard-order"), ["_all"], ["_share", "source", *order], "_rank", "_of")
    shard = F.expr(f"(_rank * {shards}) div _of")
    first = F.expr(f"(_shard * _of + {shards - 1}) div {shards}")
    return placed.withColumn("_shard", shard).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("source").alias(source_col),
        F.col("_shard").cast("int").alias("shard"), (F.col("_rank") - first).cast("long").alias("slot"))
