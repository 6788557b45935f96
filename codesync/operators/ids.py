"""Dense, repeatable id assignment without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codesync.sources import fs


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id, 0 for an empty table (a single-value aggregate)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_cols: list[str], after: int, id_col: str = "id",
               buckets: int | None = None) -> DataFrame:
    """Number rows ``after + 1, after + 2, ...`` in ``order_cols`` order (which must be unique).

    Equals a global ``row_number()`` over ``order_cols`` but runs in parallel: rows are
    range-partitioned on the order, numbered inside each ordered bucket, and shifted by the
    total size of the buckets before it (a table with one row per bucket, so its broadcast is
    bounded by the bucket count).  The result does not depend on how the input was partitioned.

    Spark draws the cut points of the ranges from a sample, anew for each use.  The ranged rows are
    therefore checkpointed once: sizes and positions then come from the same ranges.  Without ``buckets``
    Spark joins small neighbouring ranges, so a few rows make one bucket and one file, not hundreds.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fs.checkpoint_root(spark))
    ranged = (
        df.repartitionByRange(*([buckets] if buckets else []), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_bucket").cast("long"), 33))
        .checkpoint()
    )
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_bucket")
    new_id = F.lit(after).cast("long") + F.col("_offset") + F.col("_pos") + F.lit(1)
    return numbered.select(new_id.alias(id_col), *[F.col(c) for c in df.columns if c != id_col])
