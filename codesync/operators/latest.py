"""Versioned lookups: the newest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, count_as: str | None = None) -> DataFrame:
    """The row with the highest ``order_col`` for each key (a NULL order value ranks lowest).

    Written as an aggregate of ``max(struct(order_col, ...))`` rather than a ranking window, so
    Spark combines map-side before the shuffle and a key holding many versions never has to be
    gathered into one task.  A table bucketed by some of the keys is not shuffled at all.
    ``count_as`` adds the number of rows per key.
    """
    others = [c for c in df.columns if c != order_col]
    aggs = [F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_latest.{c}").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
