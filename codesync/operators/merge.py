"""Table changes expressed as pure snapshot-to-snapshot transforms (merge, joined update, delete)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesync.operators.ids import assign_ids, max_id
from codesync.operators.latest import latest_per_key


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; an unknown (NULL) predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
                assignments: Mapping[str, str], order_col: str) -> DataFrame:
    """Joined update: each target row whose key matches a source row takes the assigned values.

    When several source rows match, the one with the highest ``order_col`` wins.  A matched
    NULL overwrites the old value; unmatched target rows are unchanged; NULL keys never match.
    The source is reduced to one row per key first, so the join never multiplies target rows.
    """
    src_cols = list(dict.fromkeys([source_key, order_col, *assignments.values()]))
    latest = latest_per_key(source.select(*src_cols).filter(F.col(source_key).isNotNull()), [source_key], order_col)
    renamed = latest.select(
        F.col(source_key).alias("_u_key"), F.lit(True).alias("_u_hit"),
        *[F.col(s).alias(f"_u_{t}") for t, s in assignments.items()],
    )
    joined = target.join(renamed, F.col(target_key) == F.col("_u_key"), "left")
    return joined.select(*[
        F.when(F.col("_u_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ])


def _equal(keys: list[str]) -> Column:
    return reduce(and_, [F.col(k) == F.col(f"_s_{k}") for k in keys])


def update_matches(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str], id_col: str,
                   only_where: Mapping[str, Column] | None = None) -> DataFrame:
    """Every target row whose ``keys`` equal a source row's (NULL never equals) takes ``update_cols`` from it.

    ``only_where`` limits a column's update to some target rows.  Two source rows for one target row
    fail the job, naming its ``id_col``, since neither is more right than the other.
    """
    src = source.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_s_rows"), F.first(F.struct(*update_cols)).alias("_s"))
    twice = F.concat_ws(" ", F.lit("two changes match row"), F.col(id_col).cast("string"))
    hit = F.when(F.col("_s_rows") > 1, F.raise_error(twice)).otherwise(F.col("_s_rows").isNotNull())
    joined = target.join(src, _equal(keys), "left").withColumn("_s_hit", hit)

    def updated(c: str) -> Column:
        takes = F.col("_s_hit") & F.coalesce((only_where or {}).get(c, F.lit(True)), F.lit(False))
        return F.when(takes, F.col("_s")[c]).otherwise(F.col(c)).alias(c)

    return joined.select(*[updated(c) if c in update_cols else F.col(c) for c in target.columns])


def unmatched(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose ``keys`` equal those of no target row; a NULL key equals none."""
    return source.join(target.select(*[F.col(k).alias(f"_s_{k}") for k in keys]), _equal(keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str], matchable: Column,
           id_col: str, new_id_order: list[str], only_where: Mapping[str, Column] | None = None,
           highest: int | None = None) -> DataFrame:
    """Merge ``source`` into ``target``: update listed columns on a match, insert otherwise, never delete.

    Only target rows where ``matchable`` holds take part; see ``update_matches`` for what a match
    does.  Source rows matching nothing become new rows with ids above the current maximum (``highest``, if known),
    numbered in ``new_id_order``; columns that the source lacks are NULL there.  Rows outside
    ``matchable`` pass through without being shuffled.
    """
    matchable = F.coalesce(matchable, F.lit(False))
    open_rows, other_rows = target.filter(matchable), target.filter(~matchable)
    updated = update_matches(open_rows, source, keys, update_cols, id_col, only_where)
    after = max_id(target, id_col) if highest is None else highest
    inserted = assign_ids(unmatched(source, open_rows, keys), new_id_order, after, id_col)
    filled = [F.col(f.name) if f.name in inserted.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in target.schema.fields]
    return other_rows.unionByName(updated).unionByName(inserted.select(*filled))
