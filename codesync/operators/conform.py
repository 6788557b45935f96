"""Declared column rules of a typed target table: NOT NULL and maximum text width.

A row that breaks one fails the job (``conform``) or is set aside (``set_apart``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from codesync.functions.strings import text_len


@dataclass(frozen=True)
class Rule:
    """One declared rule: ``column`` must not be NULL (``not_null``) and/or must fit ``width`` characters.

    Width counts characters without trailing spaces, as the target text type does.
    """

    name: str
    column: str
    not_null: bool = False
    width: int | None = None

    def broken(self) -> Column:
        c = F.col(self.column)
        cond = F.lit(False)
        if self.not_null:
            cond = cond | c.isNull()
        if self.width is not None:
            cond = cond | F.coalesce(text_len(c) > self.width, F.lit(False))
        return cond


def broken_rules(rules: list[Rule]) -> Column:
    """Names of all rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]))


def set_apart(df: DataFrame, rules: list[Rule], counts: Observation) -> DataFrame:
    """``df`` with the rules that each row breaks (``broken``) and whether it ``conforms``.

    Written partitioned by ``conforms``, good and bad rows lie apart after one pass; ``counts`` then holds their numbers.
    """
    apart = df.withColumn("broken", broken_rules(rules)).withColumn("conforms", F.size("broken") == 0)
    return apart.observe(counts, F.count_if("conforms").alias("conforming"), F.count_if(~F.col("conforms")).alias("set_aside"))


def violations(df: DataFrame, rules: list[Rule], keys: list[str]) -> DataFrame:
    """One row per input row and broken rule: the ``keys`` columns and ``rule``; all rules are checked in one pass."""
    return df.select(*keys, F.explode(broken_rules(rules)).alias("rule"))


def conform(df: DataFrame, rules: list[Rule], what: str, describe: Column | None = None) -> DataFrame:
    """``df`` unchanged, failing the job when a row breaks a rule (checked as rows stream through)."""
    broken = F.lit(False)
    for r in rules:
        broken = broken | r.broken()
    msg = F.concat(F.lit(f"{what}: a row breaks a declared width or NULL rule"),
                   F.lit(": ") if describe is not None else F.lit(""),
                   describe if describe is not None else F.lit(""))
    return df.filter(F.when(broken, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
