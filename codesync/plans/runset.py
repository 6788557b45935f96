"""A resolved list of runs: registry-sized, so it is held on the driver and used as literals."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codesync.config import DEFAULT_LIMITS, Limits
from codesync.sources.schemas import RUNS


@dataclass(frozen=True)
class RunSet:
    """Accepted runs of one interface kind.

    A run list comes from an interface registry (a dozen rows), so it is collected once with a
    size check and then drives the plans as literals: interface ids prune the code-table scans,
    window bounds prune the encounter scan, and per-run fan-out is a bounded ``explode``.
    """

    rows: tuple[tuple, ...]

    @classmethod
    def collect(cls, runs: DataFrame, limits: Limits = DEFAULT_LIMITS) -> "RunSet":
        got = runs.select("interface_id", "match_method", "start_date", "end_date").limit(limits.max_runs + 1).collect()
        if len(got) > limits.max_runs:
            raise ValueError(f"more than {limits.max_runs} runs requested in one load")
        return cls(tuple(tuple(r) for r in got))

    @property
    def ids(self) -> list[int]:
        return sorted({r[0] for r in self.rows if r[0] is not None})

    @property
    def windows(self) -> list[tuple[dt.date, dt.date]]:
        """Distinct usable windows; a NULL or inverted window finds nothing and is left out."""
        return sorted({(r[2], r[3]) for r in self.rows if r[2] is not None and r[3] is not None and r[2] <= r[3]})

    def frame(self, spark: SparkSession) -> DataFrame:
        """The runs as a small local table (its size is known to the planner, so joins broadcast it)."""
        return spark.createDataFrame(list(self.rows), RUNS)

    def id_filter(self, col: str) -> Column:
        return F.col(col).isin(self.ids)

    def for_each_run(self, df: DataFrame, as_col: str = "interface_id") -> DataFrame:
        """One copy of every row per distinct interface id (a bounded fan-out)."""
        if not self.ids:
            return df.filter(F.lit(False)).withColumn(as_col, F.lit(None).cast("long"))
        return df.withColumn(as_col, F.explode(F.array(*[F.lit(i).cast("long") for i in self.ids])))
