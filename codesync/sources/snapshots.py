"""Run folders: every job writes new snapshots and publishes them only when all succeeded.

Inputs are never overwritten.  A job's outputs go to ``<run>/<phase>/<attempt>/<table>``;
once every table of the phase is written, a marker ``<run>/<phase>/_PUBLISHED`` naming the
attempt is created.  Readers trust only published attempts, so a stopped or failed attempt
is simply ignored and a restart with the same run folder skips the phases already
published.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from codesync.sources import fs, parts

MARKER = "_PUBLISHED"


class RunStore:
    """The folder of one job run, holding one published snapshot set per phase.

    With ``in_parts`` the code tables and the queue are changed part by part (see ``parts``).
    """

    def __init__(self, spark: SparkSession, root: str, in_parts: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.in_parts = in_parts

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, base: str | None = None) -> "RunStore":
        """A new run folder for ``job`` under ``base`` (default: the session's checkpoint folder)."""
        base = (base or f"{fs.checkpoint_root(spark)}/codesync").rstrip("/")
        return cls(spark, f"{base}/{job}-{uuid.uuid4().hex[:12]}")

    def phase_dir(self, phase: str) -> str:
        return f"{self.root}/{phase}"

    def published(self, phase: str) -> dict | None:
        text = fs.read_text(self.spark, f"{self.phase_dir(phase)}/{MARKER}")
        return json.loads(text) if text else None

    def table_paths(self, phase: str) -> dict[str, str]:
        info = self.published(phase)
        if info is None:
            raise KeyError(f"phase {phase} of {self.root} is not published")
        base = f"{self.phase_dir(phase)}/{info['attempt']}"
        return {t: f"{base}/{t}" for t in info["tables"]}

    def part_paths(self, phase: str, table: str) -> list[str]:
        """Folders of the parts of a table that was written in parts; the table's own folder if it has no rows."""
        return list(self.folders(phase, table, parts.PART).values()) or [self.table_paths(phase)[table]]

    def folders(self, phase: str, table: str, column: str) -> dict[str, str]:
        """Folders of a table that was written partitioned by ``column``, by its value."""
        folder = self.table_paths(phase)[table]
        names = [n for n in fs.list_names(self.spark, folder) if n.startswith(f"{column}=")]
        return {n.removeprefix(f"{column}="): f"{folder}/{n}" for n in names}

    def run_phase(
        self,
        phase: str,
        build: Callable[[], Mapping[str, DataFrame]],
        partition_by: Mapping[str, list[str]] | None = None,
        given: object = None,
        observed: Mapping[str, Observation] | None = None,
    ) -> dict[str, str]:
        """Write and publish the outputs of ``build`` unless the phase is already published.

        They are written side by side, so that one fills the cluster while another waits for its last tasks.
        ``given`` names the parameters and inputs that decide the outputs.  It is kept with the
        phase; reusing the run folder with others fails instead of returning the old outputs.
        What ``observed`` counts while the outputs are written is kept with the phase too.
        Returns the stored path of each output table.
        """
        done, given = self.published(phase), repr(given)
        if done is not None and done.get("given", given) != given:
            raise ValueError(f"{self.phase_dir(phase)} was written with other parameters or inputs: "
                             f"{done['given'][:500]}, now {given[:500]}; choose another run folder")
        if done is None:
            attempt = f"attempt-{uuid.uuid4().hex[:12]}"
            outputs = build()

            def save(name: str) -> None:
                writer = outputs[name].write.format("parquet")
                if partition_by and name in partition_by:
                    writer = writer.partitionBy(*partition_by[name])
                writer.save(f"{self.phase_dir(phase)}/{attempt}/{name}")

            with ThreadPoolExecutor(max(1, len(outputs))) as pool:
                list(pool.map(inheritable_thread_target(self.spark)(save), outputs))
            info = {"attempt": attempt, "tables": list(outputs), "given": given,
                    "observed": {name: o.get for name, o in (observed or {}).items()}}
            fs.write_text(self.spark, f"{self.phase_dir(phase)}/{MARKER}", json.dumps(info))
        return self.table_paths(phase)

    def read(self, phase: str, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_paths(phase)[table])
