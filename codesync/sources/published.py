"""States: the tables that separate jobs hand on to each other through one shared folder.

Every job that changes tables adds one numbered state, a small file naming the stored parts of each
table changed so far; all other tables stay in the source folder.  The last file is the current
state.  A table's parts are never rewritten, so the audit log grows by one part per apply.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from codesync.sources import fs

STATES = "_states"


def _path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{STATES}/{number:08d}"


def read(spark: SparkSession, root: str, number: int) -> dict:
    return json.loads(fs.read_text(spark, _path(root, number)))


def newest(spark: SparkSession, root: str) -> dict | None:
    """The current state of a published folder; None for any other folder.

    ``source`` is the folder of the unchanged tables, ``tables`` the parts of the changed ones and
    ``jobs`` the jobs that led here, in order.
    """
    names = fs.list_names(spark, f"{root.rstrip('/')}/{STATES}")
    numbers = [int(n) for n in names if n.isdigit()]
    return read(spark, root, max(numbers)) if numbers else None


def add(spark: SparkSession, root: str, state: dict) -> None:
    """Publish the state after its last job; fails when another job published in the meantime."""
    if not fs.write_text(spark, _path(root, len(state["jobs"])), json.dumps(state)):
        raise RuntimeError(f"another job published to {root} while {state['jobs'][-1]} ran; run it again")
