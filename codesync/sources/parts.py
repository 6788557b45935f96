"""Tables stored in parts, one folder for each interface, so that a job writes only the parts that it changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.strings import norm

PART = "part"
#: Rows without an interface share one part.
NONE = "none"


def _kind_and_interface() -> Column:
    kind = norm("mapping_type")
    return (F.when(kind == C.PM.lower(), F.concat(F.lit(f"{C.PM}-"), F.col("pmlist_id").cast("string")))
            .when(kind == C.LAB.lower(), F.concat(F.lit(f"{C.LAB}-"), F.col("lablist_id").cast("string"))))


def part_of(table: str) -> Column:
    """The part that a row of ``table`` belongs to."""
    part = _kind_and_interface() if table == "interfacemappinglog" else F.col("pmid" if table == "pmcodes" else "labid").cast("string")
    return F.coalesce(part, F.lit(NONE))


def name_of(path: str) -> str | None:
    """The part that a folder holds; None if it holds a whole table."""
    last = path.rsplit("/", 1)[1]
    return last.removeprefix(f"{PART}=") if last.startswith(f"{PART}=") else None


def split(paths: Iterable[str], names: Iterable[str]) -> tuple[list[str], list[str]]:
    """(paths that hold rows of the parts ``names``, the others); a folder with a whole table holds rows of all."""
    wanted, found = set(names), ([], [])
    for path in paths:
        found[name_of(path) not in (None, *wanted)].append(path)
    return found


def names_in(rows: DataFrame, part: Column) -> list[str]:
    """Parts that ``rows`` belong to: no more than there are interfaces."""
    return sorted(r[0] for r in rows.select(part.alias(PART)).distinct().collect())
