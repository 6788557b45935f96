"""Table scans with declared schemas, and the bundle of tables a job works on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codesync.operators.ids import max_id
from codesync.sources import fs, parts, published
from codesync.sources.schemas import DERIVED, ID_COLUMNS, QUEUE, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` (file or folder) or folder ``name``."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no table {name!r} under {root}")


_CHECKED: set[tuple] = set()

# Partition columns a landed table may carry besides its declared columns.
PARTITION_COLUMNS = {"visit_date"}


def _problems(stored: T.StructType, schema: T.StructType) -> list[str]:
    types = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in schema.fields:
        got = types.get(f.name.lower())
        if got is None:
            problems.append(f"{f.name}: missing")
        elif got != f.dataType:
            problems.append(f"{f.name}: stored {got.simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def read_table(spark: SparkSession, paths: str | list[str], schema: T.StructType, name: str = "",
               check: bool = True) -> DataFrame:
    """Scan Parquet with a declared schema; filters and projections push into the scan.

    With ``check`` the stored schema (file footers only) must have every declared column with
    the declared type, else ``SchemaMismatch``; files disagreeing with it fail the scan itself.
    The ``visit_date`` partition column of a landed encounter table is kept after the declared ones.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    key = (tuple(paths), schema.json(), tuple(fs.stamp(spark, p) for p in paths))
    if not check or key in _CHECKED or all(map(parts.name_of, paths)):  # jobs write parts with the declared schema
        return spark.read.schema(schema).parquet(*paths)
    found = spark.read.parquet(*paths)
    problems = _problems(found.schema, schema)
    if problems:
        raise SchemaMismatch(f"table {name or paths[0]} does not match its declared schema: " + "; ".join(problems))
    _CHECKED.add(key)
    extra = [c for c in found.columns if c.lower() in PARTITION_COLUMNS]
    return found.select(*[f.name for f in schema.fields], *extra)


def empty_queue(spark: SparkSession) -> DataFrame:
    """A change queue with no rows."""
    return spark.createDataFrame([], QUEUE)


@dataclass
class Tables:
    """The tables one job reads, each either stored paths or an in-memory DataFrame.

    Tables are read lazily on first use, so a job only scans what it needs.  A table may
    consist of several stored parts (the audit log is a base table plus appended batches).
    """

    spark: SparkSession
    sources: dict[str, list[str] | DataFrame] = field(default_factory=dict)
    check: bool = True
    #: Largest id of tables whose jobs keep it, so that new ids need no scan.
    highest: dict[str, int] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, root: str, names: Iterable[str] | None = None, check: bool = True) -> "Tables":
        """Tables stored under one folder; only the named ones (all known tables by default) are located.

        In a folder that jobs publish to, these are the tables as the last job left them.
        """
        names = list(names) if names is not None else list(TABLES)
        state = published.newest(spark, root)
        changed, source = (state["tables"], state["source"]) if state else ({}, root)
        return cls(spark, {n: changed.get(n) or [table_path(spark, source, n)] for n in names}, check,
                   dict(state.get("highest", {})) if state else {})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None,
                     names: Iterable[str] | None = None) -> "Tables":
        """Tables registered in the session catalog (metastore tables or views), checked against the declared schemas."""
        out = {}
        for n in (list(names) if names is not None else list(TABLES)):
            df = spark.table(f"{database}.{n}" if database else n)
            problems = _problems(df.schema, TABLES[n])
            if problems:
                raise SchemaMismatch(f"table {n} does not match its declared schema: " + "; ".join(problems))
            out[n] = df.select(*[f.name for f in TABLES[n].fields])
        return cls(spark, out)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict, names: Iterable[str] | None = None,
                  qualify: str = "{name}", partition_column: dict | None = None, num_partitions: int = 64) -> "Tables":
        """Tables read straight from the source database over JDBC, cast to the declared schemas.

        ``qualify`` maps a table name to the database's name for it (for example
        ``"dbo.{name}"``).  Large tables should name a numeric ``partition_column`` (table name to
        (column, lower, upper)) so the read is split into ``num_partitions`` parallel range queries.
        """
        out = {}
        for n in (list(names) if names is not None else list(TABLES)):
            reader = spark.read.format("jdbc").option("url", url).option("dbtable", qualify.format(name=n))
            for k, v in properties.items():
                reader = reader.option(k, v)
            if partition_column and n in partition_column:
                col, lo, hi = partition_column[n]
                reader = (reader.option("partitionColumn", col).option("lowerBound", lo).option("upperBound", hi)
                          .option("numPartitions", num_partitions))
            df = reader.load()
            cols = {c.lower(): c for c in df.columns}
            out[n] = df.select(*[F.col(cols.get(f.name.lower(), f.name)).cast(f.dataType).alias(f.name)
                                 for f in TABLES[n].fields])
        return cls(spark, out)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            src = self.sources[name]
            if isinstance(src, DataFrame):
                self._cache[name] = src
            else:
                self._cache[name] = read_table(self.spark, src, (TABLES | DERIVED)[name], name, self.check)
        return self._cache[name]

    def __contains__(self, name: str) -> bool:
        return name in self.sources

    def replace(self, **new: list[str] | str | DataFrame) -> "Tables":
        """A copy with some tables swapped for new snapshots."""
        sources = dict(self.sources)
        for k, v in new.items():
            sources[k] = [v] if isinstance(v, str) else v
        return Tables(self.spark, sources, self.check, {k: v for k, v in self.highest.items() if k not in new})

    def highest_id(self, name: str) -> int:
        """Largest id of the whole table, 0 if it is empty; scanned for only where no earlier job kept it."""
        if name not in self.highest:
            self.highest[name] = max_id(self[name], ID_COLUMNS[name])
        return self.highest[name]

    def of_parts(self, name: str, names: Iterable[str]) -> tuple[DataFrame, list[str]]:
        """The rows of table ``name`` in some of its parts, with further rows if it is not in parts; paths of the rest."""
        src = self.sources[name]
        if isinstance(src, DataFrame):
            return src, []
        inside, outside = parts.split(src, names)
        if not outside:
            return self[name], []
        schema = TABLES[name]
        return (self.spark.read.schema(schema).parquet(*inside) if inside else self.spark.createDataFrame([], schema)), outside

    def append(self, name: str, path: str) -> "Tables":
        """A copy where a stored batch of new rows is added to table ``name``."""
        src = self.sources[name]
        if isinstance(src, DataFrame):
            return self.replace(**{name: src.unionByName(self.spark.read.schema(TABLES[name]).parquet(path))})
        return self.replace(**{name: list(src) + [path]})

    def paths(self) -> Mapping[str, list[str]]:
        return {k: v for k, v in self.sources.items() if not isinstance(v, DataFrame)}
