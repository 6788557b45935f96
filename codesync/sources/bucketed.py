"""Code tables laid out for lookups of the newest row by interface and item."""

from __future__ import annotations

from codesync.sources.tables import Tables

#: Columns of the interface and the item that a code row maps.
BUCKET_KEYS = {"pmcodes": ("pmid", "itemid"), "labcodes": ("labid", "itemid")}


def save_bucketed_codes(tables: Tables, database: str, buckets: int) -> Tables:
    """Save both code tables in the catalog, bucketed by interface and item, and return the tables with these in place.

    All versions of a mapping then lie in one bucket, so loads and reports find the newest ones without a shuffle.  Choose
    ``buckets`` so that one bucket fits a task, some 200 MB.  Rows are brought together by bucket before they are
    written, so each bucket is one file.  An existing table is never replaced: the job fails.  Later sessions read the
    tables with ``Tables.from_catalog``.
    """
    for name, keys in BUCKET_KEYS.items():
        (tables[name].repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
         .saveAsTable(f"{database}.{name}"))
    return tables.replace(**dict(Tables.from_catalog(tables.spark, database, BUCKET_KEYS).sources))
