"""codesync: reconcile provider master data with interface code mappings on Spark.

The package detects active providers whose mapping to a practice-management (PM) or
lab interface is missing or wrong, merges the required changes into a change queue,
applies queued changes to the code tables with repeatable generated ids, and keeps an
append-only audit log.  Every step is a DataFrame transformation; I/O happens only at
the edges (``codesync.sources``).
"""

__version__ = "0.1.0"
