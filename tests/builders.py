"""Small hand-made tables: one eligible provider seen at a correctly configured home office.

All names, ids and NPIs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from codesync.sources import schemas as S
from codesync.sources.tables import Tables

NPI = "1234567890"


def base_rows() -> dict[str, list[tuple]]:
    return {
        "users": [(1001, "asmith1", "Smith", "Ann", 0, 1, 0), (999, "Interface_System_User", "System", "Iface", 0, 4, 0)],
        "doctors": [(1001, 1, NPI, NPI, "Family Medicine")],
        "grouppermissions": [(1001, 7)],
        "edi_facilities": [(1, "North Office", "F001", 11, "F001", 0), (2, "South Office", "F002", 11, "F002", 0)],
        "enc": [(1, 1001, 1, 50, dt.datetime(2026, 6, 1, 10, 0), 1, 0, "CHK", "OV", None, dt.datetime(2026, 5, 20))],
        "pmlist": [(3, "ADTInMHD", 0), (5, "Other_PM", 0)],
        "lablist": [(1, "R1_labcorp_OG", 0)],
        "labinterfaceinfo": [(1, 1), (2, 1)],
        "pmcodes": [(100, 3, 1, "F001", "F001", "F", ""), (101, 3, 2, "F002", "F002", "F", "")],
        "labcodes": [],
        "interfacemappinglog": [],
        "interfacedashboardlogs": [],
    }


def tables(spark, **changes) -> Tables:
    """Base tables with some replaced: ``name=[rows]`` or ``name=callable(rows) -> rows``."""
    rows = base_rows()
    for name, value in changes.items():
        rows[name] = value(rows[name]) if callable(value) else value
    return Tables(spark, {n: spark.createDataFrame(r, S.TABLES[n]) for n, r in rows.items()})


def queue_row(id_, kind="PmCodes", doctorid=1001, iface=3, code_id=None, code=NPI, implemented=0, action="Insert",
              hl7id=NPI, created=dt.datetime(2026, 6, 1, 9, 0)):
    """A queue row of one kind (the other kind's columns NULL)."""
    pm = kind.lower().rstrip() == "pmcodes"
    return (id_, kind, action, doctorid, 1, iface if pm else None, code_id if pm else None, code if pm else None,
            code if pm else None, "D" if pm else None, None if pm else iface, None if pm else code_id,
            None if pm else code, None if pm else "D", hl7id, None, implemented, None, created, None)
