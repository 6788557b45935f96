"""Declared schemas of every table the jobs read or write.

Column names are lower case.  Ids are 64-bit, flags 32-bit, and timestamps are
zone-less (``timestamp_ntz``) because the source system stores local and UTC times
side by side without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USERS = _schema(("uid", L), ("uname", S), ("ulname", S), ("ufname", S), ("status", I), ("usertype", I), ("delflag", I))

DOCTORS = _schema(("doctorid", L), ("facilityid", L), ("hl7id", S), ("npi", S), ("speciality", S))

GROUPPERMISSIONS = _schema(("userid", L), ("groupid", L))

EDI_FACILITIES = _schema(("id", L), ("name", S), ("code", S), ("pos", I), ("hl7id", S), ("deleteflag", I))

ENC = _schema(
    ("encounterid", L), ("doctorid", L), ("facilityid", L), ("patientid", L), ("date", TS), ("enctype", I),
    ("deleteflag", I), ("status", S), ("visittype", S), ("reason", S), ("entered_at", TS),
)

REGISTRY = _schema(("id", L), ("name", S), ("deleteflag", I))

LABINTERFACEINFO = _schema(("facilityid", L), ("labid", L))

PMCODES = _schema(("id", L), ("pmid", L), ("itemid", L), ("ecwcode", S), ("externalcode", S), ("flag", S), ("category", S))

LABCODES = _schema(
    ("labcodes_id", L), ("labid", L), ("itemid", L), ("code", S), ("flag", S), ("category", S), ("prevcode", S),
    ("abnpice", S),
)

# The change queue.  mapping_type 'PmCodes' rows fill the pm columns, 'LabCodes' rows the lab columns.
QUEUE_CHANGE_COLUMNS = (
    ("mapping_type", S), ("action_type", S), ("doctorid", L), ("edi_facilities_id", L), ("pmlist_id", L),
    ("pmcodes_id", L), ("pmcodes_ecwcode", S), ("pmcodes_externalcode", S), ("pmcodes_flag", S), ("lablist_id", L),
    ("labcodes_id", L), ("labcodes_code", S), ("labcodes_flag", S), ("doctors_hl7id", S), ("edi_facilities_hl7id", S),
    ("is_implemented", I), ("last_encounter_date", TS), ("createddate_utc", TS), ("modifieddate_utc", TS),
)
CHANGE_ROWS = _schema(*QUEUE_CHANGE_COLUMNS)
QUEUE = _schema(("id", L), *QUEUE_CHANGE_COLUMNS)

AUDIT = _schema(
    ("interfaceid", L), ("interfacetype", I), ("userid", L), ("updateddatetime", TS), ("flag", S), ("value", S),
    ("keyfield", L),
)

# Loads that staff asked for: interfacetype as in the audit log, requestid in the order of the requests.
RUNREQUESTS = _schema(("requestid", L), ("interfacetype", I), ("interfaceid", L), ("match_method", I), ("start_date", D),
                      ("end_date", D))

RUNS = _schema(("interface_id", L), ("match_method", I), ("start_date", D), ("end_date", D))

# Qualifying encounters by provider, facility and day.
VISITS = _schema(("doctorid", L), ("facilityid", L), ("visit_date", D), ("visits", L), ("late_visits", L))

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "doctors": DOCTORS,
    "grouppermissions": GROUPPERMISSIONS,
    "edi_facilities": EDI_FACILITIES,
    "enc": ENC,
    "pmlist": REGISTRY,
    "lablist": REGISTRY,
    "labinterfaceinfo": LABINTERFACEINFO,
    "pmcodes": PMCODES,
    "labcodes": LABCODES,
    "interfacemappinglog": QUEUE,
    "interfacedashboardlogs": AUDIT,
    "interfacedashboardlogs_archive": AUDIT,
    "runrequests": RUNREQUESTS,
}

# Tables that jobs derive and keep, besides those of the source system.
DERIVED: dict[str, T.StructType] = {"visits": VISITS}

# Tables that get generated ids, and the column that holds them.
ID_COLUMNS = {"interfacemappinglog": "id", "pmcodes": "id", "labcodes": "labcodes_id"}

QUEUE_COLUMNS = [f.name for f in QUEUE.fields]
CHANGE_COLUMNS = [f.name for f in CHANGE_ROWS.fields]
