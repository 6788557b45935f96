"""Every batch and streaming job equals its reference SQL on the smallest scale and on the odd-rows copy.

Where the data holds a row the job must refuse (a load candidate breaking a declared width or
NULL rule, or a pending insert without interface or provider), the job must fail instead.
"""

import pytest

import compare
from codesync import jobs
from codesync.plans import reference_sql as batch_sql
from codesync.streaming import jobs as stream_jobs
from codesync.streaming import reference_sql as stream_sql

BATCH = [n for n in dir(batch_sql) if n.isupper() and not n.startswith("_")]
STREAM = [n for n in dir(stream_sql) if n.isupper() and not n.startswith("_")]

_PM_BLOCKED = f"SELECT * FROM ({batch_sql.LOAD_BLOCKERS}) WHERE mapping_type = 'PmCodes'"
_LAB_BLOCKED = f"SELECT * FROM ({batch_sql.LOAD_BLOCKERS}) WHERE mapping_type = 'LabCodes'"
_PM_ONE_BLOCKED = _PM_BLOCKED + " AND interface_id = 3"
_LAB_ONE_BLOCKED = _LAB_BLOCKED + " AND interface_id = 1"
_BAD_INSERT = """SELECT * FROM interfacemappinglog WHERE is_implemented = 0 AND lower(rtrim(mapping_type, ' ')) = '{k}'
                 AND {code} IS NULL AND (doctorid IS NULL OR {iface} IS NULL)"""
_PM_BAD_INSERT = _BAD_INSERT.format(k="pmcodes", code="pmcodes_id", iface="pmlist_id")
_LAB_BAD_INSERT = _BAD_INSERT.format(k="labcodes", code="labcodes_id", iface="lablist_id")

_REQUESTED_BLOCKED = batch_sql._DETECT_REQUESTED + """
SELECT 1 FROM (SELECT 'PmCodes' AS kind, interface_id, doctorid, facility_id, facility_code, speciality FROM pm_candidates
               UNION ALL SELECT 'LabCodes', interface_id, doctorid, facility_id, facility_code, speciality FROM lab_candidates) c
JOIN first_asked f ON f.kind = c.kind AND f.interfaceid = c.interface_id AND f.doctorid = c.doctorid
  AND f.facilityid = c.facility_id
WHERE speciality IS NULL OR length(rtrim(speciality, ' ')) > 60 OR facility_code IS NULL
   OR length(rtrim(facility_code, ' ')) > 10"""

# Jobs that must fail when the query returns rows.
MUST_FAIL = {
    "LOAD_ALL_INTERFACES": [_PM_BLOCKED, _LAB_BLOCKED],
    "LOAD_REQUESTED_RUNS": [_REQUESTED_BLOCKED],
    "LOAD_PM_INTERFACE": [_PM_ONE_BLOCKED],
    "LOAD_LAB_INTERFACE": [_LAB_ONE_BLOCKED],
    "APPLY_PM_CODES": [_PM_BAD_INSERT],
    "NEW_PM_CODE_IDS": [_PM_BAD_INSERT],
    "CLOSE_PM_QUEUE": [_PM_BAD_INSERT],
    "APPLY_PM_CHANGES": [_PM_BAD_INSERT],
    "APPLY_DRY_RUN": [_PM_BAD_INSERT, _LAB_BAD_INSERT],
    "APPLY_LAB_CODES": [_LAB_BAD_INSERT],
    "NEW_LAB_CODE_IDS": [_LAB_BAD_INSERT],
    "CLOSE_LAB_QUEUE": [_LAB_BAD_INSERT],
    "APPLY_LAB_CHANGES": [_LAB_BAD_INSERT],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    root = compare.data_dir(request.param)
    return root, compare.duck(root)


def _check(con, name, run):
    if any(con.execute(q).fetchall() for q in MUST_FAIL.get(name, [])):
        with pytest.raises(Exception):
            run().collect()
    else:
        assert compare.diff(run(), con, _sql(name)) is None


def _sql(name):
    return getattr(batch_sql, name, None) or getattr(stream_sql, name)


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, scale, name):
    root, con = scale
    _check(con, name, lambda: getattr(jobs, name.lower())(spark, root))


@pytest.mark.parametrize("name", STREAM)
def test_stream_job_matches_sql(spark, scale, name, scratch):
    root, con = scale
    _check(con, name, lambda: getattr(stream_jobs, name.lower())(spark, root, out=scratch))
