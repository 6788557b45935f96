"""Reference SQL for the final results of the streaming jobs (over the whole input, defaults as in the jobs).

A stream's final result equals a batch query over all rows; rows recorded more than 30 days
after their date are left out of encounter activity.
"""

from codesync.plans import reference_sql as _batch

_LATE_ACTIVITY = """
activity AS (
  SELECT doctorid, facilityid, min(CAST(date AS DATE)) AS first_date FROM enc
  WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'
    AND CAST(date AS DATE) BETWEEN DATE '2026-05-15' AND DATE '2026-07-15'
    AND NOT coalesce(entered_at > date + INTERVAL 30 DAY, false)
  GROUP BY doctorid, facilityid)"""

ENCOUNTER_ACTIVITY_STREAM = "WITH" + _LATE_ACTIVITY + "\nSELECT * FROM activity"

_STREAM_DETECT = "WITH" + ",".join([_batch._RUNS, _batch._FACILITIES, _batch._PROVIDERS, _LATE_ACTIVITY, _batch._CANDIDATES])

PM_CHANGE_DETECTION_STREAM = _STREAM_DETECT + "\nSELECT * FROM pm_changes"
LAB_CHANGE_DETECTION_STREAM = _STREAM_DETECT + "\nSELECT * FROM lab_changes"

AUDIT_DAILY_COUNTS_STREAM = """
SELECT CAST(updateddatetime AS DATE) AS day, interfacetype, interfaceid, count(*) AS changes,
       count(DISTINCT keyfield) AS providers
FROM interfacedashboardlogs WHERE updateddatetime IS NOT NULL GROUP BY 1, 2, 3"""

VISIT_SUMMARY = """
SELECT doctorid, facilityid, CAST(date AS DATE) AS visit_date, count(DISTINCT encounterid) AS visits,
       count(DISTINCT encounterid) FILTER (WHERE entered_at > date) AS late_visits
FROM enc WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'
GROUP BY 1, 2, 3"""

# A requested run finds a provider by a visit at home in its own window.
_TIMELY_ACTIVITY = _batch._ANY_ACTIVITY.replace("<> 'canc'", "<> 'canc'\n    AND NOT coalesce(entered_at > date + INTERVAL 30 DAY, false)")
WATCH_REQUESTED_RUNS = ("WITH" + ",".join([_batch._REQUESTED, _batch._FACILITIES, _batch._PROVIDERS, _TIMELY_ACTIVITY,
                                           _batch._CANDIDATES]) + """,
changes AS (SELECT * FROM lab_changes UNION ALL SELECT * FROM pm_changes)
SELECT mapping_type, interfaceid AS interface_id, c.doctorid, action_type, edi_facilities_id AS facility_id,
       coalesce(pmcodes_id, labcodes_id) AS code_id, coalesce(pmcodes_externalcode, labcodes_code) AS code,
       count(*) AS runs, min(requestid) AS first_requestid
FROM changes c JOIN asked a ON a.kind = mapping_type AND a.interfaceid = coalesce(pmlist_id, lablist_id)
WHERE EXISTS (SELECT 1 FROM visits v WHERE v.doctorid = c.doctorid AND v.facilityid = edi_facilities_id
                AND v.day BETWEEN a.start_date AND a.end_date)
GROUP BY ALL""")
