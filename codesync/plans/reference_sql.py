"""Reference SQL: what each batch job returns at its default parameters, stated independently.

Every constant is a complete query over tables registered under their own names, written
straight from the job's definition (not from the Spark plans), so tests can compare the
Spark result with it on small data.  Defaults: as_of 2026-06-15, encounter window 2026-05-15
to 2026-07-15, UTC clock 2026-06-15 17:00:00, local clock 2026-06-15 12:00:00.
"""

# Equality ignoring case and trailing spaces is written lower(rtrim(x, ' ')) = lower(rtrim(y, ' ')).

_RUNS = """
pm_runs AS (
  SELECT id AS interface_id, 1 AS match_method,
         CAST(DATE '2026-06-15' - INTERVAL 1 MONTH AS DATE) AS start_date,
         CAST(DATE '2026-06-15' + INTERVAL 1 MONTH AS DATE) AS end_date
  FROM pmlist WHERE deleteflag = 0 AND lower(rtrim(name, ' ')) = 'adtinmhd'),
lab_runs AS (
  SELECT id AS interface_id, 1 AS match_method,
         CAST(DATE '2026-06-15' - INTERVAL 1 MONTH AS DATE) AS start_date,
         CAST(DATE '2026-06-15' + INTERVAL 1 MONTH AS DATE) AS end_date
  FROM lablist WHERE deleteflag = 0 AND name ILIKE 'R%labcorp_OG%')"""

_FACILITIES = """
offices AS (
  SELECT * FROM edi_facilities WHERE pos = 11 AND deleteflag = 0 AND lower(code) NOT LIKE 'zz%'),
pm_fac_maps AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY pmid, itemid ORDER BY id DESC) AS rn
    FROM pmcodes p WHERE lower(rtrim(flag, ' ')) = 'f' AND pmid IN (SELECT interface_id FROM pm_runs)) WHERE rn = 1),
pm_facility_status AS (
  SELECT m.pmid AS interface_id, o.id AS facility_id, o.code AS facility_code,
         CASE WHEN trim(o.hl7id, ' ') = '' THEN NULL ELSE o.hl7id END AS hl7id,
         CASE WHEN trim(m.externalcode, ' ') = '' THEN NULL ELSE m.externalcode END AS external_code,
         m.id AS pmcodes_id,
         CASE WHEN lower(rtrim(o.code, ' ')) = lower(rtrim(m.externalcode, ' '))
               AND lower(rtrim(o.code, ' ')) = lower(rtrim(o.hl7id, ' ')) THEN 1 ELSE 0 END AS is_correct
  FROM offices o JOIN pm_fac_maps m ON m.itemid = o.id),
lab_links AS (
  SELECT DISTINCT li.facilityid, li.labid FROM labinterfaceinfo li
  JOIN lablist l ON l.id = li.labid AND l.deleteflag = 0),
lab_facility_status AS (
  SELECT r.interface_id, o.id AS facility_id, o.code AS facility_code,
         CASE WHEN trim(o.hl7id, ' ') = '' THEN NULL ELSE o.hl7id END AS hl7id,
         CASE WHEN EXISTS (SELECT 1 FROM lab_links k WHERE k.facilityid = o.id AND k.labid = r.interface_id)
              THEN 1 ELSE 0 END AS is_linked
  FROM lab_runs r CROSS JOIN offices o)"""

_PROVIDERS = """
eligible AS (
  SELECT d.doctorid, d.facilityid, d.npi, d.hl7id, d.speciality, u.ulname, u.ufname
  FROM doctors d JOIN users u ON u.uid = d.doctorid
  WHERE lower(u.ulname) NOT LIKE 'zz%' AND u.status = 0 AND u.usertype = 1 AND u.delflag = 0
    AND d.facilityid IS NOT NULL AND d.facilityid <> 0
    AND d.npi IS NOT NULL AND trim(d.npi, ' ') <> '' AND length(rtrim(d.npi, ' ')) = 10
    AND d.doctorid NOT IN (SELECT userid FROM grouppermissions WHERE groupid = 58 AND userid IS NOT NULL)),
pm_doc_maps AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY pmid, itemid ORDER BY id DESC) AS rn
    FROM pmcodes p WHERE lower(rtrim(flag, ' ')) = 'd' AND pmid IN (SELECT interface_id FROM pm_runs)) WHERE rn = 1),
pm_provider_status AS (
  SELECT r.interface_id, e.doctorid, e.facilityid, e.npi, e.hl7id, e.speciality,
         m.id AS pmcodes_id, m.ecwcode, m.externalcode,
         CASE WHEN m.ecwcode IS NOT NULL THEN 1 ELSE 0 END AS has_existing,
         CASE WHEN lower(rtrim(m.externalcode, ' ')) = lower(rtrim(e.hl7id, ' '))
               AND lower(rtrim(m.externalcode, ' ')) = lower(rtrim(e.npi, ' '))
               AND trim(e.npi, ' ') <> '' AND e.npi NOT LIKE '9999999%' AND e.npi NOT LIKE '0000000%'
              THEN 1 ELSE 0 END AS is_correct
  FROM pm_runs r CROSS JOIN eligible e
  LEFT JOIN pm_doc_maps m ON m.pmid = r.interface_id AND m.itemid = e.doctorid),
lab_doc_codes AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY labid, itemid ORDER BY labcodes_id DESC) AS rn
    FROM labcodes c WHERE lower(rtrim(flag, ' ')) = 'd' AND labid IN (SELECT interface_id FROM lab_runs)) WHERE rn = 1),
lab_provider_status AS (
  SELECT r.interface_id, e.doctorid, e.facilityid, e.npi, e.hl7id, e.speciality, c.labcodes_id, c.code,
         CASE WHEN c.labcodes_id IS NOT NULL THEN 1 ELSE 0 END AS has_existing,
         CASE WHEN lower(rtrim(c.code, ' ')) = lower(rtrim(e.npi, ' '))
               AND trim(e.npi, ' ') <> '' AND e.npi NOT LIKE '9999999%' AND e.npi NOT LIKE '0000000%'
              THEN 1 ELSE 0 END AS is_correct
  FROM lab_runs r CROSS JOIN eligible e
  LEFT JOIN lab_doc_codes c ON c.labid = r.interface_id AND c.itemid = e.doctorid)"""

_ACTIVITY = """
activity AS (
  SELECT doctorid, facilityid, min(CAST(date AS DATE)) AS first_date FROM enc
  WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'
    AND CAST(date AS DATE) BETWEEN DATE '2026-05-15' AND DATE '2026-07-15'
  GROUP BY doctorid, facilityid)"""

_CANDIDATES = """
pm_candidates AS (
  SELECT DISTINCT s.interface_id, f.facility_id, f.facility_code, s.doctorid,
         trim(s.npi, ' ') AS ecw_code, trim(s.npi, ' ') AS external_code,
         substr(trim(s.npi, ' '), 1, 30) AS doctors_hl7id, s.speciality, s.has_existing, s.pmcodes_id
  FROM pm_provider_status s
  JOIN activity a ON a.doctorid = s.doctorid AND a.facilityid = s.facilityid
  JOIN pm_facility_status f ON f.interface_id = s.interface_id AND f.facility_id = s.facilityid AND f.is_correct = 1
  WHERE s.is_correct = 0),
pm_ruled AS (
  SELECT c.* FROM pm_candidates c
  WHERE NOT coalesce(
    c.interface_id IN (SELECT id FROM pmlist WHERE lower(rtrim(name, ' ')) = 'adtinmhd')
    AND lower(rtrim(c.speciality, ' ')) IN ('dietician', 'emergency medicine', 'hospitalist', 'pharm d',
                                            'radiology', 'social worker - clinical'), false)),
lab_candidates AS (
  SELECT DISTINCT s.interface_id, f.facility_id, f.facility_code, s.doctorid, trim(s.npi, ' ') AS code,
         substr(trim(s.npi, ' '), 1, 30) AS doctors_hl7id, s.speciality, s.has_existing, s.labcodes_id
  FROM lab_provider_status s
  JOIN activity a ON a.doctorid = s.doctorid AND a.facilityid = s.facilityid
  JOIN lab_facility_status f ON f.interface_id = s.interface_id AND f.facility_id = s.facilityid AND f.is_linked = 1
  WHERE s.is_correct = 0),
pm_changes AS (
  SELECT 'PmCodes' AS mapping_type,
         CASE WHEN has_existing = 0 AND pmcodes_id IS NULL THEN 'Insert' ELSE 'Update' END AS action_type,
         doctorid, facility_id AS edi_facilities_id, interface_id AS pmlist_id, pmcodes_id,
         ecw_code AS pmcodes_ecwcode, ecw_code AS pmcodes_externalcode, 'D' AS pmcodes_flag,
         CAST(NULL AS BIGINT) AS lablist_id, CAST(NULL AS BIGINT) AS labcodes_id, CAST(NULL AS VARCHAR) AS labcodes_code,
         CAST(NULL AS VARCHAR) AS labcodes_flag, doctors_hl7id, CAST(NULL AS VARCHAR) AS edi_facilities_hl7id,
         0 AS is_implemented, CAST(NULL AS TIMESTAMP) AS last_encounter_date,
         TIMESTAMP '2026-06-15 17:00:00' AS createddate_utc, CAST(NULL AS TIMESTAMP) AS modifieddate_utc
  FROM pm_ruled
  WHERE (has_existing = 0 AND pmcodes_id IS NULL) OR (has_existing = 1 AND pmcodes_id IS NOT NULL)),
lab_changes AS (
  SELECT 'LabCodes' AS mapping_type,
         CASE WHEN has_existing = 0 AND labcodes_id IS NULL THEN 'Insert' ELSE 'Update' END AS action_type,
         doctorid, facility_id AS edi_facilities_id, CAST(NULL AS BIGINT) AS pmlist_id, CAST(NULL AS BIGINT) AS pmcodes_id,
         CAST(NULL AS VARCHAR) AS pmcodes_ecwcode, CAST(NULL AS VARCHAR) AS pmcodes_externalcode,
         CAST(NULL AS VARCHAR) AS pmcodes_flag, interface_id AS lablist_id, labcodes_id, code AS labcodes_code,
         'D' AS labcodes_flag, doctors_hl7id, CAST(NULL AS VARCHAR) AS edi_facilities_hl7id,
         0 AS is_implemented, CAST(NULL AS TIMESTAMP) AS last_encounter_date,
         TIMESTAMP '2026-06-15 17:00:00' AS createddate_utc, CAST(NULL AS TIMESTAMP) AS modifieddate_utc
  FROM lab_candidates
  WHERE (has_existing = 0 AND labcodes_id IS NULL) OR (has_existing = 1 AND labcodes_id IS NOT NULL))"""

_DETECT = "WITH" + ",".join([_RUNS, _FACILITIES, _PROVIDERS, _ACTIVITY, _CANDIDATES])

SELECT_PM_RUNS = "WITH" + _RUNS + "\nSELECT * FROM pm_runs"
SELECT_LAB_RUNS = "WITH" + _RUNS + "\nSELECT * FROM lab_runs"
PM_FACILITY_STATUS = _DETECT + "\nSELECT * FROM pm_facility_status"
LAB_FACILITY_STATUS = _DETECT + "\nSELECT * FROM lab_facility_status"
ELIGIBLE_PROVIDERS = _DETECT + "\nSELECT * FROM eligible"
PM_PROVIDER_STATUS = _DETECT + "\nSELECT * FROM pm_provider_status"
LAB_PROVIDER_STATUS = _DETECT + "\nSELECT * FROM lab_provider_status"
ENCOUNTER_ACTIVITY = "WITH" + _ACTIVITY + "\nSELECT * FROM activity"
ENCOUNTER_ACTIVITY_BY_RUN = _DETECT + """
SELECT 'LabCodes' AS mapping_type, r.interface_id, a.doctorid, a.facilityid, a.first_date FROM lab_runs r CROSS JOIN activity a
UNION ALL
SELECT 'PmCodes', r.interface_id, a.doctorid, a.facilityid, a.first_date FROM pm_runs r CROSS JOIN activity a"""
PM_CANDIDATES = _DETECT + "\nSELECT * FROM pm_candidates"
LAB_CANDIDATES = _DETECT + "\nSELECT * FROM lab_candidates"
PM_INTERFACE_RULES = _DETECT + "\nSELECT * FROM pm_ruled"
PM_CHANGE_ROWS = _DETECT + "\nSELECT * FROM pm_changes"
LAB_CHANGE_ROWS = _DETECT + "\nSELECT * FROM lab_changes"
ALL_INTERFACES_CHANGE_PREVIEW = _DETECT + "\nSELECT * FROM lab_changes UNION ALL SELECT * FROM pm_changes"

# Merge of change rows into the queue: pending rows of the kind with equal interface and provider are
# refreshed; other changes are appended with ids above the current maximum.
_CHANGE_COLS = ("mapping_type, action_type, doctorid, edi_facilities_id, pmlist_id, pmcodes_id, pmcodes_ecwcode, "
                "pmcodes_externalcode, pmcodes_flag, lablist_id, labcodes_id, labcodes_code, labcodes_flag, doctors_hl7id, "
                "edi_facilities_hl7id, is_implemented, last_encounter_date, createddate_utc, modifieddate_utc")


def _merged(changes: str) -> str:
    """Queue after merging ``changes`` (a CTE with a ``rank`` column ordering new ids)."""
    return f"""
m AS (
  SELECT q.id AS qid, c.* FROM interfacemappinglog q JOIN {changes} c
    ON q.is_implemented = 0 AND q.doctorid = c.doctorid
   AND ((lower(rtrim(q.mapping_type, ' ')) = 'pmcodes' AND c.mapping_type = 'PmCodes' AND q.pmlist_id = c.pmlist_id)
     OR (lower(rtrim(q.mapping_type, ' ')) = 'labcodes' AND c.mapping_type = 'LabCodes' AND q.lablist_id = c.lablist_id))),
merged AS (
  SELECT q.id, q.mapping_type,
         CASE WHEN m.qid IS NULL THEN q.action_type ELSE m.action_type END AS action_type,
         q.doctorid,
         CASE WHEN m.qid IS NULL THEN q.edi_facilities_id ELSE m.edi_facilities_id END AS edi_facilities_id,
         q.pmlist_id,
         CASE WHEN m.mapping_type = 'PmCodes' THEN m.pmcodes_id ELSE q.pmcodes_id END AS pmcodes_id,
         CASE WHEN m.mapping_type = 'PmCodes' THEN m.pmcodes_ecwcode ELSE q.pmcodes_ecwcode END AS pmcodes_ecwcode,
         CASE WHEN m.mapping_type = 'PmCodes' THEN m.pmcodes_externalcode ELSE q.pmcodes_externalcode END AS pmcodes_externalcode,
         q.pmcodes_flag, q.lablist_id,
         CASE WHEN m.mapping_type = 'LabCodes' THEN m.labcodes_id ELSE q.labcodes_id END AS labcodes_id,
         CASE WHEN m.mapping_type = 'LabCodes' THEN m.labcodes_code ELSE q.labcodes_code END AS labcodes_code,
         q.labcodes_flag,
         CASE WHEN m.qid IS NULL THEN q.doctors_hl7id ELSE m.doctors_hl7id END AS doctors_hl7id,
         q.edi_facilities_hl7id, q.is_implemented, q.last_encounter_date, q.createddate_utc, q.modifieddate_utc
  FROM interfacemappinglog q LEFT JOIN m ON m.qid = q.id
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM interfacemappinglog)
           + row_number() OVER (ORDER BY c.rank, coalesce(c.lablist_id, c.pmlist_id), c.doctorid) AS id,
         {", ".join("c." + x.strip() for x in _CHANGE_COLS.split(","))}
  FROM {changes} c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.doctorid = c.doctorid AND m.mapping_type = c.mapping_type
                                       AND coalesce(m.pmlist_id, m.lablist_id) = coalesce(c.pmlist_id, c.lablist_id)))"""


ENQUEUE_PM_CHANGES = (_DETECT + ",\nranked AS (SELECT *, 1 AS rank FROM pm_changes)," + _merged("ranked")
                      + "\nSELECT * FROM merged")
ENQUEUE_LAB_CHANGES = (_DETECT + ",\nranked AS (SELECT *, 0 AS rank FROM lab_changes)," + _merged("ranked")
                       + "\nSELECT * FROM merged")
LOAD_ALL_INTERFACES = (_DETECT + ",\nranked AS (SELECT *, 0 AS rank FROM lab_changes UNION ALL SELECT *, 1 FROM pm_changes),"
                       + _merged("ranked") + "\nSELECT * FROM merged")

# Apply: the pending snapshot and everything derived from it.
_PENDING = """
sys AS (SELECT min(uid) AS uid FROM users WHERE lower(rtrim(uname, ' ')) = 'interface_system_user' AND delflag = 0),
pending_pm AS (
  SELECT q.id, q.doctorid, q.doctors_hl7id, q.pmcodes_id, q.pmcodes_ecwcode, q.pmcodes_externalcode, q.pmlist_id,
         q.pmcodes_flag, (SELECT uid FROM sys) AS userid_for_log
  FROM interfacemappinglog q WHERE lower(rtrim(q.mapping_type, ' ')) = 'pmcodes' AND q.is_implemented = 0),
pending_lab AS (
  SELECT q.id, q.doctorid, q.labcodes_id, q.labcodes_code, q.labcodes_flag, q.lablist_id,
         (SELECT uid FROM sys) AS userid_for_log
  FROM interfacemappinglog q WHERE lower(rtrim(q.mapping_type, ' ')) = 'labcodes' AND q.is_implemented = 0),
new_pm AS (
  SELECT (SELECT coalesce(max(id), 0) FROM pmcodes) + row_number() OVER (ORDER BY id) AS id, pmlist_id AS pmid,
         doctorid AS itemid, pmcodes_ecwcode AS ecwcode, pmcodes_externalcode AS externalcode, pmcodes_flag AS flag,
         '' AS category
  FROM pending_pm WHERE pmcodes_id IS NULL),
new_lab AS (
  SELECT (SELECT coalesce(max(labcodes_id), 0) FROM labcodes) + row_number() OVER (ORDER BY id) AS labcodes_id,
         lablist_id AS labid, doctorid AS itemid, labcodes_code AS code, labcodes_flag AS flag, '' AS category,
         '' AS prevcode, CAST(NULL AS VARCHAR) AS abnpice
  FROM pending_lab WHERE labcodes_id IS NULL),
pm_winner AS (
  SELECT pmcodes_id, arg_max(pmcodes_ecwcode, id) AS e, arg_max(pmcodes_externalcode, id) AS x,
         max(id) AS qid FROM pending_pm WHERE pmcodes_id IS NOT NULL GROUP BY pmcodes_id),
pm_win AS (SELECT p.pmcodes_id, p.pmcodes_ecwcode, p.pmcodes_externalcode FROM pending_pm p
           JOIN pm_winner w ON w.qid = p.id),
lab_win AS (SELECT p.labcodes_id, p.labcodes_code FROM pending_lab p
            JOIN (SELECT labcodes_id, max(id) AS qid FROM pending_lab WHERE labcodes_id IS NOT NULL GROUP BY labcodes_id) w
              ON w.qid = p.id),
applied_pm AS (
  SELECT c.id, c.pmid, c.itemid,
         CASE WHEN w.pmcodes_id IS NULL THEN c.ecwcode ELSE w.pmcodes_ecwcode END AS ecwcode,
         CASE WHEN w.pmcodes_id IS NULL THEN c.externalcode ELSE w.pmcodes_externalcode END AS externalcode,
         c.flag, c.category
  FROM pmcodes c LEFT JOIN pm_win w ON w.pmcodes_id = c.id
  UNION ALL SELECT * FROM new_pm),
applied_lab AS (
  SELECT c.labcodes_id, c.labid, c.itemid, CASE WHEN w.labcodes_id IS NULL THEN c.code ELSE w.labcodes_code END AS code,
         c.flag, c.category, c.prevcode, c.abnpice
  FROM labcodes c LEFT JOIN lab_win w ON w.labcodes_id = c.labcodes_id
  UNION ALL SELECT * FROM new_lab),
pm_close AS (
  SELECT p.id AS qid, max(n.id) AS new_id FROM pending_pm p JOIN new_pm n ON n.itemid = p.doctorid AND n.pmid = p.pmlist_id
  GROUP BY p.id),
lab_close AS (
  SELECT p.id AS qid, max(n.labcodes_id) AS new_id FROM pending_lab p
  JOIN new_lab n ON n.itemid = p.doctorid AND n.labid = p.lablist_id GROUP BY p.id)"""

_Q_COLS = ["id", "mapping_type", "action_type", "doctorid", "edi_facilities_id", "pmlist_id", "pmcodes_id",
           "pmcodes_ecwcode", "pmcodes_externalcode", "pmcodes_flag", "lablist_id", "labcodes_id", "labcodes_code",
           "labcodes_flag", "doctors_hl7id", "edi_facilities_hl7id", "is_implemented", "last_encounter_date",
           "createddate_utc", "modifieddate_utc"]


def _closed(close_cte: str, code_id: str) -> str:
    cols = []
    for c in _Q_COLS:
        if c == "is_implemented":
            cols.append("CASE WHEN k.qid IS NULL THEN q.is_implemented ELSE 1 END AS is_implemented")
        elif c == code_id:
            cols.append(f"CASE WHEN k.qid IS NULL THEN q.{c} ELSE k.new_id END AS {c}")
        elif c == "modifieddate_utc":
            cols.append("CASE WHEN k.qid IS NULL THEN q.modifieddate_utc ELSE TIMESTAMP '2026-06-15 17:00:00' END "
                        "AS modifieddate_utc")
        else:
            cols.append("q." + c)
    return f"SELECT {', '.join(cols)} FROM interfacemappinglog q LEFT JOIN {close_cte} k ON k.qid = q.id"


PENDING_PM_CHANGES = "WITH" + _PENDING + "\nSELECT * FROM pending_pm"
PENDING_LAB_CHANGES = "WITH" + _PENDING + "\nSELECT * FROM pending_lab"
SYNC_PROVIDER_HL7IDS = "WITH" + _PENDING + """
SELECT d.doctorid, d.facilityid,
       CASE WHEN w.doctorid IS NULL THEN d.hl7id ELSE w.doctors_hl7id END AS hl7id, d.npi, d.speciality
FROM doctors d LEFT JOIN (
  SELECT p.doctorid, p.doctors_hl7id FROM pending_pm p
  JOIN (SELECT doctorid, max(id) AS qid FROM pending_pm GROUP BY doctorid) x ON x.qid = p.id) w ON w.doctorid = d.doctorid"""
APPLY_PM_CODES = "WITH" + _PENDING + "\nSELECT * FROM applied_pm"
APPLY_LAB_CODES = "WITH" + _PENDING + "\nSELECT * FROM applied_lab"
NEW_PM_CODE_IDS = "WITH" + _PENDING + "\nSELECT id, pmid, itemid FROM new_pm"
NEW_LAB_CODE_IDS = "WITH" + _PENDING + "\nSELECT labcodes_id, labid, itemid FROM new_lab"
PM_AUDIT_ROWS = "WITH" + _PENDING + """
SELECT pmlist_id AS interfaceid, 1 AS interfacetype, userid_for_log AS userid,
       TIMESTAMP '2026-06-15 12:00:00' AS updateddatetime, pmcodes_flag AS flag,
       coalesce(pmcodes_externalcode, '') || ':' || coalesce(doctors_hl7id, '') AS value, doctorid AS keyfield
FROM pending_pm"""
LAB_AUDIT_ROWS = "WITH" + _PENDING + """
SELECT lablist_id AS interfaceid, 0 AS interfacetype, userid_for_log AS userid,
       TIMESTAMP '2026-06-15 12:00:00' AS updateddatetime, labcodes_flag AS flag, labcodes_code AS value,
       doctorid AS keyfield
FROM pending_lab"""
CLOSE_PM_QUEUE = "WITH" + _PENDING + "\n" + _closed("pm_close", "pmcodes_id")
CLOSE_LAB_QUEUE = "WITH" + _PENDING + "\n" + _closed("lab_close", "labcodes_id")
APPLY_PM_CHANGES = CLOSE_PM_QUEUE
APPLY_LAB_CHANGES = CLOSE_LAB_QUEUE

# Reports.
_ALL_CODES = """
allc AS (
  SELECT 'PmCodes' AS mapping_type, pmid AS interface_id, itemid, upper(rtrim(flag, ' ')) AS flag_key, id AS code_id, flag,
         ecwcode, externalcode AS code FROM pmcodes
  UNION ALL
  SELECT 'LabCodes', labid, itemid, upper(rtrim(flag, ' ')), labcodes_id, flag, CAST(NULL AS VARCHAR), code FROM labcodes)"""

CURRENT_MAPPINGS = "WITH" + _ALL_CODES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY mapping_type, interface_id, itemid, flag_key ORDER BY code_id DESC) AS rn,
             count(*) OVER (PARTITION BY mapping_type, interface_id, itemid, flag_key) AS versions FROM allc)
SELECT mapping_type, interface_id, itemid, flag_key, code_id, flag, ecwcode, code, versions FROM r WHERE rn = 1"""

DUPLICATE_CODE_VERSIONS = "WITH" + _ALL_CODES + """
SELECT mapping_type, interface_id, itemid, flag_key, count(*) AS versions, max(code_id) AS current_id,
       min(code_id) AS oldest_id,
       CASE WHEN count(DISTINCT lower(rtrim(code, ' '))) + max(CASE WHEN code IS NULL THEN 1 ELSE 0 END) >= 2
            THEN 1 ELSE 0 END AS values_differ
FROM allc GROUP BY mapping_type, interface_id, itemid, flag_key HAVING count(*) >= 2"""

ORPHAN_CODE_MAPPINGS = "WITH" + _ALL_CODES + """
SELECT mapping_type, code_id, interface_id, itemid FROM allc
WHERE lower(rtrim(flag, ' ')) = 'd' AND itemid NOT IN (SELECT doctorid FROM doctors)"""

NPI_QUALITY_REPORT = """
SELECT * FROM (
  SELECT doctorid, npi,
         CASE WHEN npi IS NULL THEN 'null'
              WHEN trim(npi, ' ') = '' THEN 'blank'
              WHEN length(rtrim(npi, ' ')) <> 10 THEN 'length'
              WHEN npi LIKE '9999999%' OR npi LIKE '0000000%' THEN 'placeholder'
              WHEN npi LIKE ' %' THEN 'leading_space' END AS problem
  FROM doctors) WHERE problem IS NOT NULL"""

SHARED_NPI_PROVIDERS = """
WITH d AS (SELECT doctorid, trim(npi, ' ') AS npi FROM doctors WHERE trim(npi, ' ') <> ''),
c AS (SELECT npi, count(*) AS providers FROM d GROUP BY npi HAVING count(*) >= 2)
SELECT d.npi, d.doctorid, c.providers FROM d JOIN c ON c.npi = d.npi"""

QUEUE_BACKLOG = """
WITH p AS (SELECT *, lower(rtrim(mapping_type, ' ')) AS k FROM interfacemappinglog WHERE is_implemented = 0)
SELECT k AS mapping_type, CASE WHEN k = 'pmcodes' THEN pmlist_id WHEN k = 'labcodes' THEN lablist_id END AS interface_id,
       action_type, count(*) AS pending, min(createddate_utc) AS oldest_created, max(createddate_utc) AS newest_created
FROM p GROUP BY 1, 2, 3"""

DUPLICATE_PENDING_ROWS = """
WITH p AS (
  SELECT id, lower(rtrim(mapping_type, ' ')) AS mapping_type,
         CASE WHEN lower(rtrim(mapping_type, ' ')) = 'pmcodes' THEN pmlist_id
              WHEN lower(rtrim(mapping_type, ' ')) = 'labcodes' THEN lablist_id END AS interface_id, doctorid
  FROM interfacemappinglog WHERE is_implemented = 0),
g AS (SELECT mapping_type, interface_id, doctorid, count(*) AS group_size FROM p
      WHERE mapping_type IS NOT NULL AND interface_id IS NOT NULL AND doctorid IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT p.id, p.mapping_type, p.interface_id, p.doctorid, g.group_size FROM p
JOIN g ON g.mapping_type = p.mapping_type AND g.interface_id = p.interface_id AND g.doctorid = p.doctorid"""

STALE_PENDING_CHANGES = _DETECT + """,
prev AS (SELECT * FROM lab_changes UNION ALL SELECT * FROM pm_changes),
p AS (
  SELECT id, CASE WHEN lower(rtrim(mapping_type, ' ')) = 'pmcodes' THEN 'PmCodes'
                  WHEN lower(rtrim(mapping_type, ' ')) = 'labcodes' THEN 'LabCodes' END AS mapping_type,
         CASE WHEN lower(rtrim(mapping_type, ' ')) = 'pmcodes' THEN pmlist_id
              WHEN lower(rtrim(mapping_type, ' ')) = 'labcodes' THEN lablist_id END AS interface_id,
         doctorid, action_type, createddate_utc
  FROM interfacemappinglog WHERE is_implemented = 0)
SELECT * FROM p
WHERE ((p.mapping_type = 'PmCodes' AND p.interface_id IN (SELECT interface_id FROM pm_runs))
    OR (p.mapping_type = 'LabCodes' AND p.interface_id IN (SELECT interface_id FROM lab_runs)))
  AND NOT EXISTS (SELECT 1 FROM prev c WHERE c.mapping_type = p.mapping_type AND c.doctorid = p.doctorid
                    AND coalesce(c.pmlist_id, c.lablist_id) = p.interface_id)"""

QUEUE_AUDIT_MISMATCH = """
WITH q AS (
  SELECT CASE WHEN lower(rtrim(mapping_type, ' ')) = 'pmcodes' THEN 'PmCodes'
              WHEN lower(rtrim(mapping_type, ' ')) = 'labcodes' THEN 'LabCodes' END AS mapping_type,
         CASE WHEN lower(rtrim(mapping_type, ' ')) = 'pmcodes' THEN pmlist_id
              WHEN lower(rtrim(mapping_type, ' ')) = 'labcodes' THEN lablist_id END AS interface_id,
         doctorid, count(*) AS n
  FROM interfacemappinglog WHERE is_implemented = 1 GROUP BY 1, 2, 3),
a AS (
  SELECT CASE interfacetype WHEN 1 THEN 'PmCodes' WHEN 0 THEN 'LabCodes' END AS mapping_type,
         interfaceid AS interface_id, keyfield AS doctorid, count(*) AS n
  FROM interfacedashboardlogs GROUP BY 1, 2, 3),
qq AS (SELECT * FROM q WHERE mapping_type IS NOT NULL AND interface_id IS NOT NULL AND doctorid IS NOT NULL),
aa AS (SELECT * FROM a WHERE mapping_type IS NOT NULL AND interface_id IS NOT NULL AND doctorid IS NOT NULL)
SELECT coalesce(qq.mapping_type, aa.mapping_type) AS mapping_type, coalesce(qq.interface_id, aa.interface_id) AS interface_id,
       coalesce(qq.doctorid, aa.doctorid) AS doctorid, coalesce(qq.n, 0) AS implemented_rows, coalesce(aa.n, 0) AS audit_rows
FROM qq FULL JOIN aa ON qq.mapping_type = aa.mapping_type AND qq.interface_id = aa.interface_id AND qq.doctorid = aa.doctorid
WHERE coalesce(qq.n, 0) <> coalesce(aa.n, 0)"""

LATEST_AUDIT_PER_PROVIDER = """
SELECT interfaceid, interfacetype, userid, updateddatetime, flag, value, keyfield FROM (
  SELECT *, row_number() OVER (PARTITION BY interfacetype, interfaceid, keyfield
                               ORDER BY updateddatetime DESC NULLS LAST, value DESC NULLS LAST, userid DESC NULLS LAST,
                                        flag DESC NULLS LAST) AS rn
  FROM interfacedashboardlogs) WHERE rn = 1"""

REPEAT_CHANGE_CHURN = """
SELECT interfacetype, interfaceid, keyfield, count(*) AS changes, count(DISTINCT value) AS distinct_values,
       min(updateddatetime) AS first_at, max(updateddatetime) AS last_at
FROM interfacedashboardlogs GROUP BY interfacetype, interfaceid, keyfield HAVING count(*) >= 2"""

ORPHAN_ENCOUNTERS = """
SELECT doctorid, count(DISTINCT encounterid) AS encounters, min(date) AS first_date, max(date) AS last_date
FROM enc WHERE doctorid IS NOT NULL AND doctorid NOT IN (SELECT doctorid FROM doctors) GROUP BY doctorid"""

MAPPING_COVERAGE_BY_INTERFACE = _DETECT + """
SELECT 'PmCodes' AS mapping_type, interface_id, count(*) AS eligible, CAST(sum(is_correct) AS BIGINT) AS correct,
       CAST(count(*) - sum(is_correct) - sum(CASE WHEN pmcodes_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS wrong,
       CAST(sum(CASE WHEN pmcodes_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM pm_provider_status GROUP BY interface_id
UNION ALL
SELECT 'LabCodes', interface_id, count(*), CAST(sum(is_correct) AS BIGINT),
       CAST(count(*) - sum(is_correct) - sum(CASE WHEN labcodes_id IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN labcodes_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM lab_provider_status GROUP BY interface_id"""

FACILITY_CONFIG_GAPS = _DETECT + """
SELECT 'PmCodes' AS mapping_type, r.interface_id, o.id AS facility_id, o.code AS facility_code,
       CASE WHEN s.facility_id IS NULL THEN 'no_mapping' ELSE 'wrong_mapping' END AS problem
FROM pm_runs r CROSS JOIN offices o
LEFT JOIN pm_facility_status s ON s.interface_id = r.interface_id AND s.facility_id = o.id
WHERE s.facility_id IS NULL OR s.is_correct = 0
UNION ALL
SELECT 'LabCodes', interface_id, facility_id, facility_code, 'not_linked' FROM lab_facility_status WHERE is_linked = 0"""

BLOCKED_BY_FACILITY = _DETECT + """,
pm_b AS (
  SELECT s.interface_id, s.facilityid, s.doctorid FROM pm_provider_status s
  JOIN activity a ON a.doctorid = s.doctorid AND a.facilityid = s.facilityid
  WHERE s.is_correct = 0 AND NOT EXISTS (SELECT 1 FROM pm_facility_status f WHERE f.interface_id = s.interface_id
                                           AND f.facility_id = s.facilityid AND f.is_correct = 1)),
lab_b AS (
  SELECT s.interface_id, s.facilityid, s.doctorid FROM lab_provider_status s
  JOIN activity a ON a.doctorid = s.doctorid AND a.facilityid = s.facilityid
  WHERE s.is_correct = 0 AND NOT EXISTS (SELECT 1 FROM lab_facility_status f WHERE f.interface_id = s.interface_id
                                           AND f.facility_id = s.facilityid AND f.is_linked = 1))
SELECT 'PmCodes' AS mapping_type, interface_id, facilityid AS facility_id, count(*) AS blocked_providers
FROM pm_b GROUP BY 2, 3
UNION ALL
SELECT 'LabCodes', interface_id, facilityid, count(*) FROM lab_b GROUP BY 2, 3"""

LOAD_BLOCKERS = _DETECT + """,
cand AS (
  SELECT 'PmCodes' AS mapping_type, interface_id, doctorid, facility_id, speciality, facility_code FROM pm_candidates
  UNION ALL
  SELECT 'LabCodes', interface_id, doctorid, facility_id, speciality, facility_code FROM lab_candidates)
SELECT mapping_type, interface_id, doctorid, facility_id, 'null_speciality' AS rule FROM cand WHERE speciality IS NULL
UNION ALL
SELECT mapping_type, interface_id, doctorid, facility_id, 'speciality_over_60' FROM cand
WHERE length(rtrim(speciality, ' ')) > 60
UNION ALL
SELECT mapping_type, interface_id, doctorid, facility_id, 'facility_code_over_10' FROM cand
WHERE facility_code IS NULL OR length(rtrim(facility_code, ' ')) > 10"""

INGEST_ENCOUNTERS = """
SELECT DISTINCT * FROM enc WHERE doctorid IS NOT NULL AND facilityid IS NOT NULL AND date IS NOT NULL"""

# Single-run loads: PM interface 3 and Lab interface 1, window 2026-05-15 to 2026-07-15, method 1.
_ONE_RUN = """
pm_runs AS (
  SELECT id AS interface_id, 1 AS match_method, DATE '2026-05-15' AS start_date, DATE '2026-07-15' AS end_date
  FROM pmlist WHERE id = 3 AND deleteflag = 0),
lab_runs AS (
  SELECT id AS interface_id, 1 AS match_method, DATE '2026-05-15' AS start_date, DATE '2026-07-15' AS end_date
  FROM lablist WHERE id = 1 AND deleteflag = 0)"""

_DETECT_ONE = "WITH" + ",".join([_ONE_RUN, _FACILITIES, _PROVIDERS, _ACTIVITY, _CANDIDATES])
LOAD_PM_INTERFACE = (_DETECT_ONE + ",\nranked AS (SELECT *, 1 AS rank FROM pm_changes)," + _merged("ranked")
                     + "\nSELECT * FROM merged")
LOAD_LAB_INTERFACE = (_DETECT_ONE + ",\nranked AS (SELECT *, 0 AS rank FROM lab_changes)," + _merged("ranked")
                      + "\nSELECT * FROM merged")

APPLY_DRY_RUN = "WITH" + _PENDING + """,
pm_last AS (SELECT p.* FROM pending_pm p JOIN pm_winner w ON w.qid = p.id),
lab_last AS (SELECT p.* FROM pending_lab p
             JOIN (SELECT labcodes_id, max(id) AS qid FROM pending_lab WHERE labcodes_id IS NOT NULL GROUP BY labcodes_id) w
               ON w.qid = p.id),
pm_new AS (SELECT *, (SELECT coalesce(max(id), 0) FROM pmcodes) + row_number() OVER (ORDER BY id) AS code_id
           FROM pending_pm WHERE pmcodes_id IS NULL),
lab_new AS (SELECT *, (SELECT coalesce(max(labcodes_id), 0) FROM labcodes) + row_number() OVER (ORDER BY id) AS code_id
            FROM pending_lab WHERE labcodes_id IS NULL)
SELECT 'PmCodes' AS mapping_type, 'overwrite' AS change, c.id AS code_id, c.pmid AS interface_id, c.itemid, c.flag,
       w.id AS queue_id, c.ecwcode AS old_ecwcode, w.pmcodes_ecwcode AS new_ecwcode, c.externalcode AS old_code,
       w.pmcodes_externalcode AS new_code
FROM pmcodes c JOIN pm_last w ON w.pmcodes_id = c.id
UNION ALL SELECT 'PmCodes', 'insert', code_id, pmlist_id, doctorid, pmcodes_flag, id, NULL, pmcodes_ecwcode, NULL,
       pmcodes_externalcode FROM pm_new
UNION ALL SELECT 'LabCodes', 'overwrite', c.labcodes_id, c.labid, c.itemid, c.flag, w.id, NULL, NULL, c.code, w.labcodes_code
FROM labcodes c JOIN lab_last w ON w.labcodes_id = c.labcodes_id
UNION ALL SELECT 'LabCodes', 'insert', code_id, lablist_id, doctorid, labcodes_flag, id, NULL, NULL, NULL, labcodes_code
FROM lab_new"""

# Counts by direct comparison of every event with every queue row and audit row of its provider.
QUEUE_HISTORY_REPLAY = """WITH
q AS (
  SELECT * FROM (
    SELECT CASE lower(rtrim(mapping_type, ' ')) WHEN 'pmcodes' THEN 'PmCodes' WHEN 'labcodes' THEN 'LabCodes' END AS k,
           CASE lower(rtrim(mapping_type, ' ')) WHEN 'pmcodes' THEN pmlist_id ELSE lablist_id END AS i, doctorid AS d, id,
           createddate_utc AS opened, CASE WHEN is_implemented = 1 THEN modifieddate_utc END AS closed, is_implemented,
           CASE lower(rtrim(mapping_type, ' ')) WHEN 'pmcodes'
                THEN coalesce(pmcodes_externalcode, '') || ':' || coalesce(doctors_hl7id, '') ELSE labcodes_code END AS value
    FROM interfacemappinglog)
  WHERE k IS NOT NULL AND i IS NOT NULL AND d IS NOT NULL AND (is_implemented <> 1 OR closed IS NOT NULL)),
a AS (
  SELECT * FROM (
    SELECT CASE interfacetype WHEN 1 THEN 'PmCodes' WHEN 0 THEN 'LabCodes' END AS k, interfaceid AS i, keyfield AS d,
           updateddatetime + INTERVAL 5 HOUR AS happened, value
    FROM (SELECT * FROM interfacedashboardlogs UNION ALL SELECT * FROM interfacedashboardlogs_archive))
  WHERE k IS NOT NULL AND i IS NOT NULL AND d IS NOT NULL AND happened IS NOT NULL),
e AS (
  SELECT k, i, d, opened AS happened, 'queued' AS event, id, value, opened FROM q
  UNION ALL SELECT k, i, d, closed, 'closed', id, value, opened FROM q WHERE closed IS NOT NULL
  UNION ALL SELECT k, i, d, happened, 'audited', NULL, value, NULL FROM a)
SELECT k AS mapping_type, i AS interface_id, d AS doctorid, happened AS event_at, event, id AS queue_id, value,
       (SELECT count(*) FROM q WHERE q.k = e.k AND q.i = e.i AND q.d = e.d AND q.opened <= e.happened
          AND (q.closed IS NULL OR q.closed >= e.happened)) AS open_rows,
       CASE WHEN event = 'closed' THEN (
         SELECT count(*) FROM a WHERE a.k = e.k AND a.i = e.i AND a.d = e.d AND a.value IS NOT DISTINCT FROM e.value
           AND a.happened BETWEEN e.opened AND e.happened) END AS audits
FROM e"""

# Requested loads: the runs of each interface are its accepted requests; a provider takes the first whose window holds a
# visit at home.
_REQUESTED = """
asked AS (
  SELECT *, CASE WHEN interfacetype = 1 THEN 'PmCodes' ELSE 'LabCodes' END AS kind FROM runrequests
  WHERE match_method = 1
    AND ((interfacetype = 1 AND start_date <= DATE '2026-06-15'
          AND interfaceid IN (SELECT id FROM pmlist WHERE deleteflag = 0))
      OR (interfacetype = 0 AND interfaceid IN (SELECT id FROM lablist WHERE deleteflag = 0)))),
pm_runs AS (SELECT DISTINCT interfaceid AS interface_id FROM asked WHERE kind = 'PmCodes'),
lab_runs AS (SELECT DISTINCT interfaceid AS interface_id FROM asked WHERE kind = 'LabCodes')"""
_ANY_ACTIVITY = """
visits AS (
  SELECT DISTINCT doctorid, facilityid, CAST(date AS DATE) AS day FROM enc
  WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'),
activity AS (SELECT DISTINCT doctorid, facilityid FROM visits),
first_asked AS (
  SELECT kind, interfaceid, doctorid, facilityid, min(requestid) AS requestid
  FROM visits JOIN asked ON day BETWEEN start_date AND end_date GROUP BY ALL)"""
_DETECT_REQUESTED = "WITH" + ",".join([_REQUESTED, _FACILITIES, _PROVIDERS, _ANY_ACTIVITY, _CANDIDATES])
LOAD_REQUESTED_RUNS = (_DETECT_REQUESTED + """,
ranked AS (
  SELECT c.*, f.requestid AS rank FROM (SELECT * FROM lab_changes UNION ALL SELECT * FROM pm_changes) c
  JOIN first_asked f ON f.kind = c.mapping_type AND f.interfaceid = coalesce(c.pmlist_id, c.lablist_id)
    AND f.doctorid = c.doctorid AND f.facilityid = c.edi_facilities_id),""" + _merged("ranked") + "\nSELECT * FROM merged")

# The same with rules for further interfaces; candidates that would fail the load are left out.
_CONFORMING = """
  AND {c}.speciality IS NOT NULL AND length(rtrim({c}.speciality, ' ')) <= 60
  AND {c}.facility_code IS NOT NULL AND length(rtrim({c}.facility_code, ' ')) <= 10
  AND NOT EXISTS (SELECT 1 FROM rules r JOIN {registry} l ON lower(rtrim(l.name, ' ')) = r.name
                  WHERE r.kind = '{kind}' AND l.id = {c}.interface_id AND lower(rtrim({c}.speciality, ' ')) = r.speciality)"""
_FURTHER_RULES = """
rules(kind, name, speciality) AS (
  SELECT 'PmCodes', 'adtinmhd', unnest(['dietician', 'emergency medicine', 'hospitalist', 'pharm d', 'radiology',
                                        'social worker - clinical'])
  UNION ALL VALUES ('PmCodes', 'dft_charges', 'dietician'), ('PmCodes', 'dft_charges', 'pharm d'),
                   ('LabCodes', 'hospital_core_lab', 'radiology'))"""
LOAD_WITH_RULES_AND_QUARANTINE = ("WITH" + ",".join([_REQUESTED, _FURTHER_RULES, _FACILITIES, _PROVIDERS, _ANY_ACTIVITY, _CANDIDATES]) + """,
fit AS (
  SELECT 'PmCodes' AS kind, interface_id, doctorid FROM pm_candidates c WHERE true"""
    + _CONFORMING.format(c="c", registry="pmlist", kind="PmCodes") + """
  UNION ALL SELECT 'LabCodes', interface_id, doctorid FROM lab_candidates c WHERE true"""
    + _CONFORMING.format(c="c", registry="lablist", kind="LabCodes") + """),
ranked AS (
  SELECT c.*, f.requestid AS rank FROM (SELECT * FROM lab_changes UNION ALL SELECT * FROM pm_changes) c
  JOIN fit ON fit.kind = c.mapping_type AND fit.interface_id = coalesce(c.pmlist_id, c.lablist_id) AND fit.doctorid = c.doctorid
  JOIN first_asked f ON f.kind = c.mapping_type AND f.interfaceid = coalesce(c.pmlist_id, c.lablist_id)
    AND f.doctorid = c.doctorid AND f.facilityid = c.edi_facilities_id),""" + _merged("ranked") + "\nSELECT * FROM merged")

CLEAN_UP_QUEUE = f"""
WITH stale AS ({STALE_PENDING_CHANGES}),
p AS (
  SELECT id, lower(rtrim(mapping_type, ' ')) AS kind, doctorid,
         CASE lower(rtrim(mapping_type, ' ')) WHEN 'pmcodes' THEN pmlist_id WHEN 'labcodes' THEN lablist_id END AS iface
  FROM interfacemappinglog WHERE is_implemented = 0 AND id NOT IN (SELECT id FROM stale)),
twice AS (SELECT a.id FROM p a JOIN p b ON a.kind = b.kind AND a.iface = b.iface AND a.doctorid = b.doctorid AND a.id < b.id)
SELECT * FROM interfacemappinglog WHERE id NOT IN (SELECT id FROM stale UNION ALL SELECT id FROM twice)"""

VISITS_BY_CODE_STATE = """
WITH log AS (
  SELECT CASE interfacetype WHEN 1 THEN 'PmCodes' ELSE 'LabCodes' END AS k, interfaceid AS i, keyfield AS d,
         updateddatetime AS logged, max(value) AS value
  FROM (SELECT * FROM interfacedashboardlogs UNION ALL SELECT * FROM interfacedashboardlogs_archive)
  WHERE updateddatetime IS NOT NULL AND interfaceid IS NOT NULL AND keyfield IS NOT NULL AND interfacetype IN (0, 1)
  GROUP BY 1, 2, 3, 4),
seen AS (
  SELECT DISTINCT encounterid, doctorid AS d, date FROM enc
  WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'),
pairs AS (SELECT k, i, s.* FROM seen s JOIN (SELECT DISTINCT k, i, d FROM log) USING (d)),
known AS (
  SELECT p.*, l.logged, l.value, lower(rtrim(n.npi, ' ')) AS npi
  FROM pairs p ASOF LEFT JOIN log l ON p.k = l.k AND p.i = l.i AND p.d = l.d AND p.date >= l.logged
  LEFT JOIN doctors n ON n.doctorid = p.d),
states AS (
  SELECT *, coalesce(trim(npi, ' ') <> '' AND NOT starts_with(npi, '9999999') AND NOT starts_with(npi, '0000000') AND
           CASE k WHEN 'LabCodes' THEN lower(rtrim(value, ' ')) = npi
                  ELSE instr(value, ':') > 0 AND lower(rtrim(substr(value, 1, instr(value, ':') - 1), ' ')) = npi
                       AND lower(rtrim(substr(value, instr(value, ':') + 1), ' ')) = npi END, false) AS fits
  FROM known)
SELECT k AS mapping_type, i AS interface_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS visits,
       count(*) FILTER (WHERE logged IS NULL) AS not_yet_logged, count(*) FILTER (WHERE logged IS NOT NULL AND NOT fits) AS wrong_code,
       count(*) FILTER (WHERE logged IS NOT NULL AND fits) AS right_code
FROM states GROUP BY 1, 2, 3"""
