"""Row rules of the reconciliation: active offices, active providers, NPIs and encounters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from codesync import config as C
from codesync.functions.dates import ntz


def active_office(pos: str = "pos", deleteflag: str = "deleteflag", code: str = "code") -> Column:
    """An office (pos 11) that is not deleted and whose code does not start with 'zz' in any case.

    A NULL code is not active (the NOT LIKE test is unknown).
    """
    return F.expr(f"`{pos}` = {C.OFFICE_POS} AND `{deleteflag}` = 0 AND NOT "
                  f"(lower(substring(`{code}`, 1, {len(C.TEST_PREFIX)})) = '{C.TEST_PREFIX.lower()}')")


def active_provider_user(ulname: str = "ulname", status: str = "status", usertype: str = "usertype",
                         delflag: str = "delflag") -> Column:
    """A provider login (usertype 1) that is enabled, not deleted and not a 'zz' test account."""
    return F.expr(f"NOT (lower(substring(`{ulname}`, 1, {len(C.TEST_PREFIX)})) = '{C.TEST_PREFIX.lower()}') "
                  f"AND `{status}` = 0 AND `{usertype}` = 1 AND `{delflag}` = 0")


def well_formed_npi(npi: str = "npi") -> Column:
    """Not NULL, not blank and 10 characters long once trailing spaces are removed (no digit test)."""
    return F.expr(f"`{npi}` IS NOT NULL AND NOT (trim(`{npi}`) = '') AND length(rtrim(`{npi}`)) = {C.NPI_LENGTH}")


def placeholder_npi(npi: str = "npi") -> Column:
    """Starts with one of the placeholder prefixes."""
    return F.expr(" OR ".join(f"startswith(`{npi}`, '{p}')" for p in C.PLACEHOLDER_NPI_PREFIXES))


def usable_npi(npi: str = "npi") -> Column:
    """An NPI a mapping can be correct for: not blank and no placeholder (NULL counts as unusable)."""
    bad = " OR ".join(f"startswith(`{npi}`, '{p}')" for p in C.PLACEHOLDER_NPI_PREFIXES)
    return F.expr(f"coalesce(NOT (trim(`{npi}`) = '') AND NOT ({bad}), false)")


def qualifying_encounter(enctype: str = "enctype", deleteflag: str = "deleteflag", status: str = "status") -> Column:
    """A patient visit that is not deleted and not cancelled; a NULL status does not qualify."""
    return F.expr(f"`{enctype}` = {C.PATIENT_VISIT} AND `{deleteflag}` = 0 AND "
                  f"NOT (lower(rtrim(`{status}`)) = '{C.CANCELLED_STATUS.lower()}')")


def in_day_range(ts: str, start: dt.date, end: dt.date, day_partition: str | None = None) -> Column:
    """Calendar date of ``ts`` in [start, end], as literal timestamp bounds the Parquet scan can use.

    When the table is partitioned by the calendar date (``day_partition``), the same bounds on
    that column prune whole partitions.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    cond = (F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi))
    if day_partition:
        cond = cond & F.col(day_partition).between(F.lit(start), F.lit(end))
    return cond


DAY_PARTITION = "visit_date"


def encounter_days(enc, start: dt.date, end: dt.date) -> Column:
    """Encounter date in [start, end], also pruning ``visit_date`` partitions of a landed encounter table."""
    return in_day_range("date", start, end, DAY_PARTITION if DAY_PARTITION in enc.columns else None)
