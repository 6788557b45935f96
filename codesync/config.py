"""Job parameters: the clock, interface kinds and the rule constants of the source system."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Clock:
    """The three notions of "now" a job uses, fixed once per job so reruns are repeatable.

    ``as_of`` picks the encounter windows and validates start dates, ``local`` stamps
    audit rows and ``utc`` stamps queue rows.
    """

    as_of: dt.date = dt.date(2026, 6, 15)
    local: dt.datetime = dt.datetime(2026, 6, 15, 12, 0, 0)
    utc: dt.datetime = dt.datetime(2026, 6, 15, 17, 0, 0)

    @staticmethod
    def for_day(day: dt.date, utc_time: dt.time = dt.time(17, 0), local_time: dt.time = dt.time(12, 0)) -> "Clock":
        return Clock(day, dt.datetime.combine(day, local_time), dt.datetime.combine(day, utc_time))


PM = "PmCodes"
LAB = "LabCodes"

# Reader for queue rows of one kind compares mapping_type ignoring case and trailing spaces.
KINDS = (PM, LAB)

# Group whose members the automation must never configure.
EXCLUDED_GROUP = 58

# Place-of-service code of an office.
OFFICE_POS = 11

# Prefix (any case) of test accounts and retired facility codes.
TEST_PREFIX = "zz"

# NPIs starting with these are placeholders and never count as a correct mapping.
PLACEHOLDER_NPI_PREFIXES = ("9999999", "0000000")

# Required NPI length after trailing spaces are removed.
NPI_LENGTH = 10

# Encounter rules: a patient visit, and the status of a cancelled one.
PATIENT_VISIT = 1
CANCELLED_STATUS = "CANC"

# PM interfaces the master load selects (compared ignoring case and trailing spaces).
PM_INTERFACE_NAME = "ADTInMHD"

# Lab interfaces the master load selects: a LIKE pattern matched ignoring case.
LAB_INTERFACE_PATTERN = "R%labcorp_OG%"

# Only match method the loaders implement.
MATCH_METHOD = 1

# Months before and after as_of that the master load's encounter window covers.
WINDOW_MONTHS = 1

# Uname of the account logged as applying changes.
SYSTEM_USER = "Interface_System_User"

# Declared widths of the candidate tables; a candidate that breaks one fails the load.
SPECIALITY_WIDTH = 60
FACILITY_CODE_WIDTH = 10
HL7ID_WIDTH = 30

# Interface type codes in the audit log.
AUDIT_TYPE = {PM: 1, LAB: 0}


# Audit rows hold local time, queue rows UTC; UTC is always this much ahead.
UTC_AHEAD = dt.timedelta(hours=5)


@dataclass(frozen=True)
class InterfaceRule:
    """Drop candidates of one speciality on all interfaces of a kind that have this name."""

    kind: str
    interface_name: str
    speciality: str


InterfaceRules = tuple[InterfaceRule, ...]

# Specialities excluded from PM automation on ADTInMHD interfaces.
EXCLUDED_SPECIALITIES = (
    "Dietician",
    "Emergency Medicine",
    "HOSPITALIST",
    "Pharm D",
    "Radiology",
    "Social Worker - Clinical",
)

@dataclass(frozen=True)
class Limits:
    """Bounds that guard broadcasts of small, registry-sized tables."""

    max_runs: int = 10_000


DEFAULT_RULES: InterfaceRules = tuple(InterfaceRule(PM, PM_INTERFACE_NAME, s) for s in EXCLUDED_SPECIALITIES)
# Rules for charge interfaces and hospital laboratories besides.
ALL_RULES: InterfaceRules = (
    *DEFAULT_RULES,
    InterfaceRule(PM, "DFT_Charges", "Dietician"),
    InterfaceRule(PM, "DFT_Charges", "Pharm D"),
    InterfaceRule(LAB, "Hospital_Core_Lab", "Radiology"),
)
DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class Run:
    """One requested load of one interface (one row of a runs table)."""

    interface_id: int | None
    match_method: int | None = MATCH_METHOD
    start_date: dt.date | None = None
    end_date: dt.date | None = None
