"""Fixed code tables and name lists used by the reports.

The values must equal those the catalog reports have always used, so they are
stated here plainly and together.  Lookups are literal maps inside the plan
(``create_map`` + ``try_element_at``): no join, no shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Major version number to SQL Server release name.
RELEASES = {
    10: "2008/2008R2",
    11: "2012",
    12: "2014",
    13: "2016",
    14: "2017",
    15: "2019",
    16: "2022",
}

# ETL catalog execution status code to its name.
EXECUTION_STATUS = {
    1: "Created",
    2: "Running",
    3: "Canceled",
    4: "Failed",
    5: "Pending",
    6: "Unexpected",
    7: "Succeeded",
    8: "Stopping",
    9: "Completed",
}
STATUS_FAILED = 4
STATUS_SUCCEEDED = 7

# Agent schedule freq_type to a readable frequency.
FREQUENCIES = {
    1: "Once",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly-relative",
    64: "Agent start",
    128: "Idle",
}

# Server logins that are part of every instance and left out of the login report.
BUILTIN_LOGINS = ["sa", "NT AUTHORITY\\SYSTEM", "NT SERVICE\\MSSQLSERVER"]

# Database principals that every database has.
BUILTIN_PRINCIPALS = ["dbo", "guest", "INFORMATION_SCHEMA", "sys", "public"]

# Schemas that are never reported on, even when they own objects.
BUILTIN_SCHEMAS = [
    "sys",
    "INFORMATION_SCHEMA",
    "guest",
    "db_owner",
    "db_accessadmin",
    "db_securityadmin",
    "db_ddladmin",
    "db_backupoperator",
    "db_datareader",
    "db_datawriter",
    "db_denydatareader",
    "db_denydatawriter",
]

# Object types that make a schema worth reporting on.
SCHEMA_OBJECT_TYPES = ["U", "V", "P", "FN", "IF", "TF", "TR"]

# Object types that carry module source text.
MODULE_TYPES = ["P", "V", "FN", "IF", "TF", "TR"]
FUNCTION_TYPES = ["FN", "IF", "TF"]

# Replacement for masked sensitive catalog values.
SENSITIVE_MASK = "***SENSITIVE/REDACTED***"

# Flag written next to tables that change capture cannot follow.
NO_PK_ALERT = "SIN PK - RIESGO CDC"

# Namespace of the package format's own elements.
DTS_NAMESPACE = "www.microsoft.com/SqlServer/Dts"

# Characters that may not appear in an output folder name.
UNSAFE_PATH_CHARS = r'[\\/:*?"<>|]'

# Error text that marks a failed extract as a permissions problem.
DENIED = r"(?i)permission was denied|does not have permission|Login failed|Cannot open database|access denied"


def lookup(mapping: dict, key: Column) -> Column:
    """Literal-map lookup; NULL for a key that is missing or NULL."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, key)


def status_desc(status: Column) -> Column:
    return F.coalesce(lookup(EXECUTION_STATUS, status), F.lit("Unknown"))


def frequency(freq_type: Column) -> Column:
    return F.coalesce(lookup(FREQUENCIES, freq_type), freq_type.cast("string"))


def release(major: Column) -> Column:
    return F.coalesce(lookup(RELEASES, major), F.lit("Unknown"))
