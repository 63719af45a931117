"""Sensitive ETL values are masked; others are cut at 4,000 characters."""

from __future__ import annotations

from estatelens.functions.codes import SENSITIVE_MASK
from estatelens.operators.etl import environment_variables, project_parameters
from estatelens.sources.tables import schema_of

# Values made up for the test; none is a real credential.
SECRET = "Pass-Word-0001"
LONG = "y" * 4100


def test_environment_values(spark):
    rows = [
        (1, 7, 2, "F", "Prod", "DbPassword", "String", True, SECRET, "the db password"),
        (1, 7, 2, "F", "Prod", "LongPath", "String", False, LONG, None),
        (1, 7, 2, "F", "Prod", "Empty", "String", False, None, None),
    ]
    out = {r["variable_name"]: r for r in environment_variables(spark.createDataFrame(rows, schema_of("ssis_environments"))).collect()}
    assert out["DbPassword"]["value"] == SENSITIVE_MASK
    assert len(out["LongPath"]["value"]) == 4000 and out["Empty"]["value"] is None
    assert not any(SECRET in str(v) for r in out.values() for v in r)


def test_project_parameters(spark):
    params = [
        (20, None, "ConnPwd", "String", True, SECRET, "d", True),
        (20, None, "Folder", "String", False, LONG, None, False),
        (30, "pkg.dtsx", "PkgOnly", "String", False, "x", None, False),
    ]
    rows = [(1, 10, 3, "F", "P", None, "me", None, [], params)]
    out = {r["parameter_name"]: r for r in project_parameters(spark.createDataFrame(rows, schema_of("ssis_projects"))).collect()}
    assert set(out) == {"ConnPwd", "Folder"}
    assert out["ConnPwd"]["default_value"] == SENSITIVE_MASK
    assert len(out["Folder"]["default_value"]) == 4000
    assert not any(SECRET in str(v) for r in out.values() for v in r)
