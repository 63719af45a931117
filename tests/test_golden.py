"""Reports on a small hand-built estate whose expected rows are worked out by hand.

Two servers: server 1 runs version 15, server 2 version 10 (memory in bytes,
no authentication type).  Object ids are reused across databases on purpose.
All names, values and credentials here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from estatelens.jobs import JOBS
from estatelens.sources.tables import schema_of

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _instances():
    return [
        (1, "SRV1", "HOST1", None, "15.0.4153.1", "RTM", "Developer", 3, "Latin1", False, True, True,
         "Microsoft SQL Server 2019", T, 8388608, None, 8, [], T),
        (2, "SRV2\\OLD", "HOST2", "OLD", None, "SP4", "Standard", 2, "Latin1", False, None, False,
         "Microsoft SQL Server 2008 R2 (SP2) - 10.50.4000.0 (X64)", T, None, 4294967296, 4, [], T),
    ]


def _databases():
    return [
        (1, 1, "master", T, 150, "SIMPLE", "ONLINE", None, False, False, [(0, 512)], []),
        (1, 5, "Sales", T, 150, "FULL", "ONLINE", "Latin1", False, False, [(0, 1024), (0, 256), (1, 128)],
         [(257, 56, "dbo", "Phone", "varchar", 20, 0, 0, True, False)]),
        (1, 6, "Archive", T, 150, "FULL", "OFFLINE", None, True, False, [(0, 64)], []),
        (1, 7, "Stage Db", T, 150, "SIMPLE", "online", None, False, False, [], []),
        (2, 5, "Legacy", T, 100, "FULL", "ONLINE", None, False, True, [(0, 3)], []),
    ]


def _obj(server, db, oid, schema, name, typ, parent=0, **extra):
    row = {
        "server_id": server, "database_id": db, "object_id": oid, "schema_id": 1, "schema_name": schema,
        "name": name, "type": typ, "type_desc": typ.strip(), "parent_object_id": parent, "is_ms_shipped": False,
        "create_date": T, "modify_date": T, "is_disabled": None, "is_instead_of_trigger": None, "definition": None,
        "referenced_object_id": None, "delete_referential_action_desc": None, "update_referential_action_desc": None,
        "fk_columns": None, "properties": [],
    }
    row.update(extra)
    return row


def _objects():
    return [
        _obj(1, 5, 101, "dbo", "Orders", "U ", properties=[(0, "MS_Description", "orders"), (2, "MS_Description", "when")]),
        _obj(1, 5, 102, "dbo ", "AuditLog", "U "),
        _obj(1, 5, 103, "DBO", "OrderDetails", "U "),
        _obj(1, 5, 104, "dbo", "FK_Details_Orders", "F ", parent=103, referenced_object_id=101,
             fk_columns=[(1, 1, 1)], delete_referential_action_desc="NO_ACTION", update_referential_action_desc="NO_ACTION",
             is_disabled=False),
        _obj(1, 5, 105, "dbo", "usp_Load", "P ", definition="CREATE PROC usp_Load AS SELECT 1 -- pwd=secret1"),
        _obj(1, 5, 106, "sys", "sysobj", "U "),
        _obj(1, 5, 107, "dbo", "CK_Qty", "C ", parent=103, definition="([Qty]>(0))", is_disabled=False),
        _obj(1, 7, 101, "staging", "Raw", "U "),
        _obj(1, 6, 101, "dbo", "Old", "U "),
        _obj(2, 5, 101, "dbo", "Legacy", "U "),
    ]


def _columns():
    c = lambda s, d, o, i, n: (s, d, o, i, n, "int", 56, 4, 10, 0, False, False, 0, None)
    return [c(1, 5, 101, 1, "OrderID"), c(1, 5, 101, 2, "OrderDate"), c(1, 5, 103, 1, "OrderID"),
            c(1, 5, 103, 2, "Qty"), c(1, 5, 103, 3, "Note"), c(1, 7, 101, 1, "Id"), c(2, 5, 101, 1, "Id")]


def _indexes():
    part = lambda n, rows, pages: (n * 10, n, rows, pages, pages, pages)
    return [
        (1, 5, 101, 1, "PK_Orders", "CLUSTERED", True, True, False, None, [(1, 1, 1, False)], [part(1, 100, 16)]),
        (1, 5, 101, 2, "IX_Date", "NONCLUSTERED", False, False, False, None,
         [(1, 2, 1, False), (2, 1, 0, True), (3, 2, 0, True)], [part(1, 100, 1)]),
        (1, 5, 102, 0, None, "HEAP", False, False, False, None, [], [part(1, 7, 16), part(2, 7, 0)]),
        (1, 5, 103, 1, "CX_Details", "CLUSTERED", True, False, True, None, [(1, 1, 1, False)], [part(1, 0, 0)]),
        (1, 7, 101, 0, None, "HEAP", False, False, False, None, [], [part(1, 5, 1)]),
        (2, 5, 101, 0, None, "HEAP", False, False, False, None, [], [part(1, 9, 1)]),
    ]


def _principals():
    p = lambda s, d, pid, name, typ, member_of=(), perms=(): (
        s, d, pid, name, typ, {"S": "SQL_USER", "R": "DATABASE_ROLE", "U": "WINDOWS_USER"}[typ], False,
        "dbo", None, None, "INSTANCE", T, T, list(member_of), list(perms))
    return [
        p(1, None, 1, "sa", "S"), p(1, None, 2, "app_login", "S"),
        p(1, 5, 1, "dbo", "U"), p(1, 5, 5, "reader", "R", member_of=[6]), p(1, 5, 6, "auditors", "R"),
        p(1, 5, 7, "app", "S", member_of=[5, 99, 5], perms=[("SELECT", "GRANT", 1, "OBJECT_OR_COLUMN", 101),
                                                            ("CONNECT", "GRANT", 0, "DATABASE", 101)]),
        p(2, 5, 7, "legacy_user", "S"),
    ]


@pytest.fixture(scope="module")
def estate(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    tables = {
        "sql_instances": _instances(), "sql_databases": _databases(), "sql_objects": _objects(),
        "sql_columns": _columns(), "sql_indexes": _indexes(), "sql_principals": _principals(),
        "sql_dependencies": [(1, 5, 105, 0, 101, None, "Orders", None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(spark, name, folder, *cols):
    return sorted(tuple(r[c] for c in cols) for r in JOBS[name](spark, folder).collect())


def test_scope(spark, estate):
    assert rows(spark, "discover_databases", estate, "server_id", "database_id") == [(1, 5), (1, 7), (2, 5)]
    assert rows(spark, "discover_schemas", estate, "server_id", "database_id", "schema_name") == [
        (1, 5, "DBO"), (1, 7, "staging"), (2, 5, "dbo")
    ]


def test_versions_and_config(spark, estate):
    assert rows(spark, "server_version", estate, "server_id", "major", "release", "has_string_agg") == [
        (1, 15, "2019", True), (2, 10, "2008/2008R2", False)
    ]
    assert rows(spark, "server_config", estate, "server_id", "user_db_count", "memory_mb") == [(1, 3, 8192), (2, 1, 4096)]


def test_database_summary(spark, estate):
    got = rows(spark, "database_summary", estate, "server_id", "database_id", "data_mb", "log_mb")
    assert got == [(1, 5, 10.0, 1.0), (1, 6, 0.5, None), (1, 7, None, None), (2, 5, 0.0234375, None)]


def test_tables_without_pk_and_ranking(spark, estate):
    assert rows(spark, "tables_without_pk", estate, "server_id", "database_id", "object_id", "partition_number", "row_count") == [
        (1, 5, 102, 1, 7), (1, 5, 102, 2, 7), (1, 5, 103, 1, 0), (1, 7, 101, 1, 5), (2, 5, 101, 1, 9)
    ]
    assert rows(spark, "estate_cdc_risk_ranking", estate, "rank", "server_id", "database_id", "object_id", "row_count") == [
        (1, 1, 5, 102, 14), (2, 2, 5, 101, 9), (3, 1, 7, 101, 5), (4, 1, 5, 103, 0), (5, 1, 5, 106, None)
    ]


def test_index_definitions_order_included_columns(spark, estate):
    got = rows(spark, "index_definitions", estate, "object_id", "index_name", "key_columns", "included_columns")
    assert got == [
        (101, "IX_Date", "OrderDate", "OrderID, OrderDate"),
        (101, "PK_Orders", "OrderID", None),
        (103, "CX_Details", "OrderID", None),
    ]


def test_table_sizes_round_half_up(spark, estate):
    got = rows(spark, "table_sizes", estate, "server_id", "database_id", "object_id", "row_count", "total_mb")
    assert got == [
        (1, 5, 101, 100, Decimal("0.13")),
        (1, 5, 102, 7, Decimal("0.13")),
        (1, 5, 103, 0, Decimal("0.00")),
        (1, 7, 101, 5, Decimal("0.01")),
        (2, 5, 101, 9, Decimal("0.01")),
    ]


def test_principals_roles_permissions(spark, estate):
    assert rows(spark, "db_principals", estate, "server_id", "name", "authentication_type_desc") == [
        (1, "app", "INSTANCE"), (1, "auditors", "INSTANCE"), (1, "reader", "INSTANCE"), (2, "legacy_user", "N/A")
    ]
    assert rows(spark, "role_members", estate, "role_name", "member_name") == [("auditors", "reader"), ("reader", "app")]
    assert rows(spark, "role_membership_closure", estate, "member_name", "role_name", "depth") == [
        ("app", "auditors", 2), ("app", "reader", 1), ("reader", "auditors", 1)
    ]
    perms = rows(spark, "db_permissions", estate, "principal", "permission_name", "obj_name")
    assert perms == [
        ("app", "CONNECT", None), ("app", "SELECT", "Orders"), ("auditors", None, None),
        ("legacy_user", None, None), ("reader", None, None),
    ]
    assert rows(spark, "server_logins", estate, "server_id", "name") == [(1, "app_login")]


def test_keys_and_properties(spark, estate):
    assert rows(spark, "foreign_keys", estate, "child_table", "fk_column", "parent_table", "parent_column") == [
        ("OrderDetails", "OrderID", "Orders", "OrderID")
    ]
    assert rows(spark, "extended_properties", estate, "object_name", "minor_id", "column_name") == [
        ("Orders", 0, None), ("Orders", 2, "OrderDate")
    ]
    assert rows(spark, "check_constraints", estate, "table_name", "constraint_name") == [("OrderDetails", "CK_Qty")]
    assert rows(spark, "foreign_key_load_order", estate, "server_id", "database_id", "object_id", "load_level") == [
        (1, 5, 101, 0), (1, 5, 102, 0), (1, 5, 103, 1), (1, 5, 106, 0), (1, 6, 101, 0), (1, 7, 101, 0), (2, 5, 101, 0)
    ]


def test_module_text_and_redaction(spark, estate):
    assert rows(spark, "procedure_code", estate, "sp_name") == [("usp_Load",)]
    assert rows(spark, "redact_secrets", estate, "text", "changed") == [
        ("([Qty]>(0))", False), ("CREATE PROC usp_Load AS SELECT 1 -- pwd=***REDACTED***", True)
    ]
    assert rows(spark, "user_types", estate, "server_id", "database_id", "type_name") == [(1, 5, "Phone")]
    assert rows(spark, "dependencies", estate, "scope_schema", "referencing_object", "referenced_object") == [
        ("DBO", "usp_Load", "Orders")
    ]


def test_output_paths(spark, estate):
    assert rows(spark, "report_output_paths", estate, "relative_path") == [
        ("SRV1",), ("SRV1/Sales",), ("SRV1/Sales/DBO",), ("SRV1/Stage Db",), ("SRV1/Stage Db/staging",),
        ("SRV2_OLD",), ("SRV2_OLD/Legacy",), ("SRV2_OLD/Legacy/dbo",),
    ]
