"""Schema drift, permissions, package copies, credentials and lineage against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from estatelens.jobs import JOBS
from estatelens.operators.drift import schema_drift
from estatelens.operators.package_estate import credential_keys, package_copy_status
from estatelens.operators.permissions import effective_permissions
from estatelens.sources.tables import read_raw, schema_of

FOLDERS = pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])


def key(name):
    return name.rstrip(" ").lower()


def table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def drift(rows):
    databases = defaultdict(lambda: defaultdict(dict))
    for r in sorted(rows, key=lambda r: (r.object_id, r.column_id), reverse=True):
        databases[r.server_id, r.database_id][r.snapshot_at][key(r.schema_name), key(r.table_name), key(r.column_name)] = r
    found = set()
    for scope, taken in databases.items():
        times = sorted(taken)
        for before, after in zip(times, times[1:]):
            for name in taken[before].keys() | taken[after].keys():
                old, new = taken[before].get(name), taken[after].get(name)
                types = [(r.type_name, r.max_length, r.precision, r.scale) if r else (None,) * 4 for r in (old, new)]
                if old and new and types[0][0].lower() == types[1][0].lower() and types[0][1:] == types[1][1:]:
                    continue
                change = "RETYPED" if old and new else "DROPPED" if old else "ADDED"
                shown = new or old
                found.add((*scope, before, after, shown.schema_name, shown.table_name, shown.column_name, change, *types[0], *types[1]))
    return found


@FOLDERS
def test_drift_equals_brute_force(spark, request, folder):
    snapshots = read_raw(spark, request.getfixturevalue(folder), "schema_snapshots")
    found = [tuple(r) for r in schema_drift(snapshots).collect()]
    assert {r[7] for r in found} == {"ADDED", "DROPPED", "RETYPED"}
    assert len(found) == len(set(found)) and set(found) == drift(snapshots.collect())


def test_recreated_tables_and_case_variants_do_not_drift(spark):
    import datetime as dt

    first, later, last = (dt.datetime(2026, month, 1) for month in (1, 2, 6))

    def column(at, object_id, table_name, name, type_name="int", column_id=1):
        row = {"server_id": 1, "database_id": 5, "snapshot_at": at, "schema_name": "dbo", "table_name": table_name, "object_id": object_id}
        return row | {"column_id": column_id, "column_name": name, "type_name": type_name, "max_length": 4, "precision": 10, "scale": 0}

    rows = [column(first, 10, "Orders", "Id"), column(later, 77, "ORDERS ", "id", "INT"), column(last, 77, "ORDERS", "id", "bigint")]
    rows += [column(later, 80, "New", "a"), column(last, 80, "New", "a"), column(last, 81, "new", "A", "text")]  # the lower id counts
    found = {(r.from_at, r.table_name, r.column_name, r.change, r.old_type, r.new_type) for r in schema_drift(table(spark, "schema_snapshots", rows)).collect()}
    assert found == {(first, "New", "a", "ADDED", None, "int"), (later, "ORDERS", "id", "RETYPED", "INT", "bigint")}
    assert schema_drift(table(spark, "schema_snapshots", rows[:1])).isEmpty()


def held(rows):
    by_id = {(r.server_id, r.database_id, r.principal_id): r for r in rows if r.database_id is not None}
    found = set()
    for (server, database, user), row in by_id.items():
        if row.type.strip() not in ("S", "U", "G"):
            continue
        reached, waiting = {user, 0}, [user]
        while waiting:
            for role in by_id[server, database, waiting.pop()].member_of:
                if role not in reached and (server, database, role) in by_id:
                    reached.add(role)
                    waiting.append(role)
        states = defaultdict(set)
        for holder in reached:
            for p in by_id[server, database, holder].permissions if (server, database, holder) in by_id else []:
                if p.state_desc in ("DENY", "GRANT", "GRANT_WITH_GRANT_OPTION"):
                    states[p["class"], p.major_id, p.permission_name].add((p.state_desc == "DENY", holder == user))
        for permission, entries in states.items():
            denied = any(denies for denies, _ in entries)
            found.add((server, database, user, *permission, row.name, "DENY" if denied else "GRANT", (denied, True) in entries))
    return found


@FOLDERS
def test_permissions_equal_brute_force(spark, request, folder):
    principals = read_raw(spark, request.getfixturevalue(folder), "sql_principals")
    found = [tuple(r) for r in effective_permissions(principals).collect()]
    assert found and len(found) == len(set(found)) and set(found) == held(principals.collect())


def test_a_denial_in_a_nested_role_wins(spark):
    def who(principal_id, name, kind, member_of=(), *permissions):
        entries = [(permission, state, 1, "OBJECT_OR_COLUMN", major) for permission, state, major in permissions]
        return {"server_id": 1, "database_id": 5, "principal_id": principal_id, "name": name, "type": kind, "member_of": list(member_of), "permissions": entries}

    rows = [
        who(0, "public", "R", (), ("SELECT", "GRANT", 30)),
        who(5, "ann", "S", (6,), ("SELECT", "GRANT", 10), ("SELECT", "GRANT", 20), ("SELECT", "REVOKE", 40)),
        who(6, "clerks", "R", (7, 99)), who(7, "staff", "R", (6,), ("SELECT", "DENY", 10), ("UPDATE", "GRANT_WITH_GRANT_OPTION", 10)),
    ]
    found = {(r.name, r.permission_name, r.major_id, r.state, r.direct) for r in effective_permissions(table(spark, "sql_principals", rows)).collect()}
    assert found == {
        ("ann", "SELECT", 10, "DENY", False), ("ann", "SELECT", 20, "GRANT", True),
        ("ann", "SELECT", 30, "GRANT", False), ("ann", "UPDATE", 10, "GRANT", False),
    }


def statuses(rows):
    packages = defaultdict(list)
    for r in rows:
        damaged = r.checksum is not None and r.checksum.lower() != hashlib.sha256(r.content).hexdigest()
        packages[r.package_guid.lower()].append((r, (r.version_major, r.version_minor, r.version_build), damaged))
    found = {}
    for copies in packages.values():
        sound = [(r, version) for r, version, damaged in copies if not damaged]
        newest = max((version for _, version in sound), default=None)
        contents = {bytes(r.content) for r, version in sound if version == newest}
        for r, version, damaged in copies:
            status = "DAMAGED" if damaged else "OLD" if version < newest else "CONFLICT" if len(contents) > 1 else "CURRENT"
            found[r.copy_id] = (status, 0 if damaged else sum(other.content == r.content for other, _ in sound))
    return found


@FOLDERS
def test_copy_status_equals_brute_force(spark, request, folder):
    versions = read_raw(spark, request.getfixturevalue(folder), "package_versions")
    found = package_copy_status(versions).collect()
    assert {r.copy_id: (r.status, r.copies) for r in found} == statuses(versions.collect()) and len(found) == versions.count()
    assert {"CURRENT", "OLD", "CONFLICT"} <= {r.status for r in found}


def test_damaged_copies_tell_nothing_about_others(spark):
    def copy(copy_id, build, content, checksum=None):
        row = {"copy_id": copy_id, "server_id": 1, "package_guid": "{Ab}" if copy_id % 2 else "{aB}", "content": content, "checksum": checksum}
        return row | {"version_major": 1, "version_minor": 0, "version_build": build}

    rows = [copy(1, 9, b"new"), copy(2, 9, b"new", hashlib.sha256(b"new").hexdigest().upper()), copy(3, 10, b"cut", hashlib.sha256(b"cut short").hexdigest())]
    found = {r.copy_id: (r.status, r.copies) for r in package_copy_status(table(spark, "package_versions", [*rows, copy(4, 8, b"new")])).collect()}
    assert found == {1: ("CURRENT", 3), 2: ("CURRENT", 3), 3: ("DAMAGED", 0), 4: ("OLD", 3)}


def test_contents_are_not_shuffled(spark, sf_mid):
    plan = package_copy_status(read_raw(spark, sf_mid, "package_versions"))._jdf.queryExecution().executedPlan().toString()
    carried = [line for line in plan.splitlines() if re.search(r"(Exchange|Sort|Join)", line) and "content#" in line]
    assert "Exchange" in plan and not carried


#: Made-up connection strings with the keys that hold a credential in them.
STRINGS = [
    ("Data Source=a;Password=x1;User=b", ["password"]),
    ("Data Source=a;Password=;User=b", []),
    ("Password=***REDACTED***;DB PWD = {a}", ["db pwd"]),
    ("Password='';;Api_Key=\"\"", []),
    ("pwd=;part;two;x=1", ["pwd"]),
    ("word;AccountKey=ab==;secretly=1", ["accountkey"]),
    ("token", []),
    (" Access Token = t ; ", ["access token"]),
    ("", []),
]


def test_credentials_are_found_by_key_and_value(spark):
    rows = spark.createDataFrame([(k, s) for k, (s, _) in enumerate(STRINGS)], "k int, s string")
    found = {r.k: r.found for r in rows.select("k", credential_keys(rows.s).alias("found")).collect()}
    assert found == {k: keys for k, (_, keys) in enumerate(STRINGS)}


def test_secret_counts_write_out_no_credential(spark, sf_mid):
    found = JOBS["package_connection_secrets"](spark, sf_mid).collect()
    assert any(r.leaking for r in found) and any(r.copy_id is not None for r in found) and any(r.copy_id is None for r in found)
    connections = JOBS["package_connections"](spark, sf_mid).filter("connection_string is not null").groupBy("server_id", "origin", "path").count()
    assert {tuple(r)[:3]: r.connections for r in found if r.copy_id is None} == {tuple(r)[:3]: r[3] for r in connections.collect()}
    for r in found:
        assert r.leaking <= r.with_credential <= r.connections and (r.leaking_keys is None) == (r.leaking == 0)
        assert r.leaking_keys is None or all(re.search("(password|pwd|passwd|token|secret|apikey|api_key|accesskey|accountkey)$", k) and "=" not in k for k in r.leaking_keys.split(", "))


@FOLDERS
def test_lineage_equals_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    flows = defaultdict(lambda: defaultdict(set))
    for r in JOBS["package_dataflows"](spark, path).collect():
        named = next((t for t in (r.open_rowset, r.table_or_view, r.sql_command) if t is not None), None)
        if named is not None and r.dataflow is not None:
            flows[r.server_id, r.origin, r.path, r.dataflow][r.type].add(re.sub(r'[\[\]"]', "", named).strip().lower())
    packages = defaultdict(set)
    for (server, *artifact, _), ends in flows.items():
        for source in ends["SOURCE"]:
            for destination in ends["DESTINATION"]:
                packages[server, source, destination].add(tuple(artifact))
    found = JOBS["table_lineage"](spark, path).collect()
    assert found and {tuple(r)[:3]: r.packages for r in found} == {pair: len(artifacts) for pair, artifacts in packages.items()}
