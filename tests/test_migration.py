"""What moves together, keys for change capture, table documents and server references, against plain searches."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from estatelens.jobs import JOBS
from estatelens.operators import migration, table_facts
from estatelens.sources.artifacts import artifacts
from estatelens.sources.tables import Estate, schema_of

MODULES = {"P", "V", "FN", "IF", "TF", "TR"}


def key(name):
    return None if name is None else name.rstrip(" ").lower()


def table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def link(name, source):
    return {"name": name, "data_source": source}


def groups_by_search(instances, databases, dependencies):
    nodes = {(d["server_id"], d["database_id"]): key(d["name"]) for d in databases if d["database_id"] > 4}
    near = defaultdict(set)
    for r in dependencies:
        servers = {r["server_id"]}
        if r["referenced_database_name"] is None:
            continue
        if r["referenced_server_name"] is not None:
            mine = [i for i in instances if i["server_id"] == r["server_id"]]
            sources = {key(x["data_source"]) for i in mine for x in i["linked_servers"] if key(x["name"]) == key(r["referenced_server_name"])} - {None}
            servers = {i["server_id"] for i in instances if {key(i["server_name"]), key(i["machine_name"])} & sources}
        for node, name in nodes.items():
            if node[0] in servers and name == key(r["referenced_database_name"]) and (r["server_id"], r["database_id"]) in nodes:
                near[node].add((r["server_id"], r["database_id"]))
                near[r["server_id"], r["database_id"]].add(node)
    found = set()
    for node in nodes:
        seen, open_ = {node}, [node]
        while open_:
            new = near[open_.pop()] - seen
            seen |= new
            open_ += new
        found.add((*node, *min(seen), len(seen)))
    return found


def as_dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_groups_follow_links_and_linked_servers(spark):
    instances = [
        {"server_id": 1, "server_name": "A", "machine_name": "A", "linked_servers": [link("To B", "hostb "), link("nowhere", "x"), link("void", None)]},
        {"server_id": 2, "server_name": "HOSTB\\X", "machine_name": "HostB", "linked_servers": []},
        {"server_id": 3, "server_name": "hostb", "machine_name": None, "linked_servers": [link("other", "A")]},
    ]
    databases = [{"server_id": s, "database_id": d, "name": n} for s, d, n in [(1, 5, "Shop"), (1, 6, "shop "), (1, 7, "Lone"), (1, 4, "msdb"), (2, 5, "Far"), (3, 9, "FAR"), (3, 10, "End"), (3, 11, "Own")]]
    names = ("server_id", "database_id", "referenced_server_name", "referenced_database_name")
    dependencies = [
        dict(zip(names, row))
        for row in [(1, 5, "TO B ", "far"), (1, 7, "nowhere", "far"), (1, 7, "void", "far"), (1, 7, None, "msdb"), (1, 4, None, "Lone"), (1, 7, "other", "Shop")]
        + [(3, 10, None, "Far"), (3, 10, None, "Far"), (1, 6, None, "Shop"), (3, 11, None, "own"), (9, 9, None, "Shop"), (1, 7, None, None)]
    ]
    frames = [table(spark, n, r) for n, r in (("sql_instances", instances), ("sql_databases", databases), ("sql_dependencies", dependencies))]
    found = {tuple(r) for r in migration.migration_groups(*frames).collect()}
    assert found == {(1, 5, 1, 5, 5), (1, 6, 1, 5, 5), (2, 5, 1, 5, 5), (3, 9, 1, 5, 5), (3, 10, 1, 5, 5), (1, 7, 1, 7, 1), (3, 11, 3, 11, 1)}
    assert found == groups_by_search(instances, databases, dependencies)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_groups_equal_a_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    est = Estate(spark, path)
    found = JOBS["migration_groups"](spark, path).collect()
    expected = groups_by_search(*(as_dicts(t) for t in (est.sql_instances, est.sql_databases, est.sql_dependencies)))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_smallest_complete_unique_index_is_the_key(spark):
    at = {"server_id": 1, "database_id": 5}

    def index(of, number, columns, primary=False, condition=None, unique=True, rows=(2, 3)):
        entries = [{"index_column_id": k, "column_id": c, "key_ordinal": o} for k, (c, o) in enumerate(columns)]
        return at | {
            "object_id": of, "index_id": number, "is_unique": unique, "is_primary_key": primary, "filter_definition": condition,
            "index_columns": entries, "partitions": [{"rows": n} for n in rows],
        }

    indexes = [
        index(1, 2, [(1, 1)]), index(1, 3, [(2, 2), (1, 1), (4, 0)], primary=True), index(1, 5, [(1, 1)], primary=True),
        index(2, 1, [(1, 1), (2, 2)]), index(2, 7, [(2, 1)]), index(2, 6, [(1, 1), (4, 0)]), index(2, 4, [(3, 1)]), index(2, 3, [(1, 1)], condition="x"),
        index(3, 0, [], unique=False), index(3, 2, [(9, 1)]), index(3, 3, [(1, 0)]), index(3, 4, [(1, 1)], unique=False),
        index(4, 2, [(9, 1)], primary=True),
    ]
    columns = [at | {"object_id": t, "column_id": c, "name": f"c{c}", "is_nullable": c == 3} for t in (1, 2, 3) for c in (1, 2, 3, 4)]
    tables = [at | {"object_id": t, "schema_name": "dbo", "name": f"t{t}", "type": "U "} for t in (1, 2, 3, 4, 5)]
    found = table_facts.change_capture_keys(table(spark, "sql_objects", tables), table(spark, "sql_columns", columns), table(spark, "sql_indexes", indexes))
    assert {r.object_id: tuple(r)[5:] for r in found.collect()} == {
        1: (None, "PRIMARY KEY", 3, "c1, c2"),
        2: (5, "UNIQUE INDEX", 6, "c1"),
        3: (5, "NONE", None, None),
        4: (None, "PRIMARY KEY", 2, None),
        5: (None, "NONE", None, None),
    }


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_tables_without_primary_key_have_other_keys(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = JOBS["change_capture_keys"](spark, path).collect()
    keyless = {tuple(r)[:3] for r in JOBS["tables_without_pk"](spark, path).collect()}
    assert {tuple(r)[:3] for r in found if r.key_source != "PRIMARY KEY"} == keyless
    documents = JOBS["table_context_documents"](spark, path).collect()
    assert sorted(tuple(r)[:3] for r in documents) == sorted(tuple(r)[:3] for r in found)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_documents_equal_a_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    est = Estate(spark, path)
    objects = est.sql_objects.drop("definition").collect()
    names = {(o.server_id, o.database_id, o.object_id): f"{o.schema_name}.{o.name}" for o in objects}
    lists = defaultdict(lambda: defaultdict(set))

    def add(kind, row, table_id, other):
        if (row.server_id, row.database_id, other) in names:
            lists[row.server_id, row.database_id, table_id][kind].add(names[row.server_id, row.database_id, other])

    for o in objects:
        if o.type.strip() == "F":
            add("parents", o, o.parent_object_id, o.referenced_object_id)
            add("children", o, o.referenced_object_id, o.parent_object_id)
    for d in est.sql_dependencies.collect():
        if d.referenced_server_name is None and d.referenced_database_name is None:
            add("used_by", d, d.referenced_id, d.referencing_id)
    columns = defaultdict(list)
    for c in est.sql_columns.orderBy("column_id").collect():
        columns[c.server_id, c.database_id, c.object_id].append(f"{c.name} {c.type_name}")
    keys = defaultdict(list)
    for k in JOBS["primary_keys"](spark, path).orderBy("position").collect():
        keys[k.server_id, k.database_id, k.object_id].append(k.column_name)
    for r in JOBS["table_context_documents"](spark, path).collect():
        at = tuple(r)[:3]
        related = tuple(", ".join(sorted(lists[at][kind])) or None for kind in ("parents", "children", "used_by"))
        assert tuple(r)[6:] == (", ".join(columns[at]) or None, ", ".join(keys[at]) or None, *related)


def test_addresses_name_machines(spark):
    texts = ["tcp:Host-1.example\\SQL,1433", "TCP:b", " c ,1", ".", "(local)", "LOCALHOST\\x", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "server string")
    nobody = table(spark, "sql_instances", [{"server_id": 1, "linked_servers": []}])
    assert {r.target for r in migration.server_names(nobody, found).collect()} == {"host-1.example", "b", "c", "(local)"}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_server_references_equal_a_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    est = Estate(spark, path)

    def place(*parts):
        return "/".join("" if p is None else str(p) for p in parts)

    instances = est.sql_instances.collect()
    texts = [(i.server_id, "linked_server", x.name or "", x.data_source) for i in instances for x in i.linked_servers]
    addresses = [i.machine_name for i in instances] + [t[3] for t in texts] + [r.server for r in JOBS["package_connections"](spark, path).collect()]
    targets = {re.split(r"[\\,]", re.sub("^tcp:", "", a, flags=re.I))[0].strip(" ").lower() for a in addresses if a is not None} - {"", ".", "localhost"}
    texts += [(o.server_id, "module", place(o.database_id, o.object_id), o.definition) for o in est.sql_objects.collect() if o.type.strip() in MODULES]
    texts += [(s.server_id, "job", place(s.job_id, s.step_id), s.command) for s in est.agent_job_steps.collect()]
    texts += [(e.server_id, "environment", place(e.environment_id, e.variable_name), e.value) for e in est.ssis_environments.collect()]
    for p in est.ssis_projects.collect():
        texts += [(p.server_id, "parameter", place(p.project_id, x.object_name, x.parameter_name), x.design_default_value) for x in p.parameters]
    texts += [(a.server_id, "file", a.path, a.text) for a in artifacts(est.package_files).collect()]
    expected = {(w.strip(".").lower(), *t[:3]) for t in texts for w in re.findall(r"[\w.-]+", t[3] or "") if w.strip(".").lower() in targets}
    found = JOBS["server_references"](spark, path).collect()
    assert found and len(found) == len(expected) and {tuple(r) for r in found} == expected
