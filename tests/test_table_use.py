"""Tables that nothing mentions, against a search of every name in every text."""

from __future__ import annotations

import re

import pytest

from estatelens.jobs import JOBS
from estatelens.operators.table_use import unused_tables, words_of
from estatelens.sources.tables import Estate, schema_of


def key(name):
    return (name or "").rstrip(" ").lower()


def unused(est, texts):
    objects, databases = est.sql_objects.collect(), {(d.server_id, d.database_id): d for d in est.sql_databases.collect()}
    builtin = {"sys", "information_schema", "guest"}
    words = {w for text in texts for w in re.findall(r"\w+", text.lower())}
    by_id, by_name = set(), set()
    for d in est.sql_dependencies.collect():
        by_id.add((d.server_id, d.database_id, d.referenced_id))
        if d.referenced_database_name is not None:
            by_name.add((key(d.referenced_database_name), key(d.referenced_entity_name)))
    for o in objects:
        if o.type.strip() == "F" and o.parent_object_id != o.referenced_object_id:
            by_id.add((o.server_id, o.database_id, o.referenced_object_id))
    rows = {}
    for i in est.sql_indexes.collect():
        if i.index_id in (0, 1) and i.partitions:
            at = (i.server_id, i.database_id, i.object_id)
            rows[at] = rows.get(at, 0) + sum(p.rows for p in i.partitions)
    found = {}
    for o in objects:
        home, at = databases.get((o.server_id, o.database_id)), (o.server_id, o.database_id, o.object_id)
        if o.type.strip() != "U" or not home or home.database_id <= 4 or home.state_desc.upper() != "ONLINE":
            continue
        if key(o.schema_name) in builtin or key(o.schema_name).startswith("db_"):
            continue
        if at not in by_id and (key(home.name), key(o.name)) not in by_name and key(o.name) not in words:
            found[at] = (o.schema_name, o.name, rows.get(at))
    return found


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_unused_tables_equal_a_full_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = []
    for job, column in (("package_sql_tasks", "sql_text"), ("package_cdata_sql", "sql_text"), ("tsql_job_steps", "sql_text"), ("package_sql_sources", "value")):
        texts += [r[0] for r in JOBS[job](spark, path).select(column).collect()]
    found = JOBS["unused_tables"](spark, path).collect()
    assert found and {tuple(r)[:3]: tuple(r)[3:] for r in found} == unused(Estate(spark, path), texts)
    sizes = [-1 if r.row_count is None else r.row_count for r in found]
    assert sizes == sorted(sizes, reverse=True) and len(found) == len({tuple(r)[:3] for r in found})


def test_each_kind_of_mention_counts(spark):
    def table(name, rows):
        schema = schema_of(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    names = ["Orders", "by_id", "By Name ", "parent", "own_parent", "order", "Órdenes_2", "orders2"]
    objects = [{"server_id": 1, "database_id": 5, "object_id": k, "schema_name": "dbo", "name": n, "type": "U "} for k, n in enumerate(names)]
    keys = [{"parent_object_id": p, "referenced_object_id": r} for p, r in ((0, 3), (4, 4))]
    keys = [{"server_id": 1, "database_id": 5, "object_id": 90 + k, "schema_name": "dbo", "name": "fk", "type": "F "} | row for k, row in enumerate(keys)]
    dependencies = [
        {"server_id": 1, "database_id": 5, "referenced_id": 1, "referenced_entity_name": "x"},
        {"server_id": 9, "database_id": 9, "referenced_entity_name": "BY NAME", "referenced_database_name": "shop "},
        {"server_id": 9, "database_id": 9, "referenced_entity_name": "own_parent", "referenced_database_name": "elsewhere"},
    ]
    texts = spark.createDataFrame([("select * from [dbo].[ORDERS]-- órdenes_2",), (None,), ("insert orders2_new",)], "sql string")
    objects = table("sql_objects", objects + keys)
    databases = table("sql_databases", [{"server_id": 1, "database_id": 5, "name": "Shop"}])
    found = unused_tables(objects, objects, databases, table("sql_indexes", []), table("sql_dependencies", dependencies), [texts])
    assert {r.table_name: r.row_count for r in found.collect()} == {"own_parent": None, "order": None, "orders2": None}


def test_words_are_whole_runs(spark):
    texts = spark.createDataFrame([("a.b-c_d 7e;Ä",), ("A",), ("",)], "t string")
    assert {r.word for r in words_of([texts, texts]).collect()} == {"a", "b", "c_d", "7e", "ä"}
