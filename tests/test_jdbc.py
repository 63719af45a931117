"""Catalog reads over JDBC, against in-memory Derby databases in this process."""

from __future__ import annotations

import tempfile

from estatelens.operators.database import db_permissions
from estatelens.operators.schema_reports import check_constraints, data_dictionary, foreign_keys
from estatelens.operators.scope import discover_databases, discover_schemas, in_scope
from estatelens.sources.jdbc import DATABASE_RELATIONS, ETL_RELATIONS, SERVER_RELATIONS, SNAPSHOT, Source, nest_catalog, read_catalog

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _seed(spark, name: str, objects, indexes, index_columns, partitions) -> str:
    url = f"jdbc:derby:memory:{name};create=true"
    tables = {
        "OBJS": (objects, "object_id int, schema_name string, name string, type string"),
        "IDX": (indexes, "object_id int, index_id int, name string, is_primary_key boolean"),
        "IDXCOLS": (index_columns, "object_id int, index_id int, index_column_id int, column_id int, key_ordinal int, is_included_column boolean"),
        "PARTS": (partitions, "object_id int, index_id int, partition_id bigint, partition_number int, rows bigint, total_pages bigint, used_pages bigint, data_pages bigint"),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.format("jdbc").option("url", url).option("dbtable", table).options(**DERBY).save()
    return url


RELATIONS = {
    "objects": "SELECT * FROM OBJS",
    "indexes": "SELECT * FROM IDX",
    "index_columns": "SELECT * FROM IDXCOLS",
    "partitions": "SELECT * FROM PARTS",
}


def test_read_land_and_nest(spark):
    url_a = _seed(
        spark, "cat_a", [(10, "dbo", "t", "U ")], [(10, 1, "pk", True), (10, 2, "ix", False)],
        [(10, 1, 1, 1, 1, False)], [(10, 1, 7, 1, 100, 9, 8, 7)],
    )
    url_b = _seed(spark, "cat_b", [(10, "dbo", "u", "U ")], [(10, 0, None, False)], [], [(10, 0, 8, 1, 5, 1, 1, 1)])
    sources = [
        Source(1, url_a, 5, DERBY),
        Source(1, url_b, 6, DERBY),
        Source(2, "jdbc:derby:memory:missing_db", 5, DERBY),
    ]
    target = tempfile.mkdtemp(prefix="landed-")
    tables, log = read_catalog(spark, sources, RELATIONS, target)
    outcomes = {(r["label"], r["server_id"], r["database_id"]): r for r in log.collect()}
    assert len(outcomes) == 12
    assert {k[1] for k, r in outcomes.items() if r["status"] != "OK"} == {2}
    assert outcomes[("objects", 1, 5)]["rows"] == 1
    ids = sorted((r["server_id"], r["database_id"], r["object_id"]) for r in tables["objects"].collect())
    assert ids == [(1, 5, 10), (1, 6, 10)]

    flat = dict(tables)
    flat["foreign_key_columns"] = spark.createDataFrame(
        [], "server_id bigint, database_id int, object_id int, constraint_column_id int, parent_column_id int, referenced_column_id int"
    )
    flat["extended_properties"] = spark.createDataFrame(
        [], "server_id bigint, database_id int, object_id int, minor_id int, name string, value string"
    )
    nested = nest_catalog(flat)
    idx = {(r["database_id"], r["index_id"]): r for r in nested["sql_indexes"].collect()}
    assert [p["rows"] for p in idx[(5, 1)]["partitions"]] == [100]
    assert idx[(5, 2)]["partitions"] == [] and idx[(5, 2)]["index_columns"] == []
    assert [c["column_id"] for c in idx[(5, 1)]["index_columns"]] == [1]

    again, log2 = read_catalog(spark, sources[:2], RELATIONS, target)
    assert sorted(r["object_id"] for r in again["objects"].collect()) == [10, 10]
    assert {r["status"] for r in log2.collect()} == {"OK"}


# A made-up shop database: orders refer to customers, and clerks may read orders.
SHOP = {
    "objects": (
        "object_id int, schema_id int, schema_name string, name string, type string, parent_object_id int, is_disabled boolean, "
        "definition string, referenced_object_id int, delete_referential_action_desc string, update_referential_action_desc string",
        [
            (10, 1, "dbo", "customers", "U ", 0, None, None, None, None, None),
            (20, 1, "dbo", "orders", "U ", 0, None, None, None, None, None),
            (30, 1, "dbo", "fk_customer", "F ", 20, False, None, 10, "CASCADE", "NO_ACTION"),
            (40, 1, "dbo", "ck_total", "C ", 20, True, "([total]>(0))", None, None, None),
            (50, 1, "dbo", "df_total", "D ", 20, None, "((1))", None, None, None),
        ],
    ),
    "columns": (
        "object_id int, column_id int, name string, type_name string, default_object_id int",
        [(10, 1, "id", "int", 0), (20, 1, "customer", "int", 0), (20, 2, "total", "int", 50)],
    ),
    "indexes": ("object_id int, index_id int, name string", [(20, 0, None)]),
    "partitions": ("object_id int, index_id int, partition_number int, rows_held bigint", [(20, 0, 1, 9)]),
    "foreign_key_columns": ("object_id int, constraint_column_id int, parent_column_id int, referenced_column_id int", [(30, 1, 1, 1)]),
    "extended_properties": ("object_id int, minor_id int, name string, property_value string", [(20, 2, "MS_Description", "Sum")]),
    "principals": ("principal_id int, name string, type string, type_desc string", [(5, "clerk", "U", "WINDOWS_USER"), (6, "guest2", "S", "SQL_USER")]),
    "role_members": ("principal_id int, member_of int", [(5, 6)]),
    "permissions": (
        "principal_id int, permission_name string, state_desc string, class int, class_desc string, major_id int",
        [(5, "SELECT", "GRANT", 1, "OBJECT_OR_COLUMN", 20)],
    ),
}


def test_collected_relations_feed_the_reports(spark):
    url = "jdbc:derby:memory:shop;create=true"
    for name, (schema, rows) in SHOP.items():
        made = spark.createDataFrame(rows, schema)
        made.toDF(*(c.upper() for c in made.columns)).write.format("jdbc").option("url", url).option("dbtable", f"T_{name}").options(**DERBY).save()
    queries = {name: f"SELECT * FROM T_{name}" for name in SHOP}
    flat, log = read_catalog(spark, [Source(1, url, 7, DERBY)], queries, tempfile.mkdtemp(prefix="shop-"))
    assert {r.status for r in log.collect()} == {"OK"}
    flat["partitions"] = flat["partitions"].selectExpr("*", "rows_held AS rows", "1L AS partition_id", "1L AS total_pages", "1L AS used_pages", "1L AS data_pages")
    flat["extended_properties"] = flat["extended_properties"].withColumnRenamed("property_value", "value")
    flat["databases"] = spark.createDataFrame([(1, 7, "shop", "ONLINE")], "server_id long, database_id int, name string, state_desc string")
    flat["logins"] = spark.createDataFrame([(1, 99, "sa", "S")], "server_id long, principal_id int, name string, type string")

    tables = nest_catalog(flat)
    databases, objects, columns = discover_databases(tables["sql_databases"]), tables["sql_objects"], tables["sql_columns"]
    scoped = in_scope(objects, discover_schemas(tables["sql_databases"], objects))

    [key] = foreign_keys(scoped, objects, columns).collect()
    assert (key.child_table, key.fk_column, key.parent_table, key.parent_column) == ("orders", "customer", "customers", "id")
    assert (key.delete_referential_action_desc, key.is_disabled) == ("CASCADE", False)
    [check] = check_constraints(scoped, objects).collect()
    assert (check.table_name, check.definition, check.is_disabled) == ("orders", "([total]>(0))", True)
    described = {r.column_name: (r.default_value, r.column_description, r.row_count) for r in data_dictionary(scoped, objects, columns, tables["sql_indexes"]).collect()}
    assert described == {"id": (None, None, None), "customer": (None, None, 9), "total": ("((1))", "Sum", 9)}
    granted = {(r.principal, r.permission_name, r.obj_name) for r in db_permissions(tables["sql_principals"], databases, objects).collect()}
    assert granted == {("clerk", "SELECT", "orders"), ("guest2", None, None)}
    members = {(r.database_id, r.name): r.member_of for r in tables["sql_principals"].collect()}
    assert members == {(7, "clerk"): [6], (7, "guest2"): [], (None, "sa"): []}


def test_every_snapshot_relation_has_a_query():
    needed = {name for parents, lists in SNAPSHOT.values() for name in [*parents, *(relation for relation, _ in lists.values())]}
    assert needed == {*SERVER_RELATIONS, *ETL_RELATIONS, *DATABASE_RELATIONS}
