"""Collecting an estate, with made-up answers in place of servers."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from estatelens.jobs import JOBS
from estatelens.plans import collection
from estatelens.sources import jdbc
from estatelens.sources.jdbc import DATABASE_RELATIONS, ETL_RELATIONS, SERVER_RELATIONS, SNAPSHOT, Source
from estatelens.sources.tables import schema_of

NAMES = {query: name for name, query in {**SERVER_RELATIONS, **ETL_RELATIONS, **DATABASE_RELATIONS}.items()}



def no_rows(relation: str) -> str:
    """Columns of a relation that answers with nothing: those that it fills in the snapshot."""
    for table, (parents, lists) in SNAPSHOT.items():
        fields = {f.name: f.dataType for f in schema_of(table)}
        if relation in parents:
            return ", ".join(f"{n} {t.simpleString()}" for n, t in fields.items() if n not in lists and n != "server_id")
        for column, (name, keys) in lists.items():
            if name == relation:
                item = fields[column].elementType
                filled = {f.name: f.dataType for f in item} if isinstance(item, StructType) else {column: item}
                return ", ".join(f"{n} {t.simpleString()}" for n, t in ({k: fields[k] for k in keys} | filled).items() if n != "server_id")
    raise KeyError(relation)


#: Rows of each relation by server and database; other relations answer with no rows.
ANSWERS = {
    ("databases", 1, None): ("database_id int, name string, state_desc string", [(1, "master", "ONLINE"), (5, "Shop", "ONLINE"), (6, "Closed", "ONLINE"), (7, "Old", "OFFLINE")]),
    ("databases", 3, None): ("database_id int, name string, state_desc string", [(5, "Shop", "ONLINE")]),
    ("stored_packages", 1, None): ("origin string, path string, folder string, size_bytes int, content binary", [("msdb", "\\MSDB\\Load", None, 4, b"<a/>")]),
    ("agent_schedules", 3, None): ("job_id string, job_name string, job_enabled boolean, schedule_id int, enabled boolean, freq_type int", [("j", "nightly", True, 9, False, 4)]),
    ("executions", 1, None): ("execution_id long, package_name string, status int", [(k, "p.dtsx", 7) for k in range(1, 101)]),
    ("objects", 1, 5): ("object_id int, schema_id int, schema_name string, name string, type string", [(10, 1, "dbo", "orders", "U ")]),
    ("objects", 3, 5): ("object_id int, schema_id int, schema_name string, name string, type string", [(10, 1, "dbo", "clients", "U ")]),
    ("columns", 1, 5): ("object_id int, column_id int, name string, type_name string, default_object_id int", [(10, 1, "id", "int", 0)]),
}


@pytest.fixture
def asked(spark, monkeypatch):
    """Answers instead of servers; what was asked for is recorded."""
    record = []

    def load(session, source, **options):
        record.append((source, options))
        if source.url.endswith("down") or source.options.get("databaseName") == "Closed":
            raise RuntimeError("Login failed for user" if source.database_id is None else "timeout")
        query = options.get("query") or options["dbtable"][1:-3]
        inner = query.partition(" FROM (")[2].removesuffix(") q") if query.startswith("SELECT MIN(") else None
        schema, rows = ANSWERS.get((NAMES[inner or query], source.server_id, source.database_id), (no_rows(NAMES[inner or query]), []))
        if inner:
            ids = [r[0] for r in rows]
            return session.createDataFrame([(min(ids, default=None), max(ids, default=None), len(ids))], "LOW long, HIGH long, FOUND long")
        return session.createDataFrame(rows, schema)

    monkeypatch.setattr(jdbc, "_load", load)
    return record


def test_a_refusing_server_or_database_stops_no_other(spark, asked, tmp_path):
    servers = [Source(1, "one"), Source(2, "down"), Source(3, "three")]
    log = collection.collect_estate(spark, servers, f"{tmp_path}/extracts", f"{tmp_path}/snapshot").collect()
    status = {(r.server_id, r.database_id): set() for r in log}
    for r in log:
        status[r.server_id, r.database_id].add(r.status)
    assert status == {(1, None): {"OK"}, (2, None): {"PERMISSION_DENIED"}, (3, None): {"OK"}, (1, 5): {"OK"}, (1, 6): {"ERROR"}, (3, 5): {"OK"}}

    def rows(name, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/snapshot/{name}.parquet").select(*columns).collect())

    assert rows("sql_objects", "server_id", "database_id", "name") == [(1, 5, "orders"), (3, 5, "clients")]
    assert rows("etl_executions", "server_id", "execution_id") == [(1, k) for k in range(1, 101)]
    assert rows("package_files", "server_id", "origin", "path", "content") == [(1, "msdb", "\\MSDB\\Load", b"<a/>")]
    assert rows("agent_schedules", "server_id", "job_enabled", "enabled", "schedule_id") == [(3, True, False, 9)]
    assert rows("ssis_projects", "server_id") == []
    [column] = JOBS["data_dictionary"](spark, f"{tmp_path}/snapshot").collect()
    assert (column.table_name, column.column_name) == ("orders", "id")

    # A second run asks only those that refused before.
    asked.clear()
    collection.collect_estate(spark, servers, f"{tmp_path}/extracts", f"{tmp_path}/again")
    assert {(s.server_id, s.database_id) for s, _ in asked} == {(2, None), (1, 6)}


def test_a_long_execution_history_is_read_in_parts(spark, asked, monkeypatch):
    monkeypatch.setattr(jdbc, "ROWS_PER_TASK", 30)
    found = jdbc._read(spark, Source(1, "one"), ETL_RELATIONS["executions"], 60, "execution_id")
    assert found.count() == 100
    [(_, first), (_, second)] = asked
    assert "COUNT(*)" in first["query"]
    assert {k: second[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")} == {
        "partitionColumn": "execution_id", "lowerBound": 1, "upperBound": 101, "numPartitions": 4,
    }
    assert "query" not in second  # Spark can't split a query, only a table expression
