"""Collecting a whole estate from its live servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators.scope import online_user_databases
from estatelens.session import run_concurrently
from estatelens.sources.jdbc import DATABASE_RELATIONS, ETL_RELATIONS, SERVER_RELATIONS, Source, nest_catalog, read_catalog
from estatelens.sources.tables import SCHEMAS, schema_of

COLLECTED = [name for name in SCHEMAS if name not in ("schema_snapshots", "package_versions")]  # those two gather several runs


def collect_estate(spark: SparkSession, servers: list[Source], extracts: str, snapshot: str) -> DataFrame:
    """Write the snapshot tables of ``servers`` into the new folder ``snapshot``; return the extract log.

    First the relations of each server are read, its ETL catalog and its stored
    packages among them, then those of every online user database that the servers
    name.  A server, database or relation that refuses is recorded in the log, and
    the others continue: tables without any rows are written empty.  Extracts are
    landed once under ``extracts``, so a run that was cut short goes on where it
    stopped; give it the same folder again and another ``snapshot``.
    """
    flat, log = read_catalog(spark, servers, {**SERVER_RELATIONS, **ETL_RELATIONS}, extracts)
    if "databases" in flat:
        by_id = {server.server_id: server for server in servers}
        online = online_user_databases(flat["databases"]).select("server_id", "database_id", "name").collect()
        databases = []
        for row in online:
            server = by_id[row.server_id]
            databases.append(Source(row.server_id, server.url, row.database_id, {**server.options, "databaseName": row.name}))
        more, details = read_catalog(spark, databases, DATABASE_RELATIONS, extracts)
        flat, log = {**flat, **more}, log.unionByName(details)
    tables = nest_catalog(flat)

    def write(name: str) -> None:
        rows = tables[name] if name in tables else spark.createDataFrame([], schema_of(name))
        rows.write.parquet(f"{snapshot}/{name}.parquet")

    run_concurrently([lambda name=name: write(name) for name in COLLECTED])
    return log
