"""Reading catalog relations from live servers over JDBC.

``read_catalog`` runs each relation's query against each source (one server,
or one database of a server), adds the scope keys, and lands every result
once under a target folder before calling it a success (JDBC reads are lazy).
A source that fails — unreachable, timed out, permission denied — is recorded
and the others continue.  ``nest_catalog`` then folds the flat relations into
the nested snapshot tables the reports read.

Sources and relations are small control lists held by the driver; the rows
themselves never pass through it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from estatelens.functions.codes import DENIED
from estatelens.session import committed, run_concurrently, write_once
from estatelens.sources.tables import schema_of

# Seconds a single catalog query may run.
QUERY_TIMEOUT = 600

# Flat relations of a server, as plain SELECTs over SQL Server's catalog views.
SERVER_RELATIONS = {
    "instance": (
        "SELECT @@SERVERNAME AS server_name, CAST(SERVERPROPERTY('MachineName') AS nvarchar(128)) AS machine_name, "
        "CAST(SERVERPROPERTY('InstanceName') AS nvarchar(128)) AS instance_name, "
        "CAST(SERVERPROPERTY('ProductVersion') AS nvarchar(128)) AS product_version, "
        "CAST(SERVERPROPERTY('ProductLevel') AS nvarchar(128)) AS product_level, "
        "CAST(SERVERPROPERTY('Edition') AS nvarchar(128)) AS edition, "
        "CAST(SERVERPROPERTY('EngineEdition') AS int) AS engine_edition, "
        "CAST(SERVERPROPERTY('Collation') AS nvarchar(128)) AS collation, "
        "CAST(SERVERPROPERTY('IsClustered') AS int) AS is_clustered, "
        "CAST(SERVERPROPERTY('IsHadrEnabled') AS int) AS is_hadr, "
        "CAST(SERVERPROPERTY('IsFullTextInstalled') AS int) AS fulltext, @@VERSION AS full_version, "
        "i.sqlserver_start_time, i.physical_memory_kb, i.cpu_count, SYSUTCDATETIME() AS landed_at "
        "FROM sys.dm_os_sys_info i"
    ),
    "linked_servers": (
        "SELECT name, product, provider, data_source, catalog, is_linked, is_remote_login_enabled, "
        "is_data_access_enabled, modify_date FROM sys.servers"
    ),
    "databases": (
        "SELECT database_id, name, create_date, compatibility_level, recovery_model_desc, state_desc, "
        "collation_name, is_read_only, is_auto_shrink_on FROM sys.databases"
    ),
    "database_files": "SELECT database_id, type AS file_type, size AS size_pages FROM sys.master_files",
    "logins": (
        "SELECT principal_id, name, type, type_desc, is_disabled, default_database_name, default_language_name, "
        "create_date, modify_date FROM sys.server_principals"
    ),
    "job_steps": (
        "SELECT CAST(j.job_id AS nvarchar(36)) AS job_id, j.name AS job_name, j.enabled AS job_enabled, "
        "j.description AS job_description, c.name AS category_name, s.step_id, s.step_name, s.subsystem, "
        "s.command, s.database_name, s.output_file_name FROM msdb.dbo.sysjobs j "
        "LEFT JOIN msdb.dbo.sysjobsteps s ON s.job_id = j.job_id "
        "LEFT JOIN msdb.dbo.syscategories c ON c.category_id = j.category_id"
    ),
    "job_schedules": (
        "SELECT CAST(l.job_id AS nvarchar(36)) AS job_id, s.schedule_id, s.name, s.enabled, s.freq_type, "
        "s.freq_interval, s.freq_subday_type, s.freq_subday_interval, s.active_start_time "
        "FROM msdb.dbo.sysjobschedules l JOIN msdb.dbo.sysschedules s ON s.schedule_id = l.schedule_id"
    ),
    "agent_schedules": (
        "SELECT CAST(j.job_id AS nvarchar(36)) AS job_id, j.name AS job_name, j.enabled AS job_enabled, s.schedule_id, "
        "s.name AS schedule_name, s.enabled, s.freq_type, s.freq_interval, s.freq_subday_type, s.freq_subday_interval, "
        "s.freq_relative_interval, s.freq_recurrence_factor, s.active_start_date, s.active_end_date, "
        "s.active_start_time, s.active_end_time, CASE WHEN r.last_run_date > 0 THEN r.last_run_duration / 10000 * 3600 "
        "+ r.last_run_duration / 100 % 100 * 60 + r.last_run_duration % 100 END AS last_run_seconds "
        "FROM msdb.dbo.sysjobs j JOIN msdb.dbo.sysjobschedules l ON l.job_id = j.job_id "
        "JOIN msdb.dbo.sysschedules s ON s.schedule_id = l.schedule_id "
        "LEFT JOIN msdb.dbo.sysjobservers r ON r.job_id = j.job_id AND r.server_id = 0"
    ),
    "stored_packages": (
        "SELECT 'msdb' AS origin, '\\MSDB\\' + COALESCE(NULLIF(f.foldername, '') + '\\', '') + p.name AS path, "
        "NULLIF(f.foldername, '') AS folder, DATALENGTH(p.packagedata) AS size_bytes, p.createdate AS modified_time, "
        "CAST(p.packagedata AS varbinary(max)) AS content "
        "FROM msdb.dbo.sysssispackages p LEFT JOIN msdb.dbo.sysssispackagefolders f ON f.folderid = p.folderid"
    ),
}

# Flat relations of a server's ETL catalog; values marked sensitive are never read.
ETL_RELATIONS = {
    "projects": (
        "SELECT p.project_id, p.folder_id, f.name AS folder_name, p.name AS project_name, p.description, "
        "p.deployed_by_name, CAST(SWITCHOFFSET(p.last_deployed_time, '+00:00') AS datetime2) AS last_deployed_time "
        "FROM SSISDB.catalog.projects p JOIN SSISDB.catalog.folders f ON f.folder_id = p.folder_id"
    ),
    "packages": (
        "SELECT project_id, name, package_format_version, version_build, description FROM SSISDB.catalog.packages"
    ),
    "parameters": (
        "SELECT project_id, object_type, object_name, parameter_name, data_type, sensitive, "
        "CASE WHEN sensitive = 0 THEN CAST(design_default_value AS nvarchar(4000)) END AS design_default_value, "
        "description, required FROM SSISDB.catalog.object_parameters"
    ),
    "environment_variables": (
        "SELECT e.environment_id, e.folder_id, f.name AS folder_name, e.name AS environment_name, "
        "v.name AS variable_name, v.type, v.sensitive, "
        "CASE WHEN v.sensitive = 0 THEN CAST(v.value AS nvarchar(4000)) END AS value, v.description "
        "FROM SSISDB.catalog.environments e JOIN SSISDB.catalog.folders f ON f.folder_id = e.folder_id "
        "JOIN SSISDB.catalog.environment_variables v ON v.environment_id = e.environment_id"
    ),
    "executions": (
        "SELECT execution_id, folder_name, project_name, package_name, status, "
        "CAST(SWITCHOFFSET(start_time, '+00:00') AS datetime2) AS start_time, "
        "CAST(SWITCHOFFSET(end_time, '+00:00') AS datetime2) AS end_time, executed_as_name, "
        "SYSUTCDATETIME() AS landed_at FROM SSISDB.catalog.executions"
    ),
}

# Flat relations of one database.
DATABASE_RELATIONS = {
    "objects": (
        "SELECT o.object_id, o.schema_id, SCHEMA_NAME(o.schema_id) AS schema_name, o.name, o.type, "
        "o.type_desc, o.parent_object_id, o.is_ms_shipped, o.create_date, o.modify_date, "
        "COALESCE(f.is_disabled, c.is_disabled, t.is_disabled) AS is_disabled, t.is_instead_of_trigger, "
        "CAST(COALESCE(m.definition, c.definition, d.definition) AS nvarchar(max)) AS definition, "
        "f.referenced_object_id, f.delete_referential_action_desc, f.update_referential_action_desc "
        "FROM sys.objects o LEFT JOIN sys.sql_modules m ON m.object_id = o.object_id "
        "LEFT JOIN sys.check_constraints c ON c.object_id = o.object_id "
        "LEFT JOIN sys.default_constraints d ON d.object_id = o.object_id "
        "LEFT JOIN sys.foreign_keys f ON f.object_id = o.object_id "
        "LEFT JOIN sys.triggers t ON t.object_id = o.object_id"
    ),
    "columns": (
        "SELECT c.object_id, c.column_id, c.name, TYPE_NAME(c.user_type_id) AS type_name, c.user_type_id, "
        "c.max_length, c.precision, c.scale, c.is_nullable, c.is_identity, c.default_object_id, "
        "c.collation_name FROM sys.columns c"
    ),
    "indexes": (
        "SELECT i.object_id, i.index_id, i.name, i.type_desc, i.is_unique, i.is_primary_key, "
        "i.is_unique_constraint, i.filter_definition FROM sys.indexes i"
    ),
    "index_columns": (
        "SELECT ic.object_id, ic.index_id, ic.index_column_id, ic.column_id, ic.key_ordinal, "
        "ic.is_included_column FROM sys.index_columns ic"
    ),
    "partitions": (
        "SELECT p.object_id, p.index_id, p.partition_id, p.partition_number, p.rows, "
        "SUM(a.total_pages) AS total_pages, SUM(a.used_pages) AS used_pages, SUM(a.data_pages) AS data_pages "
        "FROM sys.partitions p JOIN sys.allocation_units a ON a.container_id = p.partition_id "
        "GROUP BY p.object_id, p.index_id, p.partition_id, p.partition_number, p.rows"
    ),
    "foreign_key_columns": (
        "SELECT constraint_object_id AS object_id, constraint_column_id, parent_column_id, referenced_column_id "
        "FROM sys.foreign_key_columns"
    ),
    "extended_properties": (
        "SELECT major_id AS object_id, minor_id, name, CAST(value AS nvarchar(max)) AS value "
        "FROM sys.extended_properties WHERE class = 1"
    ),
    "dependencies": (
        "SELECT referencing_id, referencing_minor_id, referenced_id, referenced_schema_name, "
        "referenced_entity_name, referenced_server_name, referenced_database_name "
        "FROM sys.sql_expression_dependencies"
    ),
    "user_types": (
        "SELECT user_type_id, system_type_id, SCHEMA_NAME(schema_id) AS schema_name, name, "
        "TYPE_NAME(system_type_id) AS base_type, max_length, precision, scale, is_nullable, is_table_type "
        "FROM sys.types WHERE is_user_defined = 1"
    ),
    "principals": (
        "SELECT principal_id, name, type, type_desc, default_schema_name, authentication_type_desc, "
        "create_date, modify_date FROM sys.database_principals"
    ),
    "role_members": (
        "SELECT member_principal_id AS principal_id, role_principal_id AS member_of FROM sys.database_role_members"
    ),
    "permissions": (
        "SELECT grantee_principal_id AS principal_id, permission_name, state_desc, class, class_desc, major_id "
        "FROM sys.database_permissions"
    ),
}


# Relations read over several connections, by the number that their rows are dealt on.
SPLIT_ON = {"executions": "execution_id"}
ROWS_PER_TASK = 500_000
MOST_CONNECTIONS = 8  # to one server at a time, so that a collection doesn't slow its own work


@dataclass
class Source:
    """One place to read from: a server, or one database of it."""

    server_id: int
    url: str
    database_id: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def _load(spark: SparkSession, source: Source, **options) -> DataFrame:
    return spark.read.format("jdbc").options(**{"url": source.url, **source.options, **options}).load()


def _read(spark: SparkSession, source: Source, query: str, timeout: int, split_on: str | None = None) -> DataFrame:
    """A query's rows with the scope keys.

    With ``split_on`` the source is asked first for that column's range and the
    number of rows; a long result is then read by several tasks, each a part of
    the range.
    """
    parts = {}
    if split_on:
        bounds = f"SELECT MIN({split_on}) AS low, MAX({split_on}) AS high, COUNT(*) AS found FROM ({query}) q"
        low, high, found = _load(spark, source, query=bounds, queryTimeout=timeout).first()
        if found > ROWS_PER_TASK:
            tasks = min(MOST_CONNECTIONS, -(-found // ROWS_PER_TASK))
            parts = {"partitionColumn": split_on, "lowerBound": low, "upperBound": high + 1, "numPartitions": tasks}
    asked = {"dbtable": f"({query}) q", **parts} if parts else {"query": query}
    df = _load(spark, source, **asked, queryTimeout=timeout).withColumn("server_id", F.lit(source.server_id).cast("bigint"))
    if source.database_id is not None:
        df = df.withColumn("database_id", F.lit(source.database_id).cast("int"))
    return df


def _lower_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def read_catalog(
    spark: SparkSession,
    sources: list[Source],
    relations: dict[str, str],
    target: str,
    timeout: int = QUERY_TIMEOUT,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Land every relation from every source; return the landed tables and an extract log.

    Sources are read side by side, the relations of one source in turn.  The
    log has one row per source and relation: ``label``, ``server_id``,
    ``database_id``, ``status`` (OK, PERMISSION_DENIED or ERROR), ``rows``,
    ``error`` and ``seconds``.  Each landed piece is written once, so a rerun
    reads what an earlier run already landed.
    """
    log = []
    landed: dict[str, list[DataFrame]] = {name: [] for name in relations}

    def read_source(source: Source) -> list[tuple[str, DataFrame | None, int | None, str | None, float]]:
        scope = f"server={source.server_id}" + (
            f"/database={source.database_id}" if source.database_id is not None else ""
        )
        found = []
        for name, query in relations.items():
            started = time.time()
            path = f"{target}/{name}/{scope}"
            try:
                folder = committed(spark, path) or write_once(
                    _lower_columns(_read(spark, source, query, timeout, SPLIT_ON.get(name))), path
                )
                table = spark.read.parquet(folder)
                found.append((name, table, table.count(), None, time.time() - started))
            except Exception as exc:  # a failed source is recorded, the rest continue
                message = str(exc) or type(exc).__name__  # the cause stands below the first line
                found.append((name, None, None, message, time.time() - started))
        return found

    for source, found in zip(sources, run_concurrently([partial(read_source, s) for s in sources]), strict=True):
        for name, table, rows, error, seconds in found:
            if table is not None:
                landed[name].append(table)
            outcome = "FAILED" if table is None else "OK"
            log.append((name, source.server_id, source.database_id, outcome, rows, error, seconds))
    tables = {}
    for name, parts in landed.items():
        if parts:
            result = parts[0]
            for part in parts[1:]:
                result = result.unionByName(part, allowMissingColumns=True)
            tables[name] = result
    extracts = spark.createDataFrame(
        log,
        "label string, server_id bigint, database_id int, outcome string, rows bigint, error string, seconds double",
    )
    status = (
        F.when(F.col("outcome") == "OK", F.lit("OK"))
        .when(F.col("error").rlike(DENIED), F.lit("PERMISSION_DENIED"))
        .otherwise(F.lit("ERROR"))
    )
    return tables, extracts.select("label", "server_id", "database_id", status.alias("status"), "rows", "error", "seconds")


DB = ["server_id", "database_id"]
OBJECT = [*DB, "object_id"]
INDEX = [*OBJECT, "index_id"]
PRINCIPAL = [*DB, "principal_id"]

# Snapshot table -> the relations that hold its rows, and for each list column its relation and parent key.
SNAPSHOT = {
    "sql_instances": (["instance"], {"linked_servers": ("linked_servers", ["server_id"])}),
    "sql_databases": (["databases"], {"files": ("database_files", DB), "user_types": ("user_types", DB)}),
    "sql_objects": (["objects"], {"fk_columns": ("foreign_key_columns", OBJECT), "properties": ("extended_properties", OBJECT)}),
    "sql_columns": (["columns"], {}),
    "sql_indexes": (["indexes"], {"index_columns": ("index_columns", INDEX), "partitions": ("partitions", INDEX)}),
    "sql_dependencies": (["dependencies"], {}),
    "sql_principals": (["principals", "logins"], {"member_of": ("role_members", PRINCIPAL), "permissions": ("permissions", PRINCIPAL)}),
    "agent_job_steps": (["job_steps"], {"schedules": ("job_schedules", ["server_id", "job_id"])}),
    "ssis_projects": (
        ["projects"],
        {"packages": ("packages", ["server_id", "project_id"]), "parameters": ("parameters", ["server_id", "project_id"])},
    ),
    "ssis_environments": (["environment_variables"], {}),
    "etl_executions": (["executions"], {}),
    "agent_schedules": (["agent_schedules"], {}),
    "package_files": (["stored_packages"], {}),
}


def nest_catalog(flat: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fold flat catalog relations into the snapshot tables they make up, with their declared columns.

    Children are grouped per parent key (an index, an object), so each list
    holds one parent's entries.  Parents without children, or whose child
    relation could not be read, get an empty list; columns that a source lacks
    are null.
    """
    out = {}
    for table, (parents, lists) in SNAPSHOT.items():
        found = [flat[name] for name in parents if name in flat]
        if not found:
            continue
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
        for key in DB:
            if key in schema_of(table).names and key not in rows.columns:
                rows = rows.withColumn(key, F.lit(None).cast(schema_of(table)[key].dataType))
        for name, (relation, keys) in lists.items():
            if relation in flat:
                item = schema_of(table)[name].dataType.elementType
                entry = F.struct(*item.names) if isinstance(item, StructType) else F.col(name)
                rows = rows.join(flat[relation].groupBy(*keys).agg(F.collect_list(entry).alias(name)), keys, "left")
        out[table] = rows.select(*[_declared(rows, column, column.name in lists) for column in schema_of(table)])
    return out


def _declared(rows: DataFrame, column: StructField, is_list: bool) -> Column:
    """A column of its declared type; without values it is null, or an empty list."""
    value = F.col(column.name) if column.name in rows.columns else F.lit(None)
    value = value.cast(column.dataType)
    return (F.coalesce(value, F.array().cast(column.dataType)) if is_list else value).alias(column.name)
