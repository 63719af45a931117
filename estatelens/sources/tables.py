"""Declared schemas and loaders for the landed estate snapshot.

Every estate table is read with a declared ``StructType`` (nothing is
inferred).  Snapshot tables hold no row twice, so nothing is de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estatelens.session import table_path

SCHEMAS: dict[str, str] = {
    "sql_instances": (
        "server_id bigint, server_name string, machine_name string, instance_name string, "
        "product_version string, product_level string, edition string, engine_edition int, "
        "collation string, is_clustered boolean, is_hadr boolean, fulltext boolean, "
        "full_version string, sqlserver_start_time timestamp, physical_memory_kb bigint, "
        "physical_memory_in_bytes bigint, cpu_count int, "
        "linked_servers array<struct<name:string, product:string, provider:string, "
        "data_source:string, catalog:string, is_linked:boolean, is_remote_login_enabled:boolean, "
        "is_data_access_enabled:boolean, modify_date:timestamp>>, landed_at timestamp"
    ),
    "sql_databases": (
        "server_id bigint, database_id int, name string, create_date timestamp, "
        "compatibility_level int, recovery_model_desc string, state_desc string, "
        "collation_name string, is_read_only boolean, is_auto_shrink_on boolean, "
        "files array<struct<file_type:int, size_pages:bigint>>, "
        "user_types array<struct<user_type_id:int, system_type_id:int, schema_name:string, "
        "name:string, base_type:string, max_length:int, precision:int, scale:int, "
        "is_nullable:boolean, is_table_type:boolean>>"
    ),
    "sql_objects": (
        "server_id bigint, database_id int, object_id int, schema_id int, schema_name string, "
        "name string, type string, type_desc string, parent_object_id int, is_ms_shipped boolean, "
        "create_date timestamp, modify_date timestamp, is_disabled boolean, "
        "is_instead_of_trigger boolean, definition string, referenced_object_id int, "
        "delete_referential_action_desc string, update_referential_action_desc string, "
        "fk_columns array<struct<constraint_column_id:int, parent_column_id:int, "
        "referenced_column_id:int>>, "
        "properties array<struct<minor_id:int, name:string, value:string>>"
    ),
    "sql_columns": (
        "server_id bigint, database_id int, object_id int, column_id int, name string, "
        "type_name string, user_type_id int, max_length int, precision int, scale int, "
        "is_nullable boolean, is_identity boolean, default_object_id int, collation_name string"
    ),
    "sql_indexes": (
        "server_id bigint, database_id int, object_id int, index_id int, name string, "
        "type_desc string, is_unique boolean, is_primary_key boolean, "
        "is_unique_constraint boolean, filter_definition string, "
        "index_columns array<struct<index_column_id:int, column_id:int, key_ordinal:int, "
        "is_included_column:boolean>>, "
        "partitions array<struct<partition_id:bigint, partition_number:int, rows:bigint, "
        "total_pages:bigint, used_pages:bigint, data_pages:bigint>>"
    ),
    "sql_dependencies": (
        "server_id bigint, database_id int, referencing_id int, referencing_minor_id int, "
        "referenced_id int, referenced_schema_name string, referenced_entity_name string, "
        "referenced_server_name string, referenced_database_name string"
    ),
    "sql_principals": (
        "server_id bigint, database_id int, principal_id int, name string, type string, "
        "type_desc string, is_disabled boolean, default_schema_name string, "
        "default_database_name string, default_language_name string, "
        "authentication_type_desc string, create_date timestamp, modify_date timestamp, "
        "member_of array<int>, "
        "permissions array<struct<permission_name:string, state_desc:string, class:int, "
        "class_desc:string, major_id:int>>"
    ),
    "agent_job_steps": (
        "server_id bigint, job_id string, job_name string, job_enabled boolean, "
        "job_description string, category_name string, step_id int, step_name string, "
        "subsystem string, command string, database_name string, output_file_name string, "
        "schedules array<struct<schedule_id:int, name:string, enabled:boolean, freq_type:int, "
        "freq_interval:int, freq_subday_type:int, freq_subday_interval:int, "
        "active_start_time:int>>"
    ),
    "ssis_projects": (
        "server_id bigint, project_id bigint, folder_id bigint, folder_name string, "
        "project_name string, description string, deployed_by_name string, "
        "last_deployed_time timestamp, "
        "packages array<struct<name:string, package_format_version:int, version_build:int, "
        "description:string>>, "
        "parameters array<struct<object_type:int, object_name:string, parameter_name:string, "
        "data_type:string, sensitive:boolean, design_default_value:string, description:string, "
        "required:boolean>>"
    ),
    "ssis_environments": (
        "server_id bigint, environment_id bigint, folder_id bigint, folder_name string, "
        "environment_name string, variable_name string, type string, sensitive boolean, "
        "value string, description string"
    ),
    "etl_executions": (
        "execution_id bigint, server_id bigint, folder_name string, project_name string, "
        "package_name string, status int, start_time timestamp, end_time timestamp, "
        "executed_as_name string, landed_at timestamp"
    ),
    "package_files": (
        "server_id bigint, origin string, path string, folder string, size_bytes bigint, "
        "modified_time timestamp, content binary"
    ),
    "agent_schedules": (
        "server_id bigint, job_id string, job_name string, job_enabled boolean, schedule_id bigint, "
        "schedule_name string, enabled boolean, freq_type int, freq_interval int, freq_subday_type int, "
        "freq_subday_interval int, freq_relative_interval int, freq_recurrence_factor int, "
        "active_start_date int, active_end_date int, active_start_time int, active_end_time int, "
        "last_run_seconds int"
    ),
    "schema_snapshots": (
        "server_id bigint, database_id int, snapshot_at timestamp, schema_name string, table_name string, "
        "object_id int, column_id int, column_name string, type_name string, max_length int, "
        "precision int, scale int"
    ),
    "package_versions": (
        "copy_id bigint, server_id bigint, origin string, path string, package_guid string, version_guid string, "
        "version_major int, version_minor int, version_build int, saved_at timestamp, checksum string, content binary"
    ),
}

CATALOG_TABLES = [
    "sql_instances",
    "sql_databases",
    "sql_objects",
    "sql_columns",
    "sql_indexes",
    "sql_dependencies",
    "sql_principals",
]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table as landed, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(source_dir, name))


@dataclass
class Estate:
    """Lazily loaded tables of one snapshot folder.

    Snapshot tables hold no row twice, so each is a plain scan that takes the
    filters and columns of the report reading it.
    """

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    landing: str | None = None

    @classmethod
    def landed(cls, spark: SparkSession, landing: str, source_dir: str) -> "Estate":
        """An estate whose catalog tables come from a landing folder.

        Tables landed by ``catalog_snapshot_ingest`` are validated.  Other
        tables still come from ``source_dir``.
        """
        return cls(spark, source_dir, landing=landing)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.landing is not None and name in CATALOG_TABLES:
                from estatelens.session import committed

                path = committed(self.spark, f"{self.landing}/landed/{name}")
                if path is None:
                    raise FileNotFoundError(f"{name} has not been landed under {self.landing}")
                columns = [f.name for f in schema_of(name).fields]
                self._cache[name] = self.spark.read.schema(schema_of(name)).parquet(path).select(*columns)
            else:
                self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source_dir", "landing"):
            raise AttributeError(name)
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
