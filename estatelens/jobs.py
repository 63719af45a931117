"""Every runnable job of the library by name, and a command line to run one.

    python -m estatelens.jobs <job> <snapshot folder> [<output folder>]

runs the job on a local session and writes its result as Parquet to a new
output folder (or shows the first rows when no output folder is given).
"""

from __future__ import annotations

import sys

from estatelens.plans import catalog, estate, etl, landing, metadata, mining
from estatelens.streaming import feeds

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (
            catalog,
            [
                "server_version", "server_config", "linked_servers", "agent_jobs", "server_logins",
                "database_summary", "discover_databases", "discover_schemas", "db_principals",
                "role_members", "db_permissions", "object_summary", "tables_without_pk",
                "data_dictionary", "primary_keys", "foreign_keys", "index_definitions",
                "check_constraints", "procedure_code", "function_code", "trigger_code", "view_code",
                "table_sizes", "table_sizes_per_table", "extended_properties", "dependencies",
                "user_types",
            ],
        ),
        (
            etl,
            [
                "etl_presence", "environment_variables", "project_parameters", "package_inventory",
                "execution_history", "project_list", "project_packages", "legacy_package_inventory",
                "legacy_package_paths", "job_steps", "ssis_job_steps", "tsql_job_steps",
                "shell_job_steps", "job_package_paths", "search_roots", "package_failure_rates",
                "package_duration_percentiles", "executor_distinct_counts", "long_running_executions",
                "execution_landing_quality", "execution_daily_trend", "busiest_packages", "package_execution_coverage",
                "execution_concurrency", "package_outages", "job_schedule_calendar", "job_run_overlaps",
                "project_archive_unpack", "legacy_package_decode", "package_nodes",
                "package_connections", "package_sql_tasks", "package_sql_sources",
                "package_cdata_sql", "package_scripts", "package_dataflows",
            ],
        ),
        (
            estate,
            [
                "estate_cdc_risk_ranking", "dependency_impact_closure", "role_membership_closure",
                "foreign_key_load_order", "estate_inventory_counts", "secret_exposure_scan",
                "job_package_coverage", "package_connection_targets", "code_search", "redact_secrets",
                "unused_tables", "schema_drift", "effective_permissions", "package_copy_status",
                "package_connection_secrets", "table_lineage", "migration_groups", "server_references",
                "change_capture_keys", "table_context_documents", "module_table_access", "package_run_order",
            ],
        ),
        (landing, ["catalog_snapshot_ingest"]),
        (
            metadata,
            ["estate_metadata_run", "report_csv_export", "report_output_paths", "output_summary", "extract_audit"],
        ),
        (
            mining,
            ["etl_export_run", "package_mining_run", "artifact_summary", "package_reports", "store_redacted_artifacts"],
        ),
        (feeds, ["package_file_scan", "execution_history_merge", "execution_status_daily"]),
    ]
    for name in names
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    from estatelens.session import configure, local_session

    spark = configure(local_session())
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
