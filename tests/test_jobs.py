"""Job-command parsing on hand-made commands, including broken ones."""

from __future__ import annotations

from estatelens.operators import jobs

STEPS = (
    "server_id bigint, job_id string, job_name string, job_enabled boolean, job_description string, "
    "category_name string, step_id int, step_name string, subsystem string, command string, "
    "database_name string, output_file_name string, "
    "schedules array<struct<schedule_id:int, name:string, enabled:boolean, freq_type:int, freq_interval:int, "
    "freq_subday_type:int, freq_subday_interval:int, active_start_time:int>>"
)


def _steps(spark, rows):
    full = [(s, j, j, True, None, None, i, f"s{i}", sub, cmd, None, None, []) for s, j, i, sub, cmd in rows]
    return spark.createDataFrame(full, STEPS)


# Commands made up for the test, with a password that is not real.
COMMANDS = [
    (1, "a", 1, "CmdExec", 'dtexec /FILE "D:\\ETL\\Load.dtsx" /DECRYPT Password=fake;'),
    (1, "a", 2, "SSIS", '/file "\\"D:\\ETL\\Sub\\x.dtsx\\"" /REPORTING E'),
    (1, "a", 3, "PowerShell", "dtexec /FILE D:\\ETL\\NoQuote.dtsx"),
    (1, "a", 4, "CmdExec", "run.cmd C:\\Jobs\\Nightly\\pkg.DTSX  "),
    (1, "a", 5, "CmdExec", "pkg.dtsx   "),
    (1, "a", 6, "TSQL", "EXEC dbo.x -- D:\\ETL\\never.dtsx"),
    (1, "b", 1, "CmdExec", "call E:\\Root\\a.dtsx"),
    (2, "c", 1, "SSIS", "dtexec /F E:\\root\\b.dtsx"),
]


def test_package_paths(spark):
    got = sorted((r["server_id"], r["dtsx_path"]) for r in jobs.job_package_paths(_steps(spark, COMMANDS)).collect())
    assert got == [
        (1, "D:\\ETL\\Load.dtsx"),
        (1, "\\"),
        (1, "call E:\\Root\\"),
        (1, "pkg.dtsx"),
        (1, "run.cmd C:\\Jobs\\Nightly\\"),
        (2, "dtexec /F E:\\root\\"),
    ]


def test_search_roots_dedupe_ignoring_case(spark):
    roots = jobs.search_roots(_steps(spark, COMMANDS), roots=" D:\\Configured , ,e:\\root ")
    got = sorted((r["server_id"], r["root"]) for r in roots.collect())
    assert got == [
        (1, "D:\\Configured"),
        (1, "D:\\ETL"),
        (1, "call E:"),
        (1, "e:\\root"),
        (1, "run.cmd C:\\Jobs"),
        (2, "D:\\Configured"),
        (2, "dtexec /F E:"),
        (2, "e:\\root"),
    ]


def test_bare_drive_parent_gets_its_backslash(spark):
    rows = [
        (3, "d", 1, "CmdExec", "D:\\ETL\\pkg.dtsx"),
        (3, "d", 2, "CmdExec", "D:\\ETL\\X\\p.dtsx"),
        (3, "d", 3, "CmdExec", "d:\\etl\\x\\q.dtsx"),
        (3, "d", 4, "CmdExec", "D:\\top.dtsx"),
    ]
    got = sorted(r["root"] for r in jobs.search_roots(_steps(spark, rows)).collect())
    assert got == ["D:\\", "D:\\ETL"]


def test_tsql_text_is_one_line_and_length_counts_code_points(spark):
    rows = [
        (1, "t", 1, "TSQL", "SELECT 1;\r\nGO\t\u00a0 "),
        (1, "t", 2, "tsql", "0123456789 "),
        (1, "t", 3, "TSQL", "01234567890"),
        (1, "t", 4, "TSQL", "\u3000SELECT é\n"),
    ]
    got = {r["step_id"]: r["sql_text"] for r in jobs.tsql_job_steps(_steps(spark, rows)).collect()}
    assert got == {1: "SELECT 1;  GO", 3: "01234567890"}


def test_job_package_coverage(spark):
    from estatelens.operators.estate import job_package_coverage

    steps = _steps(
        spark,
        [
            (1, "j", 1, "SSIS", '/ISSERVER "\\"\\ssisdb\\Finance\\Ledger\\Load.DTSX\\"" /SERVER x'),
            (1, "j", 2, "CmdExec", 'dtexec /FILE "D:\\ETL\\Known.dtsx"'),
            (1, "j", 3, "CmdExec", "dtexec /F 'D:\\ETL\\Missing.dtsx' /X"),
            (1, "j", 4, "TSQL", "SELECT 1"),
            (2, "k", 1, "SSIS", "\\SSISDB\\Finance\\Ledger\\Load.dtsx"),
        ],
    )
    scanned = spark.createDataFrame([(1, "filesystem", "d:\\etl\\known.DTSX")], "server_id bigint, origin string, path string")
    projects = spark.createDataFrame(
        [(1, 10, "finance", "LEDGER", [("load.dtsx", 1, 1, None)])],
        "server_id bigint, project_id bigint, folder_name string, project_name string, "
        "packages array<struct<name:string, package_format_version:int, version_build:int, description:string>>",
    ).selectExpr("*", "'me' as deployed_by_name", "current_timestamp() as last_deployed_time", "'d' as description")
    got = sorted(
        (r["server_id"], r["step_id"], r["reference"], r["kind"], r["found"])
        for r in job_package_coverage(steps, scanned, projects).collect()
    )
    assert got == [
        (1, 1, "\\ssisdb\\Finance\\Ledger\\Load.DTSX", "catalog", True),
        (1, 2, "D:\\ETL\\Known.dtsx", "file", True),
        (1, 3, "D:\\ETL\\Missing.dtsx", "file", False),
        (2, 1, "\\SSISDB\\Finance\\Ledger\\Load.dtsx", "catalog", False),
    ]
