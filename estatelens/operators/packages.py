"""Package mining: the node table and the findings drawn from it.

``shred_packages`` turns package artifacts into the node table (one row per
XML element, see ``package_xml``).  Every finding is then a filter, explode or
aggregate over that table keyed by the artifact (server_id, origin, path), so
the work spreads over packages and no pair of nodes is ever formed.  Text
findings pass through ``redact`` on the way out; parsing always reads the
original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.codes import DTS_NAMESPACE
from estatelens.functions.names import strip_space
from estatelens.functions.text import redact
from estatelens.operators.package_xml import NODE_DDL, shred_batches
from estatelens.session import ship_package

KEYS = ["server_id", "origin", "path"]

# Creation-name fragments that classify data-flow components; first match wins.
SOURCE_PATTERN = r"(?i)OLEDBSource|ADONETSource|FlatFileSource|ExcelSource|ODBCSource|XMLSource"
DESTINATION_PATTERN = r"(?i)OLEDBDest|ADONETDest|FlatFileDest|ExcelDest|ODBCDest|SqlDest|RecordsetDest"
TRANSFORM_PATTERN = (
    r"(?i)Lookup|DerivedColumn|ConditionalSplit|Merge|UnionAll|Sort|Aggregate|Pivot|RowCount"
    r"|DataConversion|ScriptComp"
)
# A CDATA section, shortest match; group 1 is its content.
CDATA_PATTERN = r"<!\[CDATA\[([\s\S]*?)\]\]>"
# Whole SQL keywords that make a CDATA block worth reporting.
SQL_WORD_PATTERN = r"(?i)\b(SELECT|INSERT|UPDATE|DELETE|EXEC|CREATE|ALTER|MERGE|TRUNCATE)\b"
# Decoded script text counts as code when it holds one of these.
CODE_PATTERN = r"(?i)(?:using|Imports|public|class|void|Sub |Function )"
# Data-flow component attributes read as written, without a prefix.
SOURCE_ATTRIBUTES = ["OpenRowset", "SqlCommand", "TableOrViewName"]


def shred_packages(packages: DataFrame) -> DataFrame:
    """Node table of package artifacts (columns ``KEYS`` and ``text``)."""
    ship_package(packages.sparkSession)
    return packages.select(*KEYS, "text").mapInArrow(shred_batches, NODE_DDL)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _attr_value(name: str) -> Column:
    """Attribute ``name`` exactly as written, NULL when absent or empty."""
    return _nonempty(F.try_element_at(F.col("attrs"), F.lit(name)))


def attr(name: str) -> Column:
    """``DTS:name`` or else bare ``name``, when non-empty."""
    return F.coalesce(_attr_value("DTS:" + name), _attr_value(name))


def with_attrs(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("attrs", F.map_from_entries("attr_list"))


def parsed_nodes(nodes: DataFrame) -> DataFrame:
    return with_attrs(nodes.filter(F.col("node_id").isNotNull()))


def package_nodes(nodes: DataFrame) -> DataFrame:
    """One row per element with attributes as a map; one row per bad file."""
    return nodes.select(
        *KEYS,
        "node_id",
        "parent_id",
        "last_descendant_id",
        "ns_uri",
        "local_name",
        F.map_from_entries("attr_list").alias("attrs"),
        "text",
        "owner_name",
        "pipeline_name",
        "parse_error",
    )


def parse_errors(nodes: DataFrame) -> DataFrame:
    """Artifacts that did not parse, with the error."""
    return nodes.filter(F.col("node_id").isNull()).select(*KEYS, "parse_error")


def package_connections(nodes: DataFrame) -> DataFrame:
    """Connection managers with redacted connection string, server and database."""
    return connection_managers(nodes).withColumn("connection_string", redact("connection_string"))


def connection_managers(nodes: DataFrame) -> DataFrame:
    """Connection managers as they are written, credentials included; redact them before they leave a job.

    Managers in the package namespace count; a package with none there uses
    the local name in any namespace.  Values come from the first matching
    attribute below the manager's first ``ObjectData`` child.

    One pass over the node table: each manager contributes its own row and
    each attribute below a manager's ``ObjectData`` contributes a row keyed
    by that manager; one aggregate per manager and one window per package
    finish the job, so packages are parsed once.
    """
    suffixes = ("ConnectionString", "ServerName", "InitialCatalog")
    is_cm = F.col("local_name") == "ConnectionManager"
    own = F.when(
        is_cm,
        F.array(
            F.struct(
                F.col("node_id").alias("cm_id"),
                F.lit(True).alias("is_cm"),
                F.col("ns_uri").eqNullSafe(F.lit(DTS_NAMESPACE)).alias("dts"),
                attr("ObjectName").alias("name"),
                F.lit(None).cast("struct<node:int,pos:int>").alias("order"),
                F.lit(None).cast("string").alias("aname"),
                F.lit(None).cast("string").alias("avalue"),
            )
        ),
    ).otherwise(F.array())
    wanted = F.filter(
        F.transform("attr_list", lambda a, i: F.struct(a["name"].alias("name"), a["value"].alias("value"), i.alias("pos"))),
        lambda a: a["name"].endswith(suffixes[0]) | a["name"].endswith(suffixes[1]) | a["name"].endswith(suffixes[2]),
    )
    below = F.flatten(
        F.transform(
            "cm_scopes",
            lambda cm: F.transform(
                wanted,
                lambda a: F.struct(
                    cm.alias("cm_id"),
                    F.lit(False).alias("is_cm"),
                    F.lit(False).alias("dts"),
                    F.lit(None).cast("string").alias("name"),
                    F.struct(F.col("node_id").alias("node"), a["pos"].alias("pos")).alias("order"),
                    a["name"].alias("aname"),
                    a["value"].alias("avalue"),
                ),
            ),
        )
    )
    # One hash partitioning by package serves both the per-manager aggregate
    # and the per-package window, so the exploded rows are shuffled once.
    rows = (
        parsed_nodes(nodes)
        .filter(is_cm | (F.size("cm_scopes") > 0))
        .select(*KEYS, F.explode(F.concat(own, below)).alias("c"))
        .select(*KEYS, "c.*")
        .repartition(*KEYS)
    )

    def first_ending(suffix: str) -> Column:
        return F.min_by(F.col("avalue"), F.when(F.col("aname").endswith(suffix), F.col("order")))

    per_manager = (
        rows.groupBy(*KEYS, "cm_id")
        .agg(
            F.bool_or("is_cm").alias("is_cm"),
            F.bool_or("dts").alias("dts"),
            F.max("name").alias("name"),
            first_ending(suffixes[0]).alias("connection_string"),
            first_ending(suffixes[1]).alias("server"),
            first_ending(suffixes[2]).alias("database"),
        )
        .filter(F.col("is_cm"))
        .withColumn("_has_dts", F.bool_or("dts").over(Window.partitionBy(*KEYS)))
    )
    return per_manager.filter(~F.col("_has_dts") | F.col("dts")).select(
        *KEYS,
        F.col("cm_id").alias("node_id"),
        "name",
        "connection_string",
        "server",
        "database",
    )


def _nonblank(c: Column) -> Column:
    return F.when(strip_space(c) != "", c)


def package_sql_tasks(nodes: DataFrame) -> DataFrame:
    """Statements of Execute SQL tasks, trimmed, with the owning task's name."""
    statement = F.coalesce(
        _nonblank(F.try_element_at(F.col("attrs"), F.lit("SQLTask:SqlStatementSource"))),
        _nonblank(F.try_element_at(F.col("attrs"), F.lit("SqlStatementSource"))),
    )
    return (
        parsed_nodes(nodes)
        .withColumn("_sql", statement)
        .filter(F.col("_sql").isNotNull())
        .select(
            *KEYS,
            "node_id",
            redact(F.col("owner_name")).alias("task_name"),
            redact(strip_space(F.col("_sql"))).alias("sql_text"),
        )
    )


def package_sql_sources(nodes: DataFrame) -> DataFrame:
    """Queries and table names that data-flow components read or write."""
    found = F.filter(
        F.array(
            *[
                F.struct(F.lit(a).alias("attribute"), strip_space(F.try_element_at(F.col("attrs"), F.lit(a))).alias("value"))
                for a in SOURCE_ATTRIBUTES
            ]
        ),
        lambda e: F.char_length(e["value"]) > 5,
    )
    return (
        parsed_nodes(nodes)
        .select(*KEYS, "node_id", "owner_name", F.explode(found).alias("e"))
        .select(
            *KEYS,
            "node_id",
            F.col("e.attribute").alias("attribute"),
            redact(F.col("owner_name")).alias("task_name"),
            redact(F.col("e.value")).alias("value"),
        )
    )


def package_cdata_sql(packages: DataFrame, nodes: DataFrame) -> DataFrame:
    """SQL statements in CDATA sections of packages that parse."""
    blocks = packages.select(
        *KEYS, F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(CDATA_PATTERN), 1)).alias("pos", "block")
    ).select(*KEYS, (F.col("pos") + 1).cast("int").alias("ordinal"), strip_space(F.col("block")).alias("sql"))
    found = blocks.filter((F.char_length("sql") > 20) & F.col("sql").rlike(SQL_WORD_PATTERN))
    return found.join(parse_errors(nodes).select(*KEYS), KEYS, "left_anti").select(
        *KEYS, "ordinal", redact(F.col("sql")).alias("sql_text")
    )


def _script_code(text: Column) -> Column:
    """Decoded base64 when it reads as code, else the trimmed text."""
    trimmed = strip_space(text)
    compact = F.regexp_replace(trimmed, r"(?U)\s", "")
    looks_b64 = (F.char_length(compact) % 4 == 0) & compact.rlike(r"^[A-Za-z0-9+/]*={0,2}$")
    decoded = F.make_valid_utf8(F.try_to_binary(compact, F.lit("base64")).cast("string"))
    return F.when(looks_b64 & decoded.isNotNull() & decoded.rlike(CODE_PATTERN), decoded).otherwise(trimmed)


def package_scripts(nodes: DataFrame) -> DataFrame:
    """Source files of script tasks, numbered by container then file.

    A script project inside a script task belongs to both, so its files are
    emitted twice.  An unnamed container is called ``ScriptTask_<n>``, with n
    the number of files emitted before it.  One pass: containers and their
    files meet in windows over the package, so packages are parsed once.
    """
    is_container = (F.col("local_name") == "ScriptProject") | F.lower(
        F.coalesce(F.try_element_at(F.col("attrs"), F.lit("DTS:CreationName")), F.lit(""))
    ).contains("scripttask")
    is_file = (
        F.col("local_name").isin("SourceCode", "File")
        & (F.size("script_containers") > 0)
        & (F.char_length(strip_space(F.col("text"))) > 10)
    )
    entry = "struct<container:int,file_node:int,cname:string,file_name:string,text:string>"
    own = F.when(
        is_container,
        F.array(
            F.struct(
                F.col("node_id").alias("container"),
                F.lit(None).cast("int").alias("file_node"),
                _attr_value("DTS:ObjectName").alias("cname"),
                F.lit(None).cast("string").alias("file_name"),
                F.lit(None).cast("string").alias("text"),
            )
        ),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    emitted = F.when(
        is_file,
        F.transform(
            "script_containers",
            lambda c: F.struct(
                c.alias("container"),
                F.col("node_id").alias("file_node"),
                F.lit(None).cast("string").alias("cname"),
                F.coalesce(_attr_value("FileName"), _attr_value("Name")).alias("file_name"),
                F.col("text").alias("text"),
            ),
        ),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    # One hash partitioning by package serves every window below.
    rows = (
        parsed_nodes(nodes)
        .filter(is_container | is_file)
        .select(*KEYS, F.explode(F.concat(own, emitted)).alias("e"))
        .select(*KEYS, "e.*")
        .repartition(*KEYS)
        .withColumn("_cname", F.max("cname").over(Window.partitionBy(*KEYS, "container")))
        .filter(F.col("file_node").isNotNull())
    )
    numbered = rows.withColumn(
        "seq", F.row_number().over(Window.partitionBy(*KEYS).orderBy("container", "file_node"))
    ).withColumn("_first", F.min("seq").over(Window.partitionBy(*KEYS, "container")))
    return numbered.select(
        *KEYS,
        F.col("seq").cast("int").alias("seq"),
        redact(F.coalesce(F.col("_cname"), F.concat(F.lit("ScriptTask_"), (F.col("_first") - 1).cast("string")))).alias(
            "script_name"
        ),
        redact(F.col("file_name")).alias("file_name"),
        redact(_script_code(F.col("text"))).alias("code"),
    )


def package_dataflows(nodes: DataFrame) -> DataFrame:
    """Data-flow components classed as SOURCE, DESTINATION or TRANSFORM."""
    creation = attr("CreationName")
    kind = (
        F.when(creation.rlike(SOURCE_PATTERN), F.lit("SOURCE"))
        .when(creation.rlike(DESTINATION_PATTERN), F.lit("DESTINATION"))
        .when(creation.rlike(TRANSFORM_PATTERN), F.lit("TRANSFORM"))
    )
    return (
        parsed_nodes(nodes)
        .withColumn("type", kind)
        .filter(F.col("type").isNotNull() & attr("ObjectName").isNotNull())
        .select(
            *KEYS,
            "node_id",
            "type",
            redact(attr("ObjectName")).alias("object_name"),
            redact(F.col("pipeline_name")).alias("dataflow"),
            redact(_attr_value("OpenRowset")).alias("open_rowset"),
            redact(_attr_value("TableOrViewName")).alias("table_or_view"),
            redact(_attr_value("SqlCommand")).alias("sql_command"),
            redact(_attr_value("ConnectionName")).alias("connection_name"),
        )
    )
