"""Packages across the estate: their stored copies, credentials and the tables they connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.names import strip_space
from estatelens.functions.text import decode_text, redact
from estatelens.operators.packages import KEYS, connection_managers, package_dataflows, shred_packages

# A key of a connection string with its value, which runs on over parts that have no "=" of their own.
SETTING = r"(?:^|;)[^;=]*=[^;]*(?:;[^;=]*(?=;|\z))*"
# Keys that hold a credential, and what may stand around or in place of one.
CREDENTIAL = r"(password|pwd|passwd|token|secret|apikey|api_key|accesskey|accountkey)\z"
EMPTY = r"""(?U)\*\*\*REDACTED\*\*\*|[;'"{}\s]"""


def package_copy_status(versions: DataFrame) -> DataFrame:
    """Whether each stored copy of a package is current, outdated, damaged or in conflict.

    Contents are digested where they are read; only digests are compared and
    shuffled.  A copy whose content doesn't match its checksum is damaged and
    tells nothing about the others.
    """
    digest = F.sha2("content", 256)
    copies = versions.select(
        "copy_id",
        "server_id",
        "package_guid",
        F.lower("package_guid").alias("_package"),
        F.struct("version_major", "version_minor", "version_build").alias("_version"),
        digest.alias("_digest"),
        F.coalesce(F.lower("checksum") != digest, F.lit(False)).alias("_damaged"),
    )
    alike = copies.filter("not _damaged").groupBy("_package", "_version", "_digest").agg(F.count("*").alias("n"))
    by_version = alike.groupBy("_package", "_version").agg(F.count("*").alias("contents"))
    newest = by_version.groupBy("_package").agg(F.max(F.struct("_version", "contents")).alias("newest"))
    same = alike.groupBy("_package", "_digest").agg(F.sum("n").alias("copies"))
    status = (
        F.when(F.col("_damaged"), "DAMAGED")
        .when(F.col("_version") < F.col("newest._version"), "OLD")
        .when(F.col("newest.contents") > 1, "CONFLICT")
        .otherwise("CURRENT")
    )
    return (
        copies.join(newest, "_package", "left")
        .join(same, ["_package", "_digest"], "left")
        .select("copy_id", "server_id", "package_guid", status.alias("status"), F.when(F.col("_damaged"), 0).otherwise(F.col("copies")).cast("bigint").alias("copies"))
    )


def credential_keys(connection_string: Column) -> Column:
    """Keys in a connection string that hold a credential, in lower case."""
    settings = F.regexp_extract_all(connection_string, F.lit(SETTING), F.lit(0))
    split = F.transform(
        settings,
        lambda s: F.struct(
            F.lower(strip_space(F.regexp_replace(F.substring_index(s, "=", 1), "^;", ""))).alias("key"),
            F.regexp_replace(F.regexp_replace(s, "^[^=]*=", ""), EMPTY, "").alias("value"),
        ),
    )
    return F.transform(F.filter(split, lambda s: s["key"].rlike(CREDENTIAL) & (s["value"] != "")), lambda s: s["key"])


def package_connection_secrets(packages: DataFrame, versions: DataFrame) -> DataFrame:
    """Per package, how many connection strings hold a credential, before and after redaction.

    ``packages`` are decoded artifacts (see ``shred_packages``), ``versions`` stored
    copies with their content.  Only counts and the names of keys are returned.
    """
    texts = versions.select("server_id", F.lit("copy").alias("origin"), F.col("copy_id").cast("string").alias("path"), decode_text("content").alias("text"))
    stored = _secrets(texts).select(F.col("path").cast("bigint").alias("copy_id"), "connections", "with_credential", "leaking", "leaking_keys")
    named = versions.select(*KEYS, "copy_id").join(stored, "copy_id")
    found = _secrets(packages).withColumn("copy_id", F.lit(None).cast("bigint"))
    return found.unionByName(named).select(*KEYS, "copy_id", "connections", "with_credential", "leaking", "leaking_keys")


def _secrets(packages: DataFrame) -> DataFrame:
    raw = connection_managers(shred_packages(packages)).filter("connection_string is not null")
    tested = raw.select(*KEYS, credential_keys(F.col("connection_string")).alias("_held"), credential_keys(redact("connection_string")).alias("_left"))
    keys = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_left"))))
    return (
        tested.groupBy(*KEYS)
        .agg(
            F.count("*").alias("connections"),
            F.count_if(F.size("_held") > 0).alias("with_credential"),
            F.count_if(F.size("_left") > 0).alias("leaking"),
            keys.alias("_keys"),
        )
        .withColumn("leaking_keys", F.when(F.size("_keys") > 0, F.array_join("_keys", ", ")))
        .drop("_keys")
    )


def component_table() -> Column:
    """The table, view or command that a data-flow component reads or writes, as compared between packages."""
    named = F.coalesce("open_rowset", "table_or_view", "sql_command")
    return F.lower(strip_space(F.translate(named, '[]"', "")))


def table_lineage(nodes: DataFrame) -> DataFrame:
    """Which tables feed which others, with the number of packages that move data between them.

    Every source of a data flow feeds its destinations.  The pairs are formed and
    made distinct for each package first, so only one row a package and pair is
    counted across packages.
    """
    ends = package_dataflows(nodes).filter(F.col("type").isin("SOURCE", "DESTINATION") & F.col("dataflow").isNotNull())
    ends = ends.withColumn("table", component_table()).filter(F.col("table").isNotNull())
    flows = ends.groupBy(*KEYS, "dataflow").agg(
        F.collect_set(F.when(F.col("type") == "SOURCE", F.col("table"))).alias("sources"),
        F.collect_set(F.when(F.col("type") == "DESTINATION", F.col("table"))).alias("destinations"),
    )
    pairs = flows.select(*KEYS, F.explode("sources").alias("source"), "destinations").select(*KEYS, "source", F.explode("destinations").alias("destination"))
    return pairs.distinct().groupBy("server_id", "source", "destination").agg(F.count("*").alias("packages"))
