"""What belongs together and what has to change when databases and servers move."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import MODULE_TYPES
from estatelens.functions.names import name_key, type_code
from estatelens.operators.components import connected_components

# A run of letters, digits, '_', '-' and '.' without the points at its ends, as server names are written.
HOST_WORD = r"[\p{L}\p{N}_-](?:[\p{L}\p{N}_.-]*[\p{L}\p{N}_-])?"
# Names by which a machine calls itself.
LOCAL_NAMES = [".", "localhost"]


def migration_groups(instances: DataFrame, databases: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Every user database with the group of databases that it is connected to by code, over any number of steps.

    A reference names a database of its own server or, through a linked server,
    of every instance at that address.  A group is known by its first database.
    """
    homes = databases.filter("database_id > 4").select("server_id", "database_id", F.struct("server_id", "database_id").alias("node"), name_key("name").alias("_name"))
    references = (
        dependencies.filter("referenced_database_name is not null")
        .select("server_id", "database_id", name_key("referenced_server_name").alias("_link"), name_key("referenced_database_name").alias("_name"))
        .distinct()
    )
    addresses = instances.select(F.col("server_id").alias("_server"), F.explode(F.array(name_key("server_name"), name_key("machine_name"))).alias("_address"))
    links = instances.select("server_id", F.explode("linked_servers").alias("link")).select(
        "server_id", name_key("link.name").alias("_link"), name_key("link.data_source").alias("_address")
    )
    linked = links.join(addresses, "_address").select("server_id", "_link", "_server").distinct()
    own = references.filter("_link is null").withColumn("_server", F.col("server_id"))
    named = own.unionByName(references.join(linked, ["server_id", "_link"]))
    found = named.join(homes.select(F.col("server_id").alias("_server"), "_name", F.col("node").alias("other")), ["_server", "_name"])
    edges = found.join(homes.select("server_id", "database_id", "node"), ["server_id", "database_id"]).select("node", "other")
    groups = homes.select("node").join(connected_components(edges, "node", "other"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("databases"))
    return groups.join(sizes, "component").select(
        "node.*", F.col("component.server_id").alias("group_server_id"), F.col("component.database_id").alias("group_database_id"), "databases"
    )


def host_name(address: Column) -> Column:
    """The machine in a server address: no protocol, instance name or port, in lower case."""
    return F.lower(F.trim(F.regexp_extract(F.regexp_replace(address, r"^\s*(?i:tcp:)", ""), r"^[^\\,]*", 0)))


def server_names(instances: DataFrame, connections: DataFrame) -> DataFrame:
    """(target): every machine that is an instance, a linked server or the server of a package connection."""
    addresses = [
        instances.select("machine_name"),
        instances.select(F.explode("linked_servers.data_source")),
        connections.select("server"),
    ]
    named = reduce(DataFrame.union, addresses).toDF("address").distinct().select(host_name(F.col("address")).alias("target"))
    return named.filter((F.col("target") != "") & ~F.col("target").isin(LOCAL_NAMES)).distinct()


def server_references(
    targets: DataFrame,
    instances: DataFrame,
    objects: DataFrame,
    job_steps: DataFrame,
    projects: DataFrame,
    environments: DataFrame,
    artifacts: DataFrame,
) -> DataFrame:
    """Every place in the estate whose text names one of ``targets``.

    Texts are cut into their distinct words where they are read, and only words
    are compared with the targets.  No text is returned.
    """

    def at(*parts: str) -> Column:
        return F.concat_ws("/", *(F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts))

    links = instances.select("server_id", F.explode("linked_servers").alias("link"))
    parameters = projects.select("server_id", "project_id", F.explode("parameters").alias("p")).select("server_id", "project_id", "p.*")
    sources = [
        ("linked_server", links, "link.data_source", at("link.name")),
        ("file", artifacts, "text", at("path")),
        ("environment", environments, "value", at("environment_id", "variable_name")),
        ("parameter", parameters, "design_default_value", at("project_id", "object_name", "parameter_name")),
        ("job", job_steps, "command", at("job_id", "step_id")),
        ("module", objects.filter(type_code("type").isin(MODULE_TYPES)), "definition", at("database_id", "object_id")),
    ]

    def words(text: str) -> Column:
        return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HOST_WORD), F.lit(0)), F.lower))

    found = [
        rows.select(F.explode(words(text)).alias("target"), "server_id", F.lit(source).alias("source"), place.alias("place"))
        for source, rows, text, place in sources
    ]
    return reduce(DataFrame.unionByName, found).join(targets, "target", "left_semi").distinct()
