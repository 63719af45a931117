"""Database-level reports: principals, role memberships, permissions and the
object summary.  Each is restricted to the run's databases by a semi join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import BUILTIN_PRINCIPALS
from estatelens.functions.names import names_in
from estatelens.operators.instance import server_majors

DB_KEYS = ["server_id", "database_id"]


def _database_principals(principals: DataFrame, databases_in_scope: DataFrame) -> DataFrame:
    return principals.filter(F.col("database_id").isNotNull()).join(
        databases_in_scope.select(*DB_KEYS), DB_KEYS, "left_semi"
    )


def _reported_principals(principals: DataFrame, databases_in_scope: DataFrame) -> DataFrame:
    """Users and roles (S, U, G, R) other than the built-in principals."""
    return _database_principals(principals, databases_in_scope).filter(
        F.col("type").isin("S", "U", "G", "R") & ~names_in("name", BUILTIN_PRINCIPALS)
    )


def db_principals(
    principals: DataFrame, databases_in_scope: DataFrame, instances: DataFrame
) -> DataFrame:
    """Database users and roles; authentication type is 'N/A' before version 11."""
    majors = server_majors(instances)
    return (
        _reported_principals(principals, databases_in_scope)
        .join(majors, "server_id", "left")
        .select(
            "server_id",
            "database_id",
            "principal_id",
            "name",
            "type_desc",
            "default_schema_name",
            "create_date",
            "modify_date",
            F.when(F.col("major") < 11, F.lit("N/A"))
            .otherwise(F.col("authentication_type_desc"))
            .alias("authentication_type_desc"),
        )
    )


def role_members(principals: DataFrame, databases_in_scope: DataFrame) -> DataFrame:
    """Direct role memberships; ids that resolve to nothing are dropped."""
    scoped = _database_principals(principals, databases_in_scope)
    members = scoped.select(
        *DB_KEYS,
        F.col("principal_id").alias("member_principal_id"),
        F.col("name").alias("member_name"),
        F.col("type_desc").alias("member_type"),
        F.explode(F.array_distinct("member_of")).alias("role_principal_id"),
    )
    roles = scoped.select(
        *DB_KEYS,
        F.col("principal_id").alias("role_principal_id"),
        F.col("name").alias("role_name"),
    )
    return members.join(roles, [*DB_KEYS, "role_principal_id"], "inner").select(
        *DB_KEYS,
        "role_principal_id",
        "member_principal_id",
        "role_name",
        "member_name",
        "member_type",
    )


def db_permissions(
    principals: DataFrame, databases_in_scope: DataFrame, objects: DataFrame
) -> DataFrame:
    """Permissions of each reported principal, with object names for class 1.

    A principal without permissions keeps one row of NULLs; only object-class
    permissions look up an object, so other classes never pick up a name.
    """
    perms = _reported_principals(principals, databases_in_scope).select(
        *DB_KEYS,
        "principal_id",
        F.col("name").alias("principal"),
        F.col("type_desc").alias("principal_type"),
        F.explode_outer("permissions").alias("p"),
    ).withColumn("_object_id", F.when(F.col("p.class") == 1, F.col("p.major_id")))
    names = objects.select(
        *DB_KEYS,
        F.col("object_id").alias("_object_id"),
        F.col("schema_name").alias("obj_schema"),
        F.col("name").alias("obj_name"),
    )
    return perms.join(names, [*DB_KEYS, "_object_id"], "left").select(
        *DB_KEYS,
        "principal_id",
        "principal",
        "principal_type",
        F.col("p.permission_name").alias("permission_name"),
        F.col("p.state_desc").alias("permission_state"),
        F.col("p.class_desc").alias("class_desc"),
        "obj_schema",
        "obj_name",
    )


def object_summary(objects: DataFrame, databases_in_scope: DataFrame) -> DataFrame:
    """Count and latest change of user objects per schema and type."""
    return (
        objects.join(databases_in_scope.select(*DB_KEYS), DB_KEYS, "left_semi")
        .filter(~F.coalesce(F.col("is_ms_shipped"), F.lit(False)))
        .groupBy(*DB_KEYS, "schema_id", "type_desc")
        .agg(
            F.min("schema_name").alias("schema"),
            F.count(F.lit(1)).alias("quantity"),
            F.max("modify_date").alias("last_modified"),
        )
        .select(*DB_KEYS, "schema_id", "schema", "type_desc", "quantity", "last_modified")
    )
