"""What database users may do, through their own grants and those of their roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.graphs import SCOPE, role_membership_closure

USER = [*SCOPE, "principal_id"]
PUBLIC = 0  # principal_id of the role that every user of a database belongs to


def effective_permissions(principals: DataFrame) -> DataFrame:
    """One row per user and distinct permission that it holds; a denial anywhere wins.

    ``direct`` tells whether the user's own list gives the state.  Permissions that
    others imply are not added.
    """
    users = principals.filter(F.col("database_id").isNotNull() & F.trim("type").isin("S", "U", "G")).select(*USER, "name")
    roles = role_membership_closure(principals).select(*SCOPE, F.col("member_principal_id").alias("principal_id"), F.col("role_principal_id").alias("_holder"))
    holders = (
        users.withColumn("_holder", F.col("principal_id"))
        .unionByName(users.withColumn("_holder", F.lit(PUBLIC)))
        .unionByName(users.join(roles, USER))
        .distinct()
    )
    entries = principals.select(*SCOPE, F.col("principal_id").alias("_holder"), F.explode("permissions").alias("p")).select(
        *SCOPE, "_holder", "p.class", "p.major_id", "p.permission_name", (F.col("p.state_desc") == "DENY").alias("_denies"), "p.state_desc"
    )
    valid = entries.filter(F.col("state_desc").isin("DENY", "GRANT", "GRANT_WITH_GRANT_OPTION")).drop("state_desc").distinct()
    own = F.col("_holder") == F.col("principal_id")
    return (
        holders.join(valid, [*SCOPE, "_holder"])
        .groupBy(*USER, "class", "major_id", "permission_name")
        .agg(
            F.max("name").alias("name"),
            F.bool_or("_denies").alias("_denied"),
            F.bool_or(own & F.col("_denies")).alias("_denied_self"),
            F.bool_or(own & ~F.col("_denies")).alias("_granted_self"),
        )
        .select(
            *USER,
            "class",
            "major_id",
            "permission_name",
            "name",
            F.when(F.col("_denied"), "DENY").otherwise("GRANT").alias("state"),
            F.when(F.col("_denied"), F.col("_denied_self")).otherwise(F.col("_granted_self")).alias("direct"),
        )
    )
