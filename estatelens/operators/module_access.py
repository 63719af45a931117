"""Which tables and views code modules read and write, from their source text."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from estatelens.functions.codes import MODULE_TYPES
from estatelens.functions.names import name_key, type_code
from estatelens.operators.scope import OBJ_KEYS
from estatelens.session import ship_package

# Comments, text, names in brackets or quotes, plain names, and anything else that isn't white space.
TOKEN = re.compile(
    r"""--[^\r\n]*|(?P<comment>/\*)|'(?:[^']|'')*+(?:'|\Z)|\[(?P<bracketed>(?:[^\]]|\]\])*+)\]|"(?P<quoted>(?:[^"]|"")*+)"|(?P<plain>[\w@#$]+)|(?P<other>\S)"""
)
COMMENT_EDGE = re.compile(r"/\*|\*/")
# Words that a table's name follows; none of them is a name itself.
WRITING = {"INSERT", "INTO", "UPDATE", "MERGE", "DELETE"}
READING = {"FROM", "JOIN", "USING"}
KEYWORDS = WRITING | READING | {"TRUNCATE", "TABLE"}

PARTS = ArrayType(StringType())
NAMES = ArrayType(StructType().add("name", PARTS).add("alias_of", PARTS).add("writes", LongType()).add("reads", LongType()))


def tokens(sql: str) -> list[tuple[str, bool]]:
    """(text, is a name) for each token; keywords and punctuation aren't names."""
    found, at = [], 0
    while match := TOKEN.search(sql, at):
        at = match.end()
        kind, text = match.lastgroup, match[match.lastgroup or 0]
        if kind == "comment":
            depth = 1
            while depth and (edge := COMMENT_EDGE.search(sql, at)):
                depth, at = depth + (1 if edge[0] == "/*" else -1), edge.end()
            at = len(sql) if depth else at
        elif kind == "bracketed":
            found.append((text.replace("]]", "]"), True))
        elif kind == "quoted":
            found.append((text.replace('""', '"'), True))
        elif kind == "plain":
            keyword = text.upper() in KEYWORDS
            found.append((text.upper() if keyword else text, not keyword))
        elif kind == "other":
            found.append((text, False))
    return found


def name_at(found: list[tuple[str, bool]], at: int) -> tuple[tuple[str, ...], int]:
    """The parts of the name that starts at a token, none if none does, and where it ends."""
    if at >= len(found) or not found[at][1]:
        return (), at
    parts, at = [found[at][0]], at + 1
    while at < len(found) and found[at] == (".", False):
        named = at + 1 < len(found) and found[at + 1][1]
        parts.append(found[at + 1][0] if named else "")
        at += 2 if named else 1
    return tuple(parts), at


def alias_at(found: list[tuple[str, bool]], at: int) -> str | None:
    """The alias that follows a name."""
    if at < len(found) and found[at][1] and found[at][0].upper() == "AS":
        at += 1
    return found[at][0].lower().rstrip(" ") if at < len(found) and found[at][1] else None


def table_names(sql: str | None) -> list[tuple]:
    """(name, what it is an alias of, writes, reads) for each distinct name at a table's place in a statement.

    A written name of one part may be an alias; it then stands for the next
    name that is read under it.
    """
    found = tokens(sql or "")
    counts: Counter = Counter()
    aliases: dict[str, tuple[str, ...]] = {}
    for at in reversed(range(len(found))):
        word, is_name = found[at]
        if is_name or word not in WRITING | READING | {"TABLE"}:
            continue
        before = found[at - 1] if at else ("", False)
        if word == "TABLE" and before != ("TRUNCATE", False):
            continue
        name, end = name_at(found, at + 1)
        if not name:
            continue
        if word in READING and not (word == "FROM" and before == ("DELETE", False)):
            counts[name, None, False] += 1
            alias = alias_at(found, end)
            if alias is not None:
                aliases[alias] = name
        else:
            counts[name, aliases.get(name[0].lower().rstrip(" ")) if len(name) == 1 else None, True] += 1
    return [(name, alias_of, n if written else 0, 0 if written else n) for (name, alias_of, written), n in counts.items()]


@pandas_udf(NAMES)
def _table_names(definitions: pd.Series) -> pd.Series:
    keys = ("name", "alias_of", "writes", "reads")
    return definitions.map(lambda sql: [dict(zip(keys, row, strict=True)) for row in table_names(sql)])


def module_table_access(databases: DataFrame, objects: DataFrame) -> DataFrame:
    """Every table or view that a module names, with how often it is written and read there.

    A name without a schema means the module's schema or else dbo, one without a
    database the module's own.  Names that find nothing are dropped, among them
    temporary tables and those on other servers.
    """
    ship_package(objects.sparkSession)
    modules = objects.filter(type_code("type").isin(MODULE_TYPES) & F.col("definition").isNotNull())
    names = modules.select(*OBJ_KEYS, name_key("schema_name").alias("_own"), F.posexplode(_table_names("definition")).alias("_at", "_n"))
    names = names.select(*OBJ_KEYS, "_own", "_at", "_n.*")

    def places(parts: Column, first: int) -> Column:
        """Where a name may be found, best place first."""
        backwards = F.reverse(parts)
        schema = F.nullif(name_key(F.get(backwards, F.lit(1))), F.lit(""))
        database = F.nullif(name_key(F.get(backwards, F.lit(2))), F.lit(""))

        def place(rank: int, of: Column) -> Column:
            return F.struct(F.lit(rank).alias("rank"), database.alias("_database"), of.alias("_schema"), name_key(F.get(backwards, F.lit(0))).alias("_name"))

        either = F.array(place(first, F.coalesce(schema, F.col("_own"))), place(first + 1, F.coalesce(schema, F.lit("dbo"))))
        return F.when(F.size(parts) <= 3, either).otherwise(F.slice(either, 1, 0))

    options = F.concat(places(F.col("name"), 0), F.coalesce(places(F.col("alias_of"), 2), F.array()))
    wanted = names.select(*OBJ_KEYS, "_at", "writes", "reads", F.explode(options).alias("_p")).select(*OBJ_KEYS, "_at", "writes", "reads", "_p.*")
    homes = databases.select("server_id", F.col("database_id").alias("_home"), name_key("name").alias("_database"))
    own = wanted.filter("_database is null").withColumn("_home", F.col("database_id"))
    placed = own.unionByName(wanted.filter("_database is not null").join(homes, ["server_id", "_database"]))
    tables = objects.filter(type_code("type").isin("U", "V")).select(
        "server_id", F.col("database_id").alias("_home"), name_key("schema_name").alias("_schema"), name_key("name").alias("_name"), F.col("object_id").alias("_table")
    )
    found = placed.join(tables, ["server_id", "_home", "_schema", "_name"])
    hits = found.groupBy(*OBJ_KEYS, "_at", "writes", "reads").agg(F.min("rank").alias("best"), F.collect_set(F.struct("rank", "_home", "_table")).alias("hits"))
    best = hits.select(*OBJ_KEYS, "writes", "reads", F.explode(F.filter("hits", lambda h: h["rank"] == F.col("best"))).alias("hit"))
    return best.groupBy(*OBJ_KEYS, F.col("hit._home").alias("table_database_id"), F.col("hit._table").alias("table_object_id")).agg(
        F.sum("writes").alias("writes"), F.sum("reads").alias("reads")
    )
