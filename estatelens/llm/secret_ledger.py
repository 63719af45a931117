"""Secret scans over all versions of all files, each distinct content scanned once per rule.

Contents are addressed by their SHA-256.  The ledger holds, for every content
and every version of a rule, the secrets found.  A scan reads only contents
that lack an entry for a current rule, and findings are joined back to every
path and version that has the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "blob string, kind string, version string, spans array<struct<start long, end long>>"


class Rule(NamedTuple):
    """A secret's pattern.  Matches are leftmost and don't overlap; then those whose ``group`` is shorter than ``least`` go."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.pattern} {self.group} {self.least}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run that is too short holds no long enough match, so the length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def addressed(versions: DataFrame) -> DataFrame:
    """``versions`` (any columns and text) with blob, the content's address; a null text is an empty one."""
    return versions.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: one for each content and rule version that ``ledger`` lacks.

    Repeated contents are reduced to one before the shuffle, so one that a third
    of all paths share costs no more than any other.
    """
    blobs = addressed(versions.select(F.coalesce("text", F.lit("")).alias("text"))).dropDuplicates(["blob"])
    current = ledger.filter(F.col("version").isin([r.version for r in rules]))
    seen = current.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
    entries = []
    for rule in rules:
        key = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        known = F.coalesce(F.array_contains("seen", key), F.lit(False))
        entries.append(F.when(~known, F.struct(key["kind"].alias("kind"), key["version"].alias("version"), matches(F.col("text"), rule).alias("spans"))))
    scanned = blobs.join(seen, "blob", "left").select("blob", F.explode(F.array_compact(F.array(*entries))).alias("entry"))
    return scanned.select("blob", "entry.*")


def matches(text: Column, rule: Rule) -> Column:
    """(start, end) of a rule's matches, in characters from 0, end exclusive.

    The texts between the matches give their places.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.transform(
        F.arrays_zip(between.alias("gap"), found.alias("match"), judged.alias("part")),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match"), F.length(x["part"]).alias("part")),
    )
    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.coalesce(spans, F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["part"] >= rule.least, F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, step, lambda a: a["spans"])).otherwise(empty)


def update_ledger(spark: SparkSession, versions: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger stored at ``path`` lacks, append it there and return the whole ledger.

    An interrupted run appends nothing, and the next one scans the same contents again.
    """
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    scan_unseen(versions, spark.read.schema(LEDGER).parquet(path), rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` without text, with spans: (start, kind, end) of every secret by start, then in the order of ``rules``.

    Repeated ledger rows count once.
    """
    order = F.lit(None).cast("int")
    for k, rule in enumerate(rules):
        order = F.when((F.col("kind") == rule.kind) & (F.col("version") == rule.version), F.lit(k)).otherwise(order)
    secrets = (
        ledger.withColumn("order", order)
        .filter("order is not null and size(spans) > 0")
        .select("blob", F.explode("spans").alias("span"), "order", "kind")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("span.start", "order", "span.end", "kind"))).alias("spans"))
    )
    return addressed(versions).drop("text").join(secrets, "blob", "left")


def secret_digest(docs: DataFrame, path: str) -> DataFrame:
    """Secrets of every document (doc_id, text) by the ledger at ``path``: counts by kind, all spans and their checksum."""
    versions = docs.select("doc_id", "text")
    found = findings(versions, update_ledger(docs.sparkSession, versions, path))
    spans = F.coalesce(F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
