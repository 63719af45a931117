"""Shards from a weighted hash tree of regions, racks and shards.

A row descends the tree.  At every level each child draws a number from a hash
of the row's key and the child's name, stretched by the child's weight, and the
smallest draw wins.  A child's draws don't depend on its siblings, so a changed
weight moves rows only into or out of the subtree whose weight changed, and
children win rows in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]  # region -> rack -> shard -> weight

LEVELS = ("region", "rack", "shard")


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, in racks of ``per_rack`` and regions of ``racks``.

    Only whole regions are shared; every shard beyond them gets a region of its
    own, so that growing by one shard moves rows into that shard only.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    whole = shards - shards % (racks * per_rack)
    for shard in range(shards):
        region = f"region-{shard // (racks * per_rack)}" if shard < whole else f"single-{shard}"
        tree.setdefault(region, {}).setdefault(f"rack-{shard // per_rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own: rows move only into the new shard."""
    if any(shard in shards for racks in tree.values() for shards in racks.values()):
        raise ValueError(f"shard {shard} is in the tree already")
    return {**tree, f"single-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def assign_shards(rows: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``rows`` with the region, rack and shard each row's key descends to; nothing is shuffled.

    Equal keys, null ones too, go to one shard.  Columns of ``rows`` named
    region, rack or shard are replaced.
    """
    racks = {region: {f"{region}/{rack}": shards for rack, shards in within.items()} for region, within in tree.items()}
    regions = {region: sum(sum(shards.values()) for shards in within.values()) for region, within in racks.items()}
    if not sum(regions.values()) > 0:
        raise ValueError("the tree has no shard with a weight above 0")
    per_rack = {region: {rack: sum(shards.values()) for rack, shards in within.items()} for region, within in racks.items()}
    per_shard = {rack: {str(shard): w for shard, w in shards.items()} for within in racks.values() for rack, shards in within.items()}
    return (
        rows.withColumn("region", _draw(F.col(key), regions))
        .withColumn("rack", _descend(F.col(key), F.col("region"), per_rack))
        .withColumn("shard", _descend(F.col(key), F.col("rack"), per_shard).cast("int"))
    )


def _descend(key: Column, parent: Column, children: Mapping[str, Mapping[str, float]]) -> Column:
    """The child that a key draws below the node it has reached."""
    chosen = F.lit(None).cast("string")
    for name, weights in children.items():
        if sum(weights.values()) > 0:
            chosen = F.when(parent == name, _draw(key, weights)).otherwise(chosen)
    return chosen


def _draw(key: Column, weights: Mapping[str, float]) -> Column:
    """The child with the smallest -ln(uniform) / weight, an exponential draw with the weight as its rate."""
    live = {name: weight for name, weight in weights.items() if weight > 0}
    if len(live) == 1:
        return F.lit(next(iter(live)))
    draws = []
    for name, weight in live.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / 2.0**53
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.least(*draws)["name"]


def number_slots(rows: DataFrame, shard: str, order: list[str], parts: int = 1024) -> DataFrame:
    """``rows`` with a slot from 0, without gaps, in every shard.

    A shard is numbered in ``parts`` pieces dealt by a hash of the ``order``
    columns; the pieces' row counts, at most ``parts`` a shard, give each piece
    its first slot.  No task sorts a whole shard.  Rows equal in all ``order``
    columns take neighbouring slots in any order.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = dealt.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_part")) - F.col("_rows")
    first = counts.select(shard, "_part", before.alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(F.broadcast(first), [shard, "_part"]).withColumn(
        "slot", F.col("_first") + F.col("_within")
    ).drop("_part", "_first", "_within")


def shard_digest(docs: DataFrame, shards: int) -> DataFrame:
    """Where every document (doc_id, text) goes, now and with one more shard, and its slot there.

    size is the text's UTF-8 bytes plus 1 and text_crc32 its checksum; a null
    text counts as empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(shards)
    wider = assign_shards(rows, grown(tree, shards)).select("doc_id", "size", "text_crc32", F.col("shard").alias("grown_shard"))
    placed = assign_shards(wider, tree).withColumn("law", F.lit("key"))
    return number_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard", "region", "rack"
    )
