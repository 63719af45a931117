"""The trie of conversation prefixes: where conversations share their first turns, and what a prefix cache saves.

A prefix is known by a digest of its turns.  A count-min sketch counts the digests
of all prefixes.  Its estimates are never too low, so an estimate of one proves
that a prefix belongs to a single conversation, and with it everything that
follows: such a tail gives its nodes at once, in the task that reads it.  Only
prefixes that may be shared are shuffled and grouped by their digests.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import cut_lineage, fresh_work_path, ship_package

ROWS = 4  # of the sketch: each takes 32 bits of a digest
WIDEST = 2**24  # counters of a row at most
SLICE = 2**16  # counters that are merged at a time
IDS = 2**16  # neighbouring conversation ids that are joined as text at a time

PREFIXES = "conv_id long, nodes array<binary>, sizes array<long>"


def prefixes(conversations: DataFrame) -> DataFrame:
    """(conv_id, nodes, sizes, shared) for rows of (conv_id, turns), turns being an array of (role, text).

    nodes: digests of the first 0, 1, 2, ... turns; sizes: UTF-8 bytes of the last
    text of each; shared: how many of them other conversations may have too.
    Null turns, roles and texts count as empty.  Rows without a conv_id are left
    out.  Other columns are ignored.  A conversation must fit into one row.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turn = F.transform("turns", lambda t: F.struct(*(F.coalesce(t[k].cast("string"), F.lit("")).alias(k) for k in ("role", "text"))))
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(turn, F.array()).alias("turns"))
    path = fresh_work_path(spark, "prefixes")
    rows.mapInArrow(_digests, PREFIXES).write.parquet(path)
    found = spark.read.schema(PREFIXES).parquet(path)
    return cut_lineage(found.withColumn("shared", _screen(repeated_cells(found))("nodes")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes = [], []
        for turns in batch["turns"]:
            path, bytes_ = [hashlib.blake2b(digest_size=16).digest()], [0]
            for turn in turns.as_py():
                role, text = turn["role"].encode(), turn["text"].encode()
                path.append(hashlib.blake2b(path[-1] + len(role).to_bytes(8) + role + text, digest_size=16).digest())
                bytes_.append(len(text))
            nodes.append(path)
            sizes.append(bytes_)
        columns = [batch["conv_id"], pa.array(nodes, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "nodes", "sizes"])


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    return np.frombuffer(b"".join(nodes.to_pylist()), "<u4").reshape(-1, ROWS) & np.uint32(width - 1)


def repeated_cells(found: DataFrame) -> np.ndarray:
    """The sketch of all nodes, as a bit for each counter: whether it counted more than one.

    Every task counts what it reads, up to two; the counters are then added up
    slice by slice.  A row has at least four counters a node, up to WIDEST: 8 MB
    of bits reach the driver at most.  In a fuller sketch more prefixes seem
    shared, which costs time but changes no result.
    """
    total = found.agg(F.sum(F.size("nodes"))).first()[0] or 1
    width = min(WIDEST, max(SLICE, 1 << (4 * total - 1).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row, cells in zip(counters, _cells(batch["nodes"].flatten(), width).T, strict=True):
                cell, times = np.unique(cells, return_counts=True)
                row[cell] = np.minimum(row[cell] + times, 2)
        for k, part in enumerate(counters.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": [k], "counters": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros(SLICE, np.uint8)
        for batch in batches:
            for k, counters in zip(batch["slice"].to_pylist(), batch["counters"].to_pylist(), strict=True):
                if k != at and at is not None:
                    yield pa.RecordBatch.from_pydict({"slice": [at], "bits": [np.packbits(total > 1).tobytes()]})
                    total[:] = 0
                at = k
                total = np.minimum(total + np.frombuffer(zlib.decompress(counters), np.uint8), 2)
        if at is not None:
            yield pa.RecordBatch.from_pydict({"slice": [at], "bits": [np.packbits(total > 1).tobytes()]})

    counted = found.select("nodes").mapInArrow(count, "slice long, counters binary")
    merged = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "slice long, bits binary")
    bits = np.zeros((ROWS * width // SLICE, SLICE // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(ROWS, -1)


def _screen(bits: np.ndarray):
    """How many of a conversation's first nodes the sketch counts more than once."""

    def screen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cells = _cells(batch.flatten(), bits.shape[1] * 8)
            repeated = np.ones(len(cells), bool)
            for row, cell in zip(bits, cells.T, strict=True):
                repeated &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
            # Up to the first node that isn't repeated, in each list.
            single = np.append(np.flatnonzero(~repeated), len(cells))
            ends = np.cumsum(batch.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.array(np.minimum(single[np.searchsorted(single, starts)], ends) - starts, pa.int32())

    return F.arrow_udf(screen, "int")


def trie_nodes(found: DataFrame) -> DataFrame:
    """One row for each distinct prefix in the result of ``prefixes``.

    node: its digest; conv_id: the smallest of the n_convs conversations that
    start with it, n_ends of which end there; depth: its turns; parent_conv_id: its
    parent's conv_id, null for the root; n_children; n_leaves: nodes without
    children at or below it; saved_bytes: bytes of text that a cache of prefixes
    saves at or below it, where each node's last text is stored once.
    Rows that repeat a conv_id are conversations of their own.
    """
    rows = found.select("*", (F.size("nodes") - 1).alias("turns"), F.element_at("nodes", -1).alias("last"), (F.size("nodes") > F.col("shared")).alias("tailed"))
    at = F.col("depth")
    grouped = (
        rows.filter("shared > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("shared") - 1)).alias("depth"))
        .select("conv_id", "last", "turns", "tailed", "shared", "depth", F.get("nodes", at).alias("node"), F.get("nodes", at - 1).alias("parent"), F.get("sizes", at).alias("size"))
        .groupBy("node")
        .agg(
            F.min(F.struct("conv_id", "last")).alias("first"),
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.max("size").alias("size"),
            F.count("*").alias("n_convs"),
            F.count_if(at == F.col("turns")).alias("n_ends"),
            F.max("turns").alias("longest"),
            F.count_if("tailed").alias("tails"),
            F.count_if(F.col("tailed") & (at == F.col("shared") - 1)).alias("tops"),
        )
    )
    nodes = cut_lineage(grouped)

    # A conversation that comes first in a node does so in all nodes below it on its own path:
    # running sums from the deepest one up give what this path adds to each.
    upwards = Window.partitionBy("first").orderBy(F.desc("depth"))
    paths = cut_lineage(
        nodes.select(
            "*",
            F.sum((F.col("n_convs") - 1) * F.col("size")).over(upwards).alias("saved"),
            F.sum((F.col("longest") == at).cast("long")).over(upwards).alias("leaves"),
            F.lag("depth").over(upwards).isNotNull().cast("long").alias("goes_on"),
            (F.min("depth").over(Window.partitionBy("first")) == at).alias("top"),
        )
    )
    # The top of a path adds its sums to all nodes above it.
    tops = paths.filter("top and depth > 0").select("first.conv_id", "first.last", "depth", "saved", "leaves")
    above = (
        rows.select("conv_id", "last", "nodes")
        .join(tops, ["conv_id", "last"])
        .dropDuplicates(["conv_id", "last"])
        .select("*", F.posexplode(F.slice("nodes", F.lit(1), at)).alias("up", "node"))
        .groupBy("node")
        .agg(F.sum("saved").alias("saved_above"), F.sum("leaves").alias("leaves_above"), F.count_if(F.col("up") == at - 1).alias("branches"))
    )
    owners = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))

    def added(name: str):
        return F.coalesce(name, F.lit(0))

    shared = (
        paths.join(above, "node", "left")
        .join(owners, "parent", "left")
        .select(
            "node",
            "first.conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_ends",
            (F.col("tops") + F.col("goes_on") + added("branches")).alias("n_children"),
            (F.col("tails") + F.col("leaves") + added("leaves_above")).alias("n_leaves"),
            (F.col("saved") + added("saved_above")).alias("saved_bytes"),
        )
    )

    tails = rows.filter("tailed").withColumn("parent", F.get("nodes", F.col("shared") - 1)).join(owners, "parent", "left")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = tails.select("*", F.explode(F.sequence("shared", "turns")).alias("depth")).select(
        F.get("nodes", at).alias("node"),
        "conv_id",
        at.cast("long").alias("depth"),
        F.when(at > F.col("shared"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        one.alias("n_convs"),
        (at == F.col("turns")).cast("long").alias("n_ends"),
        (at < F.col("turns")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_bytes"),
    )
    return shared.unionByName(single)


def id_digests(members: DataFrame) -> DataFrame:
    """(node, ids_sha256) from rows of (node, conv_id): the checksum of a node's ids in rising order, joined by commas.

    Ids are joined in ranges of IDS first; the ranges of a node then run through
    one checksum in order, so that no task holds all ids of a node.
    """
    texts = members.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node == at:
                    running.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((at, running.hexdigest()))
                at, running = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()), "ids_sha256": pa.array([d for _, d in done], pa.string())})
        if at is not None:
            yield pa.RecordBatch.from_pydict({"node": [at], "ids_sha256": [running.hexdigest()]})

    return texts.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node binary, ids_sha256 string")


def trie_digest(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations (conv_id, turns), with a checksum of the ids that end there."""
    found = prefixes(conversations)
    nodes = trie_nodes(found)
    ending = found.filter(F.size("nodes") == F.col("shared")).select(F.element_at("nodes", -1).alias("node"), "conv_id")
    own = F.when((F.col("n_ends") == 1) & (F.col("n_convs") == 1), F.col("conv_id").cast("string")).otherwise("")
    return nodes.join(id_digests(ending), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(own, 256)).alias("ends_sha256"),
    )
