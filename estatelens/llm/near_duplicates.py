"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

Every text gets ``rows`` x ``bands`` MinHash samples of its word shingles.  Texts
that agree on all samples of a band become candidates.  An odd sketch, a bitmap
holding the parity of the samples hashed to each bit, then estimates their
similarity from the population count of the XOR of two sketches, and only pairs
near or above the threshold are confirmed on their full shingle sets.

A large bucket is not expanded into all its pairs.  Its members are compared
with one pivot, then with another; members already in one component need no
comparison.  What still shares a bucket across components after that is compared
block by block inside tasks, on full shingle sets, and only links that join
components leave a task.  So no link that matters is lost to the pivots, and
rows grow with the members of a group, not with their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.shingles import WordHashes, mixed, shingle_set
from estatelens.operators.components import connected_components
from estatelens.session import cut_lineage, fresh_work_path, ship_package

SKETCH_WORDS = 16  # 64-bit words of an odd sketch
BITS = 64 * SKETCH_WORDS
SMALL = 16  # members up to which a bucket is compared pairwise at once
PIVOTS = 2  # pivots tried in larger buckets before their remaining components are compared in blocks
BLOCK = 400_000  # shingles that a block of members holds, about
SIGNATURE = "doc_id long, n_shingles long, class binary, bands array<long>, sketch array<long>"
SHINGLES = "doc_id long, shingles array<long>"


def bands_for(percent: int, rows: int, missed: float = 1e-6) -> int:
    """Bands needed for a pair exactly at the threshold to share none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets of ``width`` words have
    100 * intersection >= percent * union.  component_id is the smallest doc_id
    reachable over links; kept marks that document.  Null and blank texts have
    no shingles and are linked with nothing.  Rows with one doc_id count as one
    document.  A null doc_id is linked with nothing and kept.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_work_path(spark, "signatures")
    bands = bands_for(percent, rows)
    _texts(docs).mapInArrow(_signer(width, rows, bands), SIGNATURE).write.parquet(path)
    signed = spark.read.schema(SIGNATURE).parquet(path)

    # Texts that are equal as sets form a class, which its smallest doc_id stands for.
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = cut_lineage(full.groupBy("class").agg(F.min("doc_id").alias("doc_id")))
    links = _links(docs, full, classes, width, percent, rows * bands)
    found = connected_components(links.unionByName(_repeated_ids(full, classes)), "id1", "id2")
    of_class = classes.join(found, classes.doc_id == found.node, "left").select(
        "class", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "class")
        .join(of_class, "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps its smallest doc_id.

    Rows that repeat a doc_id and its text leave one; a doc_id's other texts are
    documents of their own.  Rows without a doc_id all stay.
    """
    named = docs.filter("doc_id is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    found = near_duplicates(named.select(F.col("_key").alias("doc_id"), "text"), width, percent)
    groups = found.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = named.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    kept = named.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _repeated_ids(full: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of documents whose doc_id repeats with other texts."""
    several = full.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a <> b").select("doc_id")
    return (
        full.select(F.col("doc_id").alias("id1"), "class")
        .join(several.withColumnRenamed("doc_id", "id1"), "id1", "left_semi")
        .join(classes.withColumnRenamed("doc_id", "id2"), "class")
        .select("id1", "id2")
    )


def _links(docs: DataFrame, full: DataFrame, classes: DataFrame, width: int, percent: int, samples: int) -> DataFrame:
    """Confirmed links (id1, id2) that connect every component of the classes."""
    spark = docs.sparkSession
    one_each = full.join(classes, ["class", "doc_id"], "left_semi").select("class", "doc_id", "bands").dropDuplicates(["class", "doc_id"])
    members = one_each.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = cut_lineage(members.join(crowded, "bucket"))

    near = members.select("doc_id").distinct()
    path = fresh_work_path(spark, "shingles")
    _texts(docs).join(near, "doc_id", "left_semi").mapInArrow(_lister(width), SHINGLES).write.parquet(path)
    shingles = spark.read.schema(SHINGLES).parquet(path)
    sketches = full.select("doc_id", "n_shingles", "sketch")

    labels = near.select("doc_id", F.col("doc_id").alias("component"))
    links = spark.createDataFrame([], "id1 long, id2 long")
    for turn in range(PIVOTS + 1):
        placed = members.join(labels, "doc_id")
        draw = F.xxhash64(F.lit(turn), "doc_id")
        buckets = placed.groupBy("bucket").agg(
            F.count("*").alias("n"),
            F.min("component").alias("c1"),
            F.max("component").alias("c2"),
            F.min_by("doc_id", draw).alias("id2"),
            F.min_by("component", draw).alias("other"),
        )
        buckets = cut_lineage(buckets.filter("c1 < c2").select("bucket", "n", "id2", "other"))
        if turn == PIVOTS:
            return links.unionByName(_block_links(placed.join(buckets.select("bucket", "other"), "bucket"), shingles, percent))
        large = buckets.filter(F.col("n") > SMALL)
        small = buckets.filter(F.col("n") <= SMALL).select("bucket")
        everyone = placed.select("bucket", F.col("doc_id").alias("id2"), F.col("component").alias("other")).join(small, "bucket")
        others = everyone.unionByName(large.select("bucket", "id2", "other"))
        pairs = placed.join(others, "bucket").filter("component <> other")
        pairs = pairs.select(F.least("doc_id", "id2").alias("id1"), F.greatest("doc_id", "id2").alias("id2")).distinct()
        links = cut_lineage(links.unionByName(_confirmed(_promising(pairs, sketches, percent, samples), shingles, percent)))
        if large.isEmpty():
            break
        members = members.join(large.select("bucket"), "bucket")
        found = connected_components(links, "id1", "id2").withColumnRenamed("node", "doc_id")
        labels = cut_lineage(near.join(found, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component")))
        # One link to its component for each document says the same, and the next search starts where this one ended.
        links = labels.filter("doc_id <> component").select(F.col("component").alias("id1"), F.col("doc_id").alias("id2"))
    return links


def _block_links(placed: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket, from rows of (bucket, doc_id, component, other).

    ``other`` names a bucket's main component.  Its members are compared with
    the rest of the bucket, and the rest with itself, a pair of blocks a task.
    """
    sized = placed.join(shingles, "doc_id").withColumn("main", F.col("component") == F.col("other"))
    blocks = sized.groupBy("bucket").agg(
        *(F.ceil(F.sum(F.when(F.col("main") == main, F.size("shingles")).otherwise(0)) / BLOCK).cast("int").alias(name) for main, name in ((True, "mains"), (False, "rests")))
    )
    dealt = sized.join(blocks, "bucket")
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("rests"))).cast("int")

    def upto(n: str):
        return F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))

    with_rest = F.transform(upto("rests"), lambda k: F.struct(F.lit(True).alias("main"), own.alias("a"), k.alias("b")))
    with_main = F.transform(upto("mains"), lambda k: F.struct(F.lit(True).alias("main"), k.alias("a"), own.alias("b")))
    among = F.transform(upto("rests"), lambda k: F.struct(F.lit(False).alias("main"), F.least(own, k).alias("a"), F.greatest(own, k).alias("b")))
    tasks = dealt.select("bucket", "doc_id", "component", "shingles", F.explode(F.when(F.col("main"), with_rest).otherwise(F.concat(with_main, among))).alias("task"))
    return tasks.groupBy("bucket", "task").applyInArrow(_comparer(percent), "id1 long, id2 long")


def joining_links(ids: np.ndarray, components: np.ndarray, words: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between members of different components, as many as are needed to join what they connect.

    ``words`` holds the members' shingle sets one after the other, ``sizes`` their lengths.
    """
    names, label = np.unique(components, return_inverse=True)
    most = np.argmax(np.bincount(label, minlength=len(names)))
    rank = np.empty(len(ids), np.int64)
    order = np.argsort(label == most, kind="stable")  # the largest component last: it isn't compared with itself
    rank[order] = np.arange(len(ids))
    owner = np.repeat(rank, sizes)
    ids, label, sizes = ids[order], label[order], sizes[order]
    rest = int((label != most).sum())

    _, word, times = np.unique(words, return_inverse=True, return_counts=True)
    number, shared = np.cumsum(times > 1) - 1, times[word] > 1
    owner, word = owner[shared], number[word[shared]]
    common = np.zeros((rest, len(ids)), np.int32)
    for start in range(0, len(word) and int(word.max()) + 1, 2**15):
        part = (word >= start) & (word < start + 2**15)
        held = np.zeros((len(ids), -(-(int(word[part].max()) + 1 - start) // 64) * 64), bool)
        held[owner[part], word[part] - start] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for row in range(rest):
            common[row, row:] += np.bitwise_count(bits[row] & bits[row:]).sum(axis=1, dtype=np.int32)
    links = []
    for row in range(rest):
        near = row + np.flatnonzero(100 * common[row, row:] >= percent * (sizes[row] + sizes[row:] - common[row, row:]))
        for k in near[label[near] != label[row]]:
            if label[k] != label[row]:
                links.append((int(min(ids[row], ids[k])), int(max(ids[row], ids[k]))))
                label[label == label[k]] = label[row]
    return links


def _comparer(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets = table["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        links = joining_links(table["doc_id"].to_numpy(), table["component"].to_numpy(), sets.flatten().to_numpy(), sizes, percent)
        return pa.table({"id1": pa.array([a for a, _ in links], pa.int64()), "id2": pa.array([b for _, b in links], pa.int64())})

    return compare


def _promising(pairs: DataFrame, sketches: DataFrame, percent: int, samples: int) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose odd sketches don't rule it out.

    Two sketches differ in about BITS / 2 * (1 - exp(-4 * samples * (1 - J) / BITS))
    bits.  A pair is ruled out only six standard deviations below the threshold.
    """
    least = percent / 100 - 6 * math.sqrt(percent / 100 * (1 - percent / 100) / samples)
    most = math.ceil(BITS / 2 * (1 - math.exp(-4 * samples * (1 - least) / BITS)))
    one, two = (sketches.toDF(f"id{k}", f"n{k}", f"sketch{k}") for k in (1, 2))
    differing = reduce(
        lambda x, y: x + y,
        (F.bit_count(F.col("sketch1")[k].bitwiseXOR(F.col("sketch2")[k])) for k in range(SKETCH_WORDS)),
    )
    fits = 100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2")
    return pairs.join(one, "id1").join(two, "id2").filter(fits & (differing <= most)).select("id1", "id2")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs that reach the threshold on their full shingle sets."""
    one, two = (shingles.toDF(f"id{k}", f"set{k}") for k in (1, 2))
    common = F.size(F.array_intersect("set1", "set2"))
    union = F.size("set1") + F.size("set2") - common
    return pairs.join(one, "id1").join(two, "id2").filter(100 * common >= percent * union).select("id1", "id2").distinct()


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    """An Arrow list column; None gives null."""
    lengths = np.array([0 if r is None else len(r) for r in rows])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32(), mask=np.array([r is None for r in rows] + [False]))
    values = [r.view(np.int64) for r in rows if r is not None]
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values) if values else np.empty(0, np.int64)))


def _parts(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that long texts and their shingles never pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _lister(width: int):
    """Shingle sets of texts."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in _parts(batches):
            sets = [shingle_set(t, width, hashes) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(sets)], ["doc_id", "shingles"])

    return shingles


def _signer(width: int, rows: int, bands: int):
    """Signatures of texts: set size, set digest, band keys and odd sketch."""
    samples = rows * bands

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        draws = np.random.default_rng(7)
        factor = draws.integers(0, 2**32, samples, np.uint32) | np.uint32(1)
        shift = draws.integers(0, 2**32, samples, np.uint32)
        order = np.arange(samples, dtype=np.uint64)

        def signature(found: np.ndarray) -> tuple[np.ndarray | None, np.ndarray | None]:
            if not len(found):
                return None, None
            small = (found >> np.uint64(32)).astype(np.uint32)
            least = np.full(samples, 2**32 - 1, np.uint32)
            for start in range(0, len(small), 512):
                block = small[start : start + 512]
                least = np.minimum(least, (factor[:, None] * block + shift[:, None]).min(axis=1))
            keyed = mixed(least.astype(np.uint64) ^ (order << np.uint64(32)))
            band = mixed(np.bitwise_xor.reduce(keyed.reshape(bands, rows), axis=1) + order[:bands])
            odd = np.bincount((keyed % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
            return band, np.packbits(odd.astype(np.uint8)).view(np.int64)

        for part in _parts(batches):
            sets = [shingle_set(t, width, hashes) for t in part["text"].to_pylist()]
            signatures = [signature(s) for s in sets]
            columns = [
                part["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                _lists([s[0] for s in signatures]),
                _lists([s[1] for s in signatures]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class", "bands", "sketch"])

    return sign
