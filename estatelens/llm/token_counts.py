"""Document lengths in flat token files that have no index.

A token file is a plain run of little-endian token ids in which one id ends each
document.  Tasks read blocks of a file, each only its own byte ranges, and search
them for that id with vector operations; a prefix scan over the blocks' last
separators then gives documents that span blocks their start.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.session import cut_lineage, ship_package

TASK_BYTES = 1 << 26  # what a task reads, about
ENDS = "file string, block long, size long, ends array<long>, last long, documents long"


def token_counts(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """(file, document, first_token, n_tokens, ended) for every document in the token files under ``path``.

    document counts from 0 in each file; n_tokens leaves out the separator.
    Tokens after a file's last separator are a document with ended false.  Two
    separators in a row hold an empty document; an empty file holds none.  A
    file that isn't a whole number of ids long is an error.  Files may have any
    size where Arrow can open them; in a store that only Spark's readers reach,
    a task reads a file whole, which must stay under 2 GB.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0")
    sizes = files.agg(F.sum("length").alias("total"), F.max_by("path", "length").alias("largest")).first()
    if sizes.largest and opens(sizes.largest):
        starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_tokens * id_bytes).cast("long"))
        ranges = files.select(F.col("path").alias("file"), "length", F.posexplode(starts).alias("block", "start"))
        size = F.least(F.lit(block_tokens * id_bytes), F.col("length") - F.col("start"))
        tasks = max(spark.sparkContext.defaultParallelism, -(-sizes.total // TASK_BYTES))
        dealt = ranges.select("file", F.col("block").cast("long").alias("block"), "start", size.alias("bytes")).repartition(tasks, "file", "block")
        found = dealt.mapInArrow(_range_scanner(end_id, id_bytes, block_tokens), ENDS)
    else:
        found = files.select(F.col("path").alias("file"), "content").mapInArrow(_file_scanner(end_id, id_bytes, block_tokens), ENDS)
    blocks = cut_lineage(found)

    # A block's first document began after the last separator of any block before it.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.select(
        "file", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"), F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("number")
    )
    placed = blocks.select("file", "block", "ends").join(opened, ["file", "block"])
    ended = placed.select("file", "number", "open", "ends", F.posexplode("ends").alias("k", "end")).select(
        "file",
        (F.col("number") + F.col("k")).alias("document"),
        F.when(F.col("k") == 0, F.col("open")).otherwise(F.get("ends", F.col("k") - 1) + 1).alias("first_token"),
        "end",
        F.lit(True).alias("ended"),
    )
    whole = blocks.groupBy("file").agg(F.sum("documents").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("first_token"), F.sum("size").alias("end"))
    rest = whole.filter("first_token < end").withColumn("ended", F.lit(False))
    return ended.unionByName(rest).select("file", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"), "ended")


def opened_file(path: str) -> pa.NativeFile:
    """The file at a path as Spark names it, where special characters aren't escaped."""
    store, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return store.open_input_file(name)


def opens(path: str) -> bool:
    """Whether Arrow knows the file's store and can open it."""
    try:
        opened_file(path).close()
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def _ends(file: str, block: int, content: pa.Buffer, end_id: int, id_bytes: int, block_tokens: int) -> pa.RecordBatch:
    tokens = np.frombuffer(content, f"<u{id_bytes}")
    ends = np.flatnonzero(tokens == end_id) + block * block_tokens
    row = {"file": file, "block": block, "size": len(tokens), "ends": ends, "last": int(ends[-1]) if len(ends) else None, "documents": len(ends)}
    return pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64())), ("last", pa.int64()), ("documents", pa.int64())]))


def _range_scanner(end_id: int, id_bytes: int, block_tokens: int):
    """Separators of the blocks in rows of (file, block, start, bytes)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with opened_file(row["file"]) as source:
                    content = source.read_at(row["bytes"], row["start"])
                yield _ends(row["file"], row["block"], content, end_id, id_bytes, block_tokens)

    return scan


def _file_scanner(end_id: int, id_bytes: int, block_tokens: int):
    """Separators of all blocks of files in rows of (file, content)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = block_tokens * id_bytes
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                whole = content.as_buffer()
                for block, start in enumerate(range(0, whole.size, size)):
                    yield _ends(file.as_py(), block, whole.slice(start, min(size, whole.size - start)), end_id, id_bytes, block_tokens)

    return scan
