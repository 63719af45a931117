"""Listing package and configuration files from folders.

``scan_folders`` lists every file under the given roots with Spark's
``binaryFile`` source (recursive, content read on the executors) and returns
rows shaped like ``package_files``; missing roots are skipped.  The extension
rules are applied afterwards, ignoring case, by ``package_file_scan``.

Spark's file listing leaves out names starting with '_' or '.', and package
folders do use such names.  ``read_paths`` therefore also accepts a table of
paths and opens each file on an executor, so those files are not lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import ship_package

FILES_DDL = (
    "server_id bigint, origin string, path string, folder string, size_bytes bigint, "
    "modified_time timestamp, content binary, error string"
)
FILES_SCHEMA = pa.schema(
    [
        ("server_id", pa.int64()),
        ("origin", pa.string()),
        ("path", pa.string()),
        ("folder", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_time", pa.timestamp("us", tz="UTC")),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)


def scan_folders(spark: SparkSession, roots: list[str], server_id: int, origin: str = "filesystem") -> DataFrame:
    """Every file under ``roots`` as a ``package_files`` row; missing roots are skipped."""
    frames = []
    for root in roots:
        try:
            frames.append(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
        except AnalysisException:  # a root that does not exist adds nothing
            continue
    if not frames:
        return spark.createDataFrame([], FILES_DDL).drop("error")
    listed = frames[0]
    for f in frames[1:]:
        listed = listed.unionByName(f)
    return listed.select(
        F.lit(server_id).cast("bigint").alias("server_id"),
        F.lit(origin).alias("origin"),
        "path",
        F.lit(None).cast("string").alias("folder"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_time"),
        "content",
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import datetime as dt
    import os

    for batch in batches:
        cols = batch.to_pydict()
        out = []
        for server_id, origin, path in zip(cols["server_id"], cols["origin"], cols["path"]):
            local = path[5:] if path.startswith("file:") else path
            try:
                with open(local, "rb") as fh:
                    data = fh.read()
                stat = os.stat(local)
                modified = dt.datetime.fromtimestamp(stat.st_mtime, tz=dt.timezone.utc)
                out.append((server_id, origin, path, None, len(data), modified, data, None))
            except OSError as exc:
                out.append((server_id, origin, path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*out), FILES_SCHEMA)], schema=FILES_SCHEMA
            )


def read_paths(paths: DataFrame) -> DataFrame:
    """Open the files named in ``paths`` (server_id, origin, path) on the executors.

    Files must be on a file system every executor mounts.  A file that cannot
    be read gives a row with ``error`` set and no content.
    """
    ship_package(paths.sparkSession)
    return paths.select("server_id", "origin", "path").mapInArrow(_read_batches, FILES_DDL)
