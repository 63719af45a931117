"""Writing reports: tables, quoted CSV, plain delimited text and rendered text reports.

Sinks write into new folders (they never overwrite).  Ordered output uses a
range partitioning on the layout columns and the sort keys, so a large scope
is split over several tasks and files while the files stay in order; the
sort itself happens per partition.  A sort key is a column name, followed by
" desc" for descending order, which puts nulls last.

A report over many scopes has a small file in each of thousands of folders.  On
a local disk Spark's writer starts a ``chmod`` process for every one of them
unless Hadoop's native library is installed, which takes far longer than writing
it.  There the tasks write their files themselves, into the same folders, and
list them too, so that the driver never holds the names of all files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.scope_files import files_below, scope_writer
from estatelens.session import local_folder, ship_package

# Quotes are doubled; leading and trailing spaces are kept.
TEXT_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _sort_key(key: str) -> Column:
    name, _, descending = key.partition(" ")
    return F.desc_nulls_last(name) if descending else F.asc(name)


def _arranged(df: DataFrame, order: list[str] | None, partition_by: list[str] | None) -> DataFrame:
    keys = [_sort_key(k) for k in [*(partition_by or []), *(order or [])]]
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _without_empty_names(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Empty text in a layout column as null: both belong in the same folder."""
    return df.withColumns({c: F.nullif(c, F.lit("")) for c in partition_by if df.schema[c].dataType.typeName() == "string"})


def _write_scopes(arranged: DataFrame, folder: str, partition_by: list[str], heading: str | None = None) -> None:
    """Files per scope in a new local folder, which appears under its name once all are written."""
    if os.path.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    ship_package(arranged.sparkSession)
    parent, name = os.path.split(folder)
    unfinished = os.path.join(parent, f".{name}-{uuid.uuid4().hex}")
    os.makedirs(unfinished)
    arranged.mapInArrow(scope_writer(unfinished, partition_by, heading), "files long").agg(F.sum("files")).collect()
    open(os.path.join(unfinished, "_SUCCESS"), "w").close()
    os.rename(unfinished, folder)


def _write_text(df: DataFrame, path: str, order: list[str] | None, partition_by: list[str] | None, options: dict[str, str]) -> None:
    """Delimited text with the given CSV options, in a folder per scope if there are layout columns."""
    folder = local_folder(df.sparkSession, path)
    if not (partition_by and folder):
        writer = _arranged(df, order, partition_by).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.options(**options).csv(path)
        return
    fields = [c for c in df.columns if c not in partition_by]
    heading = None
    if options["header"] == "true":
        names = F.to_csv(F.struct(*[F.lit(c).alias(c) for c in fields]), options)
        heading = df.sparkSession.range(1).select(names).first()[0]
    arranged = _arranged(_without_empty_names(df, partition_by), order, partition_by)
    lines = arranged.select(*partition_by, F.to_csv(F.struct(*fields), options).alias("line"))
    _write_scopes(lines, folder, partition_by, heading or "")


def write_table(df: DataFrame, path: str, partition_by: list[str], order: list[str] | None = None) -> None:
    """Parquet with a folder per scope.  Each file is in order; a large scope may take several."""
    keys = [_sort_key(k) for k in [*partition_by, *(order or [])]]
    folder = local_folder(df.sparkSession, path)
    if folder:
        arranged = _without_empty_names(df, partition_by).hint("rebalance", *partition_by).sortWithinPartitions(*keys)
        _write_scopes(arranged, folder, partition_by)
    else:
        df.hint("rebalance", *partition_by).sortWithinPartitions(*keys).write.partitionBy(*partition_by).parquet(path)


def write_report_csv(
    df: DataFrame, path: str, order: list[str] | None = None, partition_by: list[str] | None = None
) -> None:
    """Quoted UTF-8 CSV with a header; leading and trailing spaces are kept.

    Every field is quoted, quotes are doubled, and multi-line text stays in
    one field, so the files read back with ``multiLine``.  NULL and empty
    text both become an empty quoted field; keep a Parquet copy when the
    difference matters.
    """
    _write_text(df, path, order, partition_by, TEXT_OPTIONS | {"header": "true", "quoteAll": "true", "encoding": "UTF-8"})


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    order: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Comma- or tab-separated text, with or without a header, quoted only where needed."""
    _write_text(df, path, order, partition_by, TEXT_OPTIONS | {"header": str(header).lower(), "sep": sep})


def written_files(spark: SparkSession, root: str) -> DataFrame:
    """Path and size of every data file below a folder of written reports."""
    folder = local_folder(spark, root)
    if not folder:
        return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "length")
    ship_package(spark)
    places = [(entry.path,) for entry in os.scandir(folder) if entry.name[0] not in "._"]
    return spark.createDataFrame(places, "place string").mapInArrow(files_below, "path string, length long")


def write_text_reports(lines: DataFrame, path: str) -> None:
    """Rendered report lines (see ``mining.render_reports``) as text files per server and report.

    A line naming the package comes before the package's own lines.
    """
    heading = F.when(F.col("line_no") == 1, F.concat(F.lit("== "), "origin", F.lit(": "), "path", F.lit("\n"))).otherwise(F.lit(""))
    keys = ["server_id", "report", "origin", "path"]
    ordered = lines.withColumn("line", F.concat(heading, "line")).repartition(*keys).sortWithinPartitions(*keys, "line_no")
    ordered.select("server_id", "report", "line").write.partitionBy("server_id", "report").text(path)
