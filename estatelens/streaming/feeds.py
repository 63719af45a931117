"""Structured Streaming jobs over landed feeds.

Every job is checkpointed and runs with ``trigger(availableNow=True)``: it
processes what has landed since its last run and stops, so the same code
serves a scheduled incremental job and a continuous one.  Sinks are
exactly-once: the file sink commits through its metadata log, and the merged
execution table is written once per batch by ``foreachBatch``, so a replayed
batch finds its committed result instead of writing again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.operators.etl import EXECUTION_COLUMNS
from estatelens.session import committed, table_path, work_path, write_once
from estatelens.sources.artifacts import ARTIFACT_KEYS, scan_decode, scan_filter
from estatelens.sources.tables import schema_of


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the snapshot folder read as a file stream with its declared schema."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_either(source_dir, name))


def read_stream_like(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table without a declared schema read as a file stream (schema from the file)."""
    schema = spark.read.parquet(table_path(source_dir, name)).schema
    return spark.readStream.schema(schema).parquet(_either(source_dir, name))


def _either(source_dir: str, name: str) -> str:
    """A pattern that streams a table stored as one file as well as one stored as a folder of part files."""
    return f"{source_dir}/{name}.parque[t]"


# Layout of the tables and state these jobs keep; a new layout starts from new folders.
STATE_LAYOUT = "layout-5"


def job_paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """Stable sink and checkpoint paths for one job over one source folder.

    The same job over the same folder resumes where it stopped; a job whose
    stored layout changed uses new folders rather than misreading old ones.
    """
    tag = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    base = ["streams", job, STATE_LAYOUT, tag]
    return work_path(spark, *base, "table"), work_path(spark, *base, "checkpoint")


def run_append(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append a stream to a Parquet table (exactly once) and return the table."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(sink)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return stream.sparkSession.read.parquet(sink)


# Package file scan ------------------------------------------------------------


def package_file_scan_stream(files: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Decode a stream of file listings into artifacts, once per (server, origin, path).

    Repeated listings are dropped by streaming de-duplication on the artifact
    key, whose state lives in the checkpoint, so a restart neither loses nor
    repeats a file.
    """
    listing = scan_filter(files).dropDuplicates(ARTIFACT_KEYS)
    return run_append(scan_decode(listing), sink, checkpoint)


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def folder_stream(spark: SparkSession, root: str, server_id: int, origin: str = "filesystem") -> DataFrame:
    """Files arriving under ``root`` as a stream of ``package_files`` rows."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.select(
        F.lit(server_id).cast("bigint").alias("server_id"),
        F.lit(origin).alias("origin"),
        "path",
        F.lit(None).cast("string").alias("folder"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_time"),
        "content",
    )


def scan_folder_incrementally(
    spark: SparkSession, root: str, server_id: int, sink: str, checkpoint: str, origin: str = "filesystem"
) -> DataFrame:
    """Decode the package files that arrived under ``root`` since the last run.

    Each run picks up only new files (the file source remembers what it has
    listed in the checkpoint) and appends their artifacts to ``sink``; the
    whole table is returned.
    """
    return package_file_scan_stream(folder_stream(spark, root, server_id, origin), sink, checkpoint)


def package_file_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scanned package and configuration files as decoded artifacts, incrementally."""
    sink, checkpoint = job_paths(spark, "package_file_scan", source_dir)
    return package_file_scan_stream(read_stream(spark, source_dir, "package_files"), sink, checkpoint)


# Execution merge ----------------------------------------------------------------

_STATE_COLUMNS = [c for c in EXECUTION_COLUMNS if c not in ("server_id", "execution_id")]


# Execution ids of one server that are stored, and rewritten, together.
IDS_PER_PIECE = 1_000_000


def _piece(ids: int) -> Column:
    """The piece of the state that holds a row's execution."""
    return F.concat_ws("-", F.lit("ids"), F.col("server_id").cast("string"), F.expr(f"cast(execution_id div {ids} as string)"))


def merge_executions(state: DataFrame | None, batch: DataFrame, ids: int) -> DataFrame:
    """Merge landed execution rows into the keyed current-state table, laid out by ``piece``.

    The newest landed_at wins whatever the arrival order; ``seen`` keeps the
    distinct landed_at values, so repeated deliveries are counted once.
    ``touched`` marks the executions of this batch and ``was`` keeps the version
    they had before it.  Rows move between tasks once: all versions of an
    execution meet in the task that writes it, in the order of the files.
    """
    rows = batch.select("server_id", "execution_id", *_STATE_COLUMNS, F.lit(None).cast("array<timestamp>").alias("seen"))
    if state is not None:
        rows = rows.unionByName(state.select("server_id", "execution_id", "r.*", "seen"))
    # A quarter of a piece at a time, so that a large piece is spread over tasks.
    part = F.expr(f"execution_id div {max(1, ids // 4)}")
    rows = rows.withColumns({"piece": _piece(ids), "_part": part}).repartition("piece", "_part")
    newest = Window.partitionBy("piece", "_part", "server_id", "execution_id").orderBy(F.desc_nulls_last("landed_at"))
    versions = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.struct(*_STATE_COLUMNS)
    return (
        rows.select(
            "server_id",
            "execution_id",
            version.alias("r"),
            F.array_distinct(F.flatten(F.collect_list(F.coalesce("seen", F.array("landed_at"))).over(versions))).alias("seen"),
            F.bool_or(F.col("seen").isNull()).over(versions).alias("touched"),
            F.first(F.when(F.col("seen").isNotNull(), version), ignorenulls=True).over(versions).alias("was"),
            F.row_number().over(newest).alias("_version"),
            "piece",
        )
        .filter("_version = 1")
        .drop("_version")
    )


def state_pieces(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """(piece, folder): where each piece of the state stands after a batch."""
    path = committed(spark, f"{root}/pieces/batch={batch_id}") if batch_id >= 0 else None
    if path is None:
        return spark.createDataFrame([], "piece string, folder string")
    return spark.read.schema("piece string, folder string").parquet(path)


def _read_pieces(pieces: DataFrame) -> DataFrame | None:
    """The state's rows in the given pieces; None without any.  Only the pieces' folder names reach the driver."""
    folders = [f"{row.folder}/piece={row.piece}" for row in pieces.collect()]
    return pieces.sparkSession.read.parquet(*folders) if folders else None


def _state(root: str, batch_id: int) -> str:
    return f"{root}/state/batch={batch_id}"


def _daily(root: str, batch_id: int) -> str:
    return f"{root}/daily/batch={batch_id}"


def daily_deltas(merged: DataFrame) -> DataFrame:
    """Signed changes to the daily package counts caused by the batch that wrote ``merged``.

    Only executions of the batch can change: their previous version is taken
    out (-1) and their merged version put in (+1), so a late or re-landed row
    moves counts only on the days it touches.
    """
    from estatelens.operators.executions import daily_contributions

    touched = merged.filter("touched")
    now = daily_contributions(touched.select("server_id", "r.*"), 1)
    return now.unionByName(daily_contributions(touched.filter("was is not null").select("server_id", "was.*"), -1))


def merge_stream(stream: DataFrame, root: str, checkpoint: str, ids_per_piece: int = IDS_PER_PIECE) -> int | None:
    """Run the merge stream; return the id of the last committed batch (or None).

    The state is stored in pieces of ``ids_per_piece`` execution ids of a
    server, a number that must stay the same for one ``root``.  Batch k reads
    and writes only the pieces its rows fall into, lists them with the pieces
    that stand from earlier batches, updates the daily package counts by its
    deltas, and then records k in the batch log.  Everything is written once
    (``write_once``): a replayed batch finds its committed parts and writes
    nothing, so replays and restarts are idempotent and nothing is deleted.
    """
    from estatelens.operators.executions import fold_daily

    spark = stream.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        before = state_pieces(spark, root, batch_id - 1)
        touched = batch.select(_piece(ids_per_piece).alias("piece")).distinct().persist()
        try:
            previous = _read_pieces(before.join(touched, "piece", "left_semi"))
            changed = merge_executions(previous, batch, ids_per_piece)
            folder = write_once(changed, _state(root, batch_id), ["piece"], arranged=True)
            pieces = before.join(touched, "piece", "left_anti").unionByName(touched.withColumn("folder", F.lit(folder)))
            write_once(pieces, f"{root}/pieces/batch={batch_id}")

            merged = _read_pieces(state_pieces(spark, root, batch_id).join(touched, "piece", "left_semi"))
            daily_path = committed(spark, _daily(root, batch_id - 1)) if batch_id > 0 else None
            daily = spark.read.parquet(daily_path) if daily_path else None
            if merged is not None:
                daily = fold_daily(daily, daily_deltas(merged))
            if daily is not None:
                write_once(daily, _daily(root, batch_id))
            spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{root}/batches")
        finally:
            touched.unpersist()

    query = (
        stream.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return _last_commit(spark, root)


def _last_commit(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(f"{root}/batches").agg(F.max("batch_id")).first()
    except AnalysisException:  # no batch has committed yet
        return None
    return None if row is None or row[0] is None else int(row[0])


def current_executions(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged execution table as of the last committed batch; None while it holds nothing."""
    last = _last_commit(spark, root)
    if last is None:
        return None
    state = _read_pieces(state_pieces(spark, root, last))
    if state is None:
        return None
    return state.select(
        "server_id",
        "execution_id",
        *[F.col(f"r.{c}").alias(c) for c in _STATE_COLUMNS],
        F.size("seen").cast("bigint").alias("versions"),
    )


def execution_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per execution from the landed feed, read as a stream."""
    root, checkpoint = job_paths(spark, "execution_history_merge", source_dir)
    merge_stream(read_stream(spark, source_dir, "etl_executions"), root, checkpoint)
    current = current_executions(spark, root)
    if current is None:
        empty = spark.createDataFrame([], schema_of("etl_executions"))
        return empty.select(
            "server_id", "execution_id", *_STATE_COLUMNS, F.lit(0).cast("bigint").alias("versions")
        )
    return current


def current_daily(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily package counts as of the last committed batch; None while there are none."""
    last = _last_commit(spark, root)
    if last is None:
        return None
    path = committed(spark, _daily(root, last))
    return spark.read.parquet(path) if path else None


def execution_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily outcomes per package, kept up to date batch by batch from the execution stream."""
    from estatelens.operators.executions import DAILY_COLUMNS

    root, checkpoint = job_paths(spark, "execution_history_merge", source_dir)
    merge_stream(read_stream(spark, source_dir, "etl_executions"), root, checkpoint)
    daily = current_daily(spark, root)
    if daily is None:
        return spark.createDataFrame([], DAILY_COLUMNS)
    return daily
