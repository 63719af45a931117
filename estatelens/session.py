"""Session settings and shared storage locations.

Jobs never invent a machine-local folder on a cluster: lineage cuts and
streaming state live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session (tests, a laptop) gets a
fresh scratch folder when the setting is missing.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job over a whole estate wants; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and one-machine runs (UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or a directory already given to
    ``setCheckpointDir``).  A local-mode session without one gets its own
    scratch folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "so checkpoints and stream state survive executor loss"
            )
        root = _LOCAL_ROOTS.get(id(sc))
        if root is None:
            root = tempfile.mkdtemp(prefix="estatelens-checkpoints-")
            _LOCAL_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, for tables a job keeps between runs."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The folder's plain name if Spark would write ``path`` to a local or mounted disk, else None."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    scheme = re.match(r"[A-Za-z][\w+.-]*(?=:)", path)
    if (scheme[0] if scheme else default.partition(":")[0]) != "file":
        return None
    return os.path.abspath(re.sub(r"^file:/*", "/", path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and return a DataFrame with a short plan.

    Uses ``checkpoint()`` into the shared checkpoint folder, which, unlike a
    local checkpoint, survives the loss of the executor that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (archive unpacking, XML
    shredding, UTF-16 decoding) call this once per session; the package is
    zipped on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="estatelens-code-"), "estatelens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def committed(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of a write-once table, or None."""
    try:
        row = spark.read.parquet(f"{path}/commits").agg(F.min("attempt")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else f"{path}/{row[0]}"


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None, arranged: bool = False) -> str:
    """Write ``df`` as the table at ``path`` unless a committed copy exists; return its folder.

    Each attempt writes into its own new folder and is recorded in the
    table's commit log only after the write finished.  A rerun or a replayed
    streaming batch finds the committed attempt and writes nothing, so the
    result is idempotent and nothing is ever overwritten or deleted; an
    interrupted attempt is simply never committed.  Rows are gathered by
    ``partition_by`` first unless they are ``arranged`` so already.
    """
    spark = df.sparkSession
    done = committed(spark, path)
    if done is not None:
        return done
    attempt = f"attempt={uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = (df if arranged else df.hint("rebalance", *partition_by)).write.partitionBy(*partition_by)
    writer.parquet(f"{path}/{attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{path}/commits")
    return committed(spark, path) or f"{path}/{attempt}"


def run_concurrently(tasks: list, parallel: int = 8) -> list:
    """Run independent Spark actions from a pool of driver threads; results in task order."""
    if parallel <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(lambda task: task(), tasks))
