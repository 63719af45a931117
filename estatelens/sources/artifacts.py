"""Package artifacts: decoded text of every package, configuration file and
project archive member that a scan or export found.

Three sources feed one ``artifacts`` table keyed by (server_id, origin, path):

* ``package_file_scan`` — files listed under the scanned folders;
* ``project_archive_unpack`` — members of deployed project archives (ZIP);
* ``legacy_package_decode`` — packages stored in the agent database.

Decoding stays in the JVM except for UTF-16 text and ZIP members, which are
handled per Arrow batch on the executors.  A file that cannot be read gives an
error row; it never fails the job.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import ship_package
from estatelens.functions.batches import batch_rows
from estatelens.functions.text import decode_text, extension, last_segment, strip_drive

ARTIFACT_KEYS = ["server_id", "origin", "path"]

# Extensions kept from scanned package folders, and from configuration folders.
PACKAGE_EXTENSIONS = [".dtsx", ".dtsconfig", ".params"]
CONFIG_EXTENSIONS = [".dtsconfig", ".config"]
# A configuration file is kept when its text mentions one of these.
CONFIG_PATTERN = r"(?i)SSIS|DTS|ConnectionString"
# Archive members that later steps read.
MEMBER_EXTENSIONS = (".dtsx", ".params")


def artifact_id(server_id, origin, path):
    """Stable id: equal for equal (server_id, origin, path), distinct otherwise."""
    return F.sha2(F.concat_ws("\u0000", server_id.cast("string"), origin, path), 256)


def _ends_with_any(col, suffixes: list[str]):
    low = F.lower(col)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | low.endswith(s)
    return cond


def scan_filter(files: DataFrame) -> DataFrame:
    """Listing rows worth decoding: package or configuration files with content."""
    fs = (F.col("origin") == "filesystem") & _ends_with_any(F.col("path"), PACKAGE_EXTENSIONS)
    cfg = (F.col("origin") == "config") & _ends_with_any(F.col("path"), CONFIG_EXTENSIONS)
    return files.filter((fs | cfg) & (F.octet_length("content") > 0))


def scan_decode(files: DataFrame) -> DataFrame:
    """Decode listing rows already filtered and de-duplicated into artifact rows."""
    ship_package(files.sparkSession)
    decoded = files.select(*ARTIFACT_KEYS, decode_text(F.col("content")).alias("text"))
    kept = decoded.filter((F.col("origin") != "config") | F.col("text").rlike(CONFIG_PATTERN))
    return kept.select(
        artifact_id(F.col("server_id"), F.col("origin"), F.col("path")).alias("artifact_id"),
        *ARTIFACT_KEYS,
        strip_drive("path").alias("relative_path"),
        extension("path").alias("extension"),
        "text",
    )


def package_file_scan(package_files: DataFrame) -> DataFrame:
    """One decoded artifact row per scanned package or configuration file.

    Repeated listings of a file count once; empty files are skipped; config
    files are kept only when their text mentions SSIS, DTS or ConnectionString.
    Listings of one (server, origin, path) are identical copies, so they are
    removed with a hash aggregate over the key and content, combined
    map-side before the shuffle.
    """
    listing = scan_filter(package_files).select(*ARTIFACT_KEYS, "content").distinct()
    return scan_decode(listing)


def legacy_package_decode(package_files: DataFrame) -> DataFrame:
    """Packages stored in the agent database as text with their folder."""
    stored = (
        package_files.filter((F.col("origin") == "msdb") & (F.octet_length("content") > 0))
        .select("server_id", "path", "folder", "content")
        .distinct()
    )
    ship_package(package_files.sparkSession)
    return stored.select(
        "server_id",
        "path",
        F.coalesce(F.col("folder"), F.lit("root")).alias("folder"),
        last_segment("path").alias("package_name"),
        decode_text(F.col("content")).alias("text"),
    )


UNPACK_SCHEMA = pa.schema(
    [
        ("server_id", pa.int64()),
        ("archive_path", pa.string()),
        ("member_name", pa.string()),
        ("text", pa.string()),
        ("error", pa.string()),
        ("readable", pa.bool_()),
    ]
)
UNPACK_DDL = (
    "server_id bigint, archive_path string, member_name string, text string, "
    "error string, readable boolean"
)


def _member_text(data: bytes) -> str:
    text = data.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def _wanted_member(name: str) -> bool:
    return (
        "/" not in name
        and "\\" not in name
        and ".." not in name
        and name.lower().endswith(MEMBER_EXTENSIONS)
    )


def _unpack_one(server_id, path, content) -> list[tuple]:
    """Rows for one archive: its members, or a single error row.

    A readable archive without qualifying members yields one marker row with
    member, text and error all NULL, so callers can tell it was readable.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            rows = [
                (server_id, path, info.filename, _member_text(zf.read(info)), None, True)
                for info in zf.infolist()
                if not info.is_dir() and _wanted_member(info.filename)
            ]
    except Exception as exc:  # any unreadable archive becomes an error row
        return [(server_id, path, None, None, f"{type(exc).__name__}: {exc}", False)]
    return rows or [(server_id, path, None, None, None, True)]


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], flush_rows: int = 1024, flush_chars: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Archive rows in, member rows out, after ``flush_rows`` of them or ``flush_chars`` of text."""
    out: list[tuple] = []
    chars = 0
    for server_id, path, content in batch_rows(batches, ["server_id", "path", "content"]):
        for member in _unpack_one(server_id, path, content or b""):
            out.append(member)
            chars += sum(len(value) for value in member if isinstance(value, str))
            if len(out) >= flush_rows or chars >= flush_chars:
                yield _member_batch(out)
                out, chars = [], 0
    if out:
        yield _member_batch(out)


def _member_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=t.type) for c, t in zip(zip(*rows), UNPACK_SCHEMA)], schema=UNPACK_SCHEMA)


def unpack_archives(package_files: DataFrame) -> DataFrame:
    """Every catalog archive expanded: member rows, error rows and marker rows."""
    archives = package_files.filter(F.col("origin") == "catalog").select("server_id", "path", "content").distinct()
    ship_package(package_files.sparkSession)
    return archives.mapInArrow(_unpack_batches, UNPACK_DDL)


def project_archive_unpack(package_files: DataFrame) -> DataFrame:
    """Package and parameter members of each archive; one error row per bad archive."""
    return (
        unpack_archives(package_files)
        .filter(F.col("member_name").isNotNull() | F.col("error").isNotNull())
        .select("server_id", "archive_path", "member_name", "text", "error")
    )


def archive_status(unpacked: DataFrame) -> DataFrame:
    """Whether each archive could be read (from ``unpack_archives``)."""
    return unpacked.groupBy("server_id", "archive_path").agg(F.bool_and("readable").alias("readable"))


ARTIFACT_COLUMNS = [
    "artifact_id",
    "server_id",
    "origin",
    "path",
    "relative_path",
    "extension",
    "text",
    "is_package",
]


def artifacts(package_files: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """All decoded artifacts of the estate, with ``is_package`` for .dtsx texts.

    Archive members are keyed by the archive path and member name joined by
    '/'; stored packages are always packages.
    """
    scanned = package_file_scan(package_files).withColumn("is_package", F.col("extension") == "dtsx")
    if unpacked is None:
        unpacked = unpack_archives(package_files)
    members = unpacked.filter(F.col("member_name").isNotNull()).select(
        "server_id",
        F.lit("catalog").alias("origin"),
        F.concat(F.col("archive_path"), F.lit("/"), F.col("member_name")).alias("path"),
        "text",
        F.lower(F.col("member_name")).endswith(".dtsx").alias("is_package"),
        F.lower(F.substring_index(F.col("member_name"), ".", -1)).alias("extension"),
    )
    stored = legacy_package_decode(package_files).select(
        "server_id",
        F.lit("msdb").alias("origin"),
        "path",
        "text",
        F.lit(True).alias("is_package"),
        F.lit(None).cast("string").alias("extension"),
    )
    others = members.unionByName(stored).select(
        artifact_id(F.col("server_id"), F.col("origin"), F.col("path")).alias("artifact_id"),
        *ARTIFACT_KEYS,
        strip_drive("path").alias("relative_path"),
        "extension",
        "text",
        "is_package",
    )
    return scanned.select(*ARTIFACT_COLUMNS).unionByName(others)


def packages(package_files: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """The package (.dtsx) artifacts that mining reads."""
    return artifacts(package_files, unpacked).filter(F.col("is_package"))
