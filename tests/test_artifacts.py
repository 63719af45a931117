"""Archive unpacking, stored-package decoding and the file scan."""

from __future__ import annotations

import io
import zipfile

from estatelens.sources import artifacts as art
from estatelens.sources.tables import read_raw

FILES = "server_id bigint, origin string, path string, folder string, size_bytes bigint, modified_time timestamp, content binary"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _files(spark, rows):
    return spark.createDataFrame(
        [(s, o, p, f, len(c), None, bytearray(c)) for s, o, p, f, c in rows], FILES
    )


def test_unpack_members_errors_and_empty_archives(spark):
    good = _zip({"a.dtsx": b"\xef\xbb\xbf<a/>", "Project.PARAMS": b"<p>\xff</p>", "sub/b.dtsx": b"<b/>",
                 "../c.dtsx": b"<c/>", "@Project.manifest": b"<m/>"})
    rows = [
        (1, "catalog", "\\SSISDB\\F\\Good.ispac", None, good),
        (1, "catalog", "\\SSISDB\\F\\Good.ispac", None, good),
        (1, "catalog", "\\SSISDB\\F\\Bad.ispac", None, b"PK\x03\x04 not really"),
        (1, "catalog", "\\SSISDB\\F\\Empty.ispac", None, _zip({"x.txt": b"x"})),
    ]
    files = _files(spark, rows)
    out = {(r["archive_path"], r["member_name"]): r for r in art.project_archive_unpack(files).collect()}
    assert set(out) == {
        ("\\SSISDB\\F\\Good.ispac", "a.dtsx"),
        ("\\SSISDB\\F\\Good.ispac", "Project.PARAMS"),
        ("\\SSISDB\\F\\Bad.ispac", None),
    }
    assert out[("\\SSISDB\\F\\Good.ispac", "a.dtsx")]["text"] == "<a/>"
    assert out[("\\SSISDB\\F\\Good.ispac", "Project.PARAMS")]["text"] == "<p>\ufffd</p>"
    assert out[("\\SSISDB\\F\\Bad.ispac", None)]["error"]
    status = {r["archive_path"]: r["readable"] for r in art.archive_status(art.unpack_archives(files)).collect()}
    assert status == {"\\SSISDB\\F\\Good.ispac": True, "\\SSISDB\\F\\Bad.ispac": False, "\\SSISDB\\F\\Empty.ispac": True}


def test_stored_packages_decode(spark):
    rows = [
        (2, "msdb", "\\MSDB\\Finance\\p1", "Finance", b"\xff\xfe<\x00a\x00/\x00>\x00"),
        (2, "msdb", "\\MSDB\\p2", None, b"<b/>"),
        (2, "msdb", "\\MSDB\\p2", None, b"<b/>"),
        (2, "msdb", "\\MSDB\\p3", None, b""),
    ]
    out = {r["path"]: r for r in art.legacy_package_decode(_files(spark, rows)).collect()}
    assert set(out) == {"\\MSDB\\Finance\\p1", "\\MSDB\\p2"}
    assert (out["\\MSDB\\Finance\\p1"]["folder"], out["\\MSDB\\Finance\\p1"]["package_name"]) == ("Finance", "p1")
    assert out["\\MSDB\\Finance\\p1"]["text"] == "<a/>"
    assert out["\\MSDB\\p2"]["folder"] == "root"


def test_file_scan_filters_and_dedupes(spark):
    rows = [
        (1, "filesystem", "D:\\_archive\\A.DTSX", None, b"<a/>"),
        (1, "filesystem", "D:\\_archive\\A.DTSX", None, b"<a/>"),
        (1, "filesystem", "D:\\x\\b.dtsx.bak", None, b"<b/>"),
        (1, "filesystem", "D:\\x\\e.dtsx", None, b""),
        (1, "config", "D:\\c\\keep.config", None, b"<c>ConnectionString</c>"),
        (1, "config", "D:\\c\\drop.config", None, b"<c>nothing</c>"),
        (1, "filesystem", "D:\\x\\p.params", None, b"<p/>"),
    ]
    out = {r["path"]: r for r in art.package_file_scan(_files(spark, rows)).collect()}
    assert set(out) == {"D:\\_archive\\A.DTSX", "D:\\c\\keep.config", "D:\\x\\p.params"}
    assert out["D:\\_archive\\A.DTSX"]["relative_path"] == "\\_archive\\A.DTSX"
    assert out["D:\\_archive\\A.DTSX"]["extension"] == "dtsx"
    ids = {r["artifact_id"] for r in out.values()}
    assert len(ids) == 3


def test_every_package_artifact_is_keyed_once(spark, sf_mid):
    arts = art.artifacts(read_raw(spark, sf_mid, "package_files"))
    assert arts.count() == arts.select("server_id", "origin", "path").distinct().count()
    assert arts.count() == arts.select("artifact_id").distinct().count()


def test_stored_package_paths_and_sizes(spark):
    from estatelens.operators.etl import legacy_package_inventory, legacy_package_paths

    rows = [
        (3, "msdb", "\\MSDB\\Load Orders ", None, b"x" * 2047),
        (3, "msdb", "\\MSDB\\Maintenance Plans\\Nightly", "Maintenance Plans", b"x" * 2048),
        (3, "msdb", "\\MSDB\\_tmp\\Stage", "_tmp", b""),
        (3, "msdb", "\\MSDB\\_tmp\\Stage", "_tmp", b""),
    ]
    files = _files(spark, rows)
    paths = {r["path"]: (r["package_path"], r["safe_name"]) for r in legacy_package_paths(files).collect()}
    assert paths == {
        "\\MSDB\\Load Orders ": ("\\Load Orders ", "Load Orders"),
        "\\MSDB\\Maintenance Plans\\Nightly": ("Maintenance Plans\\Nightly", "Maintenance Plans_Nightly"),
        "\\MSDB\\_tmp\\Stage": ("_tmp\\Stage", "tmp_Stage"),
    }
    sizes = {r["package_name"]: (r["folder"], r["size_kb"]) for r in legacy_package_inventory(files).collect()}
    assert sizes == {"Load Orders ": (None, 1), "Nightly": ("Maintenance Plans", 2), "Stage": ("_tmp", 0)}
