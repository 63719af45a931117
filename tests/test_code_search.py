"""Code search: literal terms, non-overlapping hits, Unicode case, modules only."""

from __future__ import annotations

from estatelens.operators.estate import code_search
from estatelens.sources.tables import schema_of


def _objects(spark, rows):
    full = []
    for oid, typ, definition in rows:
        full.append((1, 5, oid, 1, "dbo", f"o{oid}", typ, typ.strip(), 0, False, None, None, None, None,
                     definition, None, None, None, None, []))
    return spark.createDataFrame(full, schema_of("sql_objects"))


def test_code_search(spark):
    objects = _objects(
        spark,
        [
            (1, "P ", "select * from dbo.a.b where x = 'aaaa'"),
            (2, "V ", "SELECT AXB FROM T"),
            (3, "FN", None),
            (4, "U ", "a.b a.b"),
            (5, "TR", "ÉTAT état"),
        ],
    )
    assert sorted((r["object_id"], r["type"], r["hits"]) for r in code_search(objects, "a.b").collect()) == [(1, "P", 1)]
    assert sorted((r["object_id"], r["hits"]) for r in code_search(objects, "aa").collect()) == [(1, 2)]
    assert sorted((r["object_id"], r["hits"]) for r in code_search(objects, "état").collect()) == [(5, 2)]
