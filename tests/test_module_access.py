"""Tables that code modules read and write, from SQL made up for the test."""

from __future__ import annotations

import re

import pytest

from estatelens.jobs import JOBS
from estatelens.operators.module_access import module_table_access, table_names
from estatelens.sources.tables import Estate
from tests.test_migration import table

# SQL with the names it writes and reads, and what written aliases stand for.
STATEMENTS = {
    "insert into [a b].[c]]d] select * from x.y..z": ({("a b", "c]d")}, {("x", "y", "", "z")}, {}),
    "INSERT t (a) VALUES ('from u') -- from v\nmerge into dbo . w using (select 1) s": ({("t",), ("dbo", "w")}, set(), {}),
    "/* from a /* from b */ from c */ delete from d from e as f join \"g h\" on 1=1": ({("d",)}, {("e",), ("g h",)}, {}),
    "update o set x = 'it''s' from dbo.Orders as O join Lines l on 1 = 1; delete L from Other l": ({("o",), ("L",)}, {("dbo", "Orders"), ("Lines",), ("Other",)}, {"o": ("dbo", "Orders"), "L": ("Other",)}),
    "truncate table #t; drop table u; create table v (x int); if update(c) select 1": ({("#t",)}, set(), {}),
    "delete from where1 /* open from b": ({("where1",)}, set(), {}),
    "select 'open from b": (set(), set(), {}),
    "from": (set(), set(), {}),
    "update [from] set a = 1 from [join] [from]": ({("from",)}, {("join",)}, {"from": ("join",)}),
}


@pytest.mark.parametrize("sql", STATEMENTS)
def test_names_at_table_places(sql):
    found = table_names(sql)
    written, read, aliases = STATEMENTS[sql]
    assert {r[0] for r in found if r[2]} == written and {r[0] for r in found if r[3]} == read
    assert {r[0][0]: r[1] for r in found if r[1]} == aliases


def test_long_texts_and_none_are_read():
    assert table_names(None) == table_names("") == []
    assert table_names("/*" * 100_000) == table_names("'" + "''" * 500_000) == table_names("[" * 20_000) == []
    assert table_names("insert t select 1;" * 50_000) == [(("t",), None, 50_000, 0)]


def test_names_find_the_nearest_table(spark):
    rows = [
        (5, 1, "app", "Orders", "U "), (5, 2, "dbo", "orders", "U "), (5, 3, "dbo", "Items", "V "), (5, 4, "app", "f", "FN"),
        (6, 1, "dbo", "Orders ", "U "), (6, 2, "app", "Only6", "U "), (6, 3, "x", "Hidden", "U "),
    ]
    objects = [{"server_id": 1, "database_id": d, "object_id": o, "schema_name": s, "name": n, "type": t} for d, o, s, n, t in rows]
    sql = """
        insert into Orders select * from ITEMS; insert orders select * from dbo.orders
        update i set a = 1 from shop2.dbo.Orders o join Items i on 1 = 1
        delete Orders from Items orders
        select * from SHOP2..only6 join shop2..Hidden on 1 = 1 join srv.shop2.dbo.orders on 1 = 1 join nowhere.dbo.orders on 1 = 1 join f on 1 = 1
    """
    objects.append({"server_id": 1, "database_id": 5, "object_id": 9, "schema_name": "APP", "name": "p", "type": "P ", "definition": sql})
    databases = [{"server_id": s, "database_id": d, "name": n} for s, d, n in [(1, 5, "shop1"), (1, 6, "Shop2 "), (2, 7, "nowhere")]]
    found = module_table_access(table(spark, "sql_databases", databases), table(spark, "sql_objects", objects))
    assert {tuple(r)[3:] for r in found.collect()} == {(5, 1, 3, 0), (5, 2, 0, 1), (5, 3, 1, 3), (6, 1, 0, 1), (6, 2, 0, 1)}


def test_plain_modules_equal_a_pattern_search(spark, sf_mid):
    """The snapshot's modules name tables as [schema].[name] only, so a pattern finds them too."""
    objects = Estate(spark, sf_mid).sql_objects.collect()
    tables = {(o.server_id, o.database_id, o.schema_name.lower(), o.name.rstrip().lower()): o.object_id for o in objects if o.type.strip() in ("U", "V")}
    expected: dict = {}
    for o in objects:
        if o.type.strip() in ("P", "V", "FN", "IF", "TF", "TR") and o.definition:
            text = re.sub(r"--[^\n]*|'[^']*'", " ", o.definition)
            for word, schema, name in re.findall(r"(?i)\b(into|update|from|join|delete from)\s+\[(\w+)\]\.\[(\w+)\]", text):
                at = tables.get((o.server_id, o.database_id, schema.lower(), name.lower()))
                if at is not None:
                    counts = expected.setdefault((o.server_id, o.database_id, o.object_id, o.database_id, at), [0, 0])
                    counts[word.lower() in ("from", "join")] += 1
    found = {tuple(r)[:5]: list(r)[5:] for r in JOBS["module_table_access"](spark, sf_mid).collect()}
    assert {k: v for k, v in found.items() if k in expected} == expected and len(expected) > 0.9 * len(found)
