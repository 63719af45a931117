"""Closures and load levels checked against a brute-force search."""

from __future__ import annotations

from collections import defaultdict, deque

from estatelens.operators import graphs
from estatelens.sources.tables import read_raw


def bfs_closure(edges):
    """(scope, src, dst) -> fewest hops, by breadth-first search from every source."""
    out = defaultdict(set)
    for scope, a, b in edges:
        out[(scope, a)].add(b)
    result = {}
    for (scope, start) in list(out):
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in out.get((scope, node), ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for node, depth in seen.items():
            if node != start:
                result[(scope, start, node)] = depth
    return result


def test_closure_with_cycle_and_self_loop(spark):
    edges = [(1, 1, 1, 2), (1, 1, 2, 3), (1, 1, 3, 1), (1, 1, 3, 3), (1, 2, 1, 2), (1, 1, 1, 2)]
    df = spark.createDataFrame(edges, "server_id bigint, database_id int, a int, b int")
    got = {(r["server_id"], r["database_id"], r["a"], r["b"]): r["depth"] for r in graphs.transitive_closure(df, "a", "b").collect()}
    want = {(s, d, a, b): n for ((s, d), a, b), n in bfs_closure([((s, d), a, b) for s, d, a, b in edges]).items()}
    assert got == want
    assert got[(1, 1, 1, 3)] == 2 and (1, 1, 1, 1) not in got


def test_dependency_closure_matches_search(spark, sf_mid):
    deps = read_raw(spark, sf_mid, "sql_dependencies")
    edges = [
        ((r["server_id"], r["database_id"]), r["referenced_id"], r["referencing_id"])
        for r in deps.collect()
        if r["referenced_id"] is not None
        and r["referenced_database_name"] is None
        and r["referenced_server_name"] is None
    ]
    want = bfs_closure(edges)
    got = {
        ((r["server_id"], r["database_id"]), r["object_id"], r["dependent_id"]): r["depth"]
        for r in graphs.dependency_impact_closure(deps).collect()
    }
    assert got == want


def test_role_closure_matches_search(spark, sf_mid):
    principals = read_raw(spark, sf_mid, "sql_principals").filter("database_id is not null").collect()
    ids = {(r["server_id"], r["database_id"], r["principal_id"]) for r in principals}
    edges = [
        ((r["server_id"], r["database_id"]), r["principal_id"], role)
        for r in principals
        for role in set(r["member_of"] or [])
        if (r["server_id"], r["database_id"], role) in ids
    ]
    want = bfs_closure(edges)
    got = {
        ((r["server_id"], r["database_id"]), r["member_principal_id"], r["role_principal_id"]): r["depth"]
        for r in graphs.role_membership_closure(read_raw(spark, sf_mid, "sql_principals")).collect()
    }
    assert got == want


def test_load_levels(spark):
    objects = spark.createDataFrame(
        [
            (1, 5, 10, "U "), (1, 5, 11, "U "), (1, 5, 12, "U "), (1, 5, 13, "U "), (1, 5, 14, "U "),
            (1, 5, 15, "U "),
        ],
        "server_id bigint, database_id int, object_id int, type string",
    )
    fks = [(11, 10), (12, 11), (12, 10), (13, 14), (14, 13), (15, 13), (10, 10)]
    fk_rows = spark.createDataFrame(
        [(1, 5, 100 + i, "F ", c, p) for i, (c, p) in enumerate(fks)],
        "server_id bigint, database_id int, object_id int, type string, parent_object_id int, referenced_object_id int",
    )
    tables = objects.selectExpr("*", "cast(null as int) as parent_object_id", "cast(null as int) as referenced_object_id")
    all_objects = tables.unionByName(fk_rows).selectExpr("*", "'dbo' as schema_name", "concat('t', object_id) as name")
    got = {r["object_id"]: r["load_level"] for r in graphs.foreign_key_load_order(all_objects).collect()}
    assert got == {10: 0, 11: 1, 12: 2, 13: None, 14: None, 15: None}


def test_load_levels_match_search(spark, sf_mid):
    objects = read_raw(spark, sf_mid, "sql_objects")
    rows = objects.select("server_id", "database_id", "object_id", "type", "parent_object_id", "referenced_object_id").collect()
    tables = {(r["server_id"], r["database_id"], r["object_id"]) for r in rows if r["type"].strip() == "U"}
    refs = defaultdict(set)
    for r in rows:
        if r["type"].strip() != "F":
            continue
        child = (r["server_id"], r["database_id"], r["parent_object_id"])
        parent = (r["server_id"], r["database_id"], r["referenced_object_id"])
        if child in tables and parent in tables and child != parent:
            refs[child].add(parent)
    level = {t: 0 for t in tables if not refs[t]}
    changed = True
    while changed:
        changed = False
        for t in tables:
            if t not in level and all(p in level for p in refs[t]):
                level[t] = 1 + max(level[p] for p in refs[t])
                changed = True
    got = {
        (r["server_id"], r["database_id"], r["object_id"]): r["load_level"]
        for r in graphs.foreign_key_load_order(objects).collect()
    }
    assert got == {t: level.get(t) for t in tables}
