"""Package levels and cycles, against paths followed one by one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from estatelens.jobs import JOBS
from estatelens.operators.run_order import cycles, levels


def reachable(near, start):
    seen, open_ = set(), [start]
    while open_:
        new = near[open_.pop()] - seen
        seen |= new
        open_ += new
    return seen


def test_cycles_equal_mutual_reach(spark):
    draw = random.Random(5)
    links = {(draw.randrange(40), draw.randrange(40)) for _ in range(50)} | {(100 + k, 101 + k) for k in range(6)} | {(106, 104), (200, 200)}
    near = defaultdict(set)
    for u, v in links:
        near[u].add(v)
    reach = {n: reachable(near, n) for link in links for n in link}
    expected = {frozenset(m for m in reach[n] if n in reach[m]) for n in reach if n in reach[n]}
    found = defaultdict(set)
    for r in cycles(spark.createDataFrame(sorted(links), "u int, v int")).collect():
        found[r.cycle].add(r.node)
    assert {frozenset(s) for s in found.values()} == expected and len(expected) > 2
    assert all(cycle in members for cycle, members in found.items())


def test_levels_count_the_longest_path(spark):
    links = [(1, 2, 1), (2, 3, 0), (1, 3, 0), (3, 4, 1), (1, 4, 1), (5, 4, 1)]
    assert {tuple(r) for r in levels(spark.createDataFrame(links, "u int, v int, step int")).collect()} == {(2, 1), (3, 1), (4, 2)}


def order_by_search(flows):
    packages, readers, writers = set(), defaultdict(set), defaultdict(set)
    for f in flows:
        package = (f.server_id, f.origin, f.path)
        packages.add(package)
        text = next((t for t in (f.open_rowset, f.table_or_view, f.sql_command) if t is not None), None)
        if text is not None and f.type != "TRANSFORM":
            name = text.replace("[", "").replace("]", "").replace('"', "").strip().lower()
            (readers if f.type == "SOURCE" else writers)[f.server_id, name].add(package)
    after = defaultdict(set)
    for name, sources in writers.items():
        for source in sources:
            after[source] |= readers[name]
    reach = {p: reachable(after, p) for p in packages}
    group = {p: frozenset(q for q in reach[p] if p in reach[q]) | {p} for p in packages}
    level = dict.fromkeys(packages, 0)
    for _ in packages:
        for p in packages:
            for q in after[p] - group[p]:
                for member in group[q]:
                    level[member] = max(level[member], level[p] + 1)
    return {(*p, level[p], len(group[p]), min(f"{o}:{path}" for _, o, path in group[p])) for p in packages}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_run_order_equals_a_search(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = JOBS["package_run_order"](spark, path).collect()
    expected = order_by_search(JOBS["package_dataflows"](spark, path).collect())
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
