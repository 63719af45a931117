"""Estate-wide scans checked against direct computations."""

from __future__ import annotations

import re
from collections import Counter

from estatelens.jobs import JOBS
from estatelens.operators import packages as pk
from estatelens.sources import artifacts as art
from estatelens.sources.tables import read_raw, read_raw

PATTERNS = [
    re.compile(r'(password|pwd)\s*=\s*[^;"\r\n]+', re.IGNORECASE),
    re.compile(r'(password|pwd)="[^"]*"', re.IGNORECASE),
    re.compile(r"(token|apikey|secret|api_key)\s*=\s*\S+", re.IGNORECASE),
]


def _hit(value: str) -> bool:
    return any(p.search(value) for p in PATTERNS)


def test_secret_exposure_counts(spark, sf_mid):
    values = []
    for r in read_raw(spark, sf_mid, "sql_objects").select("server_id", "definition").collect():
        values.append((r[0], "module", r[1]))
    for r in read_raw(spark, sf_mid, "agent_job_steps").select("server_id", "command").collect():
        values.append((r[0], "job_command", r[1]))
    for r in read_raw(spark, sf_mid, "ssis_environments").select("server_id", "value").collect():
        values.append((r[0], "environment_value", r[1]))
    for r in read_raw(spark, sf_mid, "ssis_projects").select("server_id", "parameters").collect():
        values += [(r[0], "parameter_default", p["design_default_value"]) for p in r[1]]
    for r in art.artifacts(read_raw(spark, sf_mid, "package_files")).select("server_id", "text").collect():
        values.append((r[0], "package_text", r[1]))
    total, matched = Counter(), Counter()
    for server, source, value in values:
        if value is not None:
            total[(server, source)] += 1
            matched[(server, source)] += _hit(value)
    got = {(r["server_id"], r["source"]): (r["values"], r["matched"]) for r in JOBS["secret_exposure_scan"](spark, sf_mid).collect()}
    assert got == {k: (total[k], matched[k]) for k in total}
    assert sum(m for _, m in got.values()) > 0


def test_connection_targets(spark, sf_mid):
    nodes = pk.shred_packages(art.packages(read_raw(spark, sf_mid, "package_files")))
    conns = [r for r in pk.package_connections(nodes).collect() if r["server"] is not None]
    packages = {}
    for r in conns:
        key = (r["server"].strip().lower(), r["database"].strip().lower() if r["database"] is not None else None)
        packages.setdefault(key, set()).add((r["server_id"], r["origin"], r["path"]))
    known = set()
    for r in read_raw(spark, sf_mid, "sql_instances").collect():
        known |= {n.rstrip().lower() for n in (r["server_name"], r["machine_name"]) if n is not None}
    got = {(r["target_server"], r["target_database"]): (r["packages"], r["known_server"])
           for r in JOBS["package_connection_targets"](spark, sf_mid).collect()}
    assert got == {k: (len(v), k[0].rstrip() in known) for k, v in packages.items()}
