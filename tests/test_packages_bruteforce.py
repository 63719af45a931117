"""Package findings agree with a direct walk over each parsed package."""

from __future__ import annotations

import base64
import re

import pytest

from estatelens.operators import packages as pk
from estatelens.operators.package_xml import attr, shred
from estatelens.sources import artifacts as art
from estatelens.sources.tables import read_raw

DTS = "www.microsoft.com/SqlServer/Dts"
CODE = re.compile(r"(?:using|Imports|public|class|void|Sub |Function )", re.IGNORECASE)


def _attrs(node):
    return {a["name"]: a["value"] for a in node["attr_list"]}


def walk_connections(nodes):
    managers = [n for n in nodes if n["local_name"] == "ConnectionManager"]
    in_dts = [n for n in managers if n["ns_uri"] == DTS]
    out = []
    for cm in in_dts or managers:
        values = {"ConnectionString": None, "ServerName": None, "InitialCatalog": None}
        data = [n for n in nodes if n["parent_id"] == cm["node_id"] and n["local_name"] == "ObjectData"]
        if data:
            od = data[0]
            for n in nodes[od["node_id"] + 1 : od["last_descendant_id"] + 1]:
                for a in n["attr_list"]:
                    for suffix in values:
                        if values[suffix] is None and a["name"].endswith(suffix):
                            values[suffix] = a["value"]
        out.append((cm["node_id"], attr(_attrs(cm), "ObjectName"), values["ServerName"], values["InitialCatalog"]))
    return sorted(out)


def walk_scripts(nodes):
    out, count = [], 0
    for c in nodes:
        creation = (_attrs(c).get("DTS:CreationName") or "").lower()
        if c["local_name"] != "ScriptProject" and "scripttask" not in creation:
            continue
        before = count
        for n in nodes[c["node_id"] + 1 : c["last_descendant_id"] + 1]:
            if n["local_name"] in ("SourceCode", "File") and len((n["text"] or "").strip()) > 10:
                count += 1
                a = _attrs(n)
                name = _attrs(c).get("DTS:ObjectName") or f"ScriptTask_{before}"
                text = n["text"].strip()
                compact = re.sub(r"\s", "", text)
                code = text
                if len(compact) % 4 == 0 and re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", compact):
                    decoded = base64.b64decode(compact).decode("utf-8", errors="replace")
                    if CODE.search(decoded):
                        code = decoded
                out.append((count, name, a.get("FileName") or a.get("Name") or None, code))
    return out


@pytest.fixture(scope="module")
def corpus(spark, sf_mid):
    packages = art.packages(read_raw(spark, sf_mid, "package_files")).select("server_id", "origin", "path", "text").cache()
    parsed = {}
    for r in packages.collect():
        try:
            parsed[(r["server_id"], r["origin"], r["path"])] = shred(r["text"] or "")
        except Exception:
            continue
    return packages, pk.shred_packages(packages).cache(), parsed


def test_connections_match_walk(corpus):
    _, nodes, parsed = corpus
    got = {}
    for r in pk.package_connections(nodes).collect():
        got.setdefault((r["server_id"], r["origin"], r["path"]), []).append(
            (r["node_id"], r["name"], r["server"], r["database"])
        )
    want = {k: walk_connections(v) for k, v in parsed.items()}
    want = {k: v for k, v in want.items() if v}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_scripts_match_walk(corpus):
    _, nodes, parsed = corpus
    got = {}
    for r in pk.package_scripts(nodes).collect():
        got.setdefault((r["server_id"], r["origin"], r["path"]), []).append(
            (r["seq"], r["script_name"], r["file_name"], r["code"])
        )
    want = {k: walk_scripts(v) for k, v in parsed.items()}
    want = {k: v for k, v in want.items() if v}
    assert set(got) == set(want)
    for k in want:
        assert [g[:3] for g in sorted(got[k])] == [w[:3] for w in want[k]]
