"""Shredding package XML into one row per element.

Each package is parsed once, on the executor that holds it, with the standard
library's expat parser.  Documents with a document type declaration are
refused, so no entity can expand.  Everything later steps need from an
element's ancestors is carried down a stack while parsing, so the findings
are plain filters and aggregates over the node table, never pairings of
nodes inside a package:

* ``owner_name`` — ObjectName of the nearest ancestor that has one;
* ``pipeline_name`` — ObjectName of the nearest data-flow ancestor;
* ``cm_scopes`` — connection managers whose first ``ObjectData`` child
  contains the element;
* ``script_containers`` — enclosing script tasks and script projects.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa

from estatelens.functions.batches import batch_rows

DTS_PREFIX = "DTS:"
XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"
# Creation names that mark a data-flow (pipeline) container, ignoring case.
PIPELINE_WORDS = ("pipeline", "dataflow")
# Element local names whose descendant text is kept.
TEXT_ELEMENTS = ("SourceCode", "File")

ATTR_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
NODE_SCHEMA = pa.schema(
    [
        ("server_id", pa.int64()),
        ("origin", pa.string()),
        ("path", pa.string()),
        ("node_id", pa.int32()),
        ("parent_id", pa.int32()),
        ("last_descendant_id", pa.int32()),
        ("ns_uri", pa.string()),
        ("local_name", pa.string()),
        ("attr_list", ATTR_TYPE),
        ("text", pa.string()),
        ("owner_name", pa.string()),
        ("pipeline_name", pa.string()),
        ("parse_error", pa.string()),
        ("cm_scopes", pa.list_(pa.int32())),
        ("script_containers", pa.list_(pa.int32())),
    ]
)
NODE_DDL = (
    "server_id bigint, origin string, path string, node_id int, parent_id int, "
    "last_descendant_id int, ns_uri string, local_name string, "
    "attr_list array<struct<name:string, value:string>>, text string, owner_name string, "
    "pipeline_name string, parse_error string, cm_scopes array<int>, "
    "script_containers array<int>"
)


class _Refused(Exception):
    pass


def attr(attrs: dict, name: str):
    """Attribute ``DTS:name`` or else bare ``name``, when non-empty."""
    value = attrs.get(DTS_PREFIX + name)
    if value:
        return value
    value = attrs.get(name)
    return value if value else None


class _Frame:
    __slots__ = (
        "node_id",
        "local_name",
        "ns_map",
        "object_name",
        "owner_for_children",
        "pipeline_for_children",
        "scopes_for_children",
        "containers_for_children",
        "is_cm",
        "saw_object_data",
        "row",
        "text",
    )


def shred(text: str) -> list[dict]:
    """Parse one package into element rows in document order.

    Raises for malformed XML, a document type declaration or an unbound
    namespace prefix.
    """
    rows: list[dict] = []
    stack: list[_Frame] = []
    capture: list[_Frame] = []
    parser = expat.ParserCreate(encoding="UTF-8")
    parser.ordered_attributes = True
    parser.buffer_text = True
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)

    def refuse_doctype(*_args):
        raise _Refused("document type declarations are not accepted")

    def start(name, attr_pairs):
        pairs = list(zip(attr_pairs[0::2], attr_pairs[1::2]))
        attrs = dict(pairs)
        parent = stack[-1] if stack else None
        ns_map = dict(parent.ns_map) if parent else {"xml": XML_NAMESPACE}
        for key, value in pairs:
            if key == "xmlns":
                ns_map[""] = value
            elif key.startswith("xmlns:"):
                ns_map[key[6:]] = value
        prefix, _, local = name.rpartition(":")
        if prefix and prefix not in ns_map:
            raise _Refused(f"unbound namespace prefix {prefix!r}")
        for key, _ in pairs:
            p, _, _ = key.rpartition(":")
            if p and p not in ("xmlns",) and p not in ns_map:
                raise _Refused(f"unbound namespace prefix {p!r}")
        ns_uri = ns_map.get(prefix) if prefix else ns_map.get("")
        node_id = len(rows)
        frame = _Frame()
        frame.node_id = node_id
        frame.local_name = local
        frame.ns_map = ns_map
        frame.object_name = attr(attrs, "ObjectName")
        frame.is_cm = local == "ConnectionManager"
        frame.saw_object_data = False
        frame.text = [] if local in TEXT_ELEMENTS else None

        if parent is None:
            owner = pipeline = None
            scopes: list[int] = []
            containers: list[int] = []
        else:
            owner = parent.owner_for_children
            pipeline = parent.pipeline_for_children
            scopes = parent.scopes_for_children
            containers = parent.containers_for_children

        creation = attrs.get("DTS:CreationName") or ""
        frame.owner_for_children = frame.object_name if frame.object_name is not None else owner
        is_pipeline = any(w in creation.lower() for w in PIPELINE_WORDS)
        frame.pipeline_for_children = frame.object_name if is_pipeline else pipeline
        own_scopes = scopes
        if local == "ObjectData" and parent is not None and parent.is_cm and not parent.saw_object_data:
            parent.saw_object_data = True
            own_scopes = scopes + [parent.node_id]
        frame.scopes_for_children = own_scopes
        is_container = local == "ScriptProject" or "scripttask" in creation.lower()
        frame.containers_for_children = containers + [node_id] if is_container else containers

        frame.row = {
            "node_id": node_id,
            "parent_id": parent.node_id if parent else None,
            "last_descendant_id": node_id,
            "ns_uri": ns_uri,
            "local_name": local,
            "attr_list": [{"name": k, "value": v} for k, v in pairs],
            "text": None,
            "owner_name": owner,
            "pipeline_name": pipeline,
            "parse_error": None,
            "cm_scopes": scopes,
            "script_containers": containers,
        }
        rows.append(frame.row)
        stack.append(frame)
        if frame.text is not None:
            capture.append(frame)

    def end(_name):
        frame = stack.pop()
        frame.row["last_descendant_id"] = len(rows) - 1
        if frame.text is not None:
            frame.row["text"] = "".join(frame.text)
            capture.pop()

    def chars(data):
        for frame in capture:
            frame.text.append(data)

    parser.StartDoctypeDeclHandler = refuse_doctype
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.Parse(text.encode("utf-8"), True)
    return rows


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=NODE_SCHEMA)


def shred_batches(
    batches: Iterator[pa.RecordBatch], flush_rows: int = 4096, flush_chars: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: artifact rows in, element rows out.

    An artifact that does not parse gives one row with ``node_id`` NULL and
    ``parse_error`` set; one bad file never stops the others.  Rows go out
    after ``flush_rows`` of them or ``flush_chars`` of package text.
    """
    out: list[dict] = []
    chars = 0
    for server_id, origin, path, text in batch_rows(batches, ["server_id", "origin", "path", "text"]):
        key = {"server_id": server_id, "origin": origin, "path": path}
        try:
            nodes = shred(text or "")
        except Exception as exc:  # malformed XML is data, reported per file
            out.append({**key, "parse_error": f"{type(exc).__name__}: {exc}"})
        else:
            for node in nodes:
                node.update(key)
            out.extend(nodes)
            del nodes
        chars += len(text or "")
        if len(out) >= flush_rows or chars >= flush_chars:
            yield _batch(out)
            out, chars = [], 0
    if out:
        yield _batch(out)
