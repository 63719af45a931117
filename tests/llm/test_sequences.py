"""Fill-in-the-middle strings, packed sequences and prefix tries on small rows, against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import fill_middle, packing, prefix_trie
from tests.llm.test_documents import ODD, prose, table

TEXTS = ["", "\n", "\n\n", "one line", "one\ntwo", "one\ntwo\n", "wide 𝒳\né\r\nlast", "<S>\nforged", "a\n" * 5000]


def lines_of(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def test_a_skip_list_adds_up_any_number_of_units():
    draw = random.Random(1)
    for n in (0, 1, 7, 8, 9, 64, 65, 700):
        sizes = [draw.randint(1, 90) for _ in range(n)]
        found = fill_middle.SkipList(sizes)
        assert [found.characters(k) for k in range(n + 1)] == [sum(sizes[:k]) for k in range(n + 1)]


@pytest.mark.parametrize("text", TEXTS)
def test_lines_are_those_of_the_pattern(text):
    assert fill_middle.line_sizes(text) == [len(line) for line in lines_of(text)]


def test_middles_are_cut_between_lines_and_every_text_can_be_rebuilt(spark):
    rows = [(k, text) for k in range(0, 400, 10) for text in [TEXTS[k // 10 % len(TEXTS)]]] + ODD
    rows += [(1000 + k, "\n".join(prose(k, 30).split()) + "\n" * (k % 2)) for k in range(200)]
    found = fill_middle.fill_in_middle(table(spark, rows))
    rebuilt = found.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id or -1, r.restored) for r in rebuilt) == sorted((i or -1, t or "") for i, t in rows)
    forms = defaultdict(int)
    for row in rebuilt:
        forms[row.form] += 1
        lines = lines_of(row.restored)
        assert row.n == len(lines)
        if row.form == "plain":
            assert row.restored == "" or "<S>" in row.restored
            assert row.output == row.restored and row.prefix_chars is None and row.middle_chars is None
            continue
        ends = {sum(map(len, lines[:k])) for k in range(len(lines) + 1)}
        assert {row.prefix_chars, row.prefix_chars + row.middle_chars} <= ends
        prefix, middle = row.restored[: row.prefix_chars], row.restored[row.prefix_chars :][: row.middle_chars]
        suffix = row.restored[len(prefix + middle) :]
        assert row.output == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[row.form]
    assert min(forms["psm"], forms["spm"]) > 70
    assert fill_middle.fill_in_middle(table(spark, [])).isEmpty()


def test_only_the_given_share_of_texts_is_cut(spark):
    rows = table(spark, [(k, "one\ntwo\nthree") for k in range(1000)])
    forms = fill_middle.fill_in_middle(rows, percent=30, suffix_first=0).groupBy("form").count().collect()
    forms = {r.form: r["count"] for r in forms}
    assert set(forms) == {"plain", "psm"} and 240 < forms["psm"] < 360


def test_differencing_gives_near_equal_windows():
    draw = random.Random(5)
    sizes = [draw.randint(1, 256) for _ in range(900)]
    sums = np.bincount(packing.spread(sizes, 100), weights=sizes, minlength=100)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() < 40
    assert packing.spread([5, 5, 4, 3, 3], 2).tolist().count(0) in (2, 3)


def test_more_windows_are_used_when_one_would_overflow():
    found = packing.fitting([600, 600, 600], 1024)  # 1,800 tokens would fit into two windows, but no two pieces into one
    assert sorted(found.tolist()) == [0, 1, 2]
    assert not len(packing.fitting([], 1024))


def pieces(spark, rows, **options):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(table(spark, rows), vocabulary, **options).toPandas()


def test_packed_pieces_hold_every_token_once_with_little_padding(spark):
    rows = [(k, prose(k, 20 + 9 * k)) for k in range(150)] + [(500, None), (501, ""), (502, "tail <|endoftext|> 𝒳 \n\n  x")]
    found = pieces(spark, rows)
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    for doc_id, text in rows:
        mine = found[found.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert set(mine.doc_tokens) == {len(ids)} and mine.start.tolist() == [0, *mine.length.cumsum()[:-1]]
    lengths = found.groupby("sequence_id").length.sum()
    assert lengths.max() <= 1024 and (1024 - lengths).sum() < 0.06 * lengths.sum()  # a task's last group is small here
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]


def test_packing_odd_rows_and_no_rows(spark):
    found = pieces(spark, [*ODD, (950, " " * 300_000), (951, "x" * 100_000)], group=4)
    assert found.length.sum() == found.drop_duplicates(["doc_id", "doc_tokens"]).doc_tokens.sum() + 3  # a repeated row of three tokens
    assert found.doc_id.isna().sum() == 1 and found.groupby("sequence_id").length.sum().max() <= 1024
    assert pieces(spark, []).empty


def trie(conversations: dict) -> set:
    """Every prefix's row, by brute force."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = sum(len(conversations[i]) == len(prefix) for i in ids)
        rows.add((min(ids), len(prefix), parent, len(ids), ends, len(children), len(leaves), saved))
    return rows


CONVERSATIONS = "conv_id long, turns array<struct<role string, text string>>, nodes string, depth string, first string"


def found_trie(spark, rows):
    """The operator's rows, from a table with extra columns whose names it uses itself."""
    given = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], CONVERSATIONS)
    nodes = prefix_trie.trie_nodes(prefix_trie.prefixes(given)).drop("node")
    return [tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes").collect()]


@pytest.mark.parametrize("counters", [None, 2])
def test_the_trie_equals_brute_force(spark, monkeypatch, counters):
    if counters:  # a sketch so full that everything seems shared
        monkeypatch.setattr(prefix_trie, "SLICE", 8)
        monkeypatch.setattr(prefix_trie, "WIDEST", 8)
    draw, rows = random.Random(4), {}
    for conv_id in range(300):  # turns made up of few texts, so that many beginnings are shared
        rows[conv_id] = [(draw.choice(("user", "assistant")), "ü" * draw.randint(0, 2)) for _ in range(draw.randint(0, 6))]
    rows |= {k: [("user", "same")] * 3 for k in range(1000, 1100)}
    rows[2000] = [("user", "long")] * 400
    found = found_trie(spark, rows.items())
    assert len(found) == len(set(found)) and set(found) == trie(rows)


def test_tries_of_odd_rows(spark):
    assert found_trie(spark, []) == [] == found_trie(spark, [(None, [("user", "no id")])])
    assert found_trie(spark, [(5, None)]) == [(5, 0, None, 1, 1, 0, 1, 0)]
    odd = [(1, [(None, None)]), (2, [("", "")]), (3, [("user", "")]), (4, None), (6, [("", "user")]), (6, [("", "user")])]
    whole = {1: [("", "")], 2: [("", "")], 3: [("user", "")], 4: [], 6: [("", "user")], 7: [("", "user")]}
    assert set(found_trie(spark, odd)) == trie(whole)


def test_ids_are_joined_in_numeric_order_over_all_ranges(spark):
    import hashlib

    ids = [*range(-3, 200), 70_000, 65_535, 65_536, 10_000_000_000]
    rows = spark.createDataFrame([(b"a", i) for i in ids] + [(b"b", 7)], "node binary, conv_id long")
    found = {bytes(r.node): r.ids_sha256 for r in prefix_trie.id_digests(rows).collect()}
    assert found == {n: hashlib.sha256(",".join(map(str, sorted(i))).encode()).hexdigest() for n, i in ((b"a", ids), (b"b", [7]))}
