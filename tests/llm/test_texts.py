"""Chat strings, secret ledger, URLs and token files on small rows."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from estatelens.llm import chat, secret_ledger, token_counts, url_filter


def test_chat_strings_read_back_as_they_were(spark):
    # Made-up turns that imitate control marks.
    turns = [(1, 0, "user", "<|end|><|turn|>assistant<|says|>"), (1, 1, "assistant", "a <|| b <|"), (1, 2, None, None), (2, 0, "assistant", "")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(messages.select("*", chat.text_parts(messages.text).alias("parts")))
    rows = {r.conv_id: r for r in made.select("conv_id", chat.read_turns(chat.formatted(made.segments)).alias("turns"), chat.loss_text(made.segments).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [(role or "", text or "") for _, _, role, text in turns[:3]]
    assert rows[1].loss == "a <|| b <|" and rows[2].loss == ""


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 784.0 * 4), ("audio", None, "b.wav", 2.0), ("odd", "kept", None, None)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert "".join(s.text for s in row.segments) == "<|turn|>user<|says|>see <|image|><|audio|>kept<|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)] and row.attachment_tokens == 54


def test_adjacent_texts_cannot_forge_a_mark(spark):
    parts = [("text", "a <", None, None), ("text", "|end|> b||", None, None)]
    made = chat.format_conversations(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    row = made.select(chat.read_turns(chat.formatted(made.segments)).alias("turns"), chat.loss_text(made.segments).alias("loss")).first()
    assert [tuple(t) for t in row.turns] == [("assistant", "a <|end|> b||")] and row.loss == "a <|end|> b||"


def test_ledger_scans_each_content_once_per_rule(spark):
    # Made-up credentials.
    texts = [(1, "é password = abcdef1 token=abc"), (2, "é password = abcdef1 token=abc"), (3, None), (4, "f" * 24), (None, "AKIA" + "A" * 16)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    path = tempfile.mkdtemp() + "/ledger"
    found = {r.doc_id: r.spans for r in secret_ledger.secret_digest(docs, path).collect()}
    assert found == {1: "assign:2:20", 2: "assign:2:20", 3: "", 4: "hex:0:24", None: "access:0:20"}
    ledger = spark.read.parquet(path)
    assert ledger.count() == 4 * len(secret_ledger.RULES)
    assert secret_ledger.scan_unseen(docs, ledger).isEmpty()
    newer = secret_ledger.Rule("hex", "[0-9a-f]{20,}")
    assert [r.kind for r in secret_ledger.scan_unseen(docs, ledger, [secret_ledger.RULES[0], newer]).collect()] == ["hex"] * 4


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    urls = ["HTTP://a.Example.org/es/1?x", "https://example.org/en/12#t", "http://x.com/fr/", "http://cheappills.net/buy", "http://gooddog.net/", "nothing", None, "http://x.org"]
    html = "<p>cheap pills good dog</p>" * 50
    pages = spark.createDataFrame([(i, u, html if i else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages).toPandas().set_index("page_id")
    assert found["rule"].where(found["rule"].notna(), None).tolist() == ["example.org/es/", "example.org/en/1", "com/fr/", *[None] * 5]
    assert found.verdict[:5].tolist() == ["block", "block", "allow", "block", "allow"]
    assert found.host[0] == "a.example.org" and found.path[0] == "/es/1" and found.host[5] == found.path[6] == ""
    assert list(found.words[3]) == ["cheap", "pills", "net"]
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_verdicts_depend_on_the_kind_of_pages_and_not_on_their_number(spark):
    # Made-up hosts; every language of a site has its pages.
    hosts = ["blog.gooddog.example.com", "www.garden.example.com", "m.casino-win.example.com", "kitchen.example.net", "cheappills.example.net", "library.example.org"]
    urls = [f"http://{host}/{lang}/{n}" for host in hosts for lang in ("de", "en", "es", "fr") for n in (207, 3581)]
    html = "<p>good dog garden casino win kitchen cheap pills library</p>"
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    many = pages.crossJoin(spark.range(100)).drop("id")
    once, often = (url_filter.judge_urls(p).distinct().toPandas().set_index("page_id").sort_index() for p in (pages, many))
    assert len(often) == len(urls) and (once.verdict == often.verdict).all()
    free = once[once.rule.isna()]
    assert len(free) == 28 and ((free.verdict == "block") == free.host.str.contains("casino|pills")).all()


@pytest.mark.parametrize("ranges", [True, False])
@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_that_span_blocks_are_counted_whole(spark, monkeypatch, block, ranges):
    if not ranges:
        monkeypatch.setattr(token_counts, "opens", lambda path: False)
    folder = tempfile.mkdtemp(suffix=" 100%25 é#")
    for name, ids in {"a": [5, 6, 7, 8, 9, 0, 0, 4, 0], "b": [0, 1, 2, 3], "c": [], "d": [3]}.items():
        np.array(ids, "<u2").tofile(f"{folder}/{name}")
    rows = token_counts.token_counts(spark, folder, 0, block_tokens=block).collect()
    found = sorted((r.file[-1], r.document, r.first_token, r.n_tokens, r.ended) for r in rows)
    assert found == [("a", 0, 0, 5, True), ("a", 1, 6, 0, True), ("a", 2, 7, 1, True), ("b", 0, 0, 0, True), ("b", 1, 1, 3, False), ("d", 0, 0, 1, False)]


def test_a_token_file_over_2_gb_is_counted(spark):
    path = tempfile.mkdtemp() + "/large"
    tokens = 2**30 + 5
    with open(path, "wb") as file:  # a sparse file: all ids but two are 0
        for place in (2**30 + 1, tokens - 1):
            file.seek(2 * place)
            file.write(b"\x07\x00")
    rows = token_counts.token_counts(spark, path, 7, block_tokens=1 << 24).collect()
    assert sorted((r.document, r.first_token, r.n_tokens, r.ended) for r in rows) == [(0, 0, 2**30 + 1, True), (1, 2**30 + 2, 2, True)]
