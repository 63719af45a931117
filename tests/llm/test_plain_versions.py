"""Quality measures, secrets and chat digests of random texts, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter

import pytest

from estatelens.llm import chat, quality_rules, secret_ledger

WORD = r"[^\x20\x09-\x0D]+"
# Pieces of made-up texts: words, white space of several kinds, symbols, and made-up credentials with their near misses.
PIECES = [
    "a", "b", "a b a b ", "é", "\U0001f600", " ", "  ", "\n", "\r\n", "\t", "\x0b", " ", "\x1c", "#", "$%", "<|", "||", "\\",
    "same line\n", "Password = 'abcdef'", "api_key:", "apikey=12345 ", "token=\"a/b+c-d.e\" ", "SECRET: ", "AKIA" + "B2" * 9, "AKIAx", "0af3" * 6, "0af3" * 5, "<|end|>", "[/INST]",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    made = ["".join(draw.choices(PIECES, k=draw.choice([3, 20, 200]))) for _ in range(250)]
    return [None, "", " \n", "x " * 200_000, "0af3" * 50_000, *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, blob string, n_words string")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(docs, texts):
    found = {r.doc_id: tuple(r)[1:] for r in quality_rules.judge(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        n_words, *_, n_repeated = expected = measures(text or "")
        assert found[k][:5] == expected and found[k][5] == (n_words < 50 or 100 * n_repeated > 50 * n_words)
        assert not (found[k][5] and found[k][6])


def test_a_slow_rule_comes_last_and_sees_only_kept_rows(spark):
    sample = spark.range(3000).selectExpr("id", "repeat('ab ', 300) text")
    rules = {"slow": "id >= 0 and length(regexp_replace(repeat(text, 40), '[a-c]+ ', 'x')) > 1", "quick": "id % 2 = 0", "idle": "id < 0"}
    assert quality_rules.by_rejection_per_cost(sample, rules) == ["quick", "slow", "idle"]
    rules = {"quick": "id % 2 = 0", "fails": "if(id % 2 = 0, cast(raise_error('seen') as boolean), true)"}
    assert {r[0] for r in sample.select(quality_rules.rejected_by(list(rules), rules)).collect()} == {"quick", "fails"}


def secrets(text: str) -> list[tuple[int, int, int]]:
    rules = [
        (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(rules) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least)


def test_secrets(docs, texts):
    found = {r.doc_id: r for r in secret_ledger.secret_digest(docs, tempfile.mkdtemp() + "/ledger").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        expected = secrets(text or "")
        spans = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in expected)
        assert found[k].spans == spans and found[k].base_sha256 == sha(spans)
        assert [found[k].n_assign, found[k].n_access, found[k].n_hex] == [sum(e[1] == kind for e in expected) for kind in range(3)]
    assert secret_ledger.secret_digest(docs.limit(0), tempfile.mkdtemp() + "/ledger").isEmpty()


def test_chat_digests(spark, texts):
    turns = [(k // 4, k % 4, ("user", "assistant")[k % 2], text) for k, text in enumerate(texts)]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(7)
    found = {r.conv_id: r for r in chat.conversation_digest(conversations).collect()}
    assert len(found) == len({t[0] for t in turns})
    for conv, row in found.items():
        said = [(role, text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss)) and row.formatted_chars > sum(len(t) for _, t in said)
    assert chat.conversation_digest(conversations.limit(0)).isEmpty()
