"""Quality rules as a short-circuit cascade, ordered by what they reject per second."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
UNSPACED = r"[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}]"  # scripts without word spaces, for SQL

#: Rejecting conditions in SQL on a text and its measures; thresholds leave ordinary prose of any language alone.
RULES: Mapping[str, str] = {
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated lines": r"100 * n_dup_lines > 50 * size(split(text, '\n'))",
    "long words": f"word_chars > 25 * n_words and 2 * regexp_count(text, '{UNSPACED}') <= word_chars",
    "shouting": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space.  n_repeat_words counts the words
    in 3-word windows that occur twice or more in the text.  A null text counts
    as empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        chars = F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x))
        return F.struct(F.size(w).cast("long").alias("n_words"), chars.alias("word_chars"), let(hashes, _repeated).alias("n_repeat_words"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("_words", let(words, of_words))
        .select(
            "doc_id",
            "text",
            "_words.*",
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )
    )


def _repeated(words: Column) -> Column:
    """How many of the hashed words lie in 3-word windows found twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            starts,
            zero,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    none = F.lit(0).cast("long")
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(none))


def sampled(docs: DataFrame, rows: int = 2000, seed: int = 0) -> DataFrame:
    """About ``rows`` random rows; sampled before anything is computed on them."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed)


def by_rejection_per_cost(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Rule names, first the one that rejects most sampled rows per second.

    A rule costs the shortest of three runs less what a run without any rule
    takes; less than a millisecond counts as one.  The order only changes how soon
    a row's fate is known, never the verdict.
    """
    sample = cut_lineage(sample)

    def run(condition: str) -> tuple[float, int]:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.monotonic() - began, rejected

    idle = min(run("false") for _ in range(3))[0]
    gain = {}
    for name, rejects in rules.items():
        seconds, rejected = min(run(rejects) for _ in range(3))
        gain[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=gain.__getitem__, reverse=True)


def rejected_by(order: list[str], rules: Mapping[str, str]) -> Column:
    """The first rule in ``order`` that rejects a row, else null; later rules aren't evaluated for it."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(F.expr(rules[name]), F.lit(name)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Every document's measures, base_failed and kept.

    base_failed: under 50 words, or over half the words in repeated windows.
    kept: neither that nor rejected by a rule.
    """
    order = by_rejection_per_cost(with_measures(sampled(docs)), rules)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(rejected_by(order, rules).isNull())
    return with_measures(docs).withColumn("base_failed", base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
