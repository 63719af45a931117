"""Allow or block URLs: fixed rules first, then naive Bayes over the words of host and path.

Host names run words together.  A unigram model, counted over the text of all
pages, splits them by the most probable segmentation (Viterbi); a multinomial
naive Bayes model then judges the words of host and path.

The model learns from hosts: those that the caller has judged, and all others by
whether their names hold a word that often marks unwanted hosts.  Such a word also
gets a few counts in advance, which the other words of a URL can outweigh: words
that unwanted hosts share lead to a block without any marked word, and a marked
word among words of ordinary hosts doesn't.  Every host counts each of its words
once, and all weights are shares of what was counted, so verdicts depend on the kind
of pages and not on their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST = 20  # characters of the longest word that a host name is split into
UNKNOWN = 1e-5  # chance of a word that the pages don't hold, before a tenth for each character
SLOTS = 2**16  # slots that the judged words are hashed to; bounds the model
SMOOTHING = 0.005  # share of a verdict's words that every word gets on top of its own
LEAST_ODDS = 20  # how much likelier blocked than allowed a URL without a rule must be; a page blocked in error is lost


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Words that often mark hosts that sell, spam or gamble.
UNWANTED = ("adult", "bet", "bets", "casino", "cheap", "farm", "loan", "pills", "poker", "porn", "replica", "sex", "spam", "viagra", "xxx")
IN_ADVANCE = 0.15  # share of the unwanted hosts' words that each of them counts for before anything is counted


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, judged: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, words, score) for every row of ``pages`` (page_id, url, html).

    host: after the first "://" up to "/", "?", "#" or the end, A-Z lower-cased;
    path: from there to "?", "#" or the end; both empty for a null url or one
    without "://".  rule: the longest that fits, else null and the verdict is
    the model's.  words: the host's words; score: log odds of block over allow.
    Null html adds no words to the unigram counts.  ``judged`` may hold verdicts on
    some hosts, as rows of (host, verdict), for the model to learn from; a host with
    both verdicts counts as blocked.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    split = pages.select(
        "page_id", F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"), F.regexp_extract(url, parts, 2).alias("path")
    )
    ruled, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        ruled, decided = F.when(fits, F.lit(rule.host + rule.path)).otherwise(ruled), F.when(fits, F.lit(rule.verdict)).otherwise(decided)

    hosts = split.select("host").distinct()
    words = host_words(hosts, unigrams(pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text"))))
    known = cut_lineage(split.join(words, "host", "left").withColumn("rule", ruled).withColumn("decided", decided))
    runs = F.concat(F.coalesce("words", F.array().cast("array<string>")), _runs("path"))
    tokens = F.transform(runs, lambda w: _slot(F.regexp_replace(w, r"^\p{N}+$", "0")))  # numbers only tell pages apart
    marked = F.arrays_overlap(F.coalesce("words", F.array().cast("array<string>")), F.array(*map(F.lit, UNWANTED)))
    learned = known.filter("host <> ''").select("host", marked.alias("unwanted"), F.explode(tokens).alias("slot")).distinct()
    if judged is not None:
        told = judged.groupBy(F.translate("host", UPPER, LOWER).alias("host")).agg(F.bool_or(F.col("verdict") == "block").alias("told"))
        learned = learned.join(told, "host", "left").withColumn("unwanted", F.coalesce("told", "unwanted"))
    scored = known.withColumn("score", _total(_log_odds(learned))(tokens))
    verdict = F.coalesce("decided", F.when(F.col("score") > math.log(LEAST_ODDS), F.lit("block")).otherwise(F.lit("allow")))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "words", "score")


def unigrams(texts: DataFrame) -> DataFrame:
    """(word, n): how often every lower-cased run of letters or digits up to the longest word occurs in all texts."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("word"))
    return words.filter(F.length("word") <= LONGEST).groupBy("word").agg(F.count("*").alias("n"))


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words): each distinct host's runs of letters and digits, split into their most probable words.

    Only the pieces of host names are looked up in the unigram counts, so no
    task holds the vocabulary.
    """
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("n")).first()[0] or 1
    runs = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("at", "run"))
    places = runs.select("run").distinct().select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("start"))
    longest = F.least(F.lit(LONGEST), F.length("run") - F.col("start") + 1)
    pieces = places.select("run", "start", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    pieces = pieces.withColumn("word", F.substring("run", F.col("start"), F.col("size")))
    found = pieces.join(counts, "word").groupBy("run").agg(F.collect_list(F.struct("start", "size", "n")).alias("found"))
    split = runs.join(found, "run", "left").withColumn("words", _segmenter(total)(F.col("run"), F.col("found")))
    return split.groupBy("host").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])).alias("words"))


def segment(run: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most probable split of ``run``; counts: by start and size.

    An unknown piece is as likely as UNKNOWN / 10^size; ties go to the longer last word.
    """
    best, last = [0.0], [0]
    for end in range(1, len(run) + 1):
        chances = []
        for start in range(max(0, end - LONGEST), end):
            n = counts.get((start, end - start))
            chance = math.log(n / total) if n else math.log(UNKNOWN) - (end - start) * math.log(10)
            chances.append((best[start] + chance, -start))
        chance, start = max(chances)
        best.append(chance)
        last.append(-start)
    words, end = [], len(run)
    while end:
        words.append(run[last[end] : end])
        end = last[end]
    return words[::-1]


def _segmenter(total: int):
    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for runs, found in batches:
            rows = zip(runs.to_pylist(), found.to_pylist(), strict=True)
            yield pa.array([segment(run, {(x["start"] - 1, x["size"]): x["n"] for x in f or ()}, total) for run, f in rows], pa.list_(pa.string()))

    return F.arrow_udf(split, "array<string>")


def _runs(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _slot(word: Column) -> Column:
    """An unwanted word's own slot, or the one that any other word is hashed to."""
    place = F.array_position(F.array(*map(F.lit, UNWANTED)), word)
    return F.when(place > 0, place + (SLOTS - 1)).otherwise(F.pmod(F.xxhash64(word), F.lit(SLOTS))).cast("int")


def _log_odds(learned: DataFrame) -> np.ndarray:
    """Log odds of block over allow by slot, from distinct (host, unwanted, slot); both kinds of hosts weigh alike."""
    counts = learned.groupBy("slot").agg(F.count_if(~F.col("unwanted")).alias("wanted"), F.count_if("unwanted").alias("unwanted"))
    seen = np.zeros((2, SLOTS + len(UNWANTED)))
    for row in counts.collect():  # at most one row a slot
        seen[:, row.slot] = row.wanted, row.unwanted
    shares = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1) + SMOOTHING
    shares[1, SLOTS:] += IN_ADVANCE
    return np.log(shares[1]) - np.log(shares[0])


def _total(odds: np.ndarray):
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(odds[t].sum()) if t else 0.0 for t in batch.to_pylist()], pa.float64())

    return F.arrow_udf(total, "double")
