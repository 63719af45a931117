"""Benchmark passages in documents, found by greedy string tiling.

Windows of ``least`` tokens that a document shares with a benchmark item are
the seeds.  Tiling repeatedly marks the longest match of tokens not yet marked on
either side, by running Karp-Rabin hashes, until none of ``least`` tokens is
left.  The share of the item that the tiles cover doesn't depend on their order,
so reordered passages are caught too.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage, ship_package

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
PASSAGE = 50  # covered tokens that make a leak of an item of any length
LEAKS = "array<struct<item_id bigint, covered bigint, coverage double>>"


class Hashes:
    """Karp-Rabin hashes of the windows of a token sequence, for any window length."""

    def __init__(self, ids: np.ndarray):
        powers = np.cumprod(np.full(len(ids), BASE))
        self.unshift = np.cumprod(np.full(len(ids), INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids * powers)])

    def windows(self, size: int) -> np.ndarray:
        return (self.sums[size:] - self.sums[:-size]) * self.unshift[: max(len(self.sums) - size, 0)]


class Items:
    """A block of benchmark items with an index of their windows."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.least = least
        self.names = [i for i, _ in items]
        words = [WORD.findall((text or "").lower()) for _, text in items]
        self.ids = {word: k + 1 for k, word in enumerate(sorted({w for ws in words for w in ws}))}
        self.tokens = [self.numbers(ws) for ws in words]
        hashes = [Hashes(t).windows(least) for t in self.tokens]
        order = np.argsort(np.concatenate([np.empty(0, np.uint64), *hashes]), kind="stable")
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes])[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter((self.ids.get(w, 0) for w in words), np.uint64, len(words))

    def leaks(self, text: str | None, share: float) -> list[dict]:
        """Items of which tiles in ``text`` cover ``share`` or more, or a whole passage.

        Windows that repeat in the text are looked up once, so memory grows with
        the text and the block, not with their product.
        """
        ids = self.numbers(WORD.findall((text or "").lower()))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        at = np.flatnonzero(unknown[self.least :] == unknown[: max(len(unknown) - self.least, 0)])
        if not len(at):
            return []
        hashes = Hashes(ids).windows(self.least)[at]
        seeds = np.unique(hashes)
        first = np.searchsorted(self.hashes, seeds, "left")
        count = np.searchsorted(self.hashes, seeds, "right") - first
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        item, place = self.item[entry], self.place[entry]
        found = []
        for k in np.unique(item):
            tokens = self.tokens[k]
            enough = min(share * len(tokens), PASSAGE)
            if covered_by(place[item == k], self.least, len(tokens)).sum() < enough:  # tiles cover no more than this
                continue
            mine = at[np.isin(hashes, self.hashes[entry[item == k]])]
            covered = tiled(ids, tokens, mine, self.least)
            if covered >= enough:
                found.append({"item_id": self.names[k], "covered": covered, "coverage": covered / len(tokens)})
        return found


def covered_by(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` tokens lie in a window of ``size`` at one of the starts."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:length] > 0


def tiled(text: np.ndarray, item: np.ndarray, seeds: np.ndarray, least: int) -> int:
    """Tokens of ``item`` that greedy tiles cover, where ``seeds`` are the text's windows that the item has too.

    The longest match is found by comparing the hashes of all free windows of one
    length, for ever shorter lengths; among equally long ones the first in the text,
    then in the item, is marked.
    """
    inside = covered_by(seeds, least, len(text))
    kept = inside | np.concatenate([[False], inside[:-1]])  # a token after each stretch keeps stretches apart
    text = np.where(inside, text, 0)[kept]
    sides = [(tokens, Hashes(tokens), tokens != 0) for tokens in (text, item)]

    def free(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and hashes of unmarked windows on both sides."""
        found = []
        for _, hashes, unmarked in sides:
            taken = np.concatenate([[0], np.cumsum(~unmarked)])
            at = np.flatnonzero(taken[size:] == taken[: max(len(taken) - size, 0)])
            found.append((at, hashes.windows(size)[at]))
        return found

    def shared(size: int) -> bool:
        (_, ours), (_, theirs) = free(size)
        return bool(np.isin(theirs, ours).any())

    longest = min(len(text), len(item))
    while longest >= least and shared(least):
        low, high = least, longest  # the longest length that both sides share lies between
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        (at, ours), (places, theirs) = free(low)
        waiting = defaultdict(deque)
        alike = np.isin(theirs, ours)
        for place, value in zip(places[alike].tolist(), theirs[alike].tolist(), strict=True):
            waiting[value].append(place)
        both = np.isin(ours, theirs)
        for i, value in zip(at[both].tolist(), ours[both].tolist(), strict=True):
            if not waiting:
                break
            if value not in waiting or not sides[0][2][i : i + low].all():
                continue
            places = waiting[value]
            while places and not sides[1][2][places[0] : places[0] + low].all():
                places.popleft()
            if not places:
                del waiting[value]
            elif np.array_equal(text[i : i + low], item[places[0] : places[0] + low]):
                sides[0][2][i : i + low] = False
                sides[1][2][places[0] : places[0] + low] = False
        longest = low - 1
    return int((item != 0).sum() - sides[1][2].sum())


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> tuple[DataFrame, int]:
    """The benchmark's distinct items and the number of blocks of about ``block_chars`` that they make."""
    ship_package(benchmark.sparkSession)
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return items, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)


def leak_finder(items: DataFrame, block: int, blocks: int, least: int, share: float):
    """A column function that finds the items of one block in texts.

    Items with fewer than ``least`` tokens can't be told from chance and match nothing.
    """
    rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
    return _finder(Items([(r.item_id, r.text) for r in rows], least), share)


def _finder(items: Items, share: float):
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.int64()), ("coverage", pa.float64())]))
        for batch in texts:
            yield pa.array([items.leaks(t.as_py(), share) for t in batch], kind)

    return F.arrow_udf(found, LEAKS)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.5, block_chars: int = 8_000_000) -> DataFrame:
    """(doc_id, item_id, covered, coverage): documents whose tiles cover ``share`` of an item's tokens, or PASSAGE of them.

    Tokens are lower-cased runs of letters, digits and underscores.  Null texts
    hold nothing; each row of ``docs`` is judged by itself.  The benchmark
    (item_id, text) is searched for in blocks: one is held at a time, and its leaks
    are written before the next is loaded.  Null ids and texts of it are left out.
    """
    items, blocks = benchmark_blocks(benchmark, block_chars)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered long, coverage double")
    for block in range(blocks):
        leaks = leak_finder(items, block, blocks, least, share)(F.col("text").cast("string"))
        found = found.unionByName(docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*"))
        if block < blocks - 1:
            found = cut_lineage(found)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.5, block_chars: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; between two blocks of the benchmark they are written."""
    items, blocks = benchmark_blocks(benchmark, block_chars)
    for block in range(blocks):
        leaks = leak_finder(items, block, blocks, least, share)(F.col("text").cast("string"))
        docs = docs.filter(F.size(leaks) == 0)
        if block < blocks - 1:
            docs = cut_lineage(docs)
    return docs
