"""URL verdicts that follow from all words, and benchmark tiles found with bounded memory."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from estatelens.llm import decontamination, url_filter

# Made-up hosts: some sell or gamble, the others are ordinary.
UNWANTED = ["casinojackpot", "jackpotpoker", "casinoslots", "slotsbet", "cheaploan"]
ORDINARY = ["dairyschool", "organicschool", "schoolfarm", "dairymilk", "organicmilk", "villagedairy", "villageschool"]
TEXT = "<p>casino jackpot poker slots bet cheap loan dairy school organic farm milk village roulette courses</p>"


def pages(spark, urls, times=1):
    rows = [(k, url, TEXT) for k, url in enumerate(urls * times)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "'x' AS words", "1 AS score")


@pytest.fixture(scope="module")
def urls():
    found = [f"http://{host}.net/play/now{k}" for host in UNWANTED for k in range(3)]
    found += [f"http://{host}.edu/courses/{k}" for host in ORDINARY for k in range(3)]
    return [*found, "http://jackpotslots.net/play/now1", "http://organicfarm.edu/courses/9", "http://roulette.net/", "http://casino.net/"]


def verdicts(found):
    return {r.host: r.verdict for r in found.select("host", "verdict").distinct().collect()}


def test_other_words_outweigh_the_listed_ones(spark, urls):
    found = verdicts(url_filter.judge_urls(pages(spark, urls), rules=()))
    assert not {"jackpot", "slots"} & set(url_filter.UNWANTED) and found["jackpotslots.net"] == "block"  # learned from other hosts
    assert "farm" in url_filter.UNWANTED and found["organicfarm.edu"] == found["schoolfarm.edu"] == "allow"
    assert found["casino.net"] == "block" and found["roulette.net"] == "allow"
    assert verdicts(url_filter.judge_urls(pages(spark, urls, 50), rules=())) == found


def test_callers_can_judge_hosts(spark, urls):
    judged = spark.createDataFrame([("casino.net", "allow"), ("casinoslots.net", "allow"), ("CasinoJackpot.net", "allow")], "host string, verdict string")
    told = verdicts(url_filter.judge_urls(pages(spark, urls), rules=(), judged=judged))
    assert told["casino.net"] == told["casinoslots.net"] == "allow" and told["cheaploan.net"] == "block"


def test_odd_urls_have_verdicts(spark):
    odd = [None, "", "no scheme", "http://", "http:///path", "http://" + "a" * 3000 + ".net/" + "b/" * 50_000]
    found = url_filter.judge_urls(pages(spark, odd)).collect()
    assert len(found) == len(odd) and {r.verdict for r in found} <= {"allow", "block"}


def greedily_tiled(text, item, least):
    """Covered tokens of ``item``, by trying all pairs of places for each tile."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                k = 0
                while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and free_text[i + k] and free_item[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < least:
            return free_item.count(False)
        free_text[i : i + size] = free_item[j : j + size] = [False] * size


def test_tiles_equal_those_of_a_full_search():
    draw = random.Random(1)
    for _ in range(150):
        words = draw.choice((2, 3, 8))
        item = [f"w{draw.randint(1, words)}" for _ in range(draw.randint(5, 25))]
        text = [f"w{draw.randint(0, words)}" for _ in range(draw.randint(0, 30))]
        text[5:5] = item[draw.randint(0, 9) :]
        found = decontamination.Items([(1, " ".join(item))], 3).leaks(" ".join(text), 1e-9)
        assert (found[0]["covered"] if found else 0) == greedily_tiled(text, item, 3)


def test_one_word_repeated_takes_little_memory():
    items = decontamination.Items([(1, "a " * 300), (2, "a " * 150 + "b " + "a " * 149)], 5)
    tracemalloc.start()
    found = items.leaks("a " * 1_000_000, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(f["item_id"], f["covered"]) for f in found] == [(1, 300), (2, 299)]
    assert peak < 500e6


def test_a_benchmark_in_several_blocks_finds_the_same(spark):
    items = [(k, " ".join(f"item{k}word{j}" for j in range(20))) for k in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(k, f"before {text} after" if k % 2 else "clean") for k, text in items], "doc_id long, text string")
    leaks = decontamination.benchmark_leaks(docs, benchmark, block_chars=900).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in leaks) == [(k, k, 20) for k in range(1, 12, 2)]
    kept = decontamination.without_leaks(docs, benchmark, block_chars=900).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 12, 2))
