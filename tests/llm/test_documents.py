"""Corpus operators on small rows, odd ones included, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from estatelens.llm import decontamination, mixing, near_duplicates, quality_classifier, quality_rules, sharding

ODD = [(None, "no id"), (900, None), (901, ""), (902, " \n\t"), (903, "word " * 30_000), (904, "same text"), (905, "same text"), (905, "same text")]
SCHEMA = "doc_id long, text string, source string, shard string, copy string, bands string"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", "x", "y", "z") for i, t in rows], SCHEMA)


def test_shards_only_move_into_a_new_one_and_slots_have_no_gaps(spark):
    found = sharding.shard_digest(table(spark, [(i, prose(i, 5)) for i in range(2000)] + ODD), 8).toPandas()
    assert len(found) == 2000 + len(ODD)
    assert set(found.grown_shard[found.shard != found.grown_shard]) == {8}
    for _, one in found.groupby("shard"):
        assert sorted(one.slot) == list(range(len(one)))
        assert abs(len(one) - 250) < 80
    assert sharding.shard_digest(table(spark, []), 8).isEmpty()


def test_a_heavier_shard_moves_rows_only_into_its_own_subtree(spark):
    tree = sharding.even_tree(8)
    region = next(iter(tree))
    rack = next(iter(tree[region]))
    shard = next(iter(tree[region][rack]))
    heavier = {**tree, region: {**tree[region], rack: {**tree[region][rack], shard: 3.0}}}
    rows = table(spark, [(i, "") for i in range(2000)])
    before, after = (sharding.assign_shards(rows, t).toPandas().set_index("doc_id") for t in (tree, heavier))
    moved = before.region != after.region
    assert moved.any() and set(after.region[moved]) == {region}
    elsewhere = (before.region == after.region) & (after.region != region)
    assert (before["shard"] == after["shard"])[elsewhere].all()


def linked(texts: dict, width: int, percent: int) -> dict:
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = (text or "").lower().split()
        span = min(width, len(words))
        sets[i] = {tuple(words[k : k + span]) for k in range(len(words) - span + 1)} if words else set()
    for i in sorted(sets):
        for k in sorted(sets):
            both = len(sets[i] & sets[k])
            if i < k and both and 100 * both >= percent * len(sets[i] | sets[k]):
                a, b = sorted((group[i], group[k]))
                group = {n: a if g == b else g for n, g in group.items()}
    return group


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    draw, rows = random.Random(3), []
    for i in range(60):
        words = prose(i // 20).split()  # three clouds of edited copies
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = "edited"
        rows.append((i, " ".join(words)))
    rows += ODD
    found = near_duplicates.near_duplicates(table(spark, rows), width, percent).toPandas()
    expected = linked({i: t for i, t in rows if i is not None}, width, percent)
    assert len(found) == len(rows)
    for row in found.dropna(subset="doc_id").itertuples():
        assert row.component_id == expected[row.doc_id] and row.kept == (row.doc_id == row.component_id)
    kept = near_duplicates.without_near_duplicates(table(spark, rows), width, percent).toPandas()
    assert sorted(kept.doc_id.dropna()) == sorted({i for i, g in expected.items() if i == g})
    assert kept.doc_id.isna().sum() == 1


def test_texts_that_share_a_doc_id_are_documents_of_their_own(spark):
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(2)), (2, prose(2)), (3, prose(1)), (3, prose(3))]
    kept = near_duplicates.without_near_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, prose(1)), (1, prose(2)), (3, prose(3))])


def test_block_comparison_joins_what_is_linked():
    sets = [np.arange(0, 100), np.arange(2, 102), np.arange(500, 600), np.arange(5, 105)]
    links = near_duplicates.joining_links(np.arange(4), np.arange(4), np.concatenate(sets), np.array([100] * 4), 85)
    assert len(links) == 2 and {i for link in links for i in link} == {0, 1, 3}


def test_no_near_duplicates_in_an_empty_table(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).isEmpty()


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(1, 40).split()
    turned = " ".join(item[20:] + ["between"] + item[:20]).upper()
    rows = [(1, prose(5) + " " + turned), (2, prose(6)), (3, " ".join(item[:15])), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "x")], "item_id long, text string")
    found = decontamination.benchmark_leaks(table(spark, rows), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.covered) for r in found] == [(1, 7, 40)]
    assert decontamination.without_leaks(table(spark, rows), benchmark).count() == len(rows) - 1
    assert decontamination.benchmark_leaks(table(spark, rows), benchmark.limit(0)).isEmpty()


def test_a_long_passage_of_a_longer_item_is_found(spark):
    item = prose(1, 300).split()
    rows = table(spark, [(1, " ".join([prose(5), *item[100:200], prose(6)])), (2, " ".join([prose(7), *item[:40]]))])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.covered) for r in decontamination.benchmark_leaks(rows, benchmark).collect()] == [(1, 7, 100)]
    assert [r.doc_id for r in decontamination.without_leaks(rows, benchmark).collect()] == [2]


def test_sources_reach_their_weights(spark):
    docs = table(spark, [(i, prose(i, 3)) for i in range(3000)] + ODD)
    mixed = mixing.mix_sources(docs, {"s0": 3.0, "s1": 1.0}, rows=40_000)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"s0", "s1"}
    assert abs(counts["s0"] - 30_000) < 1000 and abs(counts["s1"] - 10_000) < 600
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_quality_model_tells_held_out_documents_apart(spark):
    rows = [(i, prose(i) if i % 2 else prose(i).replace(" ", " ### ")) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(5000, None)], "doc_id long, quality int")
    found = quality_classifier.quality_scores(table(spark, rows + ODD), labels).toPandas()
    assert len(found) == len(rows) + len(ODD) and found.score.between(0, 1).all()
    tested = found[found.held_out & (found.doc_id < 400)]
    assert len(tested) > 50 and (tested.predicted == tested.doc_id % 2).mean() > 0.97
    alone = quality_classifier.quality_scores(table(spark, ODD), labels.limit(0)).toPandas()
    assert (alone.score == 0.5).all()


def test_quality_rules_keep_prose_and_reject_junk(spark):
    rows = [(1, prose(1)), (2, prose(2, 49)), (3, "a b c " * 40), (4, prose(4).replace(" ", "### ")), (5, "one\n\none\none two"), *ODD]
    found = quality_rules.judge(table(spark, rows)).toPandas()
    by_id = found.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    assert by_id.kept.to_dict() == {i: i == 1 for i in by_id.index}
    assert by_id.loc[3, "n_repeat_words"] == 120 and by_id.loc[5, "n_dup_lines"] == 1 and by_id.loc[903, "n_words"] == 30_000
    assert quality_rules.judge(table(spark, [])).isEmpty()


def test_long_runs_are_only_junk_in_scripts_with_word_spaces(spark):
    def runs(first: int, letters: int) -> str:
        draw = random.Random(first)
        return " ".join("".join(chr(first + draw.randrange(letters)) for _ in range(40)) for _ in range(60))

    # Made-up runs of Chinese, Japanese, Thai and Latin letters.
    rows = [(1, runs(0x4E00, 5000)), (2, runs(0x3042, 70)), (3, runs(0x0E01, 46)), (4, runs(ord("a"), 26))]
    assert {r.doc_id: r.kept for r in quality_rules.judge(table(spark, rows)).collect()} == {1: True, 2: True, 3: True, 4: False}
