"""The corpus pipeline on small tables, odd and empty ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_documents import ODD, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(9000, 60)


def write_tables(spark, folder, texts, benchmark):
    rows = [(i, t, "en", None if i is None else f"s{i % 3}", len(t or "")) for i, t in texts]
    labels = [(i, int("###" not in t)) for i, t in texts if i is not None and i < 400]
    for name, found, schema in (
        ("documents", rows, COLUMNS),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ):
        spark.createDataFrame(found, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(i) if i % 4 else prose(i).replace(" ", " ### ")) for i in range(400)]
    texts += [(1001, prose(1)), (1002, prose(2) + " " + PASSAGE), *ODD]
    write_tables(spark, path, texts, [(1, PASSAGE), (2, None)])
    return path


def test_each_stage_removes_what_it_is_for_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def kept(stage):
        found = stages[stage](spark, docs, folder)
        assert found.columns == docs.columns
        return {r.doc_id for r in found.select("doc_id").collect()}

    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in range(400) if i % 4}
    good = kept("quality classifier")
    assert len(good & clean) > 0.97 * len(clean) and len(good & set(range(0, 400, 4))) < 3
    assert everything - kept("near-duplicate removal") == {1001, 905}
    assert everything - kept("benchmark decontamination") == {1002}


def test_the_pipeline_shards_clean_documents(spark, folder):
    found = corpus_pipeline.run(spark, folder).select("doc_id", "shard").distinct().collect()
    ids = {r.doc_id for r in found}
    assert len(ids) > 100 and not ids & {1001, 1002} and len(ids & set(range(0, 400, 4))) < 3
    assert len(found) == len(ids) and {r.shard for r in found} == set(range(8))


def test_the_pipeline_on_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
