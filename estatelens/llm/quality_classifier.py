"""Document quality from n-grams: a linear support vector machine on naive Bayes features.

A document's features are the distinct one- and two-token n-grams it holds, and
whether any follows itself, each hashed to one of 2^18 slots and scaled by the
log ratio of the slot's counts in good and bad documents.  Dual coordinate
descent fits the hinge loss, and a sigmoid fitted on rows kept out of that turns
margins into scores from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.shingles import WordHashes, mixed
from estatelens.session import ship_package

SLOTS = 2**18
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
TWICE = np.array([2**63], np.uint64)  # stands for all n-grams said twice in a row
GOOD = 0.7  # scores from here on mean good quality


class Model(NamedTuple):
    weights: np.ndarray  # by slot, ratio included
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float


def slots(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Distinct slots of a text's n-grams."""
    tokens = TOKEN.findall(text or b"")
    ids = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = mixed(ids[:-1] * np.uint64(3) + ids[1:])
    twice = (ids[:-1] == ids[1:]).any() or (pairs[:-2] == pairs[2:]).any()
    grams = np.concatenate([ids, pairs, TWICE[: int(twice)]])
    return np.unique((grams >> np.uint64(46)).astype(np.int32))


def train(docs: DataFrame, labels: DataFrame, rows: int = 6000, seed: int = 7) -> Model:
    """Fit on documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    ``rows`` bounds the labelled documents used, chosen by a hash of doc_id; their
    slots, at most 2^18 each, are all that reaches the driver.  Of texts that share
    a doc_id, one is used.  Null ids, texts and labels are left out.  Without documents of both labels every score is
    the share of label 1, or 0.5 without any.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    texts = docs.filter("text is not null").select("doc_id", F.col("text").cast("binary").alias("_text"))
    ship_package(docs.sparkSession)
    labelled = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "_label").agg(F.min("_text").alias("_text"))
    table = labelled.select("_label", "_text").mapInArrow(_listed, "label int, slots array<int>").toArrow()
    examples = [np.asarray(x, np.int32) for x in table["slots"].to_pylist()]
    return fit(examples, np.asarray(table["label"].to_pylist(), np.int64), seed)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = pa.array([slots(t, hashes) for t in batch["_text"].to_pylist()], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["_label"], found], ["label", "slots"])


def fit(examples: list[np.ndarray], labels: np.ndarray, seed: int = 7, cost: float = 1.0, passes: int = 20) -> Model:
    """Fit the model to documents given as slots."""
    none = np.zeros(SLOTS, np.float32)
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        share = min(max(share, 1e-3), 1 - 1e-3)
        return Model(none, none, 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(seed).permutation(len(examples))
    kept_out, used = order[: len(order) // 5], order[len(order) // 5 :]
    if len(set(labels[used].tolist())) < 2 or len(set(labels[kept_out].tolist())) < 2:
        kept_out = used = order

    counts = np.ones((2, SLOTS))
    for i in used:
        counts[labels[i], examples[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Dual coordinate descent: each step solves one document's multiplier exactly.
    signs = np.where(labels == 1, 1.0, -1.0)
    values = {i: _unit(ratios[examples[i]]) for i in order}
    weights, bias = np.zeros(SLOTS), 0.0
    multipliers = np.zeros(len(examples))
    draws = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draws.permutation(used):
            x, v = examples[i], values[i]
            gradient = signs[i] * (weights[x] @ v + bias) - 1
            new = min(max(multipliers[i] - gradient / (v @ v + 1), 0), cost)
            step = (new - multipliers[i]) * signs[i]
            multipliers[i] = new
            weights[x] += step * v
            bias += step
    margins = np.array([weights[examples[i]] @ values[i] + bias for i in kept_out])
    slope, offset = _sigmoid(margins, labels[kept_out])
    return Model((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, slope, offset)


def _unit(values: np.ndarray) -> np.ndarray:
    """Scaled to length 1, so that long and short documents count alike."""
    return values / (np.sqrt(values @ values) or 1.0)


def _sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of label 1."""
    good = labels == 1
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T / len(margins) + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (p - target) / len(margins) + 1e-4 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -2, 2)
    return float(max(at[0], 1e-3)), float(at[1])


def score(text: Column, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is of good quality; null and empty texts get that of a text without n-grams."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()

        def one(text: bytes | None) -> float:
            x = slots(text, hashes)
            length = np.sqrt(np.square(model.ratios[x], dtype=np.float64).sum()) or 1.0
            margin = model.weights[x].sum(dtype=np.float64) / length + model.bias
            return 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30)))

        for batch in batches:
            yield pa.array([one(t.as_py()) for t in batch], pa.float64())

    return F.arrow_udf(scored, "double")(text.cast("binary"))


def learnable(doc_id: Column) -> Column:
    """Whether a document's label may be learnt; the rest measures the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction for every document, from labels outside the held-out quarter."""
    model = train(docs, labels.filter(learnable(F.col("doc_id"))))
    scored = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score says good quality."""
    return docs.filter(score(F.col("text"), train(docs, labels)) >= GOOD)
