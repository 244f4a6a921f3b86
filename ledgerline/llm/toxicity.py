"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

Each text is the set of its hashed character n-grams. Every n-gram has the log
ratio of how often it occurs in toxic and in other training texts. N-grams
whose ratio is certain enough become features with that ratio as their value,
and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored

SIZES = (4, 5)
BITS = 20
SMOOTHING = 1.0
#: Standard errors by which a log ratio must differ from 0.
CERTAINTY = 4.0
MOST_FEATURES = 20_000


class Model(NamedTuple):
    """``value``: per hashed n-gram its weight times its log ratio, 0 if it is no feature."""

    value: np.ndarray
    bias: float


def ngrams(text: str) -> np.ndarray:
    """Hashes of all n-grams of the lower-cased text between two spaces, repeats included."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype("uint32")
    found = []
    for size in SIZES:
        if len(points) >= size:
            h = np.full(len(points) - size + 1, size, "uint32")
            for i in range(size):
                h = (h ^ points[i : len(points) - size + 1 + i]) * np.uint32(0x01000193)
                h ^= h >> np.uint32(15)
            found.append(h >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.empty(0, "uint32")


def _counts(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Other and toxic training texts that hold each n-gram, summed over tasks by slices of the hash space."""
    width = 1 << 14

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << BITS), "int32")
        for batch in batches:
            for text, label in zip(batch.text, batch.label, strict=True):
                seen[label, np.unique(ngrams(text))] += 1
        for at in range(0, 1 << BITS, width):
            part = seen[:, at : at + width]
            if part.any():
                yield pd.DataFrame({"at": [at], "seen": [part.tobytes()]})

    total = np.zeros((2, 1 << BITS), "int64")
    # The training sample is bounded, and so are its partitions.
    for row in training.coalesce(16).mapInPandas(count, "at int, seen binary").toLocalIterator():
        total[:, row.at : row.at + width] += np.frombuffer(row.seen, "int32").reshape(2, -1)
    return total[0], total[1]


def fit(documents: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int = 20_000, steps: int = 300) -> Model:
    """Learn from at most ``sample`` labelled rows, the first by a hash of ``doc_id``.

    ``usable`` says which rows of ``labels`` may be learned from. A document
    with several labels counts as toxic if one of them says so; NULL labels,
    keys and texts are left out. Without both classes every text scores the
    share of toxic labels, or 0 without labels.
    """
    marks = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id")).limit(sample)
    )
    # At most ``sample`` rows of two numbers are broadcast.
    training = stored(documents.where(F.col("text").isNotNull()).select("doc_id", "text")
                      .join(F.broadcast(marks), "doc_id").select("doc_id", "text", "label"))
    size = {r.label: r["count"] for r in training.groupBy("label").count().collect()}
    value = np.zeros(1 << BITS)
    if not size.get(0) or not size.get(1):
        return Model(value, 40.0 if size.get(1) else -40.0)
    other, toxic = _counts(training)
    ratio = np.log((toxic + SMOOTHING) / (size[1] + 2 * SMOOTHING)) - np.log((other + SMOOTHING) / (size[0] + 2 * SMOOTHING))
    certain = np.abs(ratio) / np.sqrt(1 / (toxic + SMOOTHING) + 1 / (other + SMOOTHING))
    chosen = np.argsort(-certain, kind="stable")[:MOST_FEATURES]
    chosen = np.sort(chosen[certain[chosen] >= CERTAINTY])
    place = np.full(1 << BITS, -1, "int32")
    place[chosen] = np.arange(len(chosen))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(place[ngrams(t)]) for t in batch.text]
            yield pd.DataFrame({"label": batch.label, "found": [f[f >= 0].astype("int32").tobytes() for f in found]})

    rows = training.mapInPandas(features, "label int, found binary").toPandas()
    found = [np.frombuffer(f, "int32") for f in rows.found]
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.concatenate(found) if found else np.empty(0, "int32")
    weight, bias = _regression(row, column, ratio[chosen], rows.label.to_numpy("float64"), steps)
    value[chosen] = weight * ratio[chosen]
    return Model(value, bias)


def _regression(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """L2-regularised logistic regression over sparse rows, by Adam steps from the naive Bayes solution's direction."""
    parameters = np.append(np.zeros(len(scale)), np.log(y.mean() / (1 - y.mean())))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        margin = np.bincount(row, parameters[column] * scale[column], len(y)) + parameters[-1]
        gap = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y
        slope = np.append(np.bincount(column, gap[row], len(scale)) * scale / len(y) + 1e-4 * parameters[:-1], gap.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def score_toxicity(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of toxicity between 0 and 1, for every row.

    Whole texts count. A NULL or empty text gets the score of a text without
    features. An existing ``score`` column is replaced.
    """
    value, bias = model.value.astype("float32"), model.bias

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        is_feature = value != 0
        for texts in batches:
            margins = []
            for t in texts:
                grams = ngrams(t or "")
                margins.append(value[np.unique(grams[is_feature[grams]])].sum(dtype="float64") + bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, "float64"), -40, 40))))

    return documents.withColumn("score", F.pandas_udf(run, "double")(text))
