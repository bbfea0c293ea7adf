"""Toxicity scores from a sparse linear model over hashed word features.

The model is a logistic regression fitted by FTRL-proximal: each weight has
its own learning rate, and the L1 penalty leaves all but a few thousand of the
hashed features at zero, so the fitted model is small enough to send to every
task whatever the size of the corpus. Features are the distinct words, word
pairs, pairs with one word between them, and word beginnings of a text;
beginnings carry what is learned about a stem over to its other forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.text import Words, hash_ngrams, hash_words, row_blocks, seeded

BUCKETS = 1 << 22
BEGINNINGS = (6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, those weights, and the log-odds of a text with none."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> list[Words]:
    """Feature numbers of every position, one ``Words`` for each kind of feature."""
    words = hash_words(texts)
    kinds = [words, hash_ngrams(words, (0, 1)), hash_ngrams(words, (0, 2)),
             *(hash_words(texts, prefix_bytes=n) for n in BEGINNINGS)]
    return [Words((seeded(k.hashes, i) % np.uint64(BUCKETS)).astype(np.int32), k.bounds)
            for i, k in enumerate(kinds)]


def _distinct_features(texts: pa.Array) -> pa.Array:
    found, sizes = [np.zeros(0, np.int32)], [0]
    for block in row_blocks(texts):
        kinds = _features(texts[block])
        for i in range(block.stop - block.start):
            found.append(np.unique(np.concatenate(
                [k.hashes[k.bounds[i]:k.bounds[i + 1]] for k in kinds])))
            sizes.append(len(found[-1]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                    pa.array(np.concatenate(found)))


def _ftrl(rows: list[np.ndarray], labels: np.ndarray, updates: int, rate: float, l1: float,
          l2: float, positive_weight: float) -> ToxicityModel:
    """Pass over the rows until ``updates`` of them, and each once at least, were seen."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    bias, bias_n = float(np.log(share / (1 - share))), 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0,
                        (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(-(-updates // len(rows)) if rows else 0):
        for at, label in zip(rows, labels, strict=True):
            old_z, old_n = z[at], n[at]
            w = weights(old_z, old_n)
            p = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35)))
            g = (p - label) * (positive_weight if label else 1.0)
            new_n = old_n + g * g
            z[at] = old_z + g - (np.sqrt(new_n) - np.sqrt(old_n)) / rate * w
            n[at] = new_n
            bias_n += g * g
            bias -= 0.05 * g / (1 + np.sqrt(bias_n))
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept.astype(np.int32), weights(z[kept], n[kept]).astype(np.float32), bias)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label",
                 max_rows: int = 16_000, updates: int = 48_000, rate: float = 0.3,
                 l1: float = 6.0, l2: float = 1.0, positive_weight: float = 3.0) -> ToxicityModel:
    """Fit the model on rows labelled 0 or 1.

    ``labelled`` holds at most ``max_rows`` rows or a little more, see
    ``sample_labels``; one task learns from their feature numbers, in the order
    of a hash, so a repeated run gives the same model. Null texts count as
    empty, rows without a label are left out, and without any row the model
    gives every text the same low score.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("order")
        rows = [x.values.to_numpy() for x in table["features"]]
        model = _ftrl(rows, table["label"].to_numpy(), updates, rate, l1, l2, positive_weight)
        yield pa.RecordBatch.from_pydict({
            "features": [model.features], "weights": [model.weights], "bias": [model.bias]})

    fitted = (labelled.filter(F.col(label).isNotNull())
              .select(F.xxhash64(text, label).alias("order"), F.col(label).cast("int").alias("label"),
                      F.arrow_udf(_distinct_features, "array<int>")(text).alias("features"))
              .repartition(1)
              .mapInArrow(learn, "features array<int>, weights array<float>, bias double").first())
    if fitted is None:
        return _ftrl([], np.zeros(0), 0, rate, l1, l2, positive_weight)
    return ToxicityModel(np.array(fitted["features"], np.int32),
                         np.array(fitted["weights"], np.float32), fitted["bias"])


def sample_labels(labels: DataFrame, key: str, max_rows: int = 16_000) -> DataFrame:
    """About ``max_rows`` of the labels, or all if there are no more, chosen by a hash of the key."""
    share = max_rows / max(labels.count(), max_rows)
    if share == 1:
        return labels
    return labels.filter(F.pmod(F.xxhash64(key, F.lit("labels")), F.lit(1 << 30))
                         < int(share * (1 << 30)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = np.zeros(BUCKETS, np.float32)
        weight[model.features] = model.weights
        out = []
        for block in row_blocks(texts):
            n = block.stop - block.start
            hits = []
            for kind in _features(texts[block]):
                hit = np.flatnonzero(weight[kind.hashes])
                hits.append((np.searchsorted(kind.bounds, hit, "right") - 1) * BUCKETS
                            + kind.hashes[hit])
            hits = np.unique(np.concatenate(hits))  # a feature counts once in a text
            total = np.bincount(hits // BUCKETS, weight[hits % BUCKETS], n) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score(text)
