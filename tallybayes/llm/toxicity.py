"""Toxic text found by non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives. A sample of all texts, whatever their labels, is the
unlabelled side: most are harmless, but a share, the class prior, is toxic too. The risk of a linear classifier is estimated as

    prior * risk(positives as toxic) + max(0, risk(unlabelled as harmless)
                                              - prior * risk(positives as harmless))

where the subtraction takes the toxic texts among the unlabelled ones out again, and a negative
remainder, which only overfitting produces, is pushed back up. Training runs in numpy on a
bounded sample; scoring is one pass over all texts.

Features are a text's words and the first 4 to 8 bytes of each word, so that inflected and
compound forms share features. Only those more frequent in toxic texts than chance explains are
used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.words import hash_words, mix, small_batches, split_words
from tallybayes.sources.storage import materialize

BUCKET_BITS = 18
PREFIXES = (4, 5, 6, 7, 8)
#: Standard deviations by which a feature is more frequent in toxic texts.
LEAST_EXCESS = 5.0
EPOCHS, STEP = 40, 0.3


@dataclass(frozen=True)
class Model:
    """A text scores sigmoid(bias + sum of weight * value); without positives, 0."""

    weights: np.ndarray
    bias: float


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word, the text of each word, and the words of each text."""
    words = split_words(texts)
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    data, size = np.append(words.data, np.zeros(8, np.uint8)), words.end - words.start
    found, prefix = [hash_words(words)], np.zeros(len(words), np.uint64)
    for k in range(max(PREFIXES)):
        letter = np.where(k < size, lower[data[words.start + k]], np.uint64(0))
        prefix |= letter << np.uint64(8 * k)
        if k + 1 in PREFIXES:
            found.append(mix(prefix + np.uint64(k)))
    return np.stack(found, 1) >> np.uint64(64 - BUCKET_BITS), words.text_of(), np.diff(words.first)


def _values(texts: pa.Array, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of the used features; frequent use in a short text weighs most."""
    buckets, text_of, sizes = _word_features(texts)
    word, column = np.nonzero(used[buckets])
    key = (text_of[word] << BUCKET_BITS) | buckets[word, column].astype(np.int64)
    key, count = np.unique(key, return_counts=True)
    text = key >> BUCKET_BITS
    return text, key & ((1 << BUCKET_BITS) - 1), 3 * np.log1p(count) / np.log(2 + sizes[text])


def _frequencies(sample: DataFrame) -> np.ndarray:
    """By feature: texts that have it among the toxic (0) and the unlabelled (1) ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS))
        for batch in small_batches(batches):
            buckets, text_of, _ = _word_features(batch["text"])
            key = np.unique((text_of[:, None] << BUCKET_BITS) | buckets.astype(np.int64))
            unlabelled = 1 - batch["toxic"].to_numpy(zero_copy_only=False).astype(int)
            np.add.at(total, (unlabelled[key >> BUCKET_BITS], key & ((1 << BUCKET_BITS) - 1)), 1)
        role, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"role": role, "bucket": bucket, "n": total[role, bucket]})

    parts = sample.select("text", "toxic").mapInArrow(count, "role long, bucket long, n double")
    rows = parts.groupBy("role", "bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((2, 1 << BUCKET_BITS))
    out[rows["role"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    first: np.ndarray, feature: np.ndarray, value: np.ndarray, toxic: np.ndarray, prior: float
) -> Model:
    """Text i has the features and values first[i]:first[i + 1]; `toxic` marks the positives."""
    rng, size = np.random.default_rng(0), 1 << BUCKET_BITS
    weight, square, bias = np.zeros(size), np.full(size, 1e-6), np.log(prior / (1 - prior))

    def margins(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = first[texts + 1] - first[texts]
        owner = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[texts][owner]
        return owner, at, np.bincount(owner, weight[feature[at]] * value[at], len(texts)) + bias

    positive, unlabelled = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    steps = max(1, min(len(positive), max(8, len(unlabelled) // 512)))
    for _ in range(EPOCHS):
        mixed, others = rng.permutation(positive), rng.permutation(unlabelled)
        for k in range(steps):
            p, u = mixed[k::steps], others[k::steps]
            (owner_p, at_p, z_p), (owner_u, at_u, z_u) = margins(p), margins(u)
            rest = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
            slope_p, slope_u = prior * _sigmoid(z_p) / len(p), _sigmoid(z_u) / len(u)
            if rest >= 0:
                slope_p = np.full(len(p), -prior / len(p))  # of both terms with positives
            else:
                slope_u = -slope_u
            gradient = np.zeros(size)  # without features, bincount returns integers
            gradient += np.bincount(feature[at_p], slope_p[owner_p] * value[at_p], size)
            gradient += np.bincount(feature[at_u], slope_u[owner_u] * value[at_u], size)
            square += gradient**2
            weight -= STEP * gradient / np.sqrt(square)
            bias -= 0.1 * (slope_p.sum() + slope_u.sum())
    # The margin that the prior's share of unlabelled texts exceeds becomes even odds, and the
    # median positive 19 to 1.
    even = np.quantile(margins(unlabelled)[2], 1 - prior)
    scale = 3 / max(np.median(margins(positive)[2]) - even, 1e-3)
    return Model(scale * weight, float(scale * (bias - even)))


def fit(docs: DataFrame, labels: DataFrame, positives: int = 5_000, unlabelled: int = 20_000) -> Model:
    """Learn from `docs` (doc_id, text), where `labels` (doc_id, toxic) confirms toxic ones.

    At most `positives` toxic texts and `unlabelled` texts of any kind are learnt from, picked by a
    hash of their doc_id; a text can be on both sides. The class prior is the share of toxic rows
    among all labelled ones, which the texts of any kind have too.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    confirmed = labels.where("toxic = 1").select("doc_id").orderBy(order, "doc_id").limit(positives)
    others = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(order, "doc_id").limit(unlabelled)
    picked = confirmed.withColumn("toxic", F.lit(True)).unionByName(others.withColumn("toxic", F.lit(False)))
    picked = materialize(picked, "picked-texts")  # never more than both bounds, so small enough to broadcast
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "training-texts")

    toxic, rest = (max(1, sample.where(c).count()) for c in ("toxic", "NOT toxic"))
    in_toxic, in_rest = _frequencies(sample)
    expected = (in_rest + 1) / rest
    used = (in_toxic / toxic - expected) / np.sqrt(expected / toxic) > LEAST_EXCESS

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, feature, value = _values(batch["text"], used)
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            flat = pa.array(feature.astype(np.int32)), pa.array(value.astype(np.float32))
            lists = [pa.ListArray.from_arrays(first.astype(np.int32), x) for x in flat]
            yield pa.RecordBatch.from_arrays([batch["toxic"], *lists], names=["toxic", "feature", "value"])

    rows = sample.select("toxic", "text").mapInArrow(
        values, "toxic boolean, feature array<int>, value array<float>"
    )
    rows = rows.toArrow().combine_chunks()
    marks = rows["toxic"].to_numpy().astype(bool)
    if not used.any() or not marks.any() or marks.all():
        return Model(np.zeros(1 << BUCKET_BITS), -np.inf)
    size = pc.list_value_length(rows["feature"]).to_numpy()
    first = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    feature, value = (pc.list_flatten(rows[c]).to_numpy() for c in ("feature", "value"))
    return train(first, feature, value, marks, min(max(share, 1e-4), 0.5))


def _scores(texts: pa.Array, model: Model, used: np.ndarray) -> np.ndarray:
    if not np.isfinite(model.bias):
        return np.zeros(len(texts))
    text, feature, value = _values(texts, used)
    return _sigmoid(np.bincount(text, model.weights[feature] * value, len(texts)) + model.bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of each row; a null text scores like an empty one."""
    used = model.weights != 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = pa.array(_scores(batch["text"], model, used))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, score double")


def harmless(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """The rows of `docs`, with all columns, whose text scores less than `limit`."""
    used = model.weights != 0

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(_scores(batch["text"], model, used) < limit))

    return docs.mapInArrow(keep, docs.schema)
