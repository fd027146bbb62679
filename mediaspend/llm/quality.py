"""Quality classifier: supervised subword embeddings with a softmax output."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mediaspend.llm.common import text_or_empty


#: Stands in a document once for each word that directly repeats the one before it.
REPEATED = " "
#: Neutral words added to every document, so a few odd words decide no short text.
NEUTRAL = 5


def word_features(word: str, buckets: int, grams: tuple[int, int] = (3, 4)) -> list[int]:
    """Hash buckets of a word and of the character n-grams inside it."""
    marked = f"<{word}>"
    parts = [marked[i:i + n] for n in range(grams[0], grams[1] + 1) for i in range(len(marked) - n + 1)]
    return [crc32(part.encode("utf-8", "replace")) % buckets for part in (word, *parts)]


class QualityModel(NamedTuple):
    """What each hashed feature adds to the log odds of good quality.

    The output layer is linear in a document's averaged vector, so each
    feature's vector is kept as its one product with that layer.
    """

    weights: np.ndarray
    bias: float


class _WordScores(dict):
    """Scores of words seen so far; forgets them all beyond a size."""

    def __init__(self, model: QualityModel, most: int = 300_000):
        self.model, self.most = model, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        score = self[word] = float(self.model.weights[word_features(word, len(self.model.weights))].mean())
        return score


def scores(model: QualityModel, texts: list[str], known: _WordScores | None = None) -> np.ndarray:
    """Probability of good quality for each whole text."""
    known = _WordScores(model) if known is None else known
    again = known[REPEATED]
    odds = np.zeros(len(texts))
    for i, text in enumerate(texts):
        words = text.split()
        repeats = sum(map(eq, words, words[1:]))
        odds[i] = (sum(map(known.__getitem__, words)) + repeats * again) / (len(words) + repeats + NEUTRAL)
    return 1 / (1 + np.exp(-np.clip(odds + model.bias, -60, 60)))


def train(texts: list[str], labels: list[int], rates: tuple[float, float], buckets: int = 1 << 17, size: int = 8,
          epochs: int = 5, rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Train by stochastic gradient descent, one document at a time.

    ``rates`` are the shares of labels 0 and 1 in the corpus; the bias is moved
    from the sample's shares to them.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
    output, bias = rng.uniform(-1, 1, (size, 2)), np.zeros(2)
    known: dict[str, list[int]] = {}
    bags = []
    for text in texts:
        words = text.split()
        counts = Counter(words)
        counts[REPEATED] = sum(map(eq, words, words[1:]))
        shares: Counter[int] = Counter()
        for word, n in counts.items():
            ids = known.get(word) or known.setdefault(word, word_features(word, buckets))
            for i in ids:
                shares[i] += n / len(ids)
        bags.append((np.fromiter(shares, np.int64, len(shares)),
                     np.fromiter(shares.values(), np.float32, len(shares)) / (counts.total() + NEUTRAL)))
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        at = order[step % len(bags)]
        ids, share = bags[at]
        hidden = share @ vectors[ids]
        odds = hidden @ output + bias
        chance = np.exp(odds - odds.max())
        error = chance / chance.sum()
        error[labels[at]] -= 1
        pace = rate * (1 - step / steps)
        vectors[ids] -= np.outer(pace * share, output @ error).astype(np.float32)
        output -= pace / 100 * np.outer(hidden, error)
        bias -= pace / 100 * error
    taught = [labels.count(0), labels.count(1)]
    shift = sum(s * math.log(max(rates[k], 1e-6) * len(labels) / max(taught[k], 1)) for k, s in ((1, 1), (0, -1)))
    difference = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0] + shift))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, per_label: int = 800,
                max_chars: int = 20000) -> QualityModel:
    """Train on a bounded sample of the labelled documents outside fold 0.

    The fold is the CRC-32 of the id as text, modulo ``folds``.  The sample
    holds at most ``per_label`` documents of each label, of at most
    ``max_chars`` characters each, so it fits the driver at any corpus size.
    Where the sample does not show both labels, every document gets the rate of
    label 1 among all labels, or 0.5 without any.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter(
        f"quality IN (0, 1) AND crc32(cast(doc_id AS string)) % {folds} != 0")
    counts = {row["quality"]: row["count"] for row in usable.groupBy("quality").count().collect()}
    picked = [usable.filter(f"quality = {label}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]
    sample = (
        docs.select("doc_id", text_or_empty("text").alias("text")).filter(F.length("text") <= max_chars)
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .toPandas().drop_duplicates("text").sort_values("doc_id")
    )
    total = sum(counts.values())
    if sample["quality"].nunique() < 2:
        rate = counts.get(1, 0) / total if total else 0.5
        return QualityModel(np.zeros(1, np.float32), math.log((rate + 1e-3) / (1 - rate + 1e-3)))
    return train(sample["text"].tolist(), sample["quality"].tolist(), (counts[0] / total, counts[1] / total))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every document, from its whole text.

    NULL and empty texts have no words and get the score of the bias alone;
    repeated rows get equal scores; an empty table gives an empty result.  A
    ``score`` column that is there already is replaced.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores(model, texts, known), pa.float64())], [*batch.schema.names, "score"])

    rows = docs.drop("score")
    return rows.mapInArrow(score, StructType([*rows.schema, StructField("score", DoubleType())]))
