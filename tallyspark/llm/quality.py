"""Text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's own vector adds up the index
vectors of the words around it in the training texts, so words used alike get
similar vectors. A document is the mean of its words' vectors. A network with one
hidden layer turns it into a probability, which a temperature calibrates.

The classifier is fitted on a bounded sample of labelled texts. Scoring reads
whole texts of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Words share this many vectors by hash; each has this many dimensions, of which an index vector uses six.
WORDS = 1 << 14
SIZE = 48
#: Labelled texts that the classifier is fitted on, at most.
SAMPLE = 10_000

_PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class _Slots(dict):
    """The vector number of each word."""

    def __missing__(self, word: str) -> int:
        found = self[word] = crc32(word.encode("utf-8", "replace")) % WORDS
        return found


def _words(text: str, slots: _Slots) -> np.ndarray:
    """Vector numbers of a text's runs of letters, of digits and of signs."""
    if len(slots) > 500_000:
        slots.clear()
    parts = _PARTS.findall(text)
    return np.fromiter(map(slots.__getitem__, parts), np.int32, len(parts))


def index_vectors(seed: int = 7) -> np.ndarray:
    """A random vector of three ones and three minus ones for each word."""
    rng = np.random.default_rng(seed)
    places = np.argsort(rng.random((WORDS, SIZE)), 1)[:, :6]
    out = np.zeros((WORDS, SIZE), np.float32)
    np.put_along_axis(out, places, np.array([1, 1, 1, -1, -1, -1], np.float32), 1)
    return out


def _pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of a text, with its length (which grows as words repeat) and the text's share of distinct words."""
    if not len(words):
        return np.zeros(SIZE + 2, np.float32)
    total = np.zeros(SIZE, np.float64)
    for at in range(0, len(words), 100_000):
        total += vectors[words[at : at + 100_000]].sum(0)
    mean = total / len(words)
    return np.append(mean, [np.sqrt((mean**2).sum()), len(np.unique(words)) / len(words) ** 0.8]).astype(np.float32)


@dataclass
class Classifier:
    """Word vectors, network weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        hidden, bias, out, last = self.weights
        return np.maximum((pooled - self.centre) / self.spread @ hidden + bias, 0) @ out + last

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -50, 50)))


def _word_vectors(texts: DataFrame) -> np.ndarray:
    """Add up the index vectors of the two words on either side of each word, over all given texts."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, slots, total = index_vectors(), _Slots(), np.zeros((WORDS, SIZE), np.float32)
        for batch in batches:
            for text in batch["text"]:
                words = _words(text or "", slots)
                for gap in (1, 2):
                    np.add.at(total, words[gap:], index[words[:-gap]])
                    np.add.at(total, words[:-gap], index[words[gap:]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = index_vectors()
    for row in texts.select("text").coalesce(8).mapInPandas(add, "total binary").toLocalIterator():  # at most 8 rows of 3 MB
        total += np.frombuffer(row["total"], np.float32).reshape(WORDS, SIZE)
    return total / np.maximum(np.sqrt((total**2).sum(1, keepdims=True)), 1e-6)


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> tuple[np.ndarray, ...]:
    """Weights of a network with one hidden layer, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            own = np.maximum(x[some] @ weights[0] + weights[1], 0)
            wrong = (1 / (1 + np.exp(-np.clip(own @ weights[2] + weights[3], -50, 50))) - y[some]) / len(some)
            back = np.outer(wrong, weights[2]) * (own > 0)
            slopes = [x[some].T @ back + 1e-4 * weights[0], back.sum(0), own.T @ wrong, wrong.sum(keepdims=True)]
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(weights)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Classifier:
    """Fit the classifier on at most ``sample`` labelled texts, picked by a hash of their key.

    ``label`` is 1 for good texts and 0 for bad ones; rows without a label or
    a key don't take part. Of several texts with one key, the first in order counts. One text in six is set aside to set the temperature.
    Without both good and bad texts there is nothing to tell apart, and every text
    scores 1, so that none is rejected.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    chosen = chosen.dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(sample)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    texts = stored(texts.groupBy("key", "label").agg(F.min("text").alias("text")))
    vectors = _word_vectors(texts)
    rows = _with_pooled(texts, vectors).select("key", "label", "pooled").toPandas().sort_values("key")  # at most `sample` rows
    if rows["label"].nunique() < 2:
        nothing = (np.zeros((SIZE + 2, 1)), np.zeros(1), np.zeros(1), np.full(1, 50.0))
        return Classifier(vectors, np.zeros(SIZE + 2), np.ones(SIZE + 2), nothing)
    x, y = np.array(rows["pooled"].tolist()), rows["label"].to_numpy()
    centre, spread = x.mean(0), x.std(0) + 1e-6
    aside = np.arange(len(x)) % 6 == 5
    model = Classifier(vectors, centre, spread, _train((x[~aside] - centre) / spread, y[~aside]))
    logits, truth = model.logits(x[aside]), y[aside]
    steps = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in steps]
    model.temperature = float(steps[int(np.argmin(losses))]) if len(truth) else 1.0
    return model


def _with_pooled(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    @F.pandas_udf("array<float>")
    def pool(column: pd.Series) -> pd.Series:
        slots = _Slots()
        return pd.Series([_pooled(_words(text or "", slots), vectors) for text in column])

    return texts.withColumn("pooled", pool("text"))


def with_quality(docs: DataFrame, model: Classifier, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1. A null text counts as empty and is scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    slots = _Slots()

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(known.scores(np.array([_pooled(_words(own or "", slots), known.vectors) for own in column]))) if len(column) else pd.Series([], dtype="float64")

    return docs.withColumn(to, score(F.col(text)))
