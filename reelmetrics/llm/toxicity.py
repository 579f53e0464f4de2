"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

Words, pairs of neighbours and pairs with one word between are hashed into a table of
weights.  The model is a logistic regression trained by follow-the-regularised-leader: each
feature has its own learning rate, and the L1 penalty leaves most weights at exactly zero, so
what is sent to the executors is small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.shared import Shared
from reelmetrics.llm.text import chunks, hash_words, mix

#: Labelled documents learnt from, and bits of a feature's hash.
SAMPLE, BITS = 10_000, 20
_PAIR, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the text each belongs to; repeats are still in."""
    words, of_text = hash_words(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(of_text))
    found, owners = [words], [owner]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap] * factor + words[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Weights of hashed features, most of them zero."""

    bias: float
    weights: np.ndarray

    def __reduce__(self):
        used = np.flatnonzero(self.weights)
        return _unpack, (self.bias, used.astype(np.int32), self.weights[used])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic.  A feature counts once a text."""
        sums = [np.empty(0)]
        for data, offsets in chunks(texts):
            found, owners = features(data, offsets)
            weighted = np.flatnonzero(self.weights[found])
            pairs = np.unique(owners[weighted] << BITS | found[weighted])
            sums.append(np.bincount(pairs >> BITS, self.weights[pairs & (1 << BITS) - 1], len(offsets) - 1))
        return 1 / (1 + np.exp(-self.bias - np.concatenate(sums)))


def _unpack(bias: float, used: np.ndarray, values: np.ndarray) -> ToxicityModel:
    weights = np.zeros(1 << BITS)
    weights[used] = values
    return ToxicityModel(bias, weights)


def train(texts: pa.Array, toxic: np.ndarray, rate=3.0, smooth=1.0, l1=6.0, l2=0.01, epochs=4) -> ToxicityModel:
    """FTRL-proximal logistic regression over the texts in their order."""
    examples = []
    for data, offsets in chunks(texts, 1 << 18):
        found, owners = features(data, offsets)
        pairs = np.unique(owners << BITS | found)
        starts = np.searchsorted(pairs, np.arange(1, len(offsets) - 1) << BITS)
        examples.extend(np.split(pairs & (1 << BITS) - 1, starts))
    # The last place is the bias, which is not penalised.
    gradients, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full((1 << BITS) + 1, l1)
    penalty[-1] = 0

    def weights(at):
        z = gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - penalty[at], 0) / ((smooth + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for example, label in zip(examples, toxic.tolist()):
            at = np.append(example, 1 << BITS)
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            before = squares[at]
            squares[at] = before + error**2
            gradients[at] += error - (np.sqrt(squares[at]) - np.sqrt(before)) / rate * now
    final = weights(slice(None))
    return ToxicityModel(float(final[-1]), final[:-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of ``sample`` labelled documents, chosen and ordered by a hash of their id.

    Rows without a label are ignored.  Without any labelled text nothing speaks against a text: all score nearly zero.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    # The sample's ids are bounded by ``sample``; its texts are joined to them where they lie.
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", "text").toArrow().sort_by("doc_id").combine_chunks()
    )
    if not rows.num_rows:
        return ToxicityModel(-30.0, np.zeros(1 << BITS))
    order = np.random.default_rng(0).permutation(rows.num_rows)
    rows = rows.take(order)
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def toxicity(documents: DataFrame, model: ToxicityModel):
    """A function from a text column to its toxicity, 0 to 1; a null text counts as empty."""
    shared = Shared(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document's whole text.

    Null and empty texts get the score of a text without known features.  Repeated rows are
    scored each; an empty table gives no rows.
    """
    return documents.select("doc_id", toxicity(documents, model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return documents.where(toxicity(documents, model)("text") < threshold)
