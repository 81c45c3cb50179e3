"""Toxicity of documents by multiple-instance learning over their sentences.

Labels exist for documents only, while an insult sits in one sentence. Each sentence gets a
probability from a logistic model of its words; a document is toxic if any sentence is, so its
probability is the noisy-or of theirs. The model is fitted to document labels through that
noisy-or, with a leak that absorbs labels no sentence explains, and then names the sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import held_out, read_table

SENTENCE_END = re.compile(r"[.!?\n]+")
EDGE = ",;:\"'()[]{}<>|*_-«»¿¡“”’"
TRAINING_ROWS = 8000
FEATURES = 4096
CACHED_WORDS = 200_000
LEAST_CHANCE = 0.1


def word_features(word: str) -> list[str]:
    """The whole word and its beginnings of 4 to 8 letters, which catch inflected forms."""
    word = word.strip(EDGE)
    return [f"{word}$"] + [word[:n] for n in range(4, min(8, len(word)) + 1)] if word else []


@dataclass
class ToxicityModel:
    """Weights of word features, and the log-odds of a sentence without any of them."""

    weights: dict[str, float]
    bias: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


class _WordWeights(dict):
    """Weights of words seen before; emptied when full, so its size is bounded."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        weight = self.model.word_weight(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = weight
        return weight


def _logistic(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _choose_features(texts: list[str], toxic: np.ndarray, most: int) -> dict[str, int]:
    """Features whose document counts differ most between the labels, by the G statistic."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic):
        seen[bool(label)].update({f for w in set(text.lower().replace("\n", " ").split())
                                  for f in word_features(w.strip(".!?"))})
    share = toxic.mean()

    def gain(feature: str) -> float:
        a, b = seen[True][feature], seen[False][feature]
        return (a * np.log(max(a, 1e-9) / ((a + b) * share))
                + b * np.log(max(b, 1e-9) / ((a + b) * (1 - share))))

    often = [f for f, n in seen[True].items() if n >= 4]
    return {f: i for i, f in enumerate(sorted(often, key=lambda f: (-gain(f), f))[:most])}


def fit(texts: list[str], toxic: Iterable[int], most_features: int = FEATURES,
        rounds: int = 300) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood."""
    y = np.asarray(list(toxic), bool)
    if not y.any() or y.all():
        return ToxicityModel({}, 20.0 if len(y) and y.all() else -20.0)
    index = _choose_features(texts, y, most_features)
    feature, row, doc = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text.lower()):
            if words := sentence.split():
                ids = [index[f] for w in words for f in word_features(w) if f in index]
                feature += ids
                row += [len(doc)] * len(ids)
                doc.append(d)
    feature, row, doc = (np.asarray(x, np.int64) for x in (feature, row, doc))
    weights, moment, speed = np.zeros(len(index) + 2), 0.0, 0.0
    weights[-2:] = -6.0, -3.0  # of a sentence without features, and of the leak
    for step in range(1, rounds + 1):
        z = weights[-2] + np.bincount(row, weights[feature], len(doc))
        p, leak = _logistic(z), _logistic(weights[-1])
        clean = np.bincount(doc, np.logaddexp(0, z), len(y)) - np.log1p(-leak)
        # Derivative of the loss by -log P(clean): 1 for clean documents, else -P(clean)/P(toxic).
        outer = np.where(y, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        by_z = outer[doc] * p
        slope = np.concatenate([np.bincount(feature, by_z[row], len(index)), [by_z.sum(), outer.sum() * leak]])
        slope[:-2] += 0.05 * weights[:-2]
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        weights -= 0.1 * moment / (1 - 0.9 ** step) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel({f: float(weights[i]) for f, i in index.items()}, float(weights[-2]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents, chosen by a hash of their text.

    Rows without text or label are left out, and a text that occurs often counts once.
    """
    labels = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
    chosen = (hashed.join(labels, F.col("doc_id") == F.col("_id"))
              .groupBy("h").agg(F.max("toxic").alias("toxic"), F.min("_id").alias("_id")).orderBy("h").limit(rows))
    # Only numbers are joined and sorted; the few chosen ids then fetch their texts.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic")
              .where("text is not null").distinct().toPandas())
    sample = sample.sort_values("text")
    return fit(list(sample["text"]), sample["toxic"] > 0)


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add a column `name` to docs: a struct of score, predicted and offending.

    score is the probability that any sentence is toxic, predicted is 1 from 0.5 on, and offending
    lists the sentences that are toxic by themselves, each with its start and length in characters
    and its own score. Sentences that are toxic with a chance below LEAST_CHANCE do not count, so that a
    long text is not toxic for its length. Null and empty texts have no sentence and score 0.
    Repeated rows are each scored; a column of docs with this name is replaced.
    """

    least = np.log(LEAST_CHANCE / (1 - LEAST_CHANCE))

    def score(text: str | None, weight_of) -> tuple[float, list[dict]]:
        if not text:
            return 0.0, []
        odds = np.array([sum(map(weight_of, s.lower().split())) for s in SENTENCE_END.split(text)], np.float64)
        odds += model.bias
        found = []
        if odds.max() >= 0:
            ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text)]
            starts = [0] + [end for _, end in ends]
            ends.append((len(text), 0))
            found = [{"start": starts[i], "length": ends[i][0] - starts[i],
                      "score": float(_logistic(odds[i]))} for i in np.flatnonzero(odds >= 0)]
        return float(-np.expm1(-np.logaddexp(0, odds[odds >= least]).sum())), found

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_of = _WordWeights(model).__getitem__
        sentences = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        for batch in texts:
            rows = [score(t.as_py(), weight_of) for t in batch]
            scores = np.array([r[0] for r in rows], np.float64)
            yield pa.StructArray.from_arrays(
                [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array([r[1] for r in rows], sentences)], ["score", "predicted", "offending"])

    scored = F.arrow_udf(run, "score double, predicted int, "
                              "offending array<struct<start: int, length: int, score: double>>")
    return docs.withColumn(name, scored("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = fit_on_labels(docs.where(~held_out("doc_id", 0)), read_table(spark, root, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 0).alias("held_out"), "toxicity.*")


__all__ = ["ToxicityModel", "document_toxicity", "fit", "fit_on_labels", "with_toxicity"]
