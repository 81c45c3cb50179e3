"""Document quality by weak supervision: heuristic rules vote, and their accuracies are learned.

Each rule votes good, bad or abstains. Without any labels, expectation-maximisation estimates how
often each rule is right for good and for bad documents, and a document's posterior probability
of being good replaces the usual demand that it pass every rule. The estimate needs only the number
of documents for each combination of votes, so it covers the whole corpus at a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_exclamations", "n_distinct", "n_marks"]

# Each rule: what it measures, up to which value it votes good, and from which value bad.
RULES = {
    "short": ("50 / greatest(n_words, 1)", 0.7, 1.0),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 5.5)", 2.0, 4.0),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.02, 0.1),
    "bare_marks": ("n_marks / greatest(n_words, 1)", 0.01, 0.05),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.25, 0.4),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.3, 0.5),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.1, 0.3),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", 0.05, 0.2),
    "few_words": ("1 - n_distinct / greatest(n_words, 1)", 0.6, 0.8),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a whole text.

    n_distinct adds up the distinct words of each stretch of 200, so that long texts compare with
    short ones.
    """
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 2:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        triples = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
        order = np.argsort(triples, kind="stable")
        same = triples[order[1:]] == triples[order[:-1]]
        if same.any():
            again = np.zeros(len(words), bool)
            hits = np.concatenate([order[1:][same], order[:-1][same]])
            for i in range(3):
                again[hits + i] = True
            repeated = int(again.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            len(data) - len(data.translate(None, CAPITALS)), text.count("!"),
            sum(len(set(words[i:i + 200])) for i in range(0, len(words), 200)),
            sum(len(w) < 4 and not w.strip(MARKS) for w in words))


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the MEASURES of every text; null and empty texts measure zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *MEASURES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


def votes(rules: dict[str, tuple[str, float, float]]) -> Column:
    """One character per rule: + for good, - for bad, 0 where it abstains."""
    return F.concat(*[F.when(F.expr(value) <= good, "+").when(F.expr(value) >= bad, "-").otherwise("0")
                      for value, good, bad in rules.values()])


def estimate(counts: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Probability of good quality for each combination of votes, by expectation-maximisation.

    counts has the columns votes and count. Bad documents are of several kinds, one led by each
    rule, since a text of symbols and one of repeated lines fail different rules. Votes are taken as
    independent given the kind. A few imagined documents of each kind keep the rates of rules that
    hardly ever vote from becoming extreme.
    """
    table = np.array([["+0-".index(v) for v in row] for row in counts["votes"]]).reshape(len(counts), -1)
    seen = np.eye(3)[table]  # combination, rule, vote
    weight = counts["count"].to_numpy(float)
    rules = table.shape[1]
    rates = np.tile([0.6, 0.2, 0.2], (rules + 1, rules, 1))  # kind, rule, vote; kind 0 is good
    rates[0] = 0.85, 0.12, 0.03
    rates[np.arange(rules) + 1, np.arange(rules)] = 0.05, 0.1, 0.85
    prior = np.array([0.8] + [0.2 / rules] * rules)
    trust = 20 * rates
    for _ in range(rounds):
        joint = np.log(prior)[:, None] + np.einsum("crv,krv->kc", seen, np.log(rates))
        posterior = np.exp(joint - joint.max(axis=0))
        posterior /= posterior.sum(axis=0)
        mass = posterior * weight
        rates = np.einsum("kc,crv->krv", mass, seen) + trust
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (mass.sum(axis=1) + 1) / (weight.sum() + rules + 1)
    return posterior[0]


def judge_quality(docs: DataFrame, threshold: float = 0.5,
                  rules: dict[str, tuple[str, float, float]] | None = None) -> DataFrame:
    """doc_id, MEASURES, votes, quality and kept for every row of docs.

    quality is the posterior probability of a good document. base_failed marks texts that are too
    short or mostly repeat themselves; those are never kept. Null and empty texts fail so.
    """
    rows = stored(with_measures(docs).withColumn("votes", votes(rules or RULES)), "quality-votes")
    counts = rows.groupBy("votes").count().toPandas().sort_values("votes")  # 3^rules rows at most
    if counts.empty:
        learned = docs.sparkSession.createDataFrame([], "_votes string, quality double")
    else:
        learned = docs.sparkSession.createDataFrame(
            list(zip(counts["votes"], map(float, estimate(counts)))), "_votes string, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.join(F.broadcast(learned), F.col("votes") == F.col("_votes"), "left").drop("_votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= threshold)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole documents table."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "votes", "quality")


__all__ = ["document_quality", "estimate", "judge_quality", "measure"]
