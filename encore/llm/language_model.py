"""Log-probability of documents under a small language model learned from the corpus.

A word's probability is a mixture of two: a causal self-attention model over subword ids, which
spells any word from its context, and the word's share of all training words. The attention model
starts from weights that fit a few documents and then learns in all tasks at once from every word of
all training documents. Words and subword ids are counted in all of them too. A base score from word counts alone is returned as well, to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.attention import AttentionModel
from encore.llm.common import WordCodes, held_out, lower_words, read_table, stored, tokenizer_path

MODEL_FILE = "piece_bpe_32k.model"
TRAINING_ROWS = 4000
STRETCH = 128  # words
BLOCK_IDS = 2_000_000  # held by a task that learns
ROUNDS = 3
ROUND_RATE = 0.002
COMMON_WORDS = 200_000
GROUP_WORDS = 200_000
WORD_SHARE = 0.5
KNOWN_WORDS = 400_000
END = -1  # stands for the end of a document among word codes


def word_counts(docs: DataFrame) -> DataFrame:
    """(code, n): how often each word occurs in docs; code -1 counts the documents' ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, parts, size = WordCodes(), [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = lower_words(text.as_py())
                parts.append(np.fromiter(chain(map(codes.__getitem__, words), [END & 0xFFFFFFFFFFFFFFFF]), np.uint64, len(words) + 1))
                size += len(words)
                if size >= 2_000_000:
                    yield counted()
                    parts, size = [], 0
        if parts:
            yield counted()

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words that occur oftener than any left out, `most` at most.

    Only the number of words of each count is put in order, which is a short table for any corpus, so
    no task sends its own most frequent words anywhere.
    """
    times = counts.groupBy("n").agg(F.count("*").alias("words"))
    fits = times.withColumn("so_far", F.sum("words").over(Window.orderBy(F.desc("n")))).where(F.col("so_far") <= most)
    least = fits.agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least).cast("long"))


class _Words:
    """Everything about words seen before, in arrays by slot; emptied when full."""

    def __init__(self, model: bytes, codes: np.ndarray, counts: np.ndarray):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.end = self.pieces.eos_id()
        self.common = codes, counts
        self.clear()

    def clear(self) -> None:
        self.slot: dict[bytes, int] = {}
        self.code, self.count = np.zeros(0, np.uint64), np.zeros(0)
        self.first, self.size, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, words: list[bytes]) -> None:
        """Add unseen words: their code, their count if common, else -1, and their subword ids."""
        found = self.pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        size = np.array([len(x) for x in found], np.int64)
        code = WordCodes()
        codes = np.fromiter((code[w] for w in words), np.uint64, len(words))
        known, counts = self.common
        at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
        count = np.where(known[at] == codes, counts[at], -1.0) if len(known) else np.full(len(words), -1.0)
        self.slot.update(zip(words, range(len(self.slot), len(self.slot) + len(words))))
        self.first = np.concatenate([self.first, len(self.ids) + size.cumsum() - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64)])
        self.code, self.count = np.concatenate([self.code, codes]), np.concatenate([self.count, count])

    def slots(self, texts: list[list[bytes]]) -> np.ndarray:
        new = set().union(*texts) - self.slot.keys()
        if len(self.slot) + len(new) > KNOWN_WORDS:
            self.clear()
            new = set().union(*texts)
        if new:
            self.learn(list(new))
        return np.fromiter(map(self.slot.__getitem__, chain.from_iterable(texts)), np.int64)


def _sequences(texts: list[list[bytes]], words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word, its texts' word counts, and ids with an end after each text, with their word."""
    slots, n = words.slots(texts), np.array([len(t) for t in texts])
    size = words.size[slots]
    ids = words.ids[np.repeat(words.first[slots] - (size.cumsum() - size), size) + np.arange(size.sum())]
    before = np.concatenate([[0], size.cumsum()])[n.cumsum()]
    word = np.insert(np.repeat(np.arange(len(slots)) + np.repeat(np.arange(len(texts)), n), size), before, n.cumsum() + np.arange(len(texts)))
    return slots, n, np.insert(ids, before, words.end), word


def training_ids(docs: DataFrame, model_file: str, share: int = 1) -> DataFrame:
    """Rows with the subword ids of a stretch of text, and rows with counts of all ids.

    All stretches are returned, or every `share`-th of each text. The counts cover whole texts.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(shared.value, np.zeros(0, np.uint64), np.zeros(0))
        counts = np.zeros(words.pieces.vocab_size(), np.int64)

        def row(stretches: pa.Array, counts: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([stretches, counts], ["ids", "counts"])

        def stretches(texts: list[list[bytes]]) -> pa.RecordBatch:
            _, n, ids, word = _sequences(texts, words)
            np.add(counts, np.bincount(ids, minlength=len(counts)), out=counts)
            # An end belongs to the stretch of the word before it; a text without words has no stretch.
            size = n + 1
            text, place = np.repeat(np.arange(len(n)), size), np.arange(size.sum()) - np.repeat(size.cumsum() - size, size)
            number = np.minimum(place, n[text] - 1) // STRETCH
            begin = np.flatnonzero((place == 0) | (np.diff(number, prepend=0) != 0))
            offsets = np.append(np.searchsorted(word, begin), len(ids)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            found = found.filter(pa.array((n[text[begin]] > 0) & (number[begin] % share == 0)))
            return row(found, pa.nulls(len(found), pa.list_(pa.int64())))

        for batch in batches:
            texts, size = [], 0
            for text in batch.column(0):
                texts.append(lower_words(text.as_py()))
                size += len(texts[-1])
                if size >= GROUP_WORDS:
                    yield stretches(texts)
                    texts, size = [], 0
            if texts:
                yield stretches(texts)
        yield row(pa.nulls(1, pa.list_(pa.int32())), pa.array([counts], pa.list_(pa.int64())))

    return docs.select("text").mapInArrow(run, "ids array<int>, counts array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The ids of all rows in order, about BLOCK_IDS at a time."""
    parts, size = [], 0
    for batch in batches:
        parts.append(batch.column(0).flatten().to_numpy())
        size += len(parts[-1])
        if size >= BLOCK_IDS:
            yield np.concatenate(parts)
            parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def learn_from_all(model: AttentionModel, stretches: DataFrame, rounds: int = ROUNDS, rate: float = ROUND_RATE) -> None:
    """Let the model go on learning from (ids), a part of the rows in each round.

    In a round every task starts from the same weights and learns from its own rows. The new weights are
    the tasks' mean by number of windows; Spark works it out, so only one set of weights is collected.
    """
    for turn in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], speed: float = rate / 2 ** turn) -> Iterator[pa.RecordBatch]:
            own, weights, windows = copy(model), np.zeros(0), 0
            for ids in _blocks(batches):
                weights, learned = own.learned(ids, speed)
                own.use(weights)
                windows += learned
            if windows:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights.astype(float) * windows),
                                                  pa.array(np.full(len(weights), windows))], ["place", "total", "windows"])

        chosen = stretches.where(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == turn)
        mean = (chosen.mapInArrow(run, "place int, total double, windows long").groupBy("place")
                .agg((F.sum("total") / F.sum("windows")).alias("weight")).toPandas().sort_values("place"))
        if len(mean):
            model.use(mean["weight"].to_numpy())


def train(docs: DataFrame, model_file: str, rows: int = TRAINING_ROWS) -> AttentionModel:
    """Train the attention model: first on at most `rows` different texts, chosen by a hash, then on all texts."""
    from sentencepiece import SentencePieceProcessor

    encoded = stored(training_ids(docs, model_file), "training-ids")
    counted = (encoded.where("counts is not null").select(F.posexplode("counts").alias("id", "n"))
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    texts = docs.select("text").where("text is not null and text <> ''")
    order = F.xxhash64("text")
    last = texts.select(order.alias("h")).distinct().orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    sample = texts.where(order <= last).distinct().toPandas()["text"].sort_values()
    pieces = SentencePieceProcessor(model_file=model_file)
    plain = [b" ".join(lower_words(t)).decode("utf-8", "replace") for t in sample]
    begins = np.array([i == pieces.eos_id() or pieces.id_to_piece(i).startswith("\u2581") for i in range(pieces.vocab_size())])
    counts = np.bincount(counted["id"].to_numpy(np.int64), counted["n"].to_numpy(float), pieces.vocab_size())
    model = AttentionModel([np.array([*x, pieces.eos_id()]) for x in pieces.encode(plain, num_threads=1)],
                           pieces.vocab_size(), pieces.eos_id(), begins=begins, counts=counts)
    learn_from_all(model, encoded.where("ids is not null").select("ids"))
    return model


def score_texts(docs: DataFrame, learn_from: Column, model_file: str, common: int = COMMON_WORDS,
                word_share: float = WORD_SHARE) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    Tokens are lower-cased words and one end per text. base_score adds the log10 of each token's
    smoothed share of the training tokens; n_known counts tokens that occur there. score is the
    log10 probability of the text under the model. Null and empty texts consist of their end.
    Repeated rows are each scored.

    Counts of the `common` most frequent words go to all tasks; the other words of a document
    are looked up by a join, so no word is left out and no table grows on a worker.
    """
    training = docs.where(learn_from)
    model = train(training, model_file)
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, common).toPandas()
    codes = top["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    ends = int(top.loc[top["code"] == END, "n"].sum()) or (counts.where(F.col("code") == END).agg(F.sum("n")).first()[0] or 0)
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(
            {"pieces": file.read(), "codes": codes[order], "counts": top["n"].to_numpy(float)[order]})
    smoothing = float(np.log10(total + 0.5 * (distinct + 1)))
    # Without a word share, the logarithm is used as it is: long words have powers too small for a float.
    only_spelled = float(np.log10(1 - word_share))
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "codes", "spelled"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = shared.value  # stays with the worker, and so do the words it knows
        if "words" not in keep:
            keep["words"] = _Words(keep["pieces"], keep["codes"], keep["counts"])
        words, row = keep["words"], TaskContext.get().partitionId() << 33

        def scored(doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
            slots, n, ids, word = _sequences(texts, words)
            lengths = np.diff(np.concatenate([[0], np.flatnonzero(np.insert(np.zeros(len(slots), bool), n.cumsum(), True)[word]) + 1]))
            spelled = model.word_log_probabilities(ids, lengths, word) / np.log(10)
            last = n.cumsum() + np.arange(len(n))
            is_end = np.zeros(len(spelled), bool)
            is_end[last] = True
            count = np.full(len(spelled), float(ends))
            count[~is_end] = words.count[slots]
            text, common = np.repeat(np.arange(len(n)), n + 1), count >= 0
            share = word_share * np.maximum(count, 0) / max(total, 1)
            mixed = spelled + only_spelled
            seen = share > 0
            mixed[seen] = np.log10(share[seen] + (1 - word_share) * 10 ** spelled[seen])
            base = np.log10(np.maximum(count, 0) + 0.5) - smoothing
            sums = [np.bincount(text[common], x[common], len(n)) for x in (count > 0, base, mixed)]
            rare = np.flatnonzero(~common)
            offsets = pa.array(np.searchsorted(text[rare], np.arange(len(n) + 1)).astype(np.int32))
            code = np.zeros(len(spelled), np.uint64)
            code[~is_end] = words.code[slots]
            return pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(n))), pa.array(doc_ids, pa.int64()), pa.array(n + 1),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                 pa.ListArray.from_arrays(offsets, pa.array(code[rare].view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(spelled[rare]))], names)

        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(lower_words(text.as_py()))
                size += len(texts[-1])
                if size >= GROUP_WORDS:
                    yield scored(doc_ids, texts)
                    row += len(texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield scored(doc_ids, texts)
                row += len(texts)

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base double, score double, "
             "codes array<long>, spelled array<double>"), "scored-texts")
    n = F.coalesce("n", F.lit(0))
    share = word_share * n / max(total, 1)
    mixed = F.log10(share + (1 - word_share) * F.pow(F.lit(10.0), "spelled"))
    rare = rows.select("row", F.explode(F.arrays_zip("codes", "spelled")).alias("w")).select("row", F.col("w.codes").alias("code"), "w.spelled")
    rare = rare.join(counts, "code", "left").groupBy("row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(n + 0.5) - smoothing).alias("_base"),
        F.sum(F.when(share > 0, mixed).otherwise(F.col("spelled") + only_spelled)).alias("_score"))
    rest = {c: F.coalesce(c, F.lit(0)) for c in ("_known", "_base", "_score")}
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + rest["_known"]).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + rest["_base"]).alias("base_score"), (F.col("score") + rest["_score"]).alias("score"))


def document_scores(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    held = held_out("doc_id", 1)
    scores = score_texts(read_table(spark, root, "documents"), ~held, tokenizer_path(MODEL_FILE, folder))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


__all__ = ["document_scores", "learn_from_all", "score_texts", "train", "training_ids", "word_counts"]
