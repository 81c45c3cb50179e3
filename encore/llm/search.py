"""Ranked search of all documents for many texts at once, with exact scores.

A document's score for an item sums, over the item's terms, what each term adds (its impact): rare
terms add more, repeats in the document add less each time, and long documents are held back. The
impacts of a document are folded into a sketch: every term belongs to one of a few columns, and a
column keeps its largest impact. Looking an item's terms up in the sketch gives a score that is never
too low, for a whole block of documents and items by one matrix product. Documents are then scored
exactly in descending order of these bounds, until no bound reaches the last place any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored

PLACES = 10
SKETCH_COLUMNS = 512
BLOCK_DOCS = 4096
BLOCK_ITEMS = 2048
BLOCK_CHARS = 4_000_000
# Letters and digits of ASCII and all other characters belong to terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order and with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


def impact(weight: np.ndarray, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What terms add to a score, from their weight, their number and the document's size factor."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * size))


def term_weight(docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, tf): a document's number of terms, and those of the vocabulary with counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = shared.value, len(shared.value) + 1
        for batch in batches:
            sizes, keys = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                found = terms(text.as_py())
                sizes[row] = len(found)
                ids = np.fromiter(map(known.get, found, repeat(width - 1)), np.int64, len(found))
                keys.append(ids[ids < width - 1] + row * width)
            keys, tf = np.unique(np.concatenate(keys), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * width).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % width, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, n long, term array<int>, tf array<int>")


def document_counts(index: DataFrame) -> DataFrame:
    """(term, docs): how many documents hold each term, added up inside tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            counts[:len(total)] += total
            total = counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    return index.select("term").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


class Ranking:
    """The best documents of each item so far, among the blocks of documents seen."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, docs: int, length: int, places: int):
        self.items = [np.unique(i, return_counts=True) for i in items]
        self.weights, self.docs, self.length, self.places = weights, docs, length, places
        self.columns = np.zeros((SKETCH_COLUMNS, len(items)))
        for at, (term, times) in enumerate(self.items):
            np.add.at(self.columns[:, at], term % SKETCH_COLUMNS, times)
        self.best = [np.zeros((2, 0), np.int64) for _ in items]  # scores and doc_ids, best first
        self.asked = np.zeros(len(weights), np.int64)

    def add(self, doc_ids: np.ndarray, n: np.ndarray, ends: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Rank a block of documents; ends tells where the terms of each one end."""
        size = 25 + 75 * n * self.docs // max(self.length, 1)
        row = np.repeat(np.arange(len(n)), np.diff(ends))
        adds = impact(self.weights[term], tf.astype(np.int64), size[row])
        sketch = np.zeros((len(n), SKETCH_COLUMNS))
        np.maximum.at(sketch.reshape(-1), row * SKETCH_COLUMNS + term % SKETCH_COLUMNS, adds)
        bounds = sketch @ self.columns  # sums stay far below 2**53, so doubles are exact
        for item in range(len(self.items)):
            self._rank(item, bounds[:, item], doc_ids, ends, term, adds)

    def _rank(self, item: int, bounds: np.ndarray, doc_ids, ends, term, adds) -> None:
        best = self.best[item]
        last = best[0, -1] if best.shape[1] == self.places else 1
        left = np.flatnonzero(bounds >= last)
        if not len(left):
            return
        left = left[np.argsort(-bounds[left], kind="stable")]
        asked, times = self.items[item]
        self.asked[asked] = times
        at, step = 0, 2 * self.places
        while at < len(left) and bounds[left[at]] >= last:
            rows = left[at:at + step]
            counts = ends[rows + 1] - ends[rows]
            starts = np.cumsum(counts) - counts
            where = np.arange(counts.sum()) + np.repeat(ends[rows] - starts, counts)
            # Every row has a term, as its bound is above zero.
            scores = np.add.reduceat(adds[where] * self.asked[term[where]], starts)
            best = np.concatenate([best, [scores, doc_ids[rows]]], axis=1)[:, np.r_[
                np.ones(best.shape[1], bool), scores >= last]]
            best = best[:, np.lexsort((best[1], -best[0]))][:, :self.places]
            last = best[0, -1] if best.shape[1] == self.places else 1
            at, step = at + step, step * 2
        self.best[item] = best
        self.asked[asked] = 0


def _ranked(index: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, docs: int,
            length: int, places: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        ranking = Ranking([i[1] for i in items], weights, docs, length, places)
        for whole in batches:
            for start in range(0, len(whole), BLOCK_DOCS):
                doc_ids, n, term, tf = whole.slice(start, BLOCK_DOCS).columns
                ends = np.concatenate([[0], np.cumsum(term.value_lengths().to_numpy())])
                ranking.add(doc_ids.to_numpy(), n.to_numpy(), ends, term.flatten().to_numpy(), tf.flatten().to_numpy())
        for number, ((item_id, _), best) in enumerate(zip(items, ranking.best)):
            found = best.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * found, pa.int32()), pa.array([item_id] * found, pa.int64()),
                 pa.array(best[1]), pa.array(best[0])], ["item", "item_id", "doc_id", "score"])

    found = index.mapInArrow(run, "item int, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= places).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """The best documents of each item: item_id, rank from 1, doc_id, score.

    docs has doc_id and text, items item_id and text; other columns are not read. Only scores above
    zero count, and of equal scores the smaller doc_id comes first. Null and empty texts match
    nothing. Rows of docs without doc_id are left out; equal rows of items are one item, and rows that
    differ are ranked apart. Items are taken in blocks of bounded size, each ranked in one pass.
    """
    asked = stored(items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct(), "items")
    count, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        numbered = [(r.item_id, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in terms(r.text.encode())],
                                         np.int64)) for r in rows]
        index = stored(postings(docs, vocabulary), "postings")
        total, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for r in document_counts(index).collect():  # no longer than the block's vocabulary
            weights[r.term] = term_weight(total, r.docs)
        found.append(_ranked(index, numbered, weights, total, length, places))
    return reduce(DataFrame.union, found)


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find where its text may have leaked from."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


__all__ = ["documents_for_items", "ranked_documents", "terms"]
