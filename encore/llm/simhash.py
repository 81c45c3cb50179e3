"""Near-duplicate groups from 64-bit SimHash fingerprints and pivot distance tables.

Two fingerprints are linked when they differ in few bits. Candidates are fingerprints that
agree on two of `max_bits + 2` bit blocks: with at most `max_bits` differing bits, at least two
blocks stay equal, so no link is missed. Among candidates, a table of Hamming distances to
reference fingerprints (pivots) discards pairs: by the triangle inequality two fingerprints
cannot be closer than their largest difference in any pivot distance. Survivors are compared bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import lower_words, read_table, stored
from encore.llm.components import connected_components, min_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 16
BLOCK_ROWS = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    parts = lower_words(text)
    if not parts:
        return 0
    if len(parts) < words:
        shingles = iter([b" ".join(parts)])
    else:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)),
                               np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of every pair out of max_bits + 2 blocks that together cover the 64 bits."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_rows(key: np.ndarray, bits: np.ndarray, max_bits: int, pivots: int) -> np.ndarray:
    """For rows sorted by key: the first row that each one is linked to, directly or not.

    Only rows of equal key are compared, all at one distance in the order at a time.
    """
    reference = np.random.default_rng(7).integers(0, 1 << 64, pivots, dtype=np.uint64)
    table = np.bitwise_count(bits[:, None] ^ reference[None, :]).astype(np.int8)
    n, step, label = len(key), 1, np.arange(len(key))
    left, found = np.arange(n - 1), []
    while len(left := left[left + step < n]) and len(left := left[key[left] == key[left + step]]):
        right = left + step
        near = label[left] != label[right]
        a, b = left[near], right[near]
        for at in range(0, pivots, 4):  # a few pivots discard most pairs
            keep = (np.abs(table[a, at:at + 4] - table[b, at:at + 4]) <= max_bits).all(axis=1)
            a, b = a[keep], b[keep]
        keep = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        if keep.any():
            found.append((a[keep], b[keep]))
            label = min_labels(n, *(np.concatenate(x) for x in zip(*found)))
            found = [(np.arange(n), label)]
        step += 1
    return label


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, other) links that connect all nodes whose bits differ in at most max_bits.

    nodes(node, bits) has distinct bits. A key shared by more than block_rows nodes is dealt out
    as pairs of blocks, so that every two of its nodes meet in some task of bounded size. Each
    task returns one link per row at most, whatever the number of close pairs.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("k"))
                     for i, m in enumerate(block_masks(max_bits))])
    rows = nodes.select("node", "bits", F.explode(keys).alias("key"))
    rows = rows.select("node", "bits", F.xxhash64("key.i", "key.k").alias("key"))
    counts = rows.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    rows = (rows.join(counts, "key").withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("node", "bits",
                    F.when(F.col("parts") == 1, F.col("key")).otherwise(
                        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            part = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            part = part if rest is None else np.concatenate([rest, part], axis=1)
            last = int(np.searchsorted(part[0], part[0][-1])) if part.shape[1] else 0
            rest = part[:, last:]  # the last key may go on in the next batch
            yield from links(part[:, :last])
        if rest is not None:
            yield from links(rest)

    def links(part: np.ndarray) -> Iterator[pa.RecordBatch]:
        if part.shape[1] > 1:
            label = close_rows(part[0], part[2].view(np.uint64), max_bits, pivots)
            at = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(part[1][at]), pa.array(part[1][label[at]])],
                                             ["node", "other"])

    return (rows.select("key", "node", "bits").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "node long, other long"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links. Null or empty texts have
    fingerprint zero and are linked like any other; repeated rows are all returned. A row without
    doc_id has a fingerprint and no component. Other columns of docs are not read.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(marked.where("doc_id is not null").groupBy("bits")
                   .agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(near_links(nodes, max_bits), "node", "other")
    named = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def first_of_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as copies. Rows without doc_id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), words, max_bits)
    kept = stored(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept")
    # Both sides grow with the corpus, so the join is a merge at every size.
    firsts = docs.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return firsts.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


__all__ = ["document_groups", "fingerprint", "first_of_groups", "near_duplicate_groups"]
