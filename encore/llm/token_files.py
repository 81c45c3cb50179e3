"""Token ids of a corpus in compact binary files, in patched frame-of-reference blocks.

A file is a series of segments, each followed by a line feed. Numbers are little-endian.

    header      "TIDS", then as unsigned 32-bit: bytes in the segment, file part, number of the
                segment in the part, documents, ids, blocks
    documents   doc_id (signed 64-bit) of each, then ids of each (unsigned 32-bit)
    index       start of each block in the data, in bytes, and the data's length (unsigned 32-bit)
    data        per block of 256 ids: smallest id (unsigned 32-bit), bits per id, number of
                exceptions (a byte each), the packed differences to the smallest id, positions of the
                exceptions (a byte each) and their differences (unsigned 32-bit)

The width fits nine tenths of a block's differences; larger ones are exceptions. Any block can be
read by its start alone. Parts hold ascending ranges of doc_id, and each document ends with an end
id. Spark writes the files, so they may lie in any store it knows, and appear once they are whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.llm.common import read_table, stored, tokenizer_path
from encore.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 256
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 16
GROUP_CHARS = 1_000_000
KNOWN_WORDS = 1_000_000
JOINED = 500
MAGIC = b"TIDS"
HEADER = 28
# Stretches of a text that the tokenizer encodes apart: contractions, words or numbers and marks with
# the space before them, white space.
STRETCH = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W_]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
# Characters that Python takes for white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block starts, with the total length at the end, and the data of the blocks."""
    count = -(-len(ids) // BLOCK)
    full = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK - len(ids))]).astype(np.uint32).reshape(count, BLOCK)
    low = full.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = full - low[:, None]
    common = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10] if count else low
    width = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    over = rest >> width[:, None].astype(np.uint32) > 0
    parts: list[bytes] = [b""] * count
    # Exceptions of all blocks one after the other; those of a block lie between two entries of `cuts`.
    row, place = np.nonzero(over)
    places, values = place.astype(np.uint8).tobytes(), rest[row, place].astype("<u4").tobytes()
    found = np.bincount(row, minlength=count)
    cuts = np.concatenate([[0], found.cumsum()]).tolist()
    heads = np.column_stack([low.astype("<u4").view(np.uint8).reshape(count, 4), width, found.astype(np.uint8)]).tobytes()
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        cells = np.where(over[rows], 0, rest[rows]).astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4)
        flat = np.unpackbits(cells, axis=2, count=int(bits) or None, bitorder="little") if bits else cells[:, :, :0]
        data, size = np.packbits(flat.reshape(len(rows), -1), axis=1, bitorder="little").tobytes(), BLOCK // 8 * int(bits)
        for n, i in enumerate(rows.tolist()):
            a, b = cuts[i], cuts[i + 1]
            parts[i] = heads[6 * i:6 * i + 6] + data[n * size:(n + 1) * size] + places[a:b] + values[4 * a:4 * b]
    return np.cumsum([0] + [len(p) for p in parts]), b"".join(parts)


def unpack(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first count ids of the blocks that begin at starts; the last entry is their end."""
    raw, begins = np.frombuffer(data, np.uint8), starts[:-1].astype(np.int64)
    out = np.zeros((len(begins), BLOCK), np.uint32)
    width = raw[begins + 4] if len(begins) else raw[:0]
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        if bits:
            packed = raw[begins[rows, None] + 6 + np.arange(BLOCK // 8 * int(bits))]
            flat = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, int(bits))
            wide = np.zeros((len(rows), BLOCK, 4), np.uint8)
            wide[:, :, :-(-int(bits) // 8)] = np.packbits(flat, axis=2, bitorder="little")
            out[rows] = wide.view("<u4")[:, :, 0]
    if len(begins):
        n = raw[begins + 5].astype(np.int64)
        row = np.repeat(np.arange(len(begins)), n)
        nth = np.arange(len(row)) - np.repeat(n.cumsum() - n, n)
        at = (begins + 6 + BLOCK // 8 * width.astype(np.int64))[row]
        out[row, raw[at + nth]] = raw[(at + n[row] + 4 * nth)[:, None] + np.arange(4)].view("<u4")[:, 0]
    low = raw[begins[:, None] + np.arange(4)].view("<u4") if len(begins) else out
    return (out + low).reshape(-1)[:count]


def segment(part: int, number: int, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    starts, data = pack(ids)
    tables = (np.array(doc_ids, "<i8").tobytes() + np.array(lengths, "<u4").tobytes()
              + starts.astype("<u4").tobytes())
    head = np.array([HEADER + len(tables) + len(data), part, number, len(doc_ids), len(ids), len(starts) - 1], "<u4")
    return MAGIC + head.tobytes() + tables + data


def segments(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(part, number, doc_ids, lengths, ids) of each segment in a file."""
    at = 0
    while at < len(content):
        if content[at:at + 4] != MAGIC:
            raise ValueError(f"no segment begins at byte {at}")
        size, part, number, docs, ids, blocks = np.frombuffer(content, "<u4", 6, at + 4).tolist()
        tables = at + HEADER
        doc_ids = np.frombuffer(content, "<i8", docs, tables)
        lengths = np.frombuffer(content, "<u4", docs, tables + 8 * docs)
        starts = np.frombuffer(content, "<u4", blocks + 1, tables + 12 * docs)
        data = tables + 12 * docs + 4 * (blocks + 1)
        yield part, number, doc_ids, lengths, unpack(content[data:at + size], starts, ids)
        at += size + 1


class StretchEncoder:
    """Encodes texts stretch by stretch, and remembers common stretches, a bounded number of them.

    New stretches are joined by line feeds and encoded together, since a line feed is always a stretch
    and an id of its own between two others that are no white space.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bool:
        """Whether a text has an added token, such as an end mark, or an odd separator: it is not cut then."""
        return any(token in text for token in self.added) or SEPARATORS.search(text) is not None

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def learn(self, stretches: set[str]) -> None:
        for stretch in filter(str.isspace, stretches):
            self.known[stretch] = self.ids(stretch)
        joined = list(filterfalse(str.isspace, stretches))
        groups = [joined[at:at + JOINED] for at in range(0, len(joined), JOINED)]
        texts = ["\n".join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self.line), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for stretch, end in zip(group, ends.tolist(), strict=True):
                self.known[stretch] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes."""
        cut = [None if self.whole(t) else STRETCH.findall(t) for t in texts]
        distinct = set(chain.from_iterable(filter(None, cut)))
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.known.clear()
        new = distinct.difference(self.known)
        self.learn(new)
        ids = [self.ids(t) if c is None else b"".join(map(self.known.__getitem__, c)) for t, c in zip(texts, cut)]
        for stretch in new:
            if len(stretch) > 64:
                del self.known[stretch]
        return ids


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to a new folder in ascending doc_id order.

    Null texts are empty and consist of the end id. Rows without doc_id are left out; rows that
    repeat one are written one after the other. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = shared.value  # stays with the worker, so its next task knows the common words
        if "encoder" not in keep:
            keep["encoder"] = StretchEncoder(keep["vocabulary"])
        part, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], np.uint32).tobytes()
        doc_ids, lengths, data = [], [], []
        texts, size = [], 0

        def encode() -> None:
            for ids in keep["encoder"].encode(texts):
                data.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
            texts.clear()

        def flush() -> pa.RecordBatch:
            found = segment(part, number, doc_ids, lengths, np.frombuffer(b"".join(data), np.uint32))
            doc_ids.clear(), lengths.clear(), data.clear()
            return pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], ["segment"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= GROUP_CHARS:
                    encode()
                    size = 0
                    if sum(lengths) >= SEGMENT_IDS:
                        yield flush()
                        number += 1
        if doc_ids:
            encode()
            yield flush()

    rows = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "segment binary"))
    # The text writer puts bytes as they are, with a line feed after each row.
    (rows.select(F.col("segment").cast("string")).write
     .option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(part, number, place, doc_id, n_tokens, ids_crc32) and, if asked, ids, of each document."""
    schema = "part long, number long, place int, doc_id long, n_tokens long, ids_crc32 long"
    names = [column.split()[0] for column in schema.split(", ")] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for part, number, doc_ids, lengths, ids in segments(content.as_py()):
                    ends = np.concatenate([[0], lengths.cumsum(dtype=np.int64)])
                    data, cuts = memoryview(ids.astype("<u4").tobytes()), (4 * ends).tolist()
                    sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
                    n = len(doc_ids)
                    columns = [np.full(n, part), np.full(n, number), np.arange(n, dtype=np.int32),
                               doc_ids, lengths.astype(np.int64), np.array(sums, np.int64)]
                    columns = [pa.array(c) for c in columns]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add `start`: the ids of all documents before each one, over all parts."""
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before.partitionBy("part").orderBy("number")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("_part"))
    sizes = sizes.select("part", "number", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("_segment"))
    along = before.partitionBy("part", "number").orderBy("place")
    return (rows.withColumn("_place", F.coalesce(F.sum("n_tokens").over(along), F.lit(0)))
            .join(sizes, ["part", "number"]).join(parts, "part")
            .withColumn("start", F.col("_part") + F.col("_segment") + F.col("_place"))
            .drop("_part", "_segment", "_place"))


def document_token_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, and describe each document as read from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(VOCABULARY, folder))
    rows = stored(read_token_files(spark, path, with_ids=False), "token-digests")
    return with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


__all__ = ["document_token_files", "pack", "read_token_files", "segments", "unpack", "with_starts", "write_token_files"]
