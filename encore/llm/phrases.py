"""Phrases whose words occur together far more often than apart, per language.

Every word of a text opens one window: itself and up to three words after it, padded where a piece of
the text ends. Only these longest windows are counted. ROLLUP over the window's columns then adds
them up to all shorter phrases, since a phrase occurs once for each window that begins with it.

Most pairs of neighbouring words are too rare for any phrase, and so are most runs of three words, so
windows are padded from such a pair or run on as well. Both are told by hashes counted beforehand: two
may share a hash, which keeps a rare one but never loses a common one, so counts of phrases stay exact.

Windows with the same first two words meet in one task, which adds them up and cuts off the third and
fourth word where they are too rare. So each window is moved once, and ROLLUP gets few rows. Windows of
very common pairs are dealt out by their third word as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import read_table, stored

LONGEST = 4
LEAST = 30
ABSORBED = 80
LISTED = 2000
PLACES = [f"w{i}" for i in range(1, LONGEST + 1)]
# Ends of pieces become a byte that UTF-8 never uses; tabs and spaces separate words.
END = b"\xff"
WORD_BYTES = bytes(0xFF if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()
CHUNK_WORDS = 2_000_000
# Steps that need many times the room of a chunk's words work on a part of them at a time.
PART_WORDS = 250_000
SHARDS = 1 << 12
SHARD_BITS = 1 << 15
# A pair counts as crowded from this many hashes on; one with fewer occurs less than 64 times as often.
CROWDED = 2000


class Chunk:
    """Words of some documents as numbers, with an end after each piece."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.words: list[np.ndarray] = []
        self.langs: list[tuple[str, int]] = []
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        found = text.translate(WORD_BYTES).replace(END, b" \xff ").split()
        found.append(END)
        numbers = self.numbers
        self.words.append(np.fromiter([numbers.setdefault(w, len(numbers)) for w in found], np.int32, len(found)))
        self.langs.append((lang, len(found)))
        self.size += len(found)

    def flat(self) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Word numbers, the language's number of each, and the languages."""
        names = sorted({lang for lang, _ in self.langs})
        of = {name: i for i, name in enumerate(names)}
        langs = np.repeat([of[lang] for lang, _ in self.langs], [n for _, n in self.langs]).astype(np.int32)
        return np.concatenate(self.words), langs, names

    def pairs(self) -> np.ndarray:
        """Hash of each word with the next one and the language, 0 where a piece ends between them."""
        words, langs, names = self.flat()
        codes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        seeds = np.fromiter((xxhash.xxh64_intdigest(name.encode()) for name in names), np.uint64, len(names))
        result = np.empty(len(words) - 1, np.uint64)
        for lo in range(0, len(result), PART_WORDS):
            first, second = words[:-1][lo:lo + PART_WORDS], words[1:][lo:lo + PART_WORDS]
            mixed = (codes[first] ^ seeds[langs[:-1][lo:lo + PART_WORDS]]) * np.uint64(0x9E3779B97F4A7C15) + codes[second]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            result[lo:lo + PART_WORDS] = np.where((first > 0) & (second > 0), mixed | np.uint64(1), 0)
        return result


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Chunks of about CHUNK_WORDS words from batches of (lang, text)."""
    chunk = Chunk()
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            chunk.add(lang.as_py(), text.as_py())
            if chunk.size >= CHUNK_WORDS:
                yield chunk
                chunk = Chunk()
    if chunk.size:
        yield chunk


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    found = np.empty(len(hashes), bool)
    for lo in range(0, len(hashes), PART_WORDS):
        part = hashes[lo:lo + PART_WORDS]
        place = (part >> np.uint64(52)) * np.uint64(SHARD_BITS) + (part >> np.uint64(20)) % np.uint64(SHARD_BITS)
        found[lo:lo + PART_WORDS] = bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1 > 0
    return found


def triples(pairs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hash of each pair of words with the next pair, 0 unless both are common."""
    common = common & (pairs > 0)
    result = np.zeros(max(len(pairs) - 1, 0), np.uint64)
    for lo in range(0, len(result), PART_WORDS):
        first, second = pairs[:-1][lo:lo + PART_WORDS], pairs[1:][lo:lo + PART_WORDS]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        both = common[:-1][lo:lo + PART_WORDS] & common[1:][lo:lo + PART_WORDS]
        result[lo:lo + PART_WORDS] = np.where(both, mixed | np.uint64(1), 0)
    return result


def common_hashes(texts: DataFrame, least: int, hashed: Callable[[Chunk], np.ndarray]) -> np.ndarray:
    """Two rows of bits, one bit per hash: those that may occur `least` times, and crowded ones.

    Tasks count the hashes of a chunk, but for 0, and deal them out to shards, each hash as often as it
    occurred there, or `least` times and once more for every 64 occurrences. Each row of the result has a
    fixed size of SHARDS * SHARD_BITS bits.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found, times = np.unique(hashed(chunk), return_counts=True)
            found, times = found[found > 0], np.minimum(times, least + times // 64)[found > 0]
            hashes = np.repeat(found, times)  # ascending, so shards follow one another
            shards = (hashes >> np.uint64(52)).astype(np.int32)
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            low = (hashes >> np.uint64(20)).astype(np.uint32).view(np.int32)
            ends = pa.array(np.append(starts, len(low)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(shards[starts]), pa.ListArray.from_arrays(ends, pa.array(low))],
                                             ["shard", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            for number, hashes in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != shard and parts:
                    yield bits(shard, parts)
                    parts = []
                shard = number
                parts.append(hashes.values.to_numpy().view(np.uint32))
        if parts:
            yield bits(shard, parts)

    def bits(shard: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(parts), return_counts=True)
        marks = np.zeros((2, SHARD_BITS), np.uint8)
        marks[0, found[times >= least] % SHARD_BITS] = 1
        marks[1, found[times >= CROWDED] % SHARD_BITS] = 1
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([np.packbits(marks).tobytes()])],
                                          ["shard", "bits"])

    dealt = texts.mapInArrow(deal, "shard int, hashes array<int>")
    counted = dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(count, "shard int, bits binary")
    common = np.zeros((2, SHARDS, SHARD_BITS // 8), np.uint8)
    for row in counted.toLocalIterator():
        common[:, row.shard] = np.frombuffer(row.bits, np.uint8).reshape(2, -1)
    return common.reshape(2, -1)


def windows(texts: DataFrame, least: int) -> DataFrame:
    """(lang, w1, ..., w4, apart, n): how often each longest window occurs; null where it is padded.

    apart repeats the third word of windows that begin with a crowded pair.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(common_hashes(texts, least, Chunk.pairs))

    def common_triples(chunk: Chunk) -> np.ndarray:
        pairs = chunk.pairs()
        return triples(pairs, marked(shared.value[0], pairs))

    shared_triples = context.broadcast(common_hashes(texts, least, common_triples)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, crowded = shared.value
        for chunk in chunks(batches):
            words, langs, names = chunk.flat()
            pairs = chunk.pairs()
            goes_on, apart = (pairs > 0) & marked(common, pairs), np.append(marked(crowded, pairs), False)
            threes = triples(pairs, goes_on)
            three = (threes > 0) & marked(shared_triples.value, threes)
            del pairs, threes
            columns, inside = {"lang": langs, PLACES[0]: words}, np.append(goes_on, False)
            for lead, name in enumerate(PLACES[1:], 1):
                if lead > 1:
                    inside = inside & np.append(three[lead - 2:], np.zeros(len(words) - len(three[lead - 2:]), bool))
                columns[name] = np.where(inside, np.append(words[lead:], np.zeros(lead, np.int32)), 0)
            columns["apart"] = np.where(apart, columns[PLACES[2]], 0)
            texts = pa.array([None, *list(chunk.numbers)[1:]], pa.binary()).view(pa.string())
            # Equal windows begin with the same word, so each part counts its own ones in full.
            parts = -(-len(words) // PART_WORDS)
            for part in range(parts):
                chosen = np.flatnonzero((words > 0) & (words % parts == part))
                yield from counted({name: c[chosen] for name, c in columns.items()}, names, texts)

    def counted(columns: dict[str, np.ndarray], names: list[str], texts: pa.Array) -> Iterator[pa.RecordBatch]:
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        # In order, windows with the same first words follow one another and take little room in a shuffle.
        first, second, third, fourth = (found[name].to_numpy().astype(np.int64) for name in PLACES)
        found = found.take(np.lexsort((third << 32 | fourth, first << 32 | second)))
        for some in found.to_batches(max_chunksize=50_000):
            arrays = [pa.array(names, pa.string()).take(some["lang"]),
                      *(texts.take(some[name]) for name in [*PLACES, "apart"]), some["count_all"]]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", *PLACES, "apart", "n"])

    return texts.mapInArrow(run, "lang string, " + ", ".join(f"{p} string" for p in [*PLACES, "apart"]) + ", n long")


def without_rare_ends(counted: DataFrame, least: int) -> DataFrame:
    """Windows with each phrase of three or four words cut to its first words if it occurs less than `least` times.

    Both counts are whole in the task that all windows with the same first words go to.
    """
    pair = ["lang", *PLACES[:2], "apart"]
    once = counted.repartition(*pair).groupBy(*pair, *PLACES[2:]).agg(F.sum("n").alias("n"))
    threes = F.sum("n").over(Window.partitionBy(*pair, PLACES[2]))
    return once.withColumn("threes", threes).select(
        "lang", *PLACES[:2], F.when(F.col("threes") >= least, F.col(PLACES[2])).alias(PLACES[2]),
        F.when(F.col("n") >= least, F.col(PLACES[3])).alias(PLACES[3]), "n")


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, size, phrase, n) of all phrases with `least` occurrences; size 0 counts a language's words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    counted = without_rare_ends(windows(texts, least), least)
    columns = ", ".join(PLACES)
    # The grouping id has a one for each column that ROLLUP has summed over.
    summed = counted.sparkSession.sql(
        f"SELECT lang, {LONGEST} - bit_count(grouping_id()) AS size, {columns}, "
        f"sum(n) AS n FROM {{counted}} GROUP BY lang, ROLLUP({columns})", counted=counted)
    # A padded window has the count of its last word's column; the columns after it would repeat that.
    whole = F.when(F.col("size") == 0, True)
    for size, name in enumerate(PLACES, 1):
        whole = whole.when(F.col("size") == size, F.col(name).isNotNull())
    return (summed.where(whole).where((F.col("size") == 0) | (F.col("n") >= least))
            .select("lang", "size", F.concat_ws(" ", *PLACES).alias("phrase"), "n"))


def _parts(first: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", first, length))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two words or more, by their weakest cut.

    A cut's score compares the phrase's count with those of the two parts it leaves.
    """
    words = F.split("phrase", " ", -1)
    cuts = (counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", _parts(F.lit(1), F.col("k")))
            .withColumn("right", _parts(F.col("k") + 1, F.col("size") - F.col("k"))))
    part = counts.where("size > 0")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(10, 0)) * a div (CAST(l AS DECIMAL(20, 0)) + r)")))
    weakest = F.min(F.struct("score", "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("_cut")).select(
        "lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def absorbed(counts: DataFrame, share: int = ABSORBED) -> DataFrame:
    """(lang, phrase) of phrases that mostly occur inside one longer phrase, `share` per cent or more."""
    longer = (counts.where("size > 2").select("lang", "size", "n", F.split("phrase", " ", -1).alias("words"))
              .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
              .groupBy("lang", _parts(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("n").alias("most")))
    return counts.join(longer, ["lang", "phrase"]).where(
        F.col("most").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * share).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The best phrases of two to four words in each language.

    Columns: lang (null becomes `und`), rank from 1, phrase, a, l and r (occurrences of the phrase and
    of both parts of its weakest cut), n (all words of the language), score. Only A-Z are put in lower
    case. Null and empty texts have no words. Equal scores go by a, descending, then by phrase. Repeated
    rows count each time; other columns of docs are not read.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    kept = scored_phrases(counts).join(absorbed(counts), ["lang", "phrase"], "left_anti")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language may hold most phrases: a first round ranks them within many small groups.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= listed)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    words = counts.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= listed).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of all documents by language."""
    return collocations(read_table(spark, root, "documents"))


__all__ = ["collocations", "document_collocations", "phrase_counts"]
