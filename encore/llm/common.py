"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import scratch_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """The name, made longer until no column of df has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    a few tasks and never the whole lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 with A-Z lower-cased; bytes methods treat ASCII only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordCodes(dict):
    """64-bit codes of words seen before; emptied when full, so its size is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        code = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = code
        return code


def held_out(doc_id: str | Column, remainder: int) -> Column:
    """Whether crc32 of the id, written as text, leaves this remainder modulo 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
                      == F.lit(remainder), F.lit(False))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in the given folder, or in the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


__all__ = ["WORD", "WordCodes", "free_name", "held_out", "lower_words", "read_table", "stored", "tokenizer_path"]
