"""From raw documents to model input: clean, deduplicate, mix and encode a corpus.

Each stage is a function of (spark, docs, root) that works on all documents the stage before it
kept; root is the folder of the tables. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import free_name, read_table, stored, tokenizer_path
from encore.llm.mixing import mix_documents
from encore.llm.passages import remove_passages, repeated_passages
from encore.llm.pieces import MODEL_FILE, PieceTransducer, encode_documents
from encore.llm.simhash import first_of_groups
from encore.llm.toxicity import fit_on_labels, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents with a toxic sentence, as learned from the labelled ones."""
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    name = free_name(docs, "toxicity")
    return with_toxicity(docs, model, name).where(f"{name}.predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove long passages that an earlier document has, and documents that were nothing else."""
    return remove_passages(docs, stored(repeated_passages(docs), "passages"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources and languages come nearer to each other in size."""
    more = [c for c in docs.columns if c.startswith("mix_")]
    names = {c: free_name(docs, f"other_{c}") for c in more}
    mixed = mix_documents(docs.withColumnsRenamed(names))
    return mixed.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn each text into the ids of its pieces."""
    model = PieceTransducer.load(tokenizer_path(MODEL_FILE))
    return encode_documents(docs.select("doc_id", "source", "lang", "text"), model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its rows before the next one starts."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
