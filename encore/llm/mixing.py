"""Mixing documents to target shares by iterative proportional fitting.

The tokens of each (source, language, topic) cell are raked until the cells add up to the
target share of every source, every language and every topic at once. The ratio of a cell's
fitted to its present tokens gives the rate at which its documents are used, so no margin is met at the
expense of another: documents of large cells are sampled, and those of small cells may count several
times. How much of the corpus stays is set apart from that. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.llm.common import WORD, free_name, read_table, stored

# Topic of a text: the first whose pattern it contains, else "prose".
TOPICS = {"legal": r"(?i)\b(licen[sc]e|licensed|copyright|warranty)\b",
          "table": r"\|[^|\n]*\|[^|\n]*\|",
          "web": r"(?i)https?://|www\.",
          "contact": r"[\w.+-]+@[\w-]+\.\w+"}
TEMPER = 0.7
ROUNDS = 12
KEEP = 1.0
MARGINS = ("source", "lang", "topic")


def topic_of(text: Column | str, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern occurs in the text, or prose; null texts are prose."""
    text = F.col(text) if isinstance(text, str) else text
    rules = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in (topics or TOPICS).items()]
    return F.coalesce(*rules, F.lit("prose"))


def token_count(text: Column | str) -> Column:
    """Words of a text, the unit in which shares are measured; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """(margin, target): shares proportional to a power of the present ones.

    A power of 1 keeps the shares and 0 makes them equal; in between, small sources and
    languages gain without taking over.
    """
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), power).alias("target"))
    return sums.withColumn("target", F.col("target") / F.sum("target").over(Window.partitionBy()))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Add `fitted`, a share of all tokens, to the cells so that each margin meets its targets.

    cells has one row per combination of the margins, with its `tokens`, and is small: its size is
    that of the target tables multiplied, whatever the number of documents. It is therefore
    held in one partition, where the scaling steps need no shuffle. A margin value without a target
    keeps its share. Targets of values that no document has are left out, so shares add up to one.
    """
    for margin, target in targets.items():
        named = target.select(F.col(margin).alias("_m"), F.col("target").alias(f"_{margin}"))
        cells = cells.join(named, cells[margin].eqNullSafe(F.col("_m")), "left").drop("_m")
    everything = Window.partitionBy()
    cells = cells.coalesce(1).withColumn("fitted", F.col("tokens") / F.sum("tokens").over(everything))
    for margin in targets:
        cells = cells.withColumn(f"_{margin}", F.coalesce(
            F.col(f"_{margin}"), F.sum("fitted").over(Window.partitionBy(margin))))
    for _ in range(rounds):
        for margin in targets:
            now = F.sum("fitted").over(Window.partitionBy(margin))
            cells = cells.withColumn("fitted", F.col("fitted") * F.col(f"_{margin}") / now)
        cells = cells.withColumn("fitted", F.col("fitted") / F.sum("fitted").over(everything))
    return cells.drop(*(f"_{m}" for m in targets))


def with_topics(docs: DataFrame) -> DataFrame:
    """docs with mix_topic and mix_tokens, stored, so that texts are looked through once."""
    return stored(docs.withColumns({"mix_topic": topic_of("text"), "mix_tokens": token_count("text")}), "mixing-texts")


def mixing_rates(marked: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """(source, lang, topic, tokens, fitted, rate): how often a document of each cell is to be used.

    marked comes from with_topics. Rates times tokens add up to the share `keep` of all tokens, and to
    the targets in every margin. A rate above one means that documents are repeated.
    """
    cells = stored(marked.groupBy("source", "lang", F.col("mix_topic").alias("topic"))
                   .agg(F.sum("mix_tokens").alias("tokens")).where("tokens > 0"), "mixing-cells")
    fitted = rake(cells, targets or {m: tempered_targets(cells, m, 1.0 if m == "topic" else TEMPER)
                                     for m in MARGINS})
    total = F.sum("tokens").over(Window.partitionBy())
    return fitted.withColumn("rate", F.lit(float(keep)) * F.col("fitted") * total / F.col("tokens"))


def draw(*keys: str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends on the keys alone, so that a repeated task draws the same."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
                  keep: float = KEEP, seed: int = 0) -> DataFrame:
    """Sampled documents with all their columns, and mix_topic, mix_tokens, mix_rate and mix_copies.

    mix_copies tells how often to use a document: the rate's whole part, and once more with the
    chance of its fraction. Tokens times copies then meet the targets. Each document is drawn once, by
    its doc_id and text, so repeated rows are drawn alike. Null sources and languages are values like
    others. Texts without words have no tokens to mix; they go. Columns named mix_... are replaced.
    """
    marked = with_topics(docs)
    names = {c: free_name(marked, f"_{c}") for c in MARGINS}
    rates = stored(mixing_rates(marked, targets, keep), "mixing-rates").select(
        *[F.col(c).alias(name) for c, name in names.items()], F.col("rate").alias("mix_rate"))
    same = reduce(Column.__and__, [marked["mix_topic" if c == "topic" else c].eqNullSafe(rates[name])
                                   for c, name in names.items()])
    copies = F.floor(F.col("mix_rate") + draw("doc_id", "text", seed=seed)).cast("int")
    return (marked.drop("mix_rate", "mix_copies").where("mix_tokens > 0").join(rates, same).drop(*names.values())
            .withColumn("mix_copies", copies).where("mix_copies > 0"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The sampled mix of the whole documents table, without the texts."""
    return mix_documents(read_table(spark, root, "documents")).select(
        "doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_rate").alias("rate"), F.col("mix_copies").alias("copies"))


__all__ = ["mix_documents", "mixed_documents", "mixing_rates", "rake", "topic_of", "with_topics"]
