"""All stages of the corpus pipeline on a small made-up table with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline
from encore.llm.common import stored

EXTRA = ["toxic", "toxicity", "_id", "_s", "_spans", "_cut", "mix_topic", "mix_rate", "h", "bits", "count", "ids"]


def test_stages_keep_columns_and_clean_documents(spark, workdir):
    pick = random.Random(8)
    words = [a + b + c for a in "bdfgklmnprst" for b in ("ana", "elo", "iru") for c in ("", "s", "ta")]
    def text(size):
        return " ".join(pick.choices(words, k=size)) + "."
    texts = [text(pick.randint(60, 200)) for _ in range(200)]
    texts[10:30] = [t + " you zonk zonk. " + text(5) for t in texts[10:30]]  # labelled as toxic
    shared = text(60)
    texts += [texts[0]] * 3 + [text(80) + " " + shared, text(80) + " " + shared, text(60_000), None, "", " \n"]
    rows = [(i, t, pick.choice(["en", "fr", None]), pick.choice(["a", "b", None]), len(t or ""), *EXTRA) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame(rows, columns + "".join(f", `{c}` string" for c in EXTRA))
    spark.createDataFrame([(i, 1, int(10 <= i < 30)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{workdir}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, workdir), "stage")
        found = docs.toPandas()
        kept.append(set(found.doc_id))
        if name != "piece ids":
            assert docs.columns == [*columns.replace(",", "").split()[::2], *EXTRA]
            assert all((found[c] == c).all() for c in EXTRA) and not found.doc_id.duplicated().any()
    toxic, near, passages, mix, _ = kept
    assert toxic == set(range(len(rows))) - set(range(10, 30))
    assert 0 in near and not near & {200, 201, 202} and set(range(1, 10)) <= near and 205 in near
    assert {203, 204, 205} <= passages and 150 < len(mix)
    assert (docs.where("doc_id < 206 AND size(ids) = 0").count(), docs.count()) == (0, len(mix))


def test_a_passage_is_cut_though_earlier_documents_have_most_of_it(spark, workdir):
    """Made-up texts: the last two share 52 words, of which two earlier ones have the first and the last 45."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    passage = pick.choices(words, k=52)
    texts = [pick.choices(words, k=80) + p for p in (passage[:45], passage[7:], passage, passage)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: len(r.text.split()) for r in corpus_pipeline.cut_repeated_passages(spark, docs, workdir).collect()}
    assert left == {0: 125, 1: 125, 2: 132, 3: 80}
