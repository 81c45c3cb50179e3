"""Operators on documents: small built tables with odd rows, against brute force or round trips."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import attention, language_model, mixing, pieces, quality, simhash, token_files, toxicity
from encore.llm.common import read_table, tokenizer_path
from encore.llm.components import connected_components, min_labels

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, nulls, blanks and one long text."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ana", "elo", "iru", "oma", "ute", "ysi")]
    texts = [" ".join(pick.choices(words, k=pick.randint(80, 300))) for _ in range(40)]
    shared = " ".join(pick.choices(words, k=70))
    texts += [texts[0], texts[0], texts[1] + " end", texts[2] + " " + shared, shared + ". " + texts[3], None, "", " \n\t ",
              "ha " * 30, "one two", "one two", " ".join(pick.choices(words, k=30_000)), "naïve café 日本 🙂 <|endoftext|> \x1cx"]
    return [(i, t, pick.choice(["en", "fr", None]), pick.choice(["a", "b", None]), len(t or ""), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # One row twice, and one without an id.
    return spark.createDataFrame([*rows, rows[5], (None, rows[6][1], "en", "a", 1, "x")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_groups_equal_brute_force(docs, rows):
    found = simhash.near_duplicate_groups(docs)
    assert found.count() == docs.count()
    bits = np.array([simhash.fingerprint(r[1]) for r in rows], np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= simhash.MAX_BITS)
    label = min_labels(len(bits), a, b)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (f"{int(bits[i]):016x}", label[i]) for i in range(len(bits))}


def test_one_document_of_each_group_stays(docs, rows):
    kept = [r.doc_id for r in simhash.first_of_groups(docs).collect()]
    assert 0 in kept and 40 not in kept and 41 not in kept and kept.count(5) == 1 and None in kept


def test_crowded_keys_lose_no_link(spark):
    """Fingerprints within one bit of their neighbour, dealt out in blocks far below their number."""
    chain = [(1 << i) - 1 for i in range(40)]
    nodes = spark.createDataFrame(list(enumerate(chain)), "node long, bits long")
    links = simhash.near_links(nodes, max_bits=1, block_rows=4)
    assert {r.component for r in connected_components(links, "node", "other").collect()} == {0}


def test_sample_meets_all_targets(spark):
    """Made-up documents of uneven sources and languages: shares of tokens times copies are the targets."""
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "concat(repeat('word ', 5 + cast(id % 7 as int)), if(id % 11 = 0, 'license', '')) as text",
        "if(id % 10 < 6, 'en', if(id % 10 < 9, 'fr', null)) as lang", "if(id % 17 = 0, 'small', 'large') as source", "1 as _lang")
    mixed = mixing.mix_documents(rows)
    assert mixed.columns[:5] == rows.columns
    mixed, every = mixed.drop("text").toPandas(), mixing.with_topics(rows).drop("text").toPandas()
    used = mixed.mix_tokens * mixed.mix_copies
    assert used.sum() == pytest.approx(mixing.KEEP * every.mix_tokens.sum(), rel=0.02)
    assert mixed.mix_copies.max() > 1
    for margin, power in (("source", mixing.TEMPER), ("lang", mixing.TEMPER), ("mix_topic", 1.0)):
        target = every.groupby(margin, dropna=False).mix_tokens.sum() ** power
        share = used.groupby(mixed[margin], dropna=False).sum() / used.sum()
        assert np.allclose(share, target / target.sum(), atol=0.01)


def test_a_rare_source_does_not_empty_the_mix(spark):
    """Twenty sources of one size, and one that has a single document."""
    docs = spark.range(4001).selectExpr("id as doc_id", "repeat('word ', 20) as text", "'en' as lang",
                                        "if(id = 4000, 'stray', concat('s', id % 20)) as source")
    marked = mixing.with_topics(docs)
    for keep in (0.3, 1.0):
        rates = mixing.mixing_rates(marked, keep=keep).toPandas()
        assert (rates.rate * rates.tokens).sum() / rates.tokens.sum() == pytest.approx(keep)
    assert mixing.mix_documents(docs).count() > 3000


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece

    path = tokenizer_path(pieces.MODEL_FILE)
    model, library = pieces.PieceTransducer.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(1)
    texts = [r[1] or "" for r in rows] + [" " * n for n in range(20)] + [
        "".join(pick.choices("abc the  \n\t▁é日🙂<s>.,'²12", k=pick.randint(0, 50))) for _ in range(500)]
    assert [model.encode(t).tolist() for t in texts] == library.encode(texts)
    encoded = pieces.encode_documents(docs, model, decode=True)
    assert encoded.where("not (decoded <=> coalesce(text, ''))").count() == 0


def test_token_files_read_back(spark, docs, rows, workdir):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_path(token_files.VOCABULARY)
    token_files.write_token_files(docs, f"{workdir}/ids", vocabulary)
    found = token_files.with_starts(token_files.read_token_files(spark, f"{workdir}/ids")).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(vocabulary), 0
    assert [r.doc_id for r in found] == sorted([*range(len(rows)), 5])
    for r in found:
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [0]
        assert r.ids == ids and r.start == at
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1] * 300, list(range(700)), [5] * 256])
def test_packed_blocks(ids):
    starts, data = token_files.pack(np.array(ids, np.uint32))
    assert token_files.unpack(data, starts, len(ids)).tolist() == ids


def test_toxicity_finds_the_sentence(spark):
    """Made-up labels: texts with the word zonk are toxic."""
    pick = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru")]
    texts = [". ".join(" ".join(pick.choices(words, k=6)) for _ in range(8)) for _ in range(400)]
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [t.replace(". ", ". you zonk ", 1) if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit(texts[:300], toxic[:300])
    docs = spark.createDataFrame([*enumerate(texts[300:], 300), (1, None), (2, "")], "doc_id long, text string")
    for r in toxicity.with_toxicity(docs, model).collect():
        assert r.toxicity.predicted == int(r.doc_id >= 300 and toxic[r.doc_id])
        for s in r.toxicity.offending:
            assert "zonk" in r.text[s.start:s.start + s.length]


def test_long_texts_are_not_toxic_for_their_length(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_on_labels(docs, labels)
    clean = [r.text for r in docs.join(labels.where("toxic = 0"), "doc_id").select("text").collect()]
    # The last text is made up: characters that get longer in lower case stand before the sentence.
    insult = max(model.weights, key=model.weights.get).rstrip("$")
    texts = spark.createDataFrame([(0, "\n".join(clean)), (1, "\n".join([*clean, " ".join([insult] * 9)])), (2, "İİİ. " + " ".join([insult] * 9) + ".")],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.text, r.toxicity) for r in toxicity.with_toxicity(texts, model).collect()}
    assert [found[i][1].predicted for i in range(3)] == [0, 1, 1]
    text, last = found[2][0], found[2][1].offending[-1]
    assert text[last.start:last.start + last.length] == f" {insult}" * 9


def test_measures_of_a_text():
    found = dict(zip(quality.MEASURES, quality.measure("a b c x a b c\nline\nline\n\n#é |")))
    assert [found[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [11, 18, 2, 1, 6]
    assert quality.measure(None) == quality.measure("") == (0,) * len(quality.MEASURES)


def test_distinct_words_of_a_whole_text():
    varied, few = " ".join(f"w{i}" for i in range(200)), "a b " * 100
    share = lambda text: quality.measure(text)[quality.MEASURES.index("n_distinct")] / len(text.split())
    assert share(varied + " " + few * 20) < 0.1
    assert share(few + (varied + " ") * 20) > 0.9


def test_quality_agrees_with_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = read_table(spark, root, "labels").withColumnRenamed("quality", "good")
    judged = quality.document_quality(spark, root).join(labels, "doc_id").where("not base_failed")
    right = judged.agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_attention_slopes():
    model = attention.AttentionModel([np.arange(50) % 40], 60, 2, steps=0)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    ids = np.random.default_rng(0).integers(0, 40, (1, attention.LENGTH + 1))
    slopes = model._slopes(ids[:, :-1], ids[:, 1:])

    def loss() -> float:
        w = model.w
        query, key, value, own = np.split((w["embed"][ids[:, :-1]] + w["place"]) @ w["mix"], 4, axis=2)
        hidden = np.tanh(own + model._attend(query, key) @ value @ w["out"] + w["bias"])[0]
        group, member = np.divmod(ids[0, 1:], attention.SIDE)
        a, b = hidden @ w["group"] + w["group_bias"], np.einsum("nd,ndk->nk", hidden, w["member"][group]) + w["member_bias"][group]
        at = np.arange(len(group))
        return -np.mean(a[at, group] + b[at, member] - np.log(np.exp(a).sum(1)) - np.log(np.exp(b).sum(1)))

    for name, slope in slopes.items():
        at, step = np.unravel_index(np.abs(slope).argmax(), slope.shape), 1e-5
        model.w[name][at] += step
        up = loss()
        model.w[name][at] -= 2 * step
        assert (up - loss()) / 2 / step == pytest.approx(slope[at], rel=1e-3)
        model.w[name][at] += step


def test_probabilities_add_up_and_do_not_see_ahead():
    model = attention.AttentionModel([np.arange(300) % 40], 1500, 2, steps=20)
    text = np.arange(5, 80) % 40
    one = model.log_probabilities(np.append(text, 2), np.array([76]))
    other = model.log_probabilities(np.concatenate([text[:50], [9, 2], text, [2]]), np.array([52, 76]))
    assert np.allclose(one[:50], other[:50], atol=1e-5) and np.allclose(one, other[52:], atol=1e-5)
    triples = np.stack([np.full(1500, 7), np.arange(1500), np.full(1500, 2)], axis=1).ravel()
    second = model.log_probabilities(triples, np.full(1500, 3))[1::3]
    assert np.exp(second.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_probabilities_of_words_add_up():
    """Ids 0 to 9 begin words, 10 to 14 go on; all next words of up to five ids, and the end."""
    random_ids = np.random.default_rng(1)
    texts = [np.append(np.where(random_ids.random(400) < 0.7, random_ids.integers(0, 9, 400), random_ids.integers(10, 15, 400)), 9)]
    model = attention.AttentionModel(texts, 15, 9, steps=200, begins=np.arange(15) < 10)
    words = [(a, *rest) for a in range(9) for n in range(5) for rest in itertools.product(range(10, 15), repeat=n)]
    end = np.exp(model.word_log_probabilities(np.array([3, 11, 9]), np.array([3]), np.array([0, 0, 1]))[1])
    ids = np.concatenate([(3, 11, *w, 9) for w in words])
    sizes = np.array([len(w) for w in words])
    word = np.concatenate([np.repeat([0, 1, 2], [2, n, 1]) + 3 * i for i, n in enumerate(sizes)])
    total = end + np.exp(model.word_log_probabilities(ids, sizes + 3, word)[1::3]).sum()
    assert 0.97 < total < 1 + 1e-4


def test_model_learns_from_all_tasks(spark):
    """Made-up sequences in which each id tells the next; the first sample is too small to learn them from."""
    pick, follows = np.random.default_rng(3), np.random.default_rng(4).permutation(40)

    def sequence(size: int) -> list[int]:
        ids = [int(pick.integers(40))]
        while len(ids) < size:
            ids.append(int(follows[ids[-1]] if pick.random() < 0.9 else pick.integers(40)))
        return ids

    model = attention.AttentionModel([np.array(sequence(100))], 50, 45, steps=20, counts=np.ones(50))
    rows = spark.createDataFrame([(sequence(130),) for _ in range(3000)], "ids array<int>").repartition(4)
    new = np.array([*sequence(2000), 45])
    before = model.log_probabilities(new, np.array([2001])).mean()
    language_model.learn_from_all(model, rows.limit(0))
    assert model.log_probabilities(new, np.array([2001])).mean() == before
    language_model.learn_from_all(model, rows, rate=0.01)
    assert model.log_probabilities(new, np.array([2001])).mean() > before + 0.5


def test_ids_for_training_come_from_whole_texts(docs, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(language_model.MODEL_FILE))
    every = [library.encode(re.sub("[A-Z]+", lambda m: m[0].lower(), w)) for r in rows for w in re.findall("[^\\x20\\x09-\\x0D]+", r[1] or "")]
    counts = np.bincount([*itertools.chain(*every), *[library.eos_id()] * len(rows)], minlength=library.vocab_size())
    found = language_model.training_ids(docs.where("doc_id is not null").distinct(), tokenizer_path(language_model.MODEL_FILE), share=1).toPandas()
    assert (np.sum(found.counts.dropna().tolist(), axis=0) == counts).all()
    ends = sum(1 for r in rows if not (r[1] or "").strip(" \t\n\v\f\r"))
    assert sum(map(len, found.ids.dropna())) == counts.sum() - ends


def test_model_learns_from_every_word(spark):
    """Made-up texts; stretches of one text follow one another, and only its last one has an end."""
    import sentencepiece

    texts = [" ".join(f"w{i}" for i in range(n)) for n in (1, 127, 128, 129, 1000, 5000)]
    rows = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string").coalesce(1)
    file = tokenizer_path(language_model.MODEL_FILE)
    found = [r.ids for r in language_model.training_ids(rows, file).where("ids is not null").collect()]
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    assert list(itertools.chain(*found)) == [i for t in texts for i in [*library.encode(t), library.eos_id()]]
    assert len(found) == 1 + 1 + 1 + 2 + 8 + 40


def test_words_begin_with_a_mark():
    """The language model tells a word's first piece by its mark, so every word must have one."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(language_model.MODEL_FILE))
    for word in ["the", "x", "...", "日本語", "éa", "🙂", "<|x|>", "12,5"]:
        assert [p.startswith("\u2581") for p in library.encode(word, out_type=str)].index(True) == 0


def test_base_scores_equal_a_plain_count(docs, rows):
    found = language_model.score_texts(docs.where("doc_id is not null").distinct(), F.col("doc_id") % 2 == 0,
                                       tokenizer_path(language_model.MODEL_FILE), common=10).collect()
    tokens = {r[0]: [*re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")), None] for r in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 2 == 0 for t in ts)
    every = sum(counts.values())
    for r in found:
        expected = sum(math.log10((counts[t] + 0.5) / (every + 0.5 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[t] > 0 for t in tokens[r.doc_id]), every)
        assert r.base_score == pytest.approx(expected, rel=1e-9)


def test_scores_of_texts(docs):
    found = language_model.score_texts(docs, F.col("doc_id") % 2 == 0, tokenizer_path(language_model.MODEL_FILE), common=10)
    everywhere = language_model.score_texts(docs, F.col("doc_id") % 2 == 0, tokenizer_path(language_model.MODEL_FILE))
    a, b = (x.toPandas().sort_values(["doc_id", "n_tokens"]).reset_index(drop=True) for x in (found, everywhere))
    assert len(a) == docs.count() and (a.score < 0).all()
    assert np.allclose(a.drop(columns="doc_id").astype(float), b.drop(columns="doc_id").astype(float))


def test_long_unseen_words_count(spark):
    """A made-up string without spaces, far less likely than any float can tell."""
    text = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=3000))
    docs = spark.createDataFrame([(0, "some plain words " * 30), (1, text)], "doc_id long, text string")
    scores = language_model.score_texts(docs, F.col("doc_id") == 0, tokenizer_path(language_model.MODEL_FILE))
    assert scores.where("doc_id = 1").first().score < -1000
