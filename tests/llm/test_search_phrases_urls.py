"""Ranked search, phrases and url verdicts against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest

from encore.llm import phrases, search
from encore.llm.urls import judge_pages, learn_urls, with_address, with_probability

DOCS = "doc_id long, text string, lang string, n long, term string, w1 string, rank int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: repeated passages, ties, nulls, blanks, odd characters, one long text."""
    pick = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "elo", "I", "ou", "Ute", "é")]
    passages = [" ".join(pick.choices(words, k=k)) for k in (3, 4, 5, 7)]

    def text(size):
        return "".join(pick.choice([w, w, pick.choice(passages)]) + pick.choice([" ", " ", "\t", ", ", ".\n", " - "])
                       for w in pick.choices(words, weights=range(1, len(words) + 1), k=size))
    texts = [text(pick.randint(5, 120)) for _ in range(60)] + [text(9000), None, "", " \n,", "x", "a\x00b İx 日本 " * 40]
    texts += [texts[0], texts[0], texts[1]]
    return [(i, t, pick.choice(["en", "fr", "fr", None]), 1, "t", "w", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def brute_search(rows, items, places=10):
    split = {r[0]: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(r[1])) for r in rows}
    docs, length = sum(map(bool, split.values())), sum(map(len, split.values()))
    df = Counter(t for terms in split.values() for t in set(terms))
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in split.items():
            tf, m = Counter(terms), 100 - 75 + 75 * len(terms) * docs // length
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) if tf[t])
            scores.append((-score, doc_id))
        found += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:places], 1) if s]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch):
    items = [(i, rows[i][1]) for i in range(12)] + [(20, "Melo dI dI unknown"), (21, "日本"), (22, "?"), (23, "nowhere")]
    table = spark.createDataFrame([*items, items[0], (24, None)], "item_id long, text string")
    expected = brute_search(rows, items)
    assert sorted(map(tuple, search.ranked_documents(docs, table).collect())) == expected
    monkeypatch.setattr(search, "BLOCK_ITEMS", 5)  # several blocks of items, and of documents
    monkeypatch.setattr(search, "BLOCK_DOCS", 3)
    assert sorted(map(tuple, search.ranked_documents(docs, table).collect())) == expected


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked_documents(docs.limit(0), items).isEmpty()
    assert search.ranked_documents(docs, items.limit(0)).isEmpty()


def brute_phrases(rows, least, listed=2000):
    f = defaultdict(Counter)
    total = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    inside[longer[i:i + size]] = max(inside[longer[i:i + size]], a)
        kept = []
        for p, a in candidates.items():
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:listed], 1)]
    return sorted(result)


@pytest.mark.parametrize("least,listed,chunk,crowded", [(30, 2000, 2_000_000, 2000), (4, 50, 500, 10)])
def test_phrases_equal_counting_all(docs, rows, monkeypatch, least, listed, chunk, crowded):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(phrases, "PART_WORDS", chunk // 4)
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    found = sorted(map(tuple, phrases.collocations(docs, least, listed).collect()))
    assert found and found == brute_phrases(rows, least, listed)


def test_pairs_of_a_chunk_take_little_room():
    chunk, text = phrases.Chunk(), b"so it goes on and on, again and again. " * 1000
    for _ in range(100):
        chunk.add("en", text)
    tracemalloc.start()
    pairs = chunk.pairs()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == chunk.size - 1 and most < 36 * chunk.size


def test_phrases_of_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).isEmpty()


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "/fr/", "allow")]
# Made-up urls with what the rules say about them.
URLS = {"http://example.net/en/1?q=http://b.org/fr/": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://WWW.Example.NET/EN/": ("www.example.net", "/EN/", "net/", "block"),
        "ftp://b.a.example.net/en/x#/fr": ("b.a.example.net", "/en/x", "a.example.net/en/x", "block"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://x.net": ("x.net", "", None, None), "http://x.org?/fr/": ("x.org", "", None, None),
        "http://x.org/fr/\n1": ("x.org", "/fr/\n1", "org/fr/", "allow"), "://": ("", "", None, None),
        "x.net/en": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "h", "r", "v") for i, u in enumerate([*URLS, *URLS])],
                                  "page_id long, url string, host string, rule string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(tuple(r)[:5] for r in judge_pages(pages, rules, None).collect())
    assert found == [(i, host, path, rule, verdict or "allow")
                     for i, (host, path, rule, verdict) in enumerate([*URLS.values(), *URLS.values()])]
    assert judge_pages(pages.limit(0), rules.limit(0), None).isEmpty()


def test_model_tells_new_urls_of_known_kinds(spark):
    """Made-up hosts of two or three parts; those for the test share parts with the others, not names."""
    pick = random.Random(1)
    kinds = {True: ["casino", "pills", "bets", "xxx", "spam", "slots"], False: ["news", "library", "garden", "museum", "maths", "school"]}
    urls = {f"http://{pick.choice(kinds[bad])}-{pick.randint(0, 99)}{pick.choice(['my', 'the', 'go'])}.example.{end}/en/{i}": bad
            for i in range(300) for bad in kinds for end in ("com", "org")}
    rows = spark.createDataFrame(list(urls.items()), "url string, blocked boolean")
    known = rows.where("crc32(url) % 3 = 0")
    model = learn_urls(known.union(spark.createDataFrame([(None, True), ("http://a.b/", None)], rows.schema)))
    judged = with_probability(with_address(rows.where("crc32(url) % 3 > 0")), model)
    assert judged.where("blocked = (blocked_probability >= 0.5)").count() >= 0.97 * judged.count()
    assert learn_urls(rows.limit(0)) is None
    one_kind = with_probability(with_address(rows), learn_urls(rows.where("not blocked")))
    assert one_kind.where("blocked_probability >= 0.5").isEmpty()


def test_windows_end_before_a_rare_third_word(spark):
    """Made-up texts: both pairs of `a b c` are common, but all three words occur together once."""
    texts = spark.createDataFrame([("en", t) for t in ["a b"] * 40 + ["b c"] * 40 + ["a b c"]], "lang string, text string")
    found = phrases.windows(texts.coalesce(1), 30).collect()
    assert {(r.w1, r.w2, r.w3): r.n for r in found} == {("a", "b", None): 41, ("b", None, None): 40, ("b", "c", None): 41,
                                                        ("c", None, None): 41}
