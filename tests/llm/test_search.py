"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from sessionlens.llm import lexical_search
from sessionlens.llm.lexical_search import rank


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, queries, best=10):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in counted for t in c)
    result = set()
    for q, text in queries:
        scored = []
        for (i, c), length in zip(counted, lengths):
            m = 25 + 75 * length * n // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        result |= {(str(q), r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:best])}
    return result


def corpus(n):
    """Invented texts over a few frequent and many rare words, with copies so that scores tie."""
    rng = random.Random(8)
    vocabulary = [f"W{i}" for i in range(400)] + ["Straße", "語", "x9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, ", ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))) for i in range(n)]
    docs += [(n + i, docs[i % 7][1]) for i in range(40)]
    queries = [(q, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 15)))) for q in range(40)]
    return docs, queries + [(90, docs[3][1]), (91, "nowhere")]


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 3_000)
    docs, queries = corpus(1500)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = brute_force(docs, queries)
    assert {tuple(r) for r in rank(frame, asked).collect()} == expected
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    assert {tuple(r) for r in rank(frame, asked).collect()} == expected


def test_search_of_odd_rows(spark, odd_docs, no_docs):
    asked = spark.createDataFrame(
        [("a", "words AGAIN"), ("a", "words AGAIN"), ("b", None), (None, "words"), ("c", "..."), ("d", "id here")],
        "item_id string, text string",
    )
    found = {(r["query"], r["rank"]): r["doc_id"] for r in rank(odd_docs, asked).collect()}
    assert [found["a", i] for i in (1, 2, 3, 4)] == [5, 5, 6, None] and found["d", 1] is None
    assert {q for q, _ in found} == {"a", "d"}
    assert rank(no_docs, asked).count() == 0 and rank(odd_docs, asked.filter("false")).count() == 0
