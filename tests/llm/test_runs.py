"""Periodic runs against a search of every period."""

import random

from sessionlens.llm.periodic_runs import find_runs


def all_runs(words):
    """Every run by definition: for each period, stretches whose words recur one period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i > start and i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_a_search_of_every_period(spark):
    rng = random.Random(4)
    texts = []
    for i in range(600):
        words = rng.choices("ab" if i % 3 else "abcdefgh", k=rng.randrange(90))
        for _ in range(rng.randrange(4)):
            at, period = rng.randrange(len(words) + 1), rng.choice([1, 1, 2, 3, 5, 7, 8, 12, 16, 31])
            piece = rng.choices("abA", k=period)
            words[at:at] = (piece * 9)[: rng.randrange(3 * period, 9 * period)]
        texts.append(words)
    rows = [(i, "\n ".join(words) + " ") for i, words in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "id long, text string"), keep=["id"]).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc.id]
        expected = all_runs(words)
        assert [tuple(r) for r in row.runs] == sorted(expected, key=lambda r: (r[0], r[2]))
        assert row.collapsed == collapsed(words, expected)


def test_runs_of_odd_rows(odd_docs, no_docs):
    found = {(r.doc.doc_id, r.doc.text): r for r in find_runs(odd_docs).collect()}
    assert found[1, None].runs == [] and found[1, None].collapsed == ""
    assert found[2, ""].collapsed == "" and found[3, "   \n\t "].collapsed == ""
    long_text = next(r for (i, _), r in found.items() if i == 7)
    assert [tuple(r) for r in long_text.runs] == [(0, 40_000, 2)] and long_text.collapsed == "long text"
    assert find_runs(odd_docs).count() == odd_docs.count() and find_runs(no_docs).count() == 0
