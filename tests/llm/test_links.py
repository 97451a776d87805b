"""Near-duplicates, similar vectors and components against brute force."""

import itertools
import random

import numpy as np
import pytest

import sessionlens.llm.near_duplicates as near_duplicates_module
from sessionlens.llm.components import components
from sessionlens.llm.dart_minhash import signatures
from sessionlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from sessionlens.llm.similar_vectors import similar_vectors


def smallest_connected(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    expected = smallest_connected({n for link in real for n in link}, real)
    assert found == {n: c for n, c in expected.items() if n != c}


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(5)
    keys = rng.integers(1, 2**62, 60).astype(np.uint64)
    a, b = rng.uniform(0.2, 9, 60), rng.uniform(0.2, 9, 60)
    k = 4000
    both = signatures(np.concatenate([keys, keys]), np.concatenate([a, b]), np.repeat([0, 1], 60), 2, k)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((both[0] == both[1]).mean() - similarity) < 5 * (similarity * (1 - similarity) / k) ** 0.5


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def edited_texts():
    """Families of invented texts, each a base with ever more words replaced."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(5000)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=150)
        for edits in (0, 0, 1, 2, 3, 5, 8, 20):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    # A long chain: each text differs a little from the one before, the ends differ wholly.
    words = rng.choices(vocabulary, k=150)
    for step in range(40):
        words[(step * 7) % 150] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block, anchors", [(256, 16), (7, 1)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    monkeypatch.setattr(near_duplicates_module, "ANCHORS", anchors)
    texts = edited_texts()
    sets = [shingles(t) for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    pairs = [(a, b, alike(a, b)) for a, b in itertools.combinations(range(len(texts)), 2)]
    expected = smallest_connected(range(len(texts)), [(a, b) for a, b, s in pairs if s >= 0.8])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in found)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(odd_docs).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "4", "5", "7", "8", "None"]
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 12, 0) + rng.normal(size=(720, 16)) * rng.choice([0.02, 0.15, 0.6], 720)[:, None]
    labels = rng.integers(0, 3, 720)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None]) & ~np.eye(720, dtype=bool)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    counts = np.array([found[i]["n_links"] for i in range(720)])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.9 * linked.sum() > 0
    expected = smallest_connected(range(720), np.argwhere(linked).tolist())
    assert np.mean([found[i]["component_id"] == expected[i] for i in range(720)]) > 0.98


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0], None), (4, [1.0, 2.0], 1), (5, None, 0), (6, [], 0),
            (7, [0.0, 0.0], 0), (8, [nan, 1.0], 0), (9, [inf, 1.0], 0), (10, [None, 1.0], 0), (None, [1.0, 2.0], 0),
            (2, [2.0, 4.0], 0), (11, [1e-200, 2e-200], 0), (12, [1.0, 2.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(frame).collect()}
    linked = {1: (2, 1, True), 2: (2, 1, False), 11: (2, 1, False)}
    assert found == linked | {i: (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12)}
    assert similar_vectors(frame.filter("false")).count() == 0


def test_vectors_of_one_component_link_by_sign(spark):
    rows = [(1, [1.0], 0), (2, [-3.0], 0), (3, [2.5], 0), (4, [1e-9], 0), (5, [0.0], 0), (6, [7.0], 1), (7, [-1.0], 0)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        1: (2, 1), 3: (2, 1), 4: (2, 1), 2: (1, 2), 7: (1, 2), 5: (0, 5), 6: (0, 6)}
