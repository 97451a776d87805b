"""Operators that give each text a result: against plain Python, round trips or held-out labels."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm import decontaminate
from sessionlens.llm.byte_pairs import BytePairs
from sessionlens.llm.context_tree import DEPTH, log_gamma
from sessionlens.llm.decontaminate import find_passages
from sessionlens.llm.language_id import identify, learn_languages
from sessionlens.llm.language_model import score_texts
from sessionlens.llm.licences import TEXTS, find_licences
from sessionlens.llm.quality import BAD, GOOD, SILENT, fit_label_model, learn_quality, measures, score_quality
from sessionlens.llm.sharding import best_fit_decreasing, pack
from sessionlens.llm.texts import packed
from sessionlens.llm.token_digests import TOKENIZER, token_digests, tokenizer_text
from sessionlens.llm.toxicity import Lexicon, learn_lexicon, score_toxicity


def test_tokens_equal_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    own = BytePairs(tokenizer_text())
    rng = random.Random(1)
    signs = "ab eé\n\t \x1c\x85　'sthe123٣中🙂.,!"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["", "aaaaaaaaa", "a<|endoftext|> b", "<|endoftext|><|endoftext|>", "don't we'll"]
    for text, ids, expected in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids
        assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_token_digests_of_odd_rows(odd_docs, no_docs):
    found = token_digests(odd_docs, tokenizer_text()).collect()
    texts = Counter(hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in odd_docs.collect())
    assert Counter(r["decoded_sha256"] for r in found) == texts
    assert token_digests(no_docs, tokenizer_text()).count() == 0


def spoken(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(4)
    tongues = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ción", "ar", "el", "os"]}
    rows = [(lang, spoken(rng, s, 60)) for lang, s in tongues.items() for _ in range(60)]
    filters = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    fresh = spark.createDataFrame([(lang, spoken(rng, s, 12)) for lang, s in tongues.items() for _ in range(40)], "lang string, text string")
    assert identify(fresh, filters).filter("doc.lang = lang_pred").count() == fresh.count()
    odd = {r["doc"]["doc_id"]: r for r in identify(odd_docs, filters).collect()}
    assert [odd[i]["lang_pred"] == "und" for i in (1, 2, 3, 4, 5, 7, 8)] == [True] * 4 + [False] * 3
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    nothing = learn_languages(no_docs)
    assert {r["lang_pred"] for r in identify(odd_docs, nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    tongues = {f"l{i:02}": ["".join(rng.choices(letters, k=3)) for _ in range(5)] for i in range(70)}
    rows = [(lang, spoken(rng, s, 40)) for lang, s in tongues.items() for _ in range(6)]
    filters = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert filters.masks.shape[0] == 2
    fresh = spark.createDataFrame([(lang, spoken(rng, s, 15)) for lang, s in tongues.items()], "lang string, text string")
    assert identify(fresh, filters).filter("doc.lang = lang_pred").count() == 70


def test_shares_are_those_of_exact_sets(spark):
    rng = random.Random(6)
    tongues = {"aa": ["ka", "lo", "mi"], "bb": ["lo", "mi", "er"], "cc": ["ar", "el", "os"]}
    known = {lang: [spoken(rng, s, 50) for _ in range(20)] for lang, s in tongues.items()}
    filters = learn_languages(spark.createDataFrame([(lang, t) for lang in known for t in known[lang]], "lang string, text string"))
    runs = lambda t: [r for r in (f"   {t}   "[i : i + 4] for i in range(len(t) + 3)) if r[1] != " "]
    rates = {lang: Counter(r for t in texts for r in runs(t)) for lang, texts in known.items()}
    rate = lambda lang, r: rates[lang][r] / rates[lang].total()
    holds = lambda lang, r: rate(lang, r) > 0 and rate(lang, r) >= 0.1 * max(rate(x, r) for x in rates)
    texts = [spoken(rng, ["ka", "lo", "mi", "er", "ar", "zu"], 30) for _ in range(50)]
    found = filters.shares(packed(pa.array(texts, pa.large_string())))
    exact = [[np.mean([holds(lang, r) for r in runs(t)]) for lang in sorted(rates)] for t in texts]
    assert np.abs(found - np.array(exact)).max() < 0.01


def test_short_words_count_whole(spark):
    rng = random.Random(3)
    # "zog" and "뷁쀍" are made-up insults; "zogan" is a harmless word that begins like one.
    text = lambda toxic: " ".join(rng.choices(["river", "stone", "zogan", "an", "of"], k=20) + [rng.choice(["zog", "뷁쀍"])] * toxic)
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon.weights) == {"zog ", "뷁쀍 "}
    scores = score_toxicity(spark.createDataFrame([("stone ZOG!",), ("zogan stone",), ("river 뷁쀍",)], "text string"), lexicon)
    assert [r["score"] >= 0.5 for r in scores.collect()] == [True, False, True]


def test_matches_are_those_of_a_scan():
    rng = random.Random(2)
    terms, harmless = ["abba", "abc ", "ca ", "bacc"], ("ca ab", "abba a")
    lexicon = Lexicon(dict.fromkeys(terms, 1.0), harmless)
    for _ in range(500):
        text = " " + " ".join("".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(12)) + " "
        quiet = [(m.start(1), m.end(1)) for p in harmless for m in re.finditer(f"(?=( {p} ))", text)]
        spots = [(t, m.start(1), m.end(1)) for t in terms for m in re.finditer(f"(?=( {t}))", text)]
        assert lexicon.matches(text) == Counter(t for t, a, b in spots if not any(x <= a and b <= y for x, y in quiet))


def test_toxic_words_are_learned_and_found_in_disguise(spark, odd_docs, no_docs):
    rng = random.Random(8)
    plain = ["river", "stone", "cloud", "green", "table", "letter", "window", "garden"]
    # "grobnik" and "zulfter" are made-up insults.
    insult = lambda: rng.choice(["grobnik", "grobniks", "zulfter"])
    text = lambda toxic: " ".join(rng.choices(plain, k=30) + [insult() for _ in range(2 * toxic)])
    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(None, 1), ("river", None)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(text(True), 1), (text(False), 0), ("You GR0BNIK!! zulfter, river stone", 1), ("grоbnik zulftеr stone river", 1)]
    scored = score_toxicity(spark.createDataFrame(tests, "text string, toxic int"), lexicon).collect()
    assert all((r["score"] >= 0.5) == (r["doc"]["toxic"] == 1) for r in scored)
    assert all(0 <= r["score"] < 0.5 for r in score_toxicity(odd_docs, lexicon).collect())
    assert learn_lexicon(no_docs.withColumn("toxic", F.lit(1))).weights == {}


def test_harmless_phrases_hide_their_words():
    lexicon = Lexicon({"trash": 5.0}, ("trash can",))
    assert lexicon.load(" the trash can is full ") == 0
    assert lexicon.load(" you are trash ") == lexicon.load(" trash can and trash ") == 5.0


def test_label_model_finds_who_is_right():
    rng = np.random.default_rng(6)
    truth = rng.random(20_000) < 0.7
    accuracy = np.array([0.95, 0.85, 0.75, 0.6])
    right = rng.random((20_000, 4)) < accuracy
    votes = np.where(right == truth[:, None], GOOD, BAD)
    votes[rng.random((20_000, 4)) < 0.2] = SILENT
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float))
    assert abs(model.good - 0.7) < 0.03
    found = model.voting[:, 1, GOOD] / (model.voting[:, 1, GOOD] + model.voting[:, 1, BAD])
    assert np.abs(found - accuracy).max() < 0.04


def test_quality_prefers_prose_to_junk(spark, odd_docs, no_docs):
    rng = random.Random(9)
    prose = lambda: ". ".join(spoken(rng, ["the", "ri", "ver", "a", "of", "to"], 12) for _ in range(8)) + "."
    junk = lambda: " ".join(f"{w.upper()}###!! {rng.randrange(10**9)} |" for w in spoken(rng, ["xq", "zz"], 40).split())
    docs = spark.createDataFrame([(i % 4, prose() if i % 4 else junk()) for i in range(400)], "good int, text string")
    learned = learn_quality(docs)
    assert all((r["score"] >= 0.5) == (r["doc"]["good"] > 0) for r in score_quality(docs, *learned).collect())
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd_docs, *learned).collect())
    assert score_quality(no_docs, *learn_quality(no_docs)).count() == 0


def test_blank_lines_are_not_repeated_lines():
    rng = random.Random(1)
    text = "\n\n".join(spoken(rng, ["the", "ri", "ver", "of"], 30) for _ in range(10))
    found = measures(packed(pa.array([text, "", "\n\n", "a\na\n\na"], pa.large_string())))
    assert found["repeated_lines"].tolist() == [0, 0, 0, pytest.approx(2 / 3)]
    assert found["words_per_line"][0] == 30


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 2, 7.25, 100, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)


def mixed_code_length(train, text):
    """Context-tree weighting of ``text`` after ``train`` by plain recursion over the definition."""
    counts = Counter()

    def decisions(data):
        padded = bytes(DEPTH) + data + b"\0"
        for i in range(DEPTH, len(padded)):
            for bit in range(8):
                yield padded[i - DEPTH : i], (bit, padded[i] >> (8 - bit)), (padded[i] >> (7 - bit)) & 1

    children = {}
    for data in train:
        for context, node, bit in decisions(data):
            for depth in range(DEPTH + 1):
                key = node, context[DEPTH - depth :]
                counts[key, bit] += 1
                if depth:
                    children.setdefault((node, context[DEPTH - depth + 1 :]), set()).add(key)
    block = lambda k: math.lgamma(counts[k, 0] + 0.5) + math.lgamma(counts[k, 1] + 0.5) - math.lgamma(counts[k, 0] + counts[k, 1] + 1) - math.log(math.pi)
    weighted = {}

    def weigh(key):
        if key not in weighted:
            below = sum(map(weigh, children.get(key, ())))
            weighted[key] = np.logaddexp(block(key), below) - math.log(2) if key in children else block(key)
        return weighted[key]

    def predict(node, context, bit, depth):
        key = node, context[DEPTH - depth :]
        own = (counts[key, bit] + 0.5) / (counts[key, 0] + counts[key, 1] + 1)
        deeper = (node, context[DEPTH - depth - 1 :]) if depth < DEPTH else None
        if deeper is None or not counts[deeper, 0] + counts[deeper, 1]:
            return own
        odds = math.exp(block(key) - sum(map(weigh, children[key])))
        return (odds * own + predict(node, context, bit, depth + 1)) / (odds + 1)

    return sum(math.log10(predict(node, context, bit, 0)) for context, node, bit in decisions(text))


def test_language_model_matches_its_definition(spark, odd_docs, no_docs):
    texts = ["the cat sat on the mat", "the dog sat on the log", "a cat", "", "the cat and the dog", "ünï the"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    held_out = F.col("doc_id") >= 4
    found = {r["doc_id"]: r for r in score_texts(docs, held_out).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", t), None] for t in texts]
    counts = Counter(w for t in tokens[:4] for w in t)
    total = sum(counts.values())
    for i, text in enumerate(texts):
        row = found[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(mixed_code_length([t.encode() for t in texts[:4]], text.encode()), rel=1e-5)
    assert score_texts(odd_docs, F.lit(False)).filter("score < 0").count() == odd_docs.count()
    assert score_texts(no_docs, F.lit(False)).count() == 0


def test_licences_are_stated_or_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/code.py", "print(1)"), ("a/b/other.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"),
        ("a/c/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/c/d/e.c", None), ("z.txt", "license to drive a car was lost"),
        (None, "Licensed under CC BY-NC 4.0."), (None, "nothing"), ("", ""), ("a/b/code.py", "print(1)"),
    ]
    files = spark.createDataFrame([(p, c, "x") for p, c in rows], "path string, content string, folder string")
    found = Counter((r["file"]["path"], r["licence"], r["found_in"]) for r in find_licences(files).collect())
    assert found == Counter([
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/code.py", "MIT", "a"), ("a/b/code.py", "MIT", "a"), ("a/b/other.py", "Apache-2.0", "a/b/other.py"),
        ("a/c/COPYING.txt", "GPL-3.0", "a/c/COPYING.txt"), ("a/c/d/e.c", "GPL-3.0", "a/c"), ("z.txt", None, None),
        (None, "CC-BY-NC-4.0", None), (None, None, None), ("", None, None),
    ])
    assert find_licences(files.filter("false")).count() == 0


def test_the_sixth_byte_before_tells(spark):
    learned = [(0, "1abcdex 2abcdey " * 200)]
    rows = spark.createDataFrame([*learned, (1, "1abcdex"), (2, "1abcdey")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(rows, F.col("doc_id") > 0).collect()}
    assert score[1] > score[2] + 1


def licences_by_path(spark, rows):
    found = find_licences(spark.createDataFrame(rows, "path string, content string")).collect()
    return {r["file"]["path"]: (r["licence"], r["found_in"]) for r in found}


def test_reserved_rights_inherit_no_licence(spark):
    # The owners are invented for the test.
    reserved, notice = "LicenseRef-All-Rights-Reserved", "LicenseRef-Copyright-Notice"
    rows = [
        ("LICENSE", "Released under the MIT License."), ("plain.c", "int x; // copyright law is hard"), ("a.txt", "Some words.\nAll rights reserved."),
        ("b.py", "# Copyright (c) Ann Example. All rights\n# reserved.\nx = 1"), ("c.py", "# Copyright 2020 Ann Example\nx = 1"),
        ("d.py", "# Copyright 2020 Ann Example. All rights reserved.\n# Licensed under the Apache License, Version 2.0."),
    ]
    assert licences_by_path(spark, rows) == {
        "LICENSE": ("MIT", "LICENSE"), "plain.c": ("MIT", ""), "a.txt": (reserved, "a.txt"), "b.py": (reserved, "b.py"),
        "c.py": (notice, "c.py"), "d.py": ("Apache-2.0", "d.py"),
    }


def test_unknown_licences_are_inherited_as_unknown(spark):
    unknown = "LicenseRef-Unknown"
    rows = [
        ("LICENSE", "Released under the MIT License."), ("vendor/LICENSE", "For use under a written contract only."), ("vendor/a/x.c", "int x;"),
        ("vendor/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("vendor/b/x.c", "int x;"), ("tools/license.py", "print(1)"),
        ("tools/x.py", "print(2)"), ("mixed/LICENSE", "Ask us first."), ("mixed/LICENSE-docs", "Licensed under CC BY 4.0."), ("mixed/x.c", "int x;"),
        ("closed/LICENSE", "All rights reserved."), ("closed/x.c", None), ("empty/LICENSE", None), ("empty/x.c", ""),
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert licences_by_path(spark, rows) == {
        "LICENSE": ("MIT", "LICENSE"), "vendor/LICENSE": (unknown, "vendor/LICENSE"), "vendor/a/x.c": (unknown, "vendor"),
        "vendor/b/COPYING": ("Apache-2.0", "vendor/b/COPYING"), "vendor/b/x.c": ("Apache-2.0", "vendor/b"), "tools/license.py": ("MIT", ""),
        "tools/x.py": ("MIT", ""), "mixed/LICENSE": (unknown, "mixed/LICENSE"), "mixed/LICENSE-docs": ("CC-BY-4.0", "mixed/LICENSE-docs"),
        "mixed/x.c": (unknown, "mixed"), "closed/LICENSE": (reserved, "closed/LICENSE"), "closed/x.c": (reserved, "closed"),
        "empty/LICENSE": (unknown, "empty/LICENSE"), "empty/x.c": (unknown, "empty"),
    }


def test_wrapped_licence_texts_are_recognised(spark):
    texts = {name: text.replace("<year> <copyright holders>", "2021 Ann Example") for name, text in TEXTS.items()}
    rows = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [(f"{name}/a/code.c", "int x;") for name in texts]
    expected = {f"{name}/LICENSE": (name, f"{name}/LICENSE") for name in texts} | {f"{name}/a/code.c": (name, name) for name in texts}
    comment = lambda text: "".join(f"# {line}\n" for line in text.splitlines()) + "import os\nprint(os.name, 'and more code')\n"
    gnu = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

You should have received a copy of the GNU General Public License along
with this program."""
    mozilla = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    apache = texts["Apache-2.0"][texts["Apache-2.0"].rindex("Licensed under") :]
    headers = {"GPL-2.0": gnu, "MPL-2.0": mozilla, "Apache-2.0": apache, "MIT": texts["MIT"], "BSD-2-Clause": texts["BSD-2-Clause"], "BSD-3-Clause": texts["BSD-3-Clause"]}
    rows += [(f"{name}.py", comment(text)) for name, text in headers.items()]
    rows += [(f"{name}.c", f"/*\n{text}\n*/\nint main(void) {{ return 0; }}\n") for name, text in headers.items()]
    expected |= {f"{name}.{kind}": (name, f"{name}.{kind}") for name in headers for kind in ("py", "c")}
    assert licences_by_path(spark, rows) == expected


def hits(text, items, window=13):
    """Words of ``text`` inside a window of an item, and the items found, by scanning."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item, passage in items:
        own = cut(passage)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [8_000_000, 40])
def test_benchmark_passages_match_a_scan(spark, odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(12)
    vocabulary = ["to", "be", "or", "not", "é", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([3, 5, 13, 20, 40])] + [(9, None), (10, "!!"), (None, "be be be be")]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(60))) + " " + str(rng.choice(items)[1])) for i in range(60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    for i, text in docs:
        n, hit, names = hits(text, [x for x in items if x[1]])
        assert found[i] == (n, hit, [x for x in names if x != "None"])
    assert find_passages(odd_docs, benchmark).count() == odd_docs.count()
    assert find_passages(no_docs, benchmark).count() == 0
    assert find_passages(odd_docs, benchmark.filter("false")).filter("n_hit > 0").count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    rng = random.Random(13)
    texts = ["x" * rng.randrange(2000) for _ in range(400)] + ["same"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(docs, 8).collect()
    loads, slots, homes = Counter(), {}, {}
    for r in rows:
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) <= 1.01 * sum(loads.values()) / 8 + 1
    assert all(len(s) == 1 for s in homes.values())
    assert pack(odd_docs).count() == odd_docs.count() and pack(no_docs).count() == 0


def test_a_text_with_most_of_the_bytes_is_spread(spark):
    docs = spark.createDataFrame([(i, "copy" * 50 if i % 3 else "x" * (i % 97)) for i in range(900)], "doc_id long, text string")
    rows = pack(docs, 8).collect()
    loads = Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
    assert len(rows) == 900 and len(loads) == 8 and max(loads.values()) <= 1.1 * min(loads.values())


def test_best_fit_takes_the_tightest_shard():
    runs, shards = best_fit_decreasing([(6, 1), (5, 1), (4, 1), (3, 1), (2, 1)], 10)
    assert shards == 2 and {(size, shard) for size, _, shard in runs} == {(6, 0), (5, 1), (4, 0), (3, 1), (2, 1)}
