"""The corpus pipeline and its stages on a small corpus with awkward rows."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessionlens.storage import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=rng.randrange(1, 5))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of invented tables: prose, copies, a benchmark passage, insults ("grobnik" is made up) and odd rows."""
    rng = random.Random(7)
    passage = prose(rng, 60)
    rows = [(i, prose(rng, 80)) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(5)] + [(310 + i, rows[i][1] + " Ka.") for i in range(5, 10)]
    rows += [(320, passage), (321, prose(rng, 300) + passage[:40])]
    rows += [(400 + i, prose(rng, 20) + " grobnik" * 3) for i in range(80)]
    odd = [(500, None), (501, ""), (502, "12 + 7 !!"), (503, "語 🙂 \u0001"), (504, prose(rng, 20_000)), (504, prose(rng, 20))]
    table = [(i, t, "aa", "web", len(t or "")) for i, t in rows + odd] + [(None, prose(rng, 50), None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 400)) for i, _ in rows] + [(500, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_the_pipeline_keeps_clean_documents(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    kept = {r["doc_id"] for r in found}
    assert len(found) == len(kept) and all(r["restored"] and r["n_tokens"] == len(r["ids"]) for r in found)
    assert kept >= set(range(300)) | {321, 504, None}
    gone = {*range(300, 305), *range(315, 320), 320, *range(400, 480), 500, 501, 502}
    assert kept & gone == set()


def test_stages_keep_columns_and_accept_odd_rows(spark, corpus, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd_docs.withColumn("source", F.lit("x")), no_docs.withColumn("source", F.lit("x"))):
            kept = stage(spark, docs, corpus)
            assert kept.columns == docs.columns, name
            assert kept.exceptAll(docs).count() == 0, name


def test_tokens_are_stored_before_they_are_decoded(spark, corpus):
    """Encoding and decoding in one task would hold two Python processes with a vocabulary each."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = corpus_pipeline.tokenize(spark, docs, corpus)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_only_the_last_table_stays(spark, corpus):
    runs = Path(shared_dir(spark).removeprefix("file:"), "sessionlens", "runs")
    before = set(runs.glob("*"))
    corpus_pipeline.run(spark, corpus)
    assert [p.name.rsplit("-", 1)[0] for p in set(runs.glob("*")) - before] == ["corpus-tokens"]
