"""Turn raw documents into token ids for training, in five stages.

Each stage gets the documents that the one before kept, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import decode, encode
from sessionlens.llm.decontaminate import drop_contaminated
from sessionlens.llm.language_id import drop_unknown_languages
from sessionlens.llm.near_duplicates import drop_near_duplicates
from sessionlens.llm.texts import documents
from sessionlens.llm.token_digests import tokenizer_text
from sessionlens.llm.toxicity import drop_toxic
from sessionlens.storage import discard, discarding, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts written in a language that the documents' labels teach."""
    return drop_unknown_languages(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that the toxicity lexicon does not mark."""
    return drop_toxic(docs, sf_dir)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that quote the benchmark in less than a twentieth of their words."""
    return drop_contaminated(spark, docs, sf_dir)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them restores it.

    The ids are stored before they are decoded, so that each task runs one Python
    process with a vocabulary at a time.  Texts are compared by their digests, so
    that they need not travel beside their ids.
    """
    vocabulary = tokenizer_text()
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("sha256", digest(F.col("text")))
    encoded = stored(encode(marked, vocabulary, keep=["doc_id", "lang", "source", "sha256"]), "encoded-texts", compression="zstd")
    decoded = decode(encoded.select("doc", "ids"), vocabulary, keep=["doc", "ids"])
    row = F.col("doc.doc")
    return decoded.select(
        row["doc_id"].alias("doc_id"), row["lang"].alias("lang"), row["source"].alias("source"), "doc.ids",
        F.size("doc.ids").cast("long").alias("n_tokens"),
        (digest(F.col("text")) == row["sha256"]).alias("restored"),
    )


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; only the last one's table stays."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        last = docs
        with discarding() as passing:
            docs = stored(stage(spark, last, sf_dir), f"corpus-{name.replace(' ', '-')}")
            passing.remove(docs)
        discard(last)
    return docs
