"""Encode the documents and prove by digests that decoding restores them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.byte_pairs import decode, encode
from sessionlens.llm.texts import documents

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_tokens`` and the digests of its token ids and of the decoded text."""
    encoded = encode(docs, tokenizer_json, text, [doc_id]).select(
        F.col("doc")[doc_id].alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = decode(encoded, tokenizer_json, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc.*", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(documents(spark, data_dir), tokenizer_text())
