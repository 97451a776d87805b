"""Drop exact copies with a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per
different text: its digest and the id of the document that holds it.  Each
delivery of documents is reduced to one row per digest, a sort-merge anti-join
finds the digests that the index lacks, and those are appended.  The index is
never shuffled, whatever its size, and only digests leave the scan of the texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.texts import documents
from sessionlens.storage import path_exists, read_json, run_dir, stored, write_json


class DigestIndex:
    """An index of digests in the folder ``path``, opened if it exists and created if not.

    ``buckets`` sets how many parts a new index has, by default the session's
    number of shuffle partitions; an existing index keeps its own.  One writer
    at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None) -> None:
        self.spark = spark
        if not path_exists(spark, f"{path}/about/_SUCCESS"):
            write_json(spark, {"buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))}, f"{path}/about")
        self.buckets = read_json(spark, f"{path}/about")["buckets"]
        self.name = f"text_digests_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        place = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )

    def table(self) -> DataFrame:
        """All digests and the documents that hold them, as of now."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that are new, each held by its smallest ``doc_id``.

        Adding the same documents again changes nothing, so a job that failed
        may simply run once more.
        """
        # Stored, so that the join meets one row per digest and not all copies of a frequent text.
        delivered = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id")), "delivered-digests")
        fresh = self._beside(delivered).join(self.table().hint("merge"), "digest", "left_anti")
        fresh.write.insertInto(self.name)

    def mark(self, digests: DataFrame) -> DataFrame:
        """Say for each row which document holds its text, and whether it is that one.

        ``digests`` must have been added.  Returns ``doc_id``, ``digest``,
        ``keep_id``, ``group_size`` (rows in ``digests`` with an equal text) and ``kept``.
        """
        groups = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
        # Stored, so that Spark can split the join where one text has very many copies.
        holders = stored(self._beside(groups).join(self.table().hint("merge"), "digest"), "digest-holders")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
        return digests.join(holders, "digest").select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))

    def _beside(self, rows: DataFrame) -> DataFrame:
        """Deal rows like the index's buckets, so that a join leaves the index in place."""
        return rows.repartition(self.buckets, "digest")


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store ``doc_id``, the ``digest`` of the normalised text, and which ``copy`` of that pair a row is.

    Rows that repeat both id and text are numbered from 1, so that only one of them is kept.
    """
    digest = F.unhex(F.sha2(normalised(F.col(f"`{text}`")).cast("binary"), 256))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), digest.alias("digest"))
    same = Window.partitionBy("digest", "doc_id").orderBy(F.lit(1))
    return stored(rows.withColumn("copy", F.row_number().over(same)), "text-digests")


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which document of each text stays: the one with the smallest id.

    The documents reach a new index in two deliveries, the older half of the ids
    first; the second is compared with what the index then holds.
    """
    digests = text_digests(documents(spark, data_dir))
    first, last = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    early = F.coalesce(F.col("doc_id") <= ((first or 0) + (last or 0)) // 2, F.lit(False))
    index.add(digests.filter(early))
    index.add(digests.filter(~early))
    return index.mark(digests).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


#: What :func:`copies_of_documents` returns.
COPIES_OF_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM t WINDOW same AS (PARTITION BY text_sha256)
"""
