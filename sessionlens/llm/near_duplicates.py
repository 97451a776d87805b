"""Group documents whose texts are nearly equal, by DartMinHash signatures.

1. Every distinct text gets a signature of its word shingles, cut into bands.
   Texts that agree in a band are linked to the band's smallest document, so a
   band of any size costs one link per text; connected texts form a candidate group.
2. The texts of a candidate group are brought together in blocks and all pairs are
   compared exactly inside the tasks.  Tasks return no pairs but a spanning forest
   of the links found.
3. A group of several blocks sends a few anchor texts to all of them, which connects
   the copies of a common text across blocks.  Texts outside the group's largest
   part are then compared with those of all other blocks.
4. Connected components of those links are the groups of near-duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sessionlens.llm.components import components
from sessionlens.llm.dart_minhash import signatures
from sessionlens.llm.forest import spanning_forest
from sessionlens.llm.texts import Texts, annotate, documents, packed, scrambled, words
from sessionlens.storage import discard, stored

SHINGLE = 5
SIMILARITY = 0.8
#: Twenty bands of six coordinates miss one pair in 400 at a similarity of 0.8, and fewer above.
BANDS, ROWS = 20, 6
#: Texts of a candidate group that are compared at a time.
BLOCK = 256
#: Texts, about, that meet all others of a larger group.
ANCHORS = 16


def shingles(texts: Texts, size: int = SHINGLE, repeats: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words: hash, weight and number of the text.

    A text of fewer words, but not none, is one shingle.  A shingle weighs 1, or
    with ``repeats`` as often as it occurs.
    """
    found = words(texts)
    counts = np.diff(found.firsts)
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), per_text)
    first = found.firsts[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    end = found.firsts[1:][owner]
    hashes = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    keys = np.zeros(len(owner), np.uint64)
    for i in range(size):
        keys = np.where(first + i < end, scrambled(keys + hashes[first + i]), keys)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)])
    weights = np.diff(np.append(fresh, len(keys))) if repeats else np.ones(len(fresh), np.int64)
    return keys[fresh], weights, owner[fresh]


def _bands(texts: Texts, size: int, repeats: bool) -> list[pa.Array]:
    keys, weights, owner = shingles(texts, size, repeats)
    signature = signatures(keys, weights.astype(float), owner, len(texts), BANDS * ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for row in range(ROWS):
        bands = scrambled(bands + signature[:, row::ROWS])
    some = np.bincount(owner, minlength=len(texts)) > 0
    ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(bands[some].ravel().view(np.int64)))]


def similarities(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of all pairs of ``n`` sets with whole weights."""
    copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    owner = np.repeat(owner, weights)
    elements, column = np.unique(np.repeat(keys, weights) + copy.astype(np.uint64), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, rows = column[order], owner[order]
    common = np.zeros((n, n), np.float64)
    for low in range(0, len(elements), 8192):
        a, b = np.searchsorted(column, (low, low + 8192))
        held = np.zeros((n, min(8192, len(elements) - low)), np.float32)
        held[rows[a:b], column[a:b] - low] = 1
        common += held @ held.T
    size = np.bincount(owner, minlength=n)
    return common / np.maximum(size[:, None] + size[None, :] - common, 1)


def _links(table: pa.Table, size: int, similarity: float, repeats: bool) -> pa.Table:
    """A spanning forest of the links among one block or pair of blocks."""
    ids = table["id"].to_numpy()
    keys, weights, owner = shingles(packed(table["text"].combine_chunks()), size, repeats)
    near = similarities(keys, weights, owner, len(ids)) >= similarity - 1e-12
    root = ids[spanning_forest(near, ids)]
    return pa.table({"a": ids[root != ids], "b": root[root != ids]})


def _dealt(members: DataFrame) -> DataFrame:
    """Deal the members of each ``group`` into ``blocks`` of about ``BLOCK``; ``n`` counts them."""
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    return members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _between_blocks(large: DataFrame, links: DataFrame) -> DataFrame | None:
    """Which texts of ``large`` groups must still meet, given the ``links`` found inside blocks.

    Texts of a group's largest connected part need no more links among themselves.
    Each other text meets all blocks but its own, so what is sent grows with the
    group's size times the number of blocks that the other texts fill.
    """
    part_of = components(links.join(large.select(F.col("id").alias("a")), "a", "left_semi"))
    parts = large.join(part_of.withColumnRenamed("node", "id"), "id", "left")
    parts = stored(parts.withColumn("part", F.coalesce("component", "id")), "candidate-parts")
    counted = parts.groupBy("group", "part").agg(F.count(F.lit(1)).alias("members"))
    largest = counted.groupBy("group").agg(F.max(F.struct("members", "part"))["part"].alias("part"))
    others = _dealt(parts.join(largest, ["group", "part"], "left_anti").select("id", "group"))
    others = stored(others.select("id", "group", F.col("blocks").alias("turns"), F.col("block").alias("turn")), "unconnected-texts")
    discard(part_of, parts)
    if others.isEmpty():
        discard(others)
        return None
    own = large.select("id", "group", "blocks", "block")
    elsewhere = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    seeking = others.join(own, ["id", "group"]).select("id", "group", "turn", F.explode(elsewhere).alias("block"))
    turns = F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")
    held = own.join(others.select("group", "turns").distinct(), "group").select("id", "group", turns, "block")
    meetings = stored(seeking.unionByName(held), "texts-to-compare")
    discard(others)
    return meetings


def near_duplicates(
    docs: DataFrame,
    size: int = SHINGLE,
    similarity: float = SIMILARITY,
    repeats: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, its group's smallest id ``group_id`` and whether it is ``kept``.

    Documents are linked if their texts are equal, or if their shingles of ``size``
    words have a (weighted, with ``repeats``) Jaccard similarity of at least
    ``similarity``; groups are the connected documents.  One row per distinct id:
    rows that repeat an id count as versions of one document.  A null text equals
    nothing; texts without words are linked only if equal.  Rows without an id
    are left out.  Candidates are found for ``similarity`` from about 0.8 up.
    """
    content = F.col(text).cast("string")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), content.alias("text")).filter("id is not null")
    marked = rows.withColumn("same", F.unhex(F.md5(F.col("text").cast("binary"))))
    schema = StructType([StructField("bands", ArrayType(LongType()))])
    found = annotate(marked, lambda: lambda texts: _bands(texts, size, repeats), schema, "text", ["id", "same"])
    signed = stored(found.select("doc.*", "bands"), "near-duplicate-bands")

    distinct = signed.filter("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    copies = signed.join(distinct.filter("n > 1").select("same", F.col("id").alias("first")), "same")
    copies = copies.filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    banded = signed.join(distinct.select("id", "same"), ["id", "same"], "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    candidates = banded.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b"))
    linked = components(candidates)
    group = linked.unionAll(linked.select("component", "component").distinct()).toDF("id", "group")
    placed = stored(_dealt(group), "candidate-groups")
    # Grouped texts grow with the corpus, so joins with them are shuffles at every size.
    texts = stored(rows.join(placed.hint("merge"), "id").select("text", *placed.columns), "candidate-texts", compression="zstd")
    anchor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("anchor")), F.col("n")) < ANCHORS)
    meets = F.when(anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    compare = partial(_links, size=size, similarity=similarity, repeats=repeats)
    blocks = texts.select("id", "text", "group", F.explode(meets).alias("block")).groupBy("group", "block")
    near = stored(blocks.applyInArrow(lambda table: compare(table), "a long, b long"), "near-duplicate-links")
    large = placed.filter("blocks > 1")
    between = None if large.isEmpty() else _between_blocks(large, near)
    links = near.unionAll(copies)
    if between is not None:
        met = texts.filter("blocks > 1").select("id", "text").join(between.hint("merge"), "id")
        links = links.unionAll(met.groupBy("group", "block", "turn").applyInArrow(lambda table: compare(table), "a long, b long"))

    class_of = components(links)
    discard(linked, placed, texts, near, *([] if between is None else [between]))
    ids = signed.select("id").distinct().join(class_of.withColumnRenamed("node", "id"), "id", "left")
    return ids.select(
        F.col("id").alias("doc_id"),
        F.coalesce("component", "id").alias("group_id"),
        F.col("component").isNull().alias("kept"),
    )


def duplicate_groups_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay.

    Of rows that repeat an id, the one with the smallest hash of its text stays.
    """
    others = near_duplicates(docs).filter("not kept").select("doc_id")
    versions = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.filter("doc_id is not null").join(others, "doc_id", "left_anti").withColumn("_version", F.row_number().over(versions))
    return kept.filter("_version = 1").select(docs.columns).unionAll(docs.filter("doc_id is null"))
