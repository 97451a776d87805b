"""Find benchmark passages inside documents.

Benchmark items are cut into windows of consecutive words.  Each shard of
documents (a few megabytes of text within a task) gets an FM-index; all windows
are searched backwards through its wavelet matrix, matches are located by
sampled suffix positions and merged into spans of words per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sessionlens.llm.fm_index import FMIndex
from sessionlens.llm.texts import Texts, annotate, documents, packed, words

WINDOW = 13
#: Benchmark text that is searched, and held in memory, at a time.
BLOCK_BYTES = 8_000_000
#: Bytes of documents in a shard with an index of its own.
SHARD_BYTES = 1_000_000

_SPANS = ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))
_RESULT = StructType(
    [StructField("n_words", LongType()), StructField("spans", _SPANS), StructField("items", ArrayType(StringType()))]
)


class Phrases:
    """All windows of some benchmark items, as symbols of the items' own vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.ids = [item for item, _ in items]
        found = words(packed(pa.array([text for _, text in items], pa.large_string())))
        self.vocabulary, symbols = np.unique(found.hashes, return_inverse=True)
        counts = np.diff(found.firsts)
        lengths = np.minimum(counts, window)
        per_item = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(items)), per_item)
        self.lengths = lengths[self.item]
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        at = (found.firsts[:-1][self.item] + nth)[:, None] + np.arange(window)
        padded = np.concatenate([symbols + 1, np.zeros(window, np.int64)])
        self.symbols = np.where(np.arange(window) < self.lengths[:, None], padded[at], 0)
        self.shortest = int(self.lengths.min(initial=window))


def occurrences(texts: Texts, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, and first word, end and item of each phrase occurrence in the shard."""
    found = words(texts)
    none = np.zeros(0, np.int64)
    if not len(found.hashes) or not len(phrases.item):
        return found.firsts, none, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == found.hashes, at + 1, 0)
    # Only runs of benchmark words at least as long as the shortest phrase can hold one; index those.
    fresh = np.concatenate([[True], (symbols[1:] == 0) | (symbols[:-1] == 0)])
    fresh[found.firsts[:-1][found.firsts[:-1] < len(symbols)]] = True
    begins = np.flatnonzero(fresh)
    lengths = np.diff(np.append(begins, len(symbols)))
    useful = (symbols[begins] > 0) & (lengths >= phrases.shortest)
    begins, lengths = begins[useful], lengths[useful]
    if not len(begins):
        return found.firsts, none, none, none
    room = lengths + 1
    offset = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
    origin = np.repeat(begins, room) + offset
    sequence = np.where(offset < np.repeat(lengths, room), symbols[np.minimum(origin, len(symbols) - 1)], 0)
    index = FMIndex(sequence)
    first, end = index.search(phrases.symbols, phrases.lengths)
    counts = end - first
    rows = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = origin[index.locate(rows)]
    return found.firsts, start, start + np.repeat(phrases.lengths, counts), np.repeat(phrases.item, counts)


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), values)


def _matcher(phrases: Phrases):
    def match(texts: Texts) -> list[pa.Array]:
        n = len(texts)
        firsts, start, end, item = occurrences(texts, phrases)
        change = np.bincount(start, minlength=firsts[-1] + 1) - np.bincount(end, minlength=firsts[-1] + 1)
        covered = np.cumsum(change)[: firsts[-1]] > 0
        owner = np.repeat(np.arange(n), np.diff(firsts))
        left = covered & ~np.concatenate([[False], covered[:-1] & (owner[1:] == owner[:-1])])[: len(covered)]
        right = covered & ~np.concatenate([covered[1:] & (owner[1:] == owner[:-1]), [False]])[: len(covered)]
        left, right = np.flatnonzero(left), np.flatnonzero(right)
        of = owner[left]
        spans = pa.StructArray.from_arrays([left - firsts[of], right - firsts[of]], ["first", "last"])
        pairs = np.unique(owner[start] * (len(phrases.ids) + 1) + item)
        names = pa.array([phrases.ids[i] for i in pairs % (len(phrases.ids) + 1)], pa.string())
        return [pa.array(np.diff(firsts)), _lists(of, n, spans), _lists(pairs // (len(phrases.ids) + 1), n, names)]

    return match


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    window: int = WINDOW,
) -> DataFrame:
    """For every document, the spans of words that occur in a window of a benchmark item.

    Words are runs of ASCII letters (lower-cased), digits and other characters
    beyond ASCII.  An item of fewer words than ``window`` is one window; an item
    without words, or null, matches nothing.  Returns ``doc`` (struct of the kept
    input columns), ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (first and last word, counted from 0, merged where they overlap or touch) and
    ``items`` (sorted distinct ids of items that occur; null ids are left out).
    A null text has no words.  The benchmark is searched in blocks of bounded size,
    each a further step over the same rows, so its size is not limited by memory.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    result = docs
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).orderBy("id", "text").collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in part], window))
        last = b == blocks - 1
        work = lambda phrases=phrases: _matcher(phrases.value)
        found = annotate(result, work, _RESULT, text if b == 0 else "text", keep if blocks == 1 else None, SHARD_BYTES)
        result = found if b == 0 and last else _merged(found, b, text, last, docs.columns if keep is None else keep)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return result.select(
        "doc", "n_words", covered.alias("n_hit"), "spans",
        F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))).alias("items"),
    )


def _merged(found: DataFrame, block: int, text: str, last: bool, keep: list[str]) -> DataFrame:
    """Join the spans and items of one more benchmark block to those of the blocks before."""
    if block == 0:
        return found.select(F.col("doc").alias("row"), F.col("doc")[text].alias("text"), "n_words", "spans", "items")
    step = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= s["first"] - 1),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                             F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    spans = F.aggregate(
        F.array_sort(F.concat("doc.spans", "spans")), F.expr("cast(array() as array<struct<first:bigint,last:bigint>>)"), step
    )
    row = F.col("doc.row")
    if last:
        row = F.struct(*[row[c].alias(c) for c in keep])
    return found.select(
        row.alias("doc" if last else "row"), F.col("doc.text").alias("text"), "n_words",
        spans.alias("spans"), F.concat("doc.items", "items").alias("items"),
    )


def contaminated() -> Column:
    """Whether benchmark words make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark: counts, items that occur, and whether it is contaminated."""
    found = find_passages(documents(spark, data_dir), _benchmark(spark, data_dir), keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "spans",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less those that quote the benchmark in at least a twentieth of their words."""
    return find_passages(docs, _benchmark(spark, data_dir)).filter(~contaminated()).select("doc.*")


def _benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
