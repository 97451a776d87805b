"""Rank documents for many queries by their words, with integer BM25-like scores.

Two passes read the documents.  The first counts documents, words and, for each
query term, the documents that hold it.  The second cuts the texts into shards of
a few megabytes and turns each into posting lists of the query terms.  For a
query, the short lists are summed term by term into accumulators.  These then
act as one more list with an upper bound, beside the long lists, and documents
are scored together: lists whose bounds can't lift a document into the best are
only looked up for documents that other lists bring in.  Every task keeps its
best documents from shard to shard, so that later shards skip more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.texts import Words, chunks, documents, packed, words

BEST = 10
#: Length normalisation in hundredths.
LENGTH_SHARE = 75
#: Bytes of documents that share posting lists.
SHARD_BYTES = 4_000_000
#: Query text that is searched, and held in memory, at a time.
BLOCK_BYTES = 4_000_000
#: Lists up to this share of a shard's documents are short.
SHORT = 1 / 16
#: Stands for a null id, which ranks last among equal scores.
_NO_ID = 2**63 - 1


@dataclass
class Queries:
    """Queries as terms of a common vocabulary: terms ``firsts[q]:firsts[q + 1]`` belong to query q."""

    names: list[str]
    vocabulary: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    firsts: np.ndarray


@dataclass
class Weights:
    """What the whole corpus says: documents, words, and the weight of each term of the vocabulary."""

    documents: int
    words: int
    terms: np.ndarray


@dataclass
class Postings:
    """A shard's lists: term t occurs in ``docs[firsts[t]:firsts[t + 1]]``, worth ``values`` per unit of weight."""

    firsts: np.ndarray
    docs: np.ndarray
    values: np.ndarray
    peaks: np.ndarray


def parsed(rows: list[tuple[str, str]]) -> Queries:
    """Cut query texts into terms; rows of one name form one query."""
    names = sorted({name for name, _ in rows})
    found = words(packed(pa.array([text for _, text in rows], pa.large_string())))
    vocabulary, terms = np.unique(found.hashes, return_inverse=True)
    number = {name: i for i, name in enumerate(names)}
    of = np.repeat(np.array([number[name] for name, _ in rows], np.int64), np.diff(found.firsts))
    pairs, repeats = np.unique(of * max(len(vocabulary), 1) + terms, return_counts=True)
    of, terms = np.divmod(pairs, max(len(vocabulary), 1))
    return Queries(names, vocabulary, terms, repeats, np.searchsorted(of, np.arange(len(names) + 1)))


def _known(found: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term and document of each word that is in the vocabulary, by term, then document."""
    at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    places = np.flatnonzero(vocabulary[at] == found.hashes)
    of = np.searchsorted(found.firsts, places, "right") - 1
    order = np.argsort(at[places], kind="stable")
    return at[places][order], of[order]


def _counts(queries: Queries):
    """Per task, the number of documents (term -1), of words (-2), and of documents per query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.vocabulary), np.int64)
        total = np.zeros(2, np.int64)
        for part in chunks(batches, "text"):
            found = words(packed(part["text"]))
            total += np.count_nonzero(np.diff(found.firsts)), len(found.hashes)
            terms, docs = _known(found, queries.vocabulary)
            pairs = np.ones(len(terms), bool)
            pairs[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
            held += np.bincount(terms[pairs], minlength=len(held))
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [-1, -2])), pa.array(np.append(held[seen], total))], ["term", "n"]
        )

    return count


def postings(found: Words, vocabulary: np.ndarray, corpus: Weights) -> Postings:
    """Posting lists of the vocabulary's terms in one shard of documents."""
    terms, docs = _known(found, vocabulary)
    fresh = np.ones(len(terms), bool)
    fresh[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
    starts = np.flatnonzero(fresh)
    times = np.diff(np.append(starts, len(terms)))
    terms, docs = terms[starts], docs[starts]
    lengths = np.diff(found.firsts)
    norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * corpus.documents // max(corpus.words, 1)
    values = 1_000_000_000 * times // (1000 * times + 8 * norm[docs])
    firsts = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
    peaks = np.zeros(len(vocabulary), np.int64)
    used = np.flatnonzero(np.diff(firsts))
    if len(used):
        peaks[used] = np.maximum.reduceat(values, firsts[used])
    return Postings(firsts, docs, values, peaks)


def matches(shard: Postings, n_docs: int, terms: np.ndarray, weights: np.ndarray, best: int, least: int):
    """Documents of a shard that may be among the ``best``, with whole scores, given that ``least`` must be reached."""
    sizes = shard.firsts[terms + 1] - shard.firsts[terms]
    useful = (sizes > 0) & (weights > 0)
    terms, weights, sizes = terms[useful], weights[useful], sizes[useful]
    short = sizes <= n_docs * SHORT
    scores = np.zeros(n_docs, np.int64)
    for t, weight in zip(terms[short].tolist(), weights[short].tolist()):
        a, b = shard.firsts[t], shard.firsts[t + 1]
        scores[shard.docs[a:b]] += weight * shard.values[a:b]
    touched = np.flatnonzero(scores)
    if len(touched) >= best:
        # A sum over some terms never exceeds the whole score, so the best sums are a bar to pass.
        least = max(least, int(np.partition(scores[touched], -best)[-best]))
    # The accumulators are one list among the long ones; -1 marks them.
    lists = np.append(terms[~short], -1)
    factors = np.append(weights[~short], 1)
    bounds = np.append(weights[~short] * shard.peaks[terms[~short]], scores.max(initial=0))
    order = np.argsort(bounds, kind="stable")
    lists, factors, bounds = lists[order].tolist(), factors[order].tolist(), bounds[order]
    within = np.cumsum(bounds)
    looked_up = int(np.searchsorted(within, least, "left"))
    candidates = np.zeros(n_docs, bool)
    for t, weight in zip(lists[looked_up:], factors[looked_up:]):
        if t < 0:
            candidates[touched] = True
        else:
            a, b = shard.firsts[t], shard.firsts[t + 1]
            scores[shard.docs[a:b]] += weight * shard.values[a:b]
            candidates[shard.docs[a:b]] = True
    docs = np.flatnonzero(candidates)
    # The accumulators' sums stand in ``scores`` already, so only long lists are looked up.
    behind = [i for i in range(looked_up - 1, -1, -1) if lists[i] >= 0]
    left = int(bounds[behind].sum()) if behind else 0
    for i in behind:
        docs = docs[scores[docs] + left >= least]
        left -= int(bounds[i])
        a, b = shard.firsts[lists[i]], shard.firsts[lists[i] + 1]
        if a == b or not len(docs):
            continue
        at = np.minimum(np.searchsorted(shard.docs[a:b], docs), b - a - 1)
        there = shard.docs[a:b][at] == docs
        scores[docs[there]] += factors[i] * shard.values[a:b][at[there]]
    docs = docs[(scores[docs] >= least) & (scores[docs] > 0)]
    return docs, scores[docs]


def _search(queries: Queries, corpus: Weights, best: int):
    weights = corpus.terms[queries.terms] * queries.repeats

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.names)
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
        for part in chunks(batches, "text", SHARD_BYTES):
            found = words(packed(part["text"]))
            ids = part["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            shard = postings(found, queries.vocabulary, corpus)
            for q in range(n):
                own = slice(queries.firsts[q], queries.firsts[q + 1])
                held, scored = top[q]
                least = int(scored[-1]) if len(scored) == best else 1
                docs, scores = matches(shard, len(ids), queries.terms[own], weights[own], best, least)
                if len(docs):
                    held, scored = np.append(held, ids[docs]), np.append(scored, scores)
                    order = np.lexsort([held, -scored])[:best]
                    top[q] = held[order], scored[order]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([name for name, (held, _) in zip(queries.names, top) for _ in held], pa.string()),
                pa.array(np.concatenate([held for held, _ in top])),
                pa.array(np.concatenate([scored for _, scored in top])),
            ],
            ["query", "doc_id", "score"],
        )

    return search


def rank(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each query: ``query`` (its id as text), ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters (lower-cased), digits and characters beyond
    ASCII.  A document scores a term's weight times a share that grows with the
    term's occurrences and falls with the document's length; repeated query
    terms count each time.  Equal scores go by ascending id, null ids last; each
    row is a document of its own, also where ids repeat.  A query whose terms
    occur nowhere returns nothing, as do queries without terms or id.  Rows of
    queries with one id are taken together.  Null texts have no terms.

    Queries are searched in blocks of bounded size, each by two passes over the documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(f"`{query_id}`").cast("string").alias("id"), F.col(f"`{query_text}`").cast("string").alias("text"))
    asked = asked.dropna().distinct()
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for b in range(blocks):
        part = parsed([tuple(r) for r in asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect()])
        if not len(part.vocabulary):
            continue
        counts = rows.select("text").mapInArrow(_counts(part), "term long, n long").groupBy("term").agg(F.sum("n"))
        ranked = rows.mapInArrow(_search(part, _weights(part, dict(map(tuple, counts.collect()))), best), "query string, doc_id long, score long")
        found = ranked if found is None else found.unionAll(ranked)
    if found is None:
        return spark.createDataFrame([], "query string, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "query", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )


def _weights(queries: Queries, counts: dict[int, int]) -> Weights:
    n = counts.get(-1, 0)
    held = [counts.get(t, 0) for t in range(len(queries.vocabulary))]
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held]
    return Weights(n, counts.get(-2, 0), np.array(weights, np.int64))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its words."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = rank(documents(spark, data_dir), items)
    return found.select(F.col("query").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
