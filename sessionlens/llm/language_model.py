"""Score texts with a language model learned by context-tree weighting.

The model has one probability per distinct short byte string, and as a base of
comparison a count per word; both grow with the corpus and stay distributed.
Documents are dealt into chunks.  A chunk asks for each of its distinct strings
and words once, in lists by hash bucket; the buckets answer all chunks, and the
answers meet the chunk's texts again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.context_tree import DEPTH, Level, decisions, mixed, subtree
from sessionlens.llm.texts import LOWER, Texts, chunks, documents, packed, scrambled, words
from sessionlens.storage import stored

#: Bytes of text in a chunk.
CHUNK = 64_000_000
#: Strings whose predictions are mixed at once.
AT_ONCE = 1 << 16
STRING, WORD = 0, 1
#: Depth of the contexts whose strings are weighed together in a task; shallower ones are few enough to share.
TOP = 3
#: Bits that a string leaves free in a long, for the number of a text.
OWNER_BITS = 63 - 8 * (DEPTH + 1)

_TOKEN = np.ones(256, bool)
_TOKEN[[0x20, *range(0x09, 0x0E)]] = False


def strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lower-cased texts and an end mark, each with its context; and the text it is from."""
    ends = texts.offsets[1:] + np.arange(1, len(texts) + 1)
    data = np.zeros(len(texts.data) + len(texts) + DEPTH, np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets) + 1)
    letters = np.ones(len(owner), bool)
    letters[ends - 1] = False
    data[DEPTH:][letters] = LOWER[texts.data]
    found = data[DEPTH:].astype(np.int64)
    place = np.arange(len(owner)) - (ends - np.diff(texts.offsets) - 1)[owner]
    for back in range(1, DEPTH + 1):
        before = np.where(place >= back, data[DEPTH - back : len(data) - back], 0).astype(np.int64)
        found |= before << (8 * (DEPTH + 1 - back))
    return found, owner


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts, _TOKEN)
    return (found.hashes >> np.uint64(2)).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(found.firsts))


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _tally_ones(keys: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_tally`` for counts of 0 and 1, which are sorted along with the keys."""
    both = np.sort(keys << 1 | flags)
    first = np.flatnonzero(np.concatenate([[True], both[1:] >> 1 != both[:-1] >> 1])[: len(both)])
    return both[first] >> 1, np.add.reduceat(both & 1, first) if len(first) else both


def _add(tallies: list[tuple[np.ndarray, np.ndarray]], new: tuple[np.ndarray, np.ndarray]) -> None:
    """Append a tally, and merge the last ones while they are of like size, so that repeated keys don't pile up."""
    tallies.append(new)
    while len(tallies) > 1 and len(tallies[-2][0]) < 2 * len(tallies[-1][0]):
        _merge(tallies, 2)


def _merge(tallies: list[tuple[np.ndarray, np.ndarray]], n: int) -> None:
    """Replace the last ``n`` tallies by their sum."""
    keys, counts = (np.concatenate(side) for side in zip(*tallies[-n:]))
    del tallies[-n:]
    tallies.append(_tally(keys, counts))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def _by_bucket(keys: np.ndarray, values: np.ndarray, buckets: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Split sorted keys and their values into one list per hash bucket; the order within a list stays."""
    bucket = (scrambled(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    some, counts = np.unique(bucket, return_counts=True)
    ends = np.cumsum(counts)
    return some, _lists(keys[order], ends), _lists(values[order], ends)


def _inventory(batches, buckets: int) -> list[list[pa.Array]]:
    """Distinct strings and words of some texts by hash bucket, with how often each occurs in training texts."""
    parts = {STRING: [], WORD: []}
    for batch in batches:
        texts, learn = packed(batch["text"]), 1 - batch["held_out"].to_numpy(zero_copy_only=False).astype(np.int64)
        for kind, (keys, owner) in ((STRING, strings(texts)), (WORD, _word_keys(texts))):
            _add(parts[kind], _tally_ones(keys, learn[owner]))
    rows = []
    for kind, found in parts.items():
        _merge(found, len(found))
        keys, counts = found.pop()
        some, keys, counts = _by_bucket(keys, counts, buckets)
        rows.append([pa.array(np.full(len(some), kind, np.int32)), pa.array(some), keys, counts])
    return rows


_COUNTED = ["kind", "bucket", "keys", "counts"]


def _count(buckets: int):
    """Count the strings and words of a partition, a chunk at a time."""

    def run(batches):
        held, size = [], 0
        for batch in chunks(batches, "text"):
            held.append(batch)
            size += len(packed(batch["text"]).data)
            if size >= CHUNK:
                yield from (pa.RecordBatch.from_arrays(row, _COUNTED) for row in _inventory(held, buckets))
                held, size = [], 0
        if held:
            yield from (pa.RecordBatch.from_arrays(row, _COUNTED) for row in _inventory(held, buckets))

    return run


def _ask(buckets: int):
    """The distinct strings and words of a chunk."""

    def run(table: pa.Table) -> pa.Table:
        found = _inventory(chunks(table.to_batches(), "text"), buckets)
        chunk = table["chunk"][0].as_py()
        return pa.concat_tables(pa.table([np.full(len(row[0]), chunk), *row[:3]], ["chunk", *_COUNTED[:3]]) for row in found)

    return run


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _total(table: pa.Table) -> pa.Table:
    """Corpus counts of a bucket's strings or words."""
    keys, counts = _tally(_flat(table["keys"]), _flat(table["counts"]))
    end = np.array([len(keys)])
    return pa.table([table["kind"][:1], table["bucket"][:1], _lists(keys, end), _lists(counts, end)], ["kind", "bucket", "keys", "counts"])


def _by_context(batches):
    """Deal counted strings by the bytes nearest before the last."""
    for batch in batches:
        keys, counts = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("keys", "counts"))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        context, n = np.unique(keys >> (8 * (DEPTH + 1 - TOP)), return_counts=True)
        ends = np.cumsum(n)
        yield pa.RecordBatch.from_arrays([pa.array(context), _lists(keys, ends), _lists(counts, ends)], ["context", "keys", "counts"])


_TREE = "keys array<long>, predicted array<float>, nodes array<long>, ones array<double>, total array<double>, weighted array<double>"


def _grow(table: pa.Table) -> pa.Table:
    """Predictions of depth ``TOP`` and below for all strings of one context of that depth."""
    keys, counts = _tally(_flat(table["keys"]), _flat(table["counts"]))
    predicted, seen, top = subtree(keys, counts, TOP)
    predicted = np.where(seen, predicted, np.nan).astype(np.float32)
    columns = [keys, predicted.ravel(), top.keys, top.ones, top.total, top.weighted]
    return pa.table([_lists(c, np.array([len(c)])) for c in columns], [c.split()[0] for c in _TREE.split(", ")])


def _shallower(nodes: np.ndarray) -> np.ndarray:
    """The same nodes in the context without its farthest byte."""
    return (nodes >> 16 << 8) | (nodes & 255)


class Crown:
    """The contexts of fewer than ``TOP`` bytes: at most 65,793 for each of 255 nodes."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray) -> None:
        bits, counts = np.repeat([0, 1], len(nodes)), np.concatenate([zeros, ones])
        self.levels: list[Level] = []
        groups, first = np.tile(nodes, 2), np.arange(len(nodes))
        for _ in range(TOP):
            level = Level(groups, bits, counts)
            level.weigh(np.bincount(level.of[first], weighted, minlength=len(level.keys)))
            self.levels.append(level)
            groups, first, weighted = _shallower(groups), level.first, level.weighted

    def predict(self, keys: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each string; ``deeper`` predictions are NaN where nothing was seen.

        Eight decisions a string take much room, so strings are taken a few at a time.
        """
        found = np.empty(len(keys))
        for a in range(0, len(keys), AT_ONCE):
            b = a + AT_ONCE
            found[a:b] = self._predict(keys[a:b], deeper[8 * a : 8 * b].astype(float))
        return found

    def _predict(self, keys: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        seen = ~np.isnan(deeper)
        nodes, bits = decisions(keys & 255)
        context = keys >> (8 * (DEPTH + 2 - TOP))
        groups, bits = ((context << 8)[:, None] | nodes).ravel(), bits.ravel()
        for level in self.levels:
            of = np.searchsorted(level.keys, groups)
            deeper, seen = mixed(level, of, bits, deeper, seen), level.total[of] > 0
            groups = _shallower(groups)
        return np.log10(deeper).reshape(-1, 8).sum(1)


def _answer(table: pa.Table) -> pa.Table:
    """Look up the value of every key that the chunks ask of one bucket."""
    known = table.filter(pc.is_null(table["chunk"]))
    asked = table.filter(pc.is_valid(table["chunk"]))
    keys, values = _flat(known["keys"]), _flat(known["values"])
    order = np.argsort(keys)
    lengths = pc.list_value_length(asked["keys"]).to_numpy()
    found = values[order][np.searchsorted(keys[order], _flat(asked["keys"]))]
    return pa.table([asked["chunk"], asked["kind"], asked["keys"].combine_chunks(), _lists(found, np.cumsum(lengths))],
                    ["chunk", "kind", "keys", "values"])


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


def _score(unseen: float, end: float):
    """Add up the values of each text's strings and words."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tables = {}
        for kind in (STRING, WORD):
            own = answers.filter(pc.equal(answers["kind"], kind))
            keys, values = _flat(own["keys"]), _flat(own["values"])
            order = np.argsort(keys)
            tables[kind] = keys[order], values[order]
        rows = []
        for batch in chunks(texts.to_batches(max_chunksize=1 << OWNER_BITS), "text"):
            part, n = packed(batch["text"]), batch.num_rows
            keys, owner = strings(part)
            both = np.sort(keys << OWNER_BITS | owner)
            first = np.flatnonzero(np.concatenate([[True], both[1:] >> OWNER_BITS != both[:-1] >> OWNER_BITS]))
            value = tables[STRING][1][np.searchsorted(tables[STRING][0], both[first] >> OWNER_BITS)]
            value = np.repeat(value, np.diff(np.append(first, len(keys))))
            score = np.bincount(both & ((1 << OWNER_BITS) - 1), value, minlength=n)
            keys, owner = _word_keys(part)
            value = tables[WORD][1][np.searchsorted(tables[WORD][0], keys)] if len(keys) else np.zeros(0)
            tokens, known = np.bincount(owner, minlength=n) + 1, np.bincount(owner, value > unseen, minlength=n)
            known = known.astype(np.int64) + (end > unseen)
            base = np.bincount(owner, value, minlength=n) + end
            rows.append(pa.table([batch["doc_id"], batch["held_out"], tokens, known, base, score],
                                 ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"]))
        return pa.concat_tables(rows)

    return run


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all of them.

    Texts are lower-cased (A-Z); null counts as empty.  Returns per row
    ``doc_id``, ``held_out``; ``n_tokens``: its words between white space and one
    end; ``n_known``: those that occur in training texts; ``train_tokens``: all
    tokens there; ``base_score``: log10 probability of the tokens by their smoothed
    frequency; ``score``: log10 probability of the bytes and an end mark by the
    context tree.
    """
    size = F.octet_length(F.col(text).cast("string"))
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    n = 1 + total // CHUNK
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), content.alias("text"), held_out.alias("held_out"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)))
    lists = "kind int, bucket long, keys array<long>, counts array<long>"
    counted = rows.select("text", "held_out").mapInArrow(_count(4 * n), lists)
    counted = stored(counted.groupBy("kind", "bucket").applyInArrow(_total, lists), "model-counts", compression="zstd")

    used = F.filter("counts", lambda c: c > 0)
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    learned = rows.filter("not held_out").count()
    found, kinds = counted.filter(F.col("kind") == WORD).agg(F.sum(add("counts")), F.sum(F.size(used))).first()
    train_tokens, kinds = (found or 0) + learned, (kinds or 0) + (learned > 0)
    room = train_tokens + 0.1 * (kinds + 1)
    frequency = F.transform("counts", lambda c: F.log10((c + 0.1) / F.lit(room)).cast("double"))
    of_words = counted.filter(F.col("kind") == WORD).select("kind", "bucket", "keys", frequency.alias("values"))

    dealt = counted.filter(F.col("kind") == STRING).select("keys", "counts").mapInArrow(_by_context, "context long, keys array<long>, counts array<long>")
    tree = stored(dealt.groupBy("context").applyInArrow(_grow, _TREE), "model-tree", compression="zstd")
    of_strings = _with_crown(tree, 4 * n)

    value = of_words.unionByName(of_strings).withColumn("chunk", F.lit(None).cast("long"))
    # Both steps over a chunk's texts deal the same rows, so they share one shuffle.
    ask = _ask(4 * n)
    asked = rows.groupBy("chunk").applyInArrow(lambda table: ask(table), "chunk long, kind int, bucket long, keys array<long>")
    questions = asked.withColumn("values", F.lit(None).cast("array<double>"))
    answers = questions.unionByName(value).groupBy("kind", "bucket").applyInArrow(_answer, "chunk long, kind int, keys array<long>, values array<double>")
    unseen, end = math.log10(0.1 / room) + 1e-12, math.log10((learned + 0.1) / room)
    score = _score(unseen, end)
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda t, a: score(t, a), _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         F.col("base").alias("base_score"), "score")


def _with_crown(tree: DataFrame, buckets: int) -> DataFrame:
    """Mix in the shallowest depths and deal the strings' final values by hash bucket."""
    node = (F.shiftright("node.nodes", 16) * 256 + F.col("node.nodes") % 256).alias("node")
    flat = tree.select(F.explode(F.arrays_zip("nodes", "ones", "total", "weighted")).alias("node"))
    sums = flat.groupBy(node).agg(
        F.sum(F.col("node.total") - F.col("node.ones")).alias("zeros"), F.sum("node.ones").alias("ones"), F.sum("node.weighted").alias("weighted")
    ).toArrow()
    crown = tree.sparkSession.sparkContext.broadcast(Crown(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "weighted"))))

    def finish(batches):
        for batch in batches:
            keys, predicted = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("keys", "predicted"))
            some, keys, values = _by_bucket(keys, crown.value.predict(keys, predicted), buckets)
            kind = pa.array(np.full(len(some), STRING, np.int32))
            yield pa.RecordBatch.from_arrays([kind, pa.array(some), keys, values], ["kind", "bucket", "keys", "values"])

    return tree.select("keys", "predicted").mapInArrow(finish, "kind int, bucket long, keys array<long>, values array<double>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the documents, by checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(1)) % 10 == 0


def model_scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the context tree and under word frequencies."""
    return score_texts(documents(spark, data_dir), held_out())
