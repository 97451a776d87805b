"""Byte-level BPE encoding and decoding with a given vocabulary.

A partition's new words are encoded together: an index maps every pair of
neighbouring tokens that the vocabulary can merge to all its positions.  The
pairs are merged in ascending rank, each at all its positions at once, and every
merge adds the pairs it creates to the index.
"""

from __future__ import annotations

import json
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sessionlens.llm.texts import Texts, annotate, carried

#: Splits text into the words that merges never cross.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded words that a task remembers at most before it starts afresh.
REMEMBERED = 200_000
#: Bytes of text that are encoded together.
PART_BYTES = 2_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _apart(starts: list[int], after: np.ndarray) -> list[int]:
    """Of pairs of one token with itself, in order, those that do not share a token with the one before."""
    taken, kept = -1, []
    for start in starts:
        if start != taken:
            kept.append(start)
            taken = int(after[start])
    return kept


class BytePairs:
    """A byte-level BPE vocabulary, read from the text of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str) -> None:
        parsed = json.loads(tokenizer_json)
        byte = byte_characters()
        vocabulary = parsed["model"]["vocab"]
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.texts: dict[int, bytes] = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        self.texts |= {i: token.encode() for token, i in added.items()}
        self.special = {token: np.int32(i).tobytes() for token, i in added.items()}
        self.single = np.array([vocabulary[c] for c, _ in sorted(byte.items(), key=lambda entry: entry[1])], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        pairs = np.array([a << 32 | b for a, b, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.words = regex.compile(WORDS)
        names = "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))
        self.cuts = regex.compile(f"({names})") if added else None
        self.known: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if self.cuts is None or not self.cuts.search(text):
            return self.words.findall(text)
        parts = self.cuts.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.words.findall(p) for i, p in enumerate(parts)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens; -1 where the vocabulary does not merge them."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Encode distinct words together by an index of pair positions; returns their ids as 32-bit integers."""
        raw = [word.encode("utf-8", "replace") for word in words]
        lengths = np.array([len(word) for word in raw], np.int64)
        # Words stand apart by a -1, which no pair contains; merged tokens leave a -2 behind.
        ids = np.full(int(lengths.sum()) + len(words) + 1, -1, np.int64)
        ids[np.arange(lengths.sum()) + np.repeat(np.arange(len(words)) + 1, lengths)] = self.single[np.frombuffer(b"".join(raw), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(starts: np.ndarray, ranks: np.ndarray) -> None:
            starts, ranks = starts[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            starts, ranks = starts[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, a, b in zip(ranks[[0, *cuts]].tolist() if len(ranks) else [], [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                if rank not in positions:
                    positions[rank] = []
                    heappush(active, rank)
                positions[rank].append(starts[a:b])

        index(np.arange(len(ids) - 1), self._ranks(ids[:-1], ids[1:]))
        while active:
            rank = heappop(active)
            left, right, joined = self.merges[rank]
            found = positions.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right:
                at = np.array(_apart(at.tolist(), after), np.int64)
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            ids[at], ids[gone] = joined, -2
            after[at], before[beyond] = beyond, at
            index(np.concatenate([at, before[at]]), self._ranks(ids[np.concatenate([at, before[at]])], ids[np.concatenate([beyond, at])]))
        ends = np.cumsum(ids >= 0)[np.flatnonzero(ids == -1)].tolist()
        flat = ids[ids >= 0].astype(np.int32).tobytes()
        return [flat[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the vocabulary's special tokens are recognised in it."""
        split = [self._split(text) for text in texts]
        used = set().union(*split).difference(self.special)
        new = list(used.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(used)
        self.known.update(zip(new, self.merge(new)))
        self.known.update(self.special)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _vocabulary(tokenizer_json: str) -> BytePairs:
    """The parsed vocabulary, kept with its known words while a Python worker lives."""
    if tokenizer_json not in _loaded:
        _loaded.clear()
        _loaded[tokenizer_json] = BytePairs(tokenizer_json)
    return _loaded[tokenizer_json]


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``doc`` (struct of the kept columns) and the token ``ids`` of each whole text.

    ``tokenizer_json`` is the content of a tokenizer file.  A null or empty text
    has no tokens.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work():
        tokens = _vocabulary(vocabulary.value)

        def run(texts: Texts) -> list[pa.Array]:
            ids = tokens.encode(texts.strings())
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))]

        return run

    return annotate(docs, work, StructType([StructField("ids", ArrayType(IntegerType()))]), text, keep, PART_BYTES)


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Return ``doc`` (struct of the kept columns) and the ``text`` of each row's token ids; null ids give ''."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    # Kept ids are read where they are, not sent twice.
    inside = keep is None or ids in keep
    rows = encoded.select(carried(encoded, keep), *([] if inside else [F.col(ids).alias("ids")]))
    schema = StructType([StructField("doc", rows.schema["doc"].dataType), StructField("text", StringType())])

    def run(batches):
        tokens = _vocabulary(vocabulary.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                lists = part["doc"].field(ids) if inside else part["ids"]
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[:-1]
                texts = [tokens.decode(i) for i in np.split(flat, ends)]
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(texts, pa.string())], ["doc", "text"])
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)
