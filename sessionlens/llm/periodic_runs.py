"""Find stretches of words that repeat with a short period, and collapse them.

Words are compared by 64-bit hashes.  For every power of two, each completed
block of that many words acts as a catcher: the words that follow are compared
with it as they come, and the nearest match at one to two block lengths makes a
square (a piece followed by itself).  Squares of one period that follow each
other merge into a run, which is then extended word by word to both sides.  The
work grows with n log n for n words, however often they repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sessionlens.llm.texts import Texts, Words, annotate, scrambled, words

#: A run has at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

#: Every byte but white space is part of a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RESULT = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def runs_of(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run among 64-bit ``symbols``, in order of start.

    No run is longer than ``longest``.  Runs that a neighbouring symbol would
    extend are given in full.
    """
    beyond = scrambled(np.arange(len(symbols), dtype=np.uint64) + np.uint64(1 << 62))
    found, pieces, size = [np.zeros((3, 0), np.int64)], symbols, 1
    while LEAST_PERIODS * size <= longest:
        later = np.concatenate([pieces[size:], beyond[:size]])[: len(pieces)]
        pieces = scrambled(pieces * np.uint64(0x9E3779B97F4A7C15) + later)
        found.append(_extended(symbols, size, *_caught(pieces, size)))
        size *= 2
    start, end, period = np.concatenate(found, axis=1)
    long_enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A run is also caught at multiples of its period; the smallest comes first.
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[fresh], end[fresh], period[fresh]


def _caught(pieces: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches in which each block of ``size`` words recurs at the same distance of ``size`` to ``2 * size``.

    ``pieces`` are hashes of twice ``size`` words.  Two blocks must match, so
    the nearest match lies at the period or at its smallest multiple in reach.
    """
    blocks = pieces[: len(pieces) // size * size].reshape(-1, size)
    hits = np.flatnonzero(blocks[1:] == blocks[:-1, :1])
    block = hits // size
    nearest = np.ones(len(hits), bool)
    nearest[1:] = block[1:] != block[:-1]
    block, period = block[nearest], (hits - block * size + size)[nearest]
    opens = np.ones(len(block), bool)
    opens[1:] = (block[1:] != block[:-1] + 1) | (period[1:] != period[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(block))[: len(first)] - 1
    return block[first] * size, (block[last] + 2) * size + period[first], period[first]


def _extended(symbols: np.ndarray, size: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Extend stretches to both sides while the period holds, which takes less than ``size`` words a side."""
    steps = np.arange(size)
    left = start[:, None] - 1 - steps
    goes_on = (left >= 0) & (symbols[left] == symbols[left + period[:, None]])
    start = start - np.where(goes_on.all(1), size, goes_on.argmin(1))
    right = end[:, None] + steps
    inside = right < len(symbols)
    right = np.where(inside, right, 0)
    goes_on = inside & (symbols[right] == symbols[right - period[:, None]])
    return np.stack([start, end + np.where(goes_on.all(1), size, goes_on.argmin(1)), period])


def _joined(texts: Texts, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    of = np.repeat(np.arange(len(texts)), np.diff(found.firsts))[kept]
    starts, lengths = found.starts[kept], (found.ends - found.starts)[kept]
    spaces = np.zeros(len(of), np.int64)
    spaces[:-1] = of[1:] == of[:-1]
    room = lengths + spaces
    begins = np.cumsum(room) - room
    data = np.full(int(room.sum()), 0x20, np.uint8)
    nth = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[nth + np.repeat(begins, lengths)] = texts.data[nth + np.repeat(starts, lengths)]
    offsets = np.append(begins, len(data))[np.searchsorted(of, np.arange(len(texts) + 1))]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _find(texts: Texts) -> list[pa.Array]:
    found = words(texts, NOT_SPACE, fold=None)
    n = len(texts)
    counts = np.diff(found.firsts)
    of = np.repeat(np.arange(n), counts)
    # One symbol that occurs nowhere else stands after each text, so no run spans two texts.
    symbols = scrambled(np.arange(len(of) + n, dtype=np.uint64) + np.uint64(1 << 61))
    symbols[np.arange(len(of)) + of] = found.hashes
    begins = found.firsts[:-1] + np.arange(n)
    start, end, period = runs_of(symbols, int(counts.max(initial=0)))
    owner = np.searchsorted(begins, start, "right") - 1
    change = np.bincount(start + period - owner, minlength=len(of) + 1) - np.bincount(end - owner, minlength=len(of) + 1)
    kept = np.flatnonzero(np.cumsum(change)[: len(of)] == 0)
    runs = pa.StructArray.from_arrays([start - begins[owner], end - start, period], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), runs)
    return [lists, _joined(texts, found, kept)]


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the periodic runs of words in every text, and collapse each to its first period.

    Words are whatever stands between white space, and case counts.  A run is a
    stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods in
    which words one period apart are equal; it has its smallest period and no
    neighbouring word extends it.  Returns ``doc`` (struct of the kept input
    columns), ``runs`` (start counted from 0, length and period in words, by
    start, then period) and ``collapsed`` (the words that no run contains after its first
    period, joined by single spaces).  A null text counts as empty: it has no
    runs and collapses to an empty text.  Each row stands for itself, repeated
    or not.  Texts are taken whole, a megabyte at a time or one longer text.
    """
    found = annotate(docs, lambda: _find, _RESULT, text, keep)
    by_period = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    ordered = F.transform(by_period, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return found.select("doc", ordered.alias("runs"), "collapsed")


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, counts.
    Without a run, its four columns are null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    found = find_runs(docs, text, [doc_id]).withColumn("longest", longest)
    length, period = -F.col("longest.l"), F.col("longest.p")
    return found.select(
        F.col("doc")[doc_id].alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.s").alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(-1000 * longest.l) div longest.p").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
