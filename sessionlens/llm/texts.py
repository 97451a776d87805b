"""Whole texts as byte arrays: the shared plumbing of the text operators.

Text operators run as ``mapInArrow`` functions.  :func:`annotate` hands them the
texts of about a megabyte at a time as one NumPy byte array, so per-character
work is vectorised and memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1_000_000

#: Bytes of words made of digits, letters and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True

#: Every byte, with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_MIX = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Texts:
    """Concatenated UTF-8 bytes of several texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    null: np.ndarray

    def __len__(self) -> int:
        return len(self.null)

    def strings(self) -> list[str]:
        """The texts as Python strings; null counts as empty."""
        raw = self.data.tobytes()
        at = self.offsets.tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def carried(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The named columns (all by default) as one struct ``doc``.

    Results stand beside the struct, so they never clash with input columns.
    """
    return F.struct(*[F.col(f"`{c}`") for c in (df.columns if columns is None else columns)]).alias("doc")


def packed(column: pa.Array) -> Texts:
    """View an Arrow string array as bytes without copying the characters."""
    column = column.cast(pa.large_string())
    null = np.asarray(column.is_null())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0] : offsets[-1]], offsets - offsets[0], null)


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        ends = packed(batch[column]).offsets[1:]
        first = 0
        while first < batch.num_rows:
            start = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def annotate(
    docs: DataFrame,
    work: Callable[[], Callable[[Texts], list[pa.Array]]],
    result: StructType,
    text: str = "text",
    keep: Sequence[str] | None = None,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc`` (the kept input columns) and the columns that ``work`` computes per text.

    ``work`` is called once per task and returns the function applied to each chunk.
    """
    rows = docs.select(carried(docs, keep), F.col(text).cast("string").alias("text"))
    schema = StructType([StructField("doc", rows.schema["doc"].dataType), *result.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = work()
        for part in chunks(batches, "text", limit):
            yield pa.RecordBatch.from_arrays([part["doc"], *function(packed(part["text"]))], names)
        # The Python process lives on for later tasks, but need not keep this one's memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


@dataclass
class Words:
    """Words of several texts: 64-bit hashes, byte positions and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def words(texts: Texts, word_bytes: np.ndarray = WORD_BYTES, fold: np.ndarray | None = LOWER) -> Words:
    """Split texts into maximal runs of ``word_bytes`` and hash each run; ``fold`` maps bytes first (A-Z to a-z)."""
    data = texts.data if fold is None else fold[texts.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = texts.offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & (~inside[1:])
    touching = cuts[cuts > 0]
    stops[touching - 1] = inside[touching - 1]
    ends = np.flatnonzero(stops) + 1
    firsts = np.searchsorted(starts, texts.offsets)
    return Words(span_hashes(data, starts, ends), starts, ends, firsts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the disjoint, ascending byte spans ``[start, end)`` by a polynomial over mixed byte values."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    places = np.arange(total) - np.repeat(before, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    values = _MIX[data[places + np.repeat(starts, lengths)]] * powers[places]
    return scrambled(np.add.reduceat(values, before))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
