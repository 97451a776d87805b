"""Identify the language of texts with one Bloom filter for all languages.

The filter's slots hold a bit per language, so one lookup of an n-gram tells
every language that contains it.  A text's language is the one that contains the
largest share of its n-grams, after the share of false positives that the
language's filled slots cause is taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sessionlens.llm.texts import LOWER, WORD_BYTES, Texts, annotate, chunks, documents, packed, scrambled
from sessionlens.storage import stored

UNKNOWN = "und"
SLOTS, HASHES = 1 << 21, 2
#: A language contains an n-gram that makes up this share of its own n-grams, so at most a million,
#: and that is at least a tenth as frequent in it as in the language that uses it most.
RARE, FOREIGN = 1e-6, 0.1
#: Least share of a text's n-grams that a language must contain for the text to count as written in it.
WRITTEN = 0.1

_LETTER = WORD_BYTES.copy()
_LETTER[0x30:0x3A] = False
#: Lower-case letters and bytes beyond ASCII stay, everything else is a space.
_FOLD = np.where(_LETTER[LOWER], LOWER, 0x20).astype(np.uint8)


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes whose second is a letter, as integers, and the text each is from.

    Texts start and end with a space, so a word of one letter has a run as well.
    """
    place = np.arange(len(texts.data)) + 3 * (1 + np.repeat(np.arange(len(texts)), np.diff(texts.offsets)))
    data = np.full(len(texts.data) + 3 * (len(texts) + 1), 0x20, np.uint8)
    data[place] = _FOLD[texts.data]
    at = np.flatnonzero(data[1:-2] != 0x20)
    grams = sum(data[at + i].astype(np.int64) << (8 * i) for i in range(4))
    ends = texts.offsets[1:] + 3 * np.arange(1, len(texts) + 1)
    return grams, np.searchsorted(ends, at, "right")


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = scrambled(grams.astype(np.uint64) + np.uint64(1))
    return [(mixed >> np.uint64(32 * i)) % np.uint64(SLOTS) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """``masks`` holds for every slot the languages, as bits in the order of ``languages``, a row per 64 of them."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, texts: Texts) -> np.ndarray:
        """Per text and language, the share of n-grams contained, corrected for false positives."""
        grams, owner = ngrams(texts)
        slots = _slots(grams)
        firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
        total = np.maximum(np.diff(firsts), 1)
        shares = np.zeros((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            word, bit = self.masks[language // 64], np.uint64(language % 64)
            if bit == 0:
                masks = np.bitwise_and.reduce([word[slot] for slot in slots])
            chance = ((word >> bit) & np.uint64(1)).mean() ** HASHES
            hits = np.concatenate([[0], np.cumsum((masks >> bit) & np.uint64(1))])
            share = np.diff(hits[firsts].astype(np.int64)) / total
            shares[:, language] = np.clip((share - chance) / max(1 - chance, 1e-9), 0, 1)
        return shares


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Fill the filters from all labelled texts; rows with a null text or language teach nothing.

    The driver receives the filters' slots only.
    """
    labelled = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    labelled = labelled.filter("text is not null and lang is not null")
    counts = labelled.mapInArrow(_counted, "lang string, gram long, n long")
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-ngrams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    if languages:
        bits = {name: i for i, name in enumerate(languages)}
        known = F.create_map(*[F.lit(x) for name, i in bits.items() for x in (name, i)])
        sums = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, float(n))])
        rates = counts.select("gram", known[F.col("lang")].alias("bit"), (F.col("n") / sums[F.col("lang")]).alias("rate"))
        spread = rates.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("bit", "rate")).alias("all"))
        within = F.filter("all", lambda x: (x["rate"] >= RARE) & (x["rate"] >= FOREIGN * F.col("top")))
        members = spread.select("gram", F.explode(F.transform(within, lambda x: x["bit"])).alias("bit"))
        table = members.mapInArrow(_placed, "word long, slot long, mask long")
        table = table.groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
        masks[table["word"].to_numpy(), table["slot"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, masks)


def _counted(batches):
    for part in chunks(batches, "text"):
        names = part["lang"].dictionary_encode()
        grams, owner = ngrams(packed(part["text"]))
        keys = names.indices.to_numpy()[owner].astype(np.int64) << 32 | grams
        keys, n = np.unique(keys, return_counts=True)
        columns = [names.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def _placed(batches):
    for batch in batches:
        word, bit = np.divmod(batch["bit"].to_numpy().astype(np.int64), 64)
        mask = np.uint64(1) << bit.astype(np.uint64)
        for slot in _slots(batch["gram"].to_numpy()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), pa.array(slot.astype(np.int64)), pa.array(mask.view(np.int64))], ["word", "slot", "mask"]
            )


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``doc`` (struct of the kept columns), ``lang_pred`` and ``score``.

    ``score`` is the share of the text's n-grams that the language contains.  A
    text that is null or has no letter is ``und`` with score 0, as are all texts
    if nothing was learned; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def work():
        learned = shared.value
        names = np.array([*learned.languages, UNKNOWN], object)

        def run(texts: Texts) -> list[pa.Array]:
            shares = learned.shares(texts) if learned.languages else np.zeros((len(texts), 1))
            best = shares.argmax(1)
            lettered = [any(map(str.isalpha, t)) for t in texts.strings()]
            known = np.array(lettered, bool) & bool(learned.languages)
            return [
                pa.array(names[np.where(known, best, -1)], pa.string()),
                pa.array(np.where(known, shares.max(1), 0.0)),
            ]

        return run

    return annotate(docs, work, StructType(fields), text, keep)


def written_in_a_language() -> Column:
    """Whether a text has a learned language that contains enough of its n-grams."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= WRITTEN)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 4 == 2


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    found = identify(docs, learn_languages(docs.filter(~held_out())), keep=["doc_id"])
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """Documents whose text is written in one of the languages that their labels teach."""
    filters = learn_languages(docs.filter(~held_out()))
    return identify(docs, filters).filter(written_in_a_language()).select("doc.*")
