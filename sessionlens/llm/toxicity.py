"""Score the toxicity of texts with a weighted lexicon.

Texts are folded first: lower case, look-alike characters and digits become the
letters they stand for, and everything between letters becomes one space.  The
lexicon holds beginnings of words, and short words, that labelled toxic texts use
far more often than others.  An Aho-Corasick automaton finds all of them in one pass, unless
they lie in a phrase that is known to be harmless; a logistic curve turns the
weights found, normalised by the text's length, into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sessionlens.llm.sampling import sampled
from sessionlens.llm.texts import Texts, annotate, documents
from sessionlens.storage import stored

#: Characters that look like a Latin letter, or stand in for one, each above the letter it is read as.
LOOKALIKES = "аеорсухіјѕкмтнвԁɡѵαβεικνορτυχ" + "0134578@$€"
LETTERS = "aeopcyxijskmtnbdgvabeiknoptux" + "oleastbase"
#: Phrases in which an otherwise offensive word is harmless.
HARMLESS = ("trash can", "trash bin", "trash bag", "garbage can", "clown fish", "pond scum", "hell of a")
#: Lengths of word beginnings that the lexicon may hold; shorter words count whole, with the space behind them.
SHORTEST, LONGEST = 4, 12
#: Evidence (log-likelihood ratio, natural logarithm times two) that a beginning marks toxic texts.
EVIDENCE = 24.0
#: Least weight of an entry: the natural logarithm of how much likelier a toxic text contains it.
WEIGHT = 1.5
#: Labelled texts, about, at most on which the lexicon is learned and on which the curve is fit.
LEARN_ROWS, FIT_ROWS = 400_000, 100_000


def folded(text: Column) -> Column:
    """The text as the lexicon sees it: words of letters between single spaces; null becomes one space."""
    plain = F.translate(F.lower(text), LOOKALIKES, LETTERS)
    return F.concat(F.lit(" "), F.coalesce(F.regexp_replace(plain, r"[^\p{L}\p{M}]+", " "), F.lit("")), F.lit(" "))


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the curve from weight to score."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    curve: tuple[float, float, float] = (-3.0, 3.0, 0.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.weights, self.harmless, self.curve

    def __setstate__(self, state):
        self.weights, self.harmless, self.curve = state
        self._automaton = None

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in self.harmless:
                self._automaton.add_word(f" {phrase} ", (None, len(phrase) + 2))
            for term in self.weights:
                self._automaton.add_word(f" {term}", (term, len(term) + 1))
            self._automaton.make_automaton()
        return self._automaton

    def matches(self, text: str) -> Counter:
        """How often each entry begins a word of a folded text, outside harmless phrases."""
        if not self.weights:
            return Counter()
        found = list(self.automaton.iter(text))
        quiet = [(end - length, end) for end, (term, length) in found if term is None]
        if quiet:
            found = [m for m in found if m[1][0] and not any(a <= m[0] - m[1][1] and m[0] <= b for a, b in quiet)]
        return Counter(term for _, (term, _) in found)

    def load(self, text: str) -> float:
        """Sum of the weights of a folded text's matches; repetition counts ever less."""
        return sum(self.weights[term] * (1 + math.log(n)) for term, n in self.matches(text).items())


def _features(load: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Weight and weight per root of the length, besides a constant."""
    return np.stack([np.ones(len(load)), np.log1p(load), load / np.sqrt(words + 10)], 1)


def _fit_curve(load: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a light penalty that keeps it finite."""
    x, beta = _features(load, words), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta = beta + np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
    return tuple(beta.tolist())


def _evidence(toxic: Column, clean: Column, toxic_texts: int, clean_texts: int) -> Column:
    """Log-likelihood ratio of a count split against the split of all texts; 0 where not in excess."""
    share = toxic_texts / (toxic_texts + clean_texts)
    both = toxic + clean
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (term(toxic, both * share) + term(clean, both * (1 - share)))
    return F.when(toxic > both * share, ratio).otherwise(0.0)


def learn_lexicon(texts: DataFrame, harmless: tuple[str, ...] = HARMLESS, text: str = "text", toxic: str = "toxic") -> Lexicon:
    """Learn from texts labelled 1 (toxic) or 0; rows without a text or such a label teach nothing.

    Every labelled text counts towards the lexicon; the curve is fit on at most
    ``FIT_ROWS`` of them.  Without both labels the lexicon is empty.
    """
    label = F.col(toxic).cast("int")
    rows = stored(
        texts.filter(label.isin(0, 1) & F.col(text).isNotNull()).select(folded(F.col(text)).alias("text"), label.alias("toxic")),
        "labelled-texts",
    )
    n, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return Lexicon({}, harmless)
    evidence = _evidence(F.col("bad"), F.col("good"), bad, n - bad)
    counted = [F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")]
    words = rows.select("toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
    words = words.filter("word <> ''").groupBy("word").agg(*counted)
    ends = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    begins = F.transform(ends, lambda k: F.substring("word", F.lit(1), k))
    whole = F.array(F.concat("word", F.lit(" ")))
    starts = words.select("bad", "good", F.explode(F.when(F.length("word") < SHORTEST, whole).otherwise(begins)).alias("term"))
    starts = starts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    likely = starts.withColumn("evidence", evidence).filter((F.col("evidence") >= EVIDENCE) & (F.col("bad") > F.col("good")))
    ranked = likely.orderBy(F.desc("evidence"), F.desc(F.length("term")), "term")
    return _weighed(rows, Lexicon(dict.fromkeys(_apart([r["term"] for r in ranked.collect()]), 1.0), harmless), n, bad)


def _apart(ranked: list[str]) -> list[str]:
    """The terms that neither begin nor continue a term ranked before them."""
    chosen, begun = set(), set()
    for term in ranked:
        starts = {term[:k] for k in range(SHORTEST, len(term) + 1)}
        if term not in begun and not starts & chosen:
            chosen.add(term)
            begun |= starts
    return sorted(chosen)


def _weighed(rows: DataFrame, draft: Lexicon, n: int, bad: int) -> Lexicon:
    """Weigh the draft's terms by the labelled texts that they match in, and fit the curve."""

    def find(batches):
        for batch in batches:
            found = [list(draft.matches(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"])

    hits = rows.mapInArrow(find, "toxic int, terms array<string>").select("toxic", F.explode("terms").alias("term"))
    hits = hits.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    hits = hits.filter(_evidence(F.col("bad"), F.col("n") - F.col("bad"), bad, n - bad) >= EVIDENCE / 2)
    odds = {r["term"]: math.log((r["bad"] + 0.5) / (bad + 1)) - math.log((r["n"] - r["bad"] + 0.5) / (n - bad + 1)) for r in hits.collect()}
    lexicon = Lexicon({t: w for t, w in sorted(odds.items()) if w >= WEIGHT}, draft.harmless)
    sample = rows.filter(sampled(FIT_ROWS, n, "text"))
    found = _loads(sample, lexicon, ["toxic"]).select("doc.toxic", "load", "words").toArrow()
    columns = [found[c].to_numpy().astype(float) for c in ("load", "words", "toxic")]
    lexicon.curve = _fit_curve(*columns)
    return lexicon


def _loads(rows: DataFrame, lexicon: Lexicon, keep: list[str] | None) -> DataFrame:
    """Weight found in each folded text, and its number of words."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def work():
        known = shared.value

        def run(texts: Texts) -> list[pa.Array]:
            strings = texts.strings()
            loads = np.array([known.load(t) for t in strings], float)
            return [pa.array(loads), pa.array(np.array([max(t.count(" ") - 1, 0) for t in strings], float))]

        return run

    return annotate(rows, work, StructType([StructField("load", DoubleType()), StructField("words", DoubleType())]), "text", keep)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``doc`` (struct of the kept columns) and ``score`` from 0 to 1; null and empty texts have no matches."""
    columns = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), folded(F.col(text).cast("string")).alias("text"))
    constant, raw, relative = lexicon.curve
    load = F.col("load")
    logit = constant + raw * F.log1p(load) + relative * load / F.sqrt(F.col("words") + 10)
    return _loads(rows, lexicon, ["row"]).select(F.col("doc.row").alias("doc"), (1 / (1 + F.exp(-logit))).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 5 == 0


def _learned(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn from about ``LEARN_ROWS`` labels at most; being so few, they are sent to the texts."""
    labels = docs.sparkSession.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    labels = labels.filter(~held_out() & F.col("toxic").isin(0, 1))
    labels = F.broadcast(labels.filter(sampled(LEARN_ROWS, labels.count(), "doc_id")))
    return learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    found = score_toxicity(docs, _learned(docs, data_dir), keep=["doc_id"])
    toxic = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", toxic)


def drop_toxic(docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half."""
    return score_toxicity(docs, _learned(docs, data_dir)).filter("score < 0.5").select("doc.*")
