"""Learn text quality without labels.

Simple heuristics vote on each text: good, bad or no opinion.  Expectation
maximisation finds how far each heuristic can be trusted from how they agree, and
so the probability that a text with given votes is good.  These probabilities
train a linear scorer over hashed character runs, which also judges texts on
which the heuristics are silent or split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from sessionlens.llm.sampling import sampled
from sessionlens.llm.texts import Texts, annotate, chunks, documents, packed, scrambled, words

GOOD, BAD, SILENT = 1, 0, 2
#: Hashed features of the linear scorer.
FEATURES = 1 << 16
#: Different texts, about, at most on which the scorer's offset and scale are fit.
FIT_ROWS = 50_000

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = ~(_SPACE | _LETTER | _DIGIT | np.isin(_BYTES, list(b".,;:!?'\"()-")))

#: Measure, value up to which (or from which, if the second is smaller) it speaks for a good text, and from which against.
HEURISTICS = (
    ("symbols", 0.01, 0.05),
    ("capitals", 0.10, 0.40),
    ("digits", 0.03, 0.15),
    ("exclamations", 0.01, 0.10),
    ("short_words", 0.15, 0.05),
    ("bare_signs", 0.05, 0.20),
    ("words", 40, 5),
    ("words_per_line", 8, 2),
    ("repeated_words", 0.02, 0.20),
    ("repeated_lines", 0.10, 0.40),
)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets]).astype(float)


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """What the heuristics look at, per text."""
    data, offsets = texts.data, texts.offsets
    space = _SPACE[data]
    inside = ~space
    starts = inside & np.concatenate([[True], space[:-1]])[: len(data)]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = inside[offsets[:-1][offsets[:-1] < len(data)]]
    at = np.flatnonzero(starts)
    total = np.maximum(_sums(starts, offsets), 1)
    lengths = np.add.reduceat(inside, at) if len(at) else np.zeros(0)
    short = np.zeros(len(data), bool)
    short[at[(lengths <= 3) & _LETTER[data[at]]]] = True
    bare = np.zeros(len(data), bool)
    bare[at[~_LETTER[data[at]] & ~_DIGIT[data[at]]]] = True
    letters, characters = np.maximum(_sums(_LETTER[data], offsets), 1), np.maximum(_sums(inside, offsets), 1)
    found = words(texts)
    again = np.concatenate([[0], np.cumsum(found.hashes[1:] == found.hashes[:-1])])
    last = np.maximum(found.firsts[1:] - 1, 0)
    stutter = np.where(np.diff(found.firsts) > 1, again[last] - again[np.minimum(found.firsts[:-1], last)], 0)
    lines = [[x for x in t.split("\n") if x and not x.isspace()] or [""] for t in texts.strings()]
    return {
        "symbols": _sums(_SYMBOL[data], offsets) / characters,
        "capitals": _sums(_UPPER[data], offsets) / letters,
        "digits": _sums(_DIGIT[data], offsets) / characters,
        "exclamations": _sums(data == 33, offsets) / total,
        "short_words": _sums(short, offsets) / total,
        "bare_signs": _sums(bare, offsets) / total,
        "words": total,
        "words_per_line": total / np.array([len(x) for x in lines]),
        "repeated_words": stutter / total,
        "repeated_lines": np.array([1 - len(set(x)) / len(x) for x in lines]),
    }


def votes(texts: Texts) -> np.ndarray:
    """One column of votes per heuristic; a text without words gets only bad votes."""
    found = measures(texts)
    columns = []
    for name, good, bad in HEURISTICS:
        value, sign = found[name], 1 if good < bad else -1
        columns.append(np.where(sign * value <= sign * good, GOOD, np.where(sign * value >= sign * bad, BAD, SILENT)))
    result = np.stack(columns, 1)
    result[~np.logical_or.reduceat(np.append(~_SPACE[texts.data], False), texts.offsets[:-1]) | (np.diff(texts.offsets) == 0)] = BAD
    return result


@dataclass
class LabelModel:
    """Share of good texts, and how likely each heuristic votes each way on bad and on good ones."""

    good: float
    voting: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are good."""
        cast = np.log(self.voting)[np.arange(votes.shape[1])[None], :, votes].sum(1)
        logit = cast[:, 1] - cast[:, 0] + np.log(self.good / (1 - self.good))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and how many texts cast them.

    It starts from the share of good votes; a small prior keeps every vote possible.
    """
    posterior = ((patterns == GOOD).sum(1) + 1) / ((patterns != SILENT).sum(1) + 2)
    cast = np.stack([patterns == v for v in (BAD, GOOD, SILENT)], 2).astype(float)
    for _ in range(steps):
        weight = np.stack([counts * (1 - posterior), counts * posterior])
        voting = np.einsum("cp,phv->hcv", weight, cast) + 0.5
        voting /= voting.sum(2, keepdims=True)
        model = LabelModel(float((weight[1].sum() + 1) / (counts.sum() + 2)), voting)
        new = model.posterior(patterns)
        if np.abs(new - posterior).max() < 1e-9:
            break
        posterior = new
    return model


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes and the text each is from; digits count alike."""
    data = np.where(_DIGIT[texts.data], 48, texts.data).astype(np.int64)
    at = np.arange(max(len(data) - 2, 0))
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    at = at[owner[: len(at)] == owner[2:]] if len(at) else at
    runs = data[at] | data[at + 1] << 8 | data[at + 2] << 16
    return (scrambled(runs.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64), owner[at]


@dataclass
class Scorer:
    """Weight of every hashed feature; a text's margin is the mean weight of its features."""

    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0

    def margins(self, texts: Texts) -> np.ndarray:
        hashed, owner = features(texts)
        total = np.bincount(owner, self.weights[hashed], minlength=len(texts))
        return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of good quality; 0 for texts without three characters."""
        probability = 1 / (1 + np.exp(-np.clip(self.offset + self.scale * self.margins(texts), -30, 30)))
        return np.where(np.diff(texts.offsets) > 2, probability, 0.0)


def learn_quality(docs: DataFrame, text: str = "text") -> tuple[LabelModel, Scorer]:
    """Fit the label model on the votes of all texts and the scorer's weights on all their features."""
    fields = StructType([StructField("votes", ArrayType(IntegerType()))])
    as_lists = lambda v: pa.ListArray.from_arrays(np.arange(0, v.size + 1, v.shape[1], np.int32), v.ravel().astype(np.int32))
    cast = annotate(docs, lambda: lambda texts: [as_lists(votes(texts))], fields, text, []).groupBy("votes").count().toArrow()
    if not cast.num_rows:
        return LabelModel(0.5, np.full((len(HEURISTICS), 2, 3), 1 / 3)), Scorer(np.zeros(FEATURES))
    model = fit_label_model(np.array(cast["votes"].to_pylist()), cast["count"].to_numpy().astype(float))

    def gather(batches):
        sums = np.zeros((2, FEATURES))
        for part in chunks(batches, "text"):
            texts = packed(part["text"])
            hashed, owner = features(texts)
            good, each = model.posterior(votes(texts)), np.maximum(np.bincount(owner, minlength=len(texts)), 1)
            sums += [np.bincount(hashed, (side / each)[owner], minlength=FEATURES) for side in (1 - good, good)]
        seen = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[0, seen]), pa.array(sums[1, seen])], ["feature", "bad", "good"])

    rows = docs.select(F.col(text).cast("string").alias("text"))
    sums = rows.mapInArrow(gather, "feature long, bad double, good double").groupBy("feature")
    sums = sums.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    counts = np.full((2, FEATURES), 1e-2)
    counts[:, sums["feature"].to_numpy()] += np.stack([sums["bad"].to_numpy(), sums["good"].to_numpy()])
    rates = np.log(counts / counts.sum(1, keepdims=True))
    return model, _calibrated(rows, int(cast["count"].to_numpy().sum()), model, Scorer(rates[1] - rates[0]))


def _calibrated(rows: DataFrame, total: int, model: LabelModel, scorer: Scorer) -> Scorer:
    """Fit the scorer's offset and scale to the label model's probabilities by Newton's method."""
    fields = StructType([StructField("margin", DoubleType()), StructField("good", DoubleType())])
    work = lambda: lambda texts: [pa.array(scorer.margins(texts)), pa.array(model.posterior(votes(texts)))]
    # All copies of a text are in the sample or none, so they arrive as one row with their number.
    sample = annotate(rows.filter(sampled(FIT_ROWS, total, "text")), work, fields, "text", []).groupBy("margin", "good").count().toArrow()
    x = np.stack([np.ones(sample.num_rows), sample["margin"].to_numpy()], 1)
    good, copies, beta = sample["good"].to_numpy(), sample["count"].to_numpy(), np.array([0.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + np.linalg.solve((x.T * (copies * p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (copies * (good - p)) - 0.1 * beta)
    return Scorer(scorer.weights, *beta.tolist())


def score_quality(docs: DataFrame, model: LabelModel, scorer: Scorer, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``doc`` (struct of the kept columns), ``score`` from 0 to 1, and the heuristics' ``weak_label`` and ``n_votes``.

    A null or empty text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, scorer))
    fields = [StructField("score", DoubleType()), StructField("weak_label", DoubleType()), StructField("n_votes", LongType())]

    def work():
        labels, linear = shared.value

        def run(texts: Texts) -> list[pa.Array]:
            cast = votes(texts)
            return [pa.array(linear.scores(texts)), pa.array(labels.posterior(cast)), pa.array((cast != SILENT).sum(1))]

        return run

    return annotate(docs, work, StructType(fields), text, keep)


def good_quality() -> Column:
    return F.col("score") >= 0.5


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from all documents without labels."""
    docs = documents(spark, data_dir)
    found = score_quality(docs, *learn_quality(docs), keep=["doc_id"])
    return found.select("doc.doc_id", "score", "weak_label", "n_votes", good_quality().alias("kept"))
