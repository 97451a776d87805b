"""Link embeddings of equal label that point in nearly the same direction.

An inverted multi-index deals the vectors into cells.  Each vector is stored in
its own cell and looks for neighbours in the nearest cells; both sides of a cell
meet in blocks of bounded size, whatever share of the rows the cell holds.  Tasks
return counts and a spanning forest per block, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.components import components
from sessionlens.llm.forest import spanning_forest
from sessionlens.llm.multi_index import MultiIndex, fit, unit_vectors
from sessionlens.llm.sampling import sampled
from sessionlens.storage import stored

COSINE = 0.98
#: Expected share of links at exactly the threshold that the search finds.
RECALL = 0.995
#: Vectors, about, that the codebooks are fit on; they depend on nothing else.
SAMPLE = 20_000
#: Vectors per cell and label that the codebook size aims at, and rows of a compared block.
CELL, BLOCK = 256, 1024
#: Codewords per half at most, so that a task can hold the codebooks; fuller cells just have more blocks.
CODEWORDS = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _seek(index: MultiIndex):
    """Turn vectors into one row per cell to search and one for the cell they are stored in."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                vectors = _matrix(part["unit"])
                home = index.home(vectors)
                who, cell = index.visits(vectors)
                rows = np.concatenate([np.arange(len(vectors)), who])
                stays = np.arange(len(rows)) < len(vectors)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken["id"], taken["label"], pa.array(np.concatenate([home, cell])), pa.array(stays), taken["unit"]],
                    ["id", "label", "cell", "stays", "unit"],
                )

    return run


def _compare(index: MultiIndex, cosine: float):
    """Count the links between the stored and the searching vectors of one pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, vectors, stays = table["id"].to_numpy(), _matrix(table["unit"]), table["stays"].to_numpy()
        stored_ids, seeking_ids = ids[stays], ids[~stays]
        held, seeking = vectors[stays], vectors[~stays]
        near = (seeking @ held.T >= cosine) & (seeking_ids[:, None] != stored_ids[None])
        links = near.sum(1)
        # A stored vector that searches the other's cell as well counts the link there.
        a, b = np.nonzero(near)
        first, second = index.moves(held)
        cell = index.home(seeking)[a]
        unseen = first[b, cell // len(index.second)] + second[b, cell % len(index.second)] > index.reach
        back = np.bincount(b[unseen], minlength=len(held))
        both, place = np.unique(np.concatenate([seeking_ids, stored_ids]), return_inverse=True)
        count = np.bincount(place, np.concatenate([links, back]), minlength=len(both)).astype(np.int64)
        joined = np.zeros((len(both), len(both)), bool)
        joined[place[a], place[len(seeking) + b]] = True
        root = both[spanning_forest(joined | joined.T, both)]
        some = (count > 0) | (root != both)
        return pa.table({"id": both[some], "links": count[some], "root": root[some]})

    return run


def similar_vectors(
    vectors: DataFrame,
    cosine: float = COSINE,
    recall: float = RECALL,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every distinct vector id.

    Vectors of one (non-null) label are linked if their cosine, in double
    precision, is at least ``cosine``; both must have the same length.  Vectors
    that are null, empty, zero or hold a null, NaN or infinite value link with
    nothing.  Of rows that repeat an id, the one with the smallest label and
    vector counts; rows without an id are left out.  Links found are exact; about
    ``recall`` of those at the threshold are found, and more of the closer ones.
    """
    spark = vectors.sparkSession
    values = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), values.alias("v"))
    rows = rows.filter("id is not null").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = rows.withColumn("v", F.when(finite & (largest > 0), F.transform("v", lambda x: x / largest)))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(scaled.select("id", "label", F.transform("v", lambda x: x / norm).alias("unit")), "unit-vectors")

    usable = rows.filter("unit is not null and label is not null").withColumn("width", F.size("unit"))
    found = []
    for group in usable.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels")).collect():
        same = usable.filter(F.col("width") == group["width"]).select("id", "label", "unit")
        if group["width"] == 1:
            found.append(_of_one_sign(same))
            continue
        sample = same.filter(sampled(SAMPLE, group["n"], "id")).toArrow()
        codewords = min(CODEWORDS, math.ceil(math.sqrt(group["n"] / group["labels"] / CELL)) + 1)
        index = fit(unit_vectors(_matrix(sample["unit"])), codewords, cosine, recall)
        found.append(_linked(same, index, cosine))
    if not found:
        found = [spark.createDataFrame([], "id long, links long, root long")]
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = stored(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    class_of = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    return rows.select("id").join(counts, "id", "left").join(class_of, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _of_one_sign(rows: DataFrame) -> DataFrame:
    """The links of vectors of one component, which have cosine 1 or -1."""
    signs = rows.groupBy("label", "unit").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("root"))
    return rows.join(signs.filter("n > 1"), ["label", "unit"]).select("id", (F.col("n") - 1).alias("links"), "root")


def _linked(rows: DataFrame, index: MultiIndex, cosine: float) -> DataFrame:
    """Per block, the number of links of each vector and the smallest vector it is connected to."""
    seek = "id long, label string, cell long, stays boolean, unit array<double>"
    sought = rows.mapInArrow(_seek(index), seek)
    blocks = lambda side: F.ceil(F.count_if(side) / BLOCK).cast("int")
    cells = sought.groupBy("label", "cell").agg(blocks(F.col("stays")).alias("held"), blocks(~F.col("stays")).alias("seeking"))
    cells = stored(cells.filter("held > 0 and seeking > 0"), "vector-cells")
    dealt = sought.join(cells, ["label", "cell"])
    own = F.pmod(F.xxhash64("id"), F.when(F.col("stays"), F.col("held")).otherwise(F.col("seeking"))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.when(F.col("stays"), F.col("seeking")).otherwise(F.col("held")) - 1))
    dealt = dealt.select("id", "label", "cell", "stays", "unit", own.alias("own"), every.alias("other"))
    a = F.when(F.col("stays"), F.col("own")).otherwise(F.col("other")).alias("held_block")
    b = F.when(F.col("stays"), F.col("other")).otherwise(F.col("own")).alias("seeking_block")
    compare = _compare(index, cosine)
    return dealt.groupBy("label", "cell", a, b).applyInArrow(lambda table: compare(table), "id long, links long, root long")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal vectors of the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
