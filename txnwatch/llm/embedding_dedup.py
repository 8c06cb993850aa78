"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in two halves, each with a codebook of its own; a pair of codewords is a cell of
the product grid.  Every vector lies in one cell and looks for partners in the cells nearest to
it, taken in order of their summed distances.  How many cells it visits is set so that a partner
at exactly the threshold is met with the target probability.  Every pair found is verified by
its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.components import connected_components
from txnwatch.llm.tables import read_corpus, stored

CODEWORDS = 16
SAMPLE_ROWS = 20_000  # at most so many vectors fit the codebooks; all are indexed
BLOCK_ROWS = 2_000  # rows of a cell and of its visitors that are compared in one task


def fit_codebook(half: np.ndarray, words: int = CODEWORDS, rounds: int = 15) -> np.ndarray:
    """K-means centres, started at spread-out points."""
    rng = np.random.default_rng(7)
    centres = half[rng.choice(len(half), min(words, len(half)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(half, centres).argmin(axis=1)
        centres = np.array([half[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """Per vector its ``visits`` nearest cells, nearest first.

    With codewords sorted by distance, the cell of the i-th and j-th is preceded by (i+1)(j+1)-1
    others, so only pairs with (i+1)(j+1) <= visits can be among them.
    """
    half = vectors.shape[1] // 2
    first, second = _distances(vectors[:, :half], books[0]), _distances(vectors[:, half:], books[1])
    order = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
    pairs = np.array([(i, j) for i in range(len(books[0])) for j in range(len(books[1])) if (i + 1) * (j + 1) <= visits])
    one, two = order[0][:, pairs[:, 0]], order[1][:, pairs[:, 1]]
    total = np.take_along_axis(first, one, axis=1) + np.take_along_axis(second, two, axis=1)
    best = np.argsort(total, axis=1, kind="stable")[:, :visits]
    return np.take_along_axis(one * len(books[1]) + two, best, axis=1)


def visits_for_recall(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float, recall: float) -> int:
    """How many cells a vector must visit to meet a partner whose cosine is just the threshold.

    Partners are drawn in random directions around the sample, so no real pairs are needed.
    """
    rng = np.random.default_rng(11)
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    partner = threshold * sample + np.sqrt(1 - threshold ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    home = nearest_cells(partner, books, 1)
    cells = len(books[0]) * len(books[1])
    place = (nearest_cells(sample, books, cells) == home).argmax(axis=1)
    return int(np.quantile(place, recall, method="higher")) + 1


def unit_vectors(df: DataFrame, vector: str, vec_id: str, label: str) -> DataFrame:
    """vec_id, label and the vector scaled to length 1, without rows that cannot have partners."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # scaled by the largest entry first, so that squares neither vanish nor overflow
    scaled = F.transform("v", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    return (df.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"), values.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & sound)
            .withColumn("largest", largest).where("largest > 0").withColumn("v", scaled)
            .withColumn("v", F.transform("v", lambda x: x / norm)).select("vec_id", "label", "v"))


def similar_pairs(vectors: DataFrame, threshold: float, recall: float = 0.97) -> DataFrame:
    """Pairs a < b of vec_id with equal labels and a cosine of at least ``threshold``."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("v").toPandas()["v"]
    if not len(sample):
        return spark.createDataFrame([], "a long, b long")
    points = np.array(sample.tolist())
    half = points.shape[1] // 2
    books = fit_codebook(points[:, :half]), fit_codebook(points[:, half:])
    visits = visits_for_recall(points, books, threshold, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.array(batch.column("v").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest_cells(rows, books, visits).tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    indexed = stored(vectors.mapInArrow(visit, "vec_id long, label string, v array<double>, cells array<int>"), "cells")
    members = indexed.select("label", F.col("cells")[0].alias("cell"), "vec_id", "v")
    visitors = indexed.select("label", F.explode("cells").alias("cell"), "vec_id", "v").toDF("label", "cell", "vec_id", "v")
    # A crowded cell is compared block by block: its members and its visitors are dealt into as
    # many blocks as their numbers ask for, and every pair of blocks is a group of its own.
    blocks = lambda rows, name: rows.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    grid = blocks(members, "member_blocks").join(blocks(visitors, "visitor_blocks"), ["label", "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    members = members.join(grid, ["label", "cell"]).withColumn("m", own("member_blocks")).withColumn("w", every("visitor_blocks"))
    visitors = visitors.join(grid, ["label", "cell"]).withColumn("w", own("visitor_blocks")).withColumn("m", every("member_blocks"))
    keys = ["label", "cell", "m", "w"]

    def compare(_, inside: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if not len(inside) or not len(guests):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        here, there = np.array(inside["v"].tolist()), np.array(guests["v"].tolist())
        rows, cols = np.nonzero(here @ there.T >= threshold)
        one, two = inside["vec_id"].to_numpy()[rows], guests["vec_id"].to_numpy()[cols]
        return pd.DataFrame({"a": np.minimum(one, two), "b": np.maximum(one, two)})[one != two]

    sides = [rows.select(*keys, "vec_id", "v").toDF(*keys, "vec_id", "v").groupBy(*keys) for rows in (members, visitors)]
    found = sides[0].cogroup(sides[1])
    return found.applyInPandas(compare, "a long, b long").distinct()


def mark_near_duplicates(df: DataFrame, threshold: float = 0.93, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> DataFrame:
    """Per row of ``df``: vec_id, the number of vectors linked with it, the smallest vec_id it can
    reach by links (component_id) and whether that is itself (kept).

    Only vectors of equal labels are compared.  Null or zero vectors, vectors with null or
    non-finite entries and rows without label or id link with nothing.  Rows that repeat an id
    count as one vector.
    """
    pairs = stored(similar_pairs(unit_vectors(df, vector, vec_id, label), threshold), "similar-pairs")
    both = pairs.union(pairs.select("b", "a"))
    links = both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_links"))
    groups = links.join(connected_components(pairs), "node")
    marked = df.select(F.col(vec_id).alias("vec_id")).join(groups, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return marked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near-duplicate groups at a cosine of 0.93."""
    return mark_near_duplicates(read_corpus(spark, tables_dir, "embeddings"))
