"""A quality classifier for documents that also learns from where they come.

A document's own evidence is the log-likelihood ratio of a few text measures, learned from
labelled documents as counts per measure and bin.  Its site gives the prior: the expected
share of good documents of its path is shrunk toward that of its host, and the host's toward
the whole corpus, the more so the fewer documents they have (beta-binomial posteriors).  How
strongly is learned too: the more alike sites are, the more a site's prior counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.llm.tables import beside, read_corpus, releasing, stored, unused

BINS = 16
MAX_STRENGTH = 10_000.0  # documents that a site's prior counts for at most
UPPER = np.arange(ord("A"), ord("Z") + 1)
LETTERS = np.r_[UPPER, UPPER + 32, 128:256]
SIGNS = np.frombuffer(b"#$%&*|!<>{}[]\\^~=+_", np.uint8)


def measures(text: str) -> list[int]:
    """Bins of: share of signs, of capitals, of distinct words, of the commonest word, of distinct
    lines, and mean word length.  The whole text counts; an empty one gets bin 0 throughout."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words = Counter(text.split())
    n = sum(words.values())
    if not n:
        return [0] * 6
    lines = text.splitlines()
    # Long texts repeat words by nature, so distinct words are compared with a power of the length;
    # the added constants keep a few words or lines from looking repetitive.
    values = [raw[SIGNS].sum() / (raw.sum() + 20) * 4, raw[UPPER].sum() / (raw[LETTERS].sum() + 20), (len(words) + 20) / (n + 20) ** 0.75 / 2,
              (max(words.values()) - 1) / (n + 20), (len(set(lines)) + 5) / (len(lines) + 5), len(text) / n / 32]
    return [min(BINS - 1, int(v * BINS)) for v in values]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
@releasing
def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([measures(text.as_py() or "") for text in batch], pa.list_(pa.int32()))


def fit_evidence(labelled: DataFrame, bins: str, good: str) -> list[list[float]]:
    """Per measure and bin the log-likelihood ratio of good to bad documents.  Every count
    starts at a quarter, so that unseen bins weigh little.  The result has a fixed size."""
    counted = labelled.select(F.posexplode(bins).alias("measure", "bin"), F.col(good).cast("int").alias("good")).groupBy("measure", "bin", "good").count()
    counts = np.full((2, 6, BINS), 0.25)
    for row in counted.collect():  # at most 6 * BINS * 2 rows
        counts[row.good, row.measure, row.bin] += row["count"]
    shares = counts / counts.sum(axis=2, keepdims=True)
    return np.log(shares[1] / shares[0]).tolist()


def evidence_column(bins: str, ratios: list[list[float]]) -> Column:
    """Sum of a document's ratios."""
    return sum((F.lit(row)[F.col(bins)[k]] for k, row in enumerate(ratios)), F.lit(0.0))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def prior_strengths(totals: Row) -> tuple[float, float]:
    """How many documents the prior of a host and that of a path are worth.

    A beta distribution of mean m and strength s varies by m (1 - m) / (s + 1).  The variance
    between sites is what their shares vary beyond the chance variation within sites (analysis of
    variance with hosts, and paths nested in them).  Sites that do not differ, or a lone one, get the
    greatest strength.
    """
    mean = totals.good / totals.n
    within = max(0.0, totals.squares - totals.path_terms) / max(1, totals.n - totals.paths)

    def strength(between: float, groups: int, size: float) -> float:
        if groups < 1 or size <= 0:
            return MAX_STRENGTH
        variance = (between - groups * within) / size
        return min(MAX_STRENGTH, max(1.0, mean * (1 - mean) / variance - 1)) if variance > 0 else MAX_STRENGTH

    return (strength(totals.host_terms - totals.good * mean, totals.hosts - 1, totals.n - totals.host_squares / totals.n),
            strength(totals.path_terms - totals.host_terms, totals.paths - totals.hosts, totals.n - totals.path_squares))


def site_posteriors(scored: DataFrame, prior: float) -> DataFrame:
    """Per host and path the expected share of good documents.

    ``scored`` has host, path and chance (of a document to be good by its text alone).  A site's
    share counts as many documents at the level above it as ``prior_strengths`` finds, plus its own.
    """
    paths = stored(scored.groupBy("host", "path").agg(
        F.sum("chance").alias("good"), F.sum(F.col("chance") ** 2).alias("squares"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(
        F.sum("good").alias("host_good"), F.sum("n").alias("host_n"), F.sum("squares").alias("squares"), F.count("*").alias("paths"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("path_terms"), F.sum(F.col("n").cast("double") ** 2).alias("path_squares"))
    totals = hosts.agg(
        F.sum("host_good").alias("good"), F.sum("host_n").alias("n"), F.sum("squares").alias("squares"), F.sum("paths").alias("paths"),
        F.count("*").alias("hosts"), F.sum("path_terms").alias("path_terms"), F.sum(F.col("host_good") ** 2 / F.col("host_n")).alias("host_terms"),
        F.sum(F.col("path_squares") / F.col("host_n")).alias("path_squares"), F.sum(F.col("host_n").cast("double") ** 2).alias("host_squares")).first()
    for_host, for_path = prior_strengths(totals) if totals.n else (MAX_STRENGTH, MAX_STRENGTH)
    of_host = (F.col("host_good") + for_host * prior) / (F.col("host_n") + for_host)
    return (paths.join(hosts.select("of_host", "host_good", "host_n"), F.col("host").eqNullSafe(F.col("of_host")))
            .select("host", "path", of_host.alias("host_share"), ((F.col("good") + for_path * of_host) / (F.col("n") + for_path)).alias("path_share")))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", text: str = "text",
                     doc_id: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """``docs`` with quality (the chance to be good) and kept (quality at least ``threshold``).

    ``labels`` has doc_id and quality (0 or 1; others are ignored).  A null host or path is a site
    of its own.  Null and empty texts are judged like any other, by bins of their own.  Without
    labels of both kinds the text gives hardly any evidence and all documents are kept.  The two
    results come last; one whose name ``docs`` already uses gets a leading underscore.
    """
    bins, quality, kept = unused(docs, "bins", "quality", "kept")
    own = docs.withColumn(bins, measured(F.col(text)))
    narrow = stored(own.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"),
                               F.col(bins).alias("bins")), "measures")
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("good"))
    labelled = narrow.join(marks, "doc_id")
    good = labelled.agg(F.sum("good").alias("good"), F.count("*").alias("n")).first()
    prior = ((good.good or 0) + 1) / (good.n + 2) if good.n else 0.9
    ratios = fit_evidence(labelled, "bins", "good")
    by_text = _chance(evidence_column("bins", ratios) + float(np.log(prior / (1 - prior))))
    sites = site_posteriors(narrow.withColumn("chance", by_text), prior)
    sites, of = beside(own, stored(sites.select("host", "path", "path_share"), "sites"))
    scored = own.join(sites, F.col(host).cast("string").eqNullSafe(of["host"]) & F.col(path).cast("string").eqNullSafe(of["path"]), "left")
    chance = _chance(evidence_column(bins, ratios) + _log_odds(of["path_share"]))
    return scored.select(*docs.columns, chance.alias(quality), (chance >= threshold).alias(kept))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance to be of good quality, and whether a corpus should keep it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return classify_quality(docs, read_corpus(spark, tables_dir, "labels")).drop("text")
