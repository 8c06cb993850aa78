"""Exact duplicates by progressive refinement.

Texts are grouped by length, those that share a length by the hash of their first characters,
and only texts that still share both are hashed in full.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.tables import beside, read_corpus, stored, unused

PREFIX_CHARS = 64


def _keyed(df: DataFrame, text: str) -> tuple[DataFrame, str, str]:
    size, prefix = unused(df, "size", "prefix")
    content = F.coalesce(F.col(text), F.lit(""))
    return df.withColumns({size: F.octet_length(content), prefix: F.xxhash64(F.substring(content, 1, PREFIX_CHARS))}), size, prefix


def _suspects(keyed: DataFrame, size: str, prefix: str) -> DataFrame:
    """Pairs of length and prefix hash that more than one row has."""
    keys = keyed.select(F.col(size).alias("of_size"), F.col(prefix).alias("of_prefix"))
    sizes = keys.groupBy("of_size").count().where("count > 1").select("of_size")
    return keys.join(sizes, "of_size", "left_semi").groupBy("of_size", "of_prefix").count().where("count > 1").drop("count")


def mark_exact_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``df`` without the text, and for each the id that stays of its group of equal
    texts (keep_id, the largest), the group's size (group_size) and whether it is that row (kept).

    A null text equals an empty one.  Rows that repeat an id with its text are marked alike.  A
    null id never stays in place of another.  The three results come last; one whose name ``df``
    already uses gets a leading underscore.
    """
    keyed, size, prefix = _keyed(df, text)
    suspect, full = unused(keyed, "suspect", "full")
    suspects, of = beside(keyed, _suspects(keyed, size, prefix))
    matched = keyed.join(suspects.withColumn(suspect, F.lit(True)), (F.col(size) == of["of_size"]) & (F.col(prefix) == of["of_prefix"]), "left")
    others = [c for c in df.columns if c != text]
    rows = stored(matched.select(*others, F.when(F.col(suspect), F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias(full)), "exact-dedup")
    groups = (rows.where(F.col(full).isNotNull()).groupBy(F.col(full).alias("of_full"))
              .agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    # texts without a full hash join by their own ids, which match nothing but spread the rows
    key = F.coalesce(F.col(full), F.concat(F.lit("#"), F.col(doc_id)))
    groups, of = beside(rows, groups)
    keep_id, group_size, kept = unused(df.select(others), "keep_id", "group_size", "kept")
    stays = F.coalesce(of["keep_id"], F.col(doc_id))
    return rows.join(groups, key == of["of_full"], "left").select(
        *others, stays.alias(keep_id), F.coalesce(of["group_size"], F.lit(1)).alias(group_size), F.col(doc_id).eqNullSafe(stays).alias(kept))


def drop_exact_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``df`` with one row of each group of equal texts: the one with the largest id, and any one
    of those that share it."""
    keyed, size, prefix = _keyed(df, text)
    suspects, of = beside(keyed, stored(_suspects(keyed, size, prefix), "equal-prefixes"))
    same = (F.col(size) == of["of_size"]) & (F.col(prefix) == of["of_prefix"])
    alone = keyed.join(suspects, same, "left_anti").select(df.columns)
    repeated = keyed.join(suspects, same, "left_semi")
    full = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    best = F.max_by(F.struct(*df.columns), F.struct(doc_id)).alias("best")
    return alone.unionByName(repeated.groupBy(full.alias("full")).agg(best).select("best.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts, and its text's digest."""
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
