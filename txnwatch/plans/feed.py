"""Intake and monitoring of the raw message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.config import fresh_folder
from txnwatch.sources.feed import QUARANTINE, TYPED_FEED, invalid_messages, parse_messages, valid_messages
from txnwatch.sources.tables import micros, read_table


def ingest_feed(feed: DataFrame, typed_path: str, quarantine_path: str) -> tuple[str, str]:
    """Parse the feed once (cached for the two writes) and write typed rows and quarantine."""
    parsed = parse_messages(feed).persist()
    try:
        valid_messages(parsed).write.parquet(typed_path)
        invalid_messages(parsed).write.parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return typed_path, quarantine_path


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions from valid bus messages, with invalid ones written to a quarantine."""
    typed, _ = ingest_feed(read_table(spark, tables_dir, "txn_feed"),
                           fresh_folder(spark, "feed_typed"), fresh_folder(spark, "feed_quarantine"))
    return spark.read.schema(TYPED_FEED).parquet(typed)


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed messages per partition and reason, with the offset range they span."""
    bad = invalid_messages(parse_messages(read_table(spark, tables_dir, "txn_feed")))
    return bad.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def feed_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries: messages repeating an earlier message's key and value in the same
    partition.  A window over (partition, key, value) keeps the copies of one message
    together (two null keys are the same key); text is compared exactly."""
    feed = read_table(spark, tables_dir, "txn_feed").where(F.col("value").isNotNull())
    w = Window.partitionBy("partition", "key", "value")
    first = F.min(F.struct("offset", "received_at")).over(w)
    return (feed.withColumn("__first", first)
            .where(F.col("offset") > F.col("__first.offset"))
            .select("partition", "offset", F.col("__first.offset").alias("first_offset"),
                    (micros("received_at") - micros(F.col("__first.received_at"))).alias("gap_us")))


def feed_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus partition: message count, offset range, time range and tombstones."""
    feed = read_table(spark, tables_dir, "txn_feed")
    return feed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(path)


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_REASON = (
    "CASE WHEN value IS NULL THEN 'null_value' "
    "WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed' "
    "WHEN coalesce(json_type(value, '$.accountId'), 'NULL') = 'NULL' OR coalesce(json_type(value, '$.timestamp'), 'NULL') = 'NULL' "
    "OR coalesce(json_type(value, '$.amount'), 'NULL') = 'NULL' THEN 'missing_field' "
    "WHEN json_type(value, '$.accountId') NOT IN ('BIGINT', 'UBIGINT') OR json_type(value, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT') "
    "OR json_type(value, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "OR coalesce(json_type(value, '$.zipCode'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_type' END")
FEED_INGEST_SQL = (
    "SELECT partition, \"offset\", CAST(json_extract(value, '$.accountId') AS BIGINT) AS account_id, "
    "make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000) AS ts, "
    "CAST(json_extract(value, '$.amount') AS DOUBLE) AS amount, json_extract_string(value, '$.zipCode') AS zip_code, "
    f"received_at FROM txn_feed WHERE ({_REASON}) IS NULL")
FEED_QUARANTINE_REPORT_SQL = (
    f"SELECT partition, {_REASON} AS reason, count(*) AS messages, min(\"offset\") AS first_offset, "
    f"max(\"offset\") AS last_offset FROM txn_feed WHERE ({_REASON}) IS NOT NULL GROUP BY ALL")
FEED_RETRY_DUPLICATES_SQL = (
    "WITH f AS (SELECT partition, \"offset\", received_at, "
    "first_value(\"offset\") OVER w AS first_offset, first_value(received_at) OVER w AS first_at FROM txn_feed "
    "WHERE value IS NOT NULL WINDOW w AS (PARTITION BY partition, key, value ORDER BY \"offset\")) "
    "SELECT partition, \"offset\", first_offset, epoch_us(received_at) - epoch_us(first_at) AS gap_us "
    "FROM f WHERE \"offset\" > first_offset")
FEED_PARTITION_PROGRESS_SQL = (
    "SELECT partition, count(*) AS messages, min(\"offset\") AS min_offset, max(\"offset\") AS max_offset, "
    "min(received_at) AS first_received_at, max(received_at) AS last_received_at, "
    "count(*) FILTER (WHERE value IS NULL) AS null_values FROM txn_feed GROUP BY partition")
