"""Approximate reports: cheap enough to refresh often, with stated error bounds.

All estimates are mergeable sketches computed by ordinary aggregates, so they are combined
map-side and the shuffle carries one sketch per group and task, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.calendar import utc_day
from txnwatch.functions.messages import alert_message
from txnwatch.plans.reports import detailed_alert_rows
from txnwatch.sources.tables import one_per_seq, read_table

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_daily_alerted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts raising detailed alerts, per UTC day of arrival."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    return (alerts.groupBy(utc_day("arrived_at").alias("day"))
            .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("long").alias("accounts")))


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC arrival day (repeats do not matter)."""
    txns = read_table(spark, tables_dir, "detailed_txns").where(F.col("account_id").isNotNull())
    return (txns.groupBy(utc_day("arrived_at").alias("day"))
            .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("long").alias("accounts")))


def approx_amount_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per UTC day of ts."""
    txns = read_table(spark, tables_dir, "detailed_txns")
    rows = one_per_seq(txns.where(F.col("ts").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
                       .select("seq", "ts", "amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy(utc_day("ts").alias("day")).agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitters(df: DataFrame, column: str, share: float, max_items: int = 10_000) -> DataFrame:
    """Values of ``column`` that each make up at least ``share`` of the rows, with estimated
    counts, from a frequent-items sketch in one pass over ``df``.

    The sketch tracks ``max_items`` values, so its count error is far below share / 4 of the
    rows.  Values estimated at 3/4 of the share or more are reported: every value at the
    share is found, and none below half of it.
    """
    k = max(1, int(2 / share))
    summary = df.agg(F.count(F.lit(1)).alias("n"),
                     F.expr(f"approx_top_k({column}, {k}, {int(max_items)})").alias("top"))
    return (summary.select("n", F.explode("top").alias("e"))
            .where(F.col("e.count") >= F.lit(0.75 * share) * F.col("n"))
            .select(F.col("e.item").alias(column), F.col("e.count").cast("long").alias("count")))


def approx_heavy_alert_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts that each cause at least ``share`` of all detailed alerts."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    return heavy_hitters(alerts, "account_id", share).withColumnRenamed("count", "alerts")


def alert_review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20260302) -> DataFrame:
    """A Bernoulli sample of detailed alerts: each alert is drawn independently with the
    same probability, for manual review."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    return (alerts.sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("seq", F.col("account_id").alias("id"), alert_message().alias("message")))
