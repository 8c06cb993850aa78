"""Approximate reports stay within their stated error bounds, checked against exact answers."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnwatch.functions.calendar import utc_day
from txnwatch.plans import estimates
from txnwatch.plans.reports import detailed_alert_rows
from txnwatch.sources.tables import read_table

FOLDER = "sf0.01"


def test_daily_active_accounts_within_five_percent(spark):
    tables = data_dir(FOLDER)
    txns = read_table(spark, tables, "detailed_txns").where(F.col("account_id").isNotNull())
    exact = {r["day"]: r["n"] for r in txns.groupBy(utc_day("arrived_at").alias("day"))
             .agg(F.countDistinct("account_id").alias("n")).collect()}
    est = {r["day"]: r["accounts"] for r in estimates.approx_daily_active_accounts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_daily_alerted_accounts_within_five_percent(spark):
    tables = data_dir(FOLDER)
    alerts = detailed_alert_rows(read_table(spark, tables, "detailed_txns"))
    exact = {r["day"]: r["n"] for r in alerts.groupBy(utc_day("arrived_at").alias("day"))
             .agg(F.countDistinct("account_id").alias("n")).collect()}
    est = {r["day"]: r["accounts"] for r in estimates.approx_daily_alerted_accounts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark):
    tables = data_dir(FOLDER)
    rows = (read_table(spark, tables, "detailed_txns")
            .where(F.col("ts").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
            .dropDuplicates(["seq"]).select(utc_day("ts").alias("day"), "amount").toPandas())
    for r in estimates.approx_amount_quantiles_daily(spark, tables).collect():
        values = sorted(rows.loc[rows["day"] == r["day"], "amount"])
        n = len(values)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, (r["day"], q, est)
            assert any((q - 0.01) * n <= p <= (q + 0.01) * n for p in positions), (r["day"], q)


def test_heavy_alert_accounts_bounds(spark):
    tables = data_dir(FOLDER)
    alerts = detailed_alert_rows(read_table(spark, tables, "detailed_txns"))
    exact = {r["account_id"]: r["n"] for r in alerts.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r["account_id"]: r["alerts"] for r in estimates.approx_heavy_alert_accounts(spark, tables).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.01 * n)
    assert all(exact.get(a, 0) >= 0.005 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.005 * n for a in got)


def test_review_sample_is_a_fair_subset(spark):
    tables = data_dir(FOLDER)
    alerts = {r["seq"] for r in detailed_alert_rows(read_table(spark, tables, "detailed_txns")).collect()}
    sample = [r["seq"] for r in estimates.alert_review_sample(spark, tables).collect()]
    assert len(sample) == len(set(sample)) and set(sample) <= alerts
    n = len(alerts)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
