"""Splitting a busy account's sequence into time chunks never changes a result."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnwatch.config import ROWS_PER_CHUNK_KEY
from txnwatch.operators.detect import detect
from txnwatch.operators.sequence import PART, split_plan, with_chunks
from txnwatch.plans.quality import running_max_before
from txnwatch.rules import BASIC, DETAILED
from txnwatch.sources.tables import read_table, usable

RULES = [DETAILED, DETAILED.with_(stale_timers=True, rule_id=4), BASIC.with_(small_limit=50.0, rule_id=9),
         DETAILED.with_(clock="event", rule_id=5), DETAILED.with_(timeout_ms=86_400_000, large_limit=100.0, rule_id=6)]


def _rows(df):
    return sorted(tuple(r) for r in df.select("rule_id", "seq", "prev_seq", "account_id").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_equals_unchunked(spark, folder):
    txns = read_table(spark, data_dir(folder), "detailed_txns")
    whole = _rows(detect(txns, RULES))
    spark.conf.set(ROWS_PER_CHUNK_KEY, "300")
    try:
        plan = split_plan(usable(txns, "arrival").select("account_id", "t"), "account_id", "t", 300, 120_000_000)
        assert plan, "the busy account should be split"
        chunked = _rows(detect(txns, RULES))
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_KEY)
    assert chunked == whole
    assert len(whole) > 0


def test_a_burst_is_cut_by_rows(spark):
    # most of account 1 falls into one hour of a year
    second = F.when(F.col("id") % 10 == 0, F.col("id") * 3000).otherwise(F.col("id") % 3600)
    rows = spark.range(10_000).select(F.when(F.col("id") % 50 == 7, 2).otherwise(1).cast("long").alias("account_id"), (second * 1_000_000).alias("t"))
    plan = split_plan(rows, "account_id", "t", 500, 0)
    sizes = {(r.account_id, r[PART]): r["count"] for r in with_chunks(rows, plan, "account_id", "t").groupBy("account_id", PART).count().collect()}
    assert [account for account, _ in plan] == [1] and len(sizes) == 21
    assert max(sizes.values()) < 600


def test_running_max_matches_a_single_window(spark):
    txns = read_table(spark, data_dir("sf0.01"), "detailed_txns").where(F.col("ts").isNotNull())
    rows = txns.select("seq", F.unix_micros("arrived_at").alias("a"), F.unix_micros("ts").alias("e"))
    bucketed = running_max_before(rows, "e", ("a", "seq"), 500)
    from pyspark.sql import Window
    single = rows.withColumn("max_before", F.max("e").over(
        Window.orderBy("a", "seq").rowsBetween(Window.unboundedPreceding, -1)))
    key = ["seq", "a", "e", "max_before"]
    a = sorted(tuple(r) for r in bucketed.select(*key).collect())
    b = sorted(tuple(r) for r in single.select(*key).collect())
    assert a == b
