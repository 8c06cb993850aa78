"""Scans, intake and the detector's building blocks exposed as their own reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import fresh_folder
from txnwatch.functions.calendar import plus_micros
from txnwatch.operators.dedup import first_delivery
from txnwatch.operators.detect import is_large, is_small, paired, same_zip
from txnwatch.operators.sequence import Lookback
from txnwatch.plans.sql_fragments import no_stale_timer, not_nan
from txnwatch.plans.sql_fragments import paired as _paired_sql
from txnwatch.plans.sql_fragments import usable as _usable_sql
from txnwatch.rules import DETAILED
from txnwatch.sources.tables import (
    BASIC_TXNS,
    DETAILED_TXNS,
    one_per_seq,
    read_table,
    scan_basic,
    scan_detailed,
    usable,
)


def scan_detailed_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed transactions on the canonical columns, one row per delivery (seq)."""
    return scan_detailed(spark, tables_dir)


def scan_basic_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic (zip-less) transactions, one row per delivery, rows without amount dropped."""
    return scan_basic(spark, tables_dir)


def small_rows_with_deadline(txns: DataFrame, small_limit: float = DETAILED.small_limit,
                             timeout_ms: int = DETAILED.timeout_ms) -> DataFrame:
    """Small rows that arm their account, with the instant the window closes."""
    rows = usable(txns, "arrival").where(is_small("amount", small_limit))
    return one_per_seq(rows.select("seq", "account_id", "arrived_at")).select(
        "seq", "account_id", "arrived_at",
        plus_micros("arrived_at", int(timeout_ms) * 1000).alias("deadline"))


def small_with_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small detailed transactions that arm their account, with the instant the minute ends."""
    return small_rows_with_deadline(read_table(spark, tables_dir, "detailed_txns"))


def large_rows(txns: DataFrame, large_limit: float = DETAILED.large_limit) -> DataFrame:
    rows = usable(txns, None).where(is_large("amount", large_limit))
    return one_per_seq(rows.select("seq", "account_id", "amount"))


def large_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows large enough to complete a suspicious pair (amount > 500.00, not NaN)."""
    return large_rows(read_table(spark, tables_dir, "detailed_txns"))


def after_small(spark: SparkSession, tables_dir: str, small_limit: float = DETAILED.small_limit) -> DataFrame:
    """Rows whose immediate predecessor on the account was small, with the gap since it."""
    pairs = paired(read_table(spark, tables_dir, "detailed_txns"), "arrival", ())
    return pairs.where(is_small("prev_amount", small_limit)).select(
        "seq", "account_id", "prev_seq", (F.col("t") - F.col("prev_t")).alias("gap_us"))


def same_zip_as_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at exactly the zip code of the account's previous row (text compared as is)."""
    pairs = paired(read_table(spark, tables_dir, "detailed_txns"), "arrival", ("zip_code",))
    return pairs.where(same_zip()).select("seq", "account_id", "prev_seq", "zip_code")


def after_expiry(spark: SparkSession, tables_dir: str, small_limit: float = DETAILED.small_limit,
                 timeout_ms: int = DETAILED.timeout_ms) -> DataFrame:
    """Rows after a small row that find the account disarmed: its own deadline passed
    ('deadline'), or an older small row's timer fired in between ('stale_timer')."""
    timeout_us = int(timeout_ms) * 1000
    fired = Lookback("last_fired", is_small("amount", small_limit), timeout_us)
    pairs = paired(read_table(spark, tables_dir, "detailed_txns"), "arrival", (), [fired])
    cause = (
        F.when(F.col("t") >= F.col("prev_t") + F.lit(timeout_us), F.lit("deadline"))
        .when(F.col("last_fired") > F.col("prev_t") - F.lit(timeout_us), F.lit("stale_timer"))
    )
    return (pairs.where(is_small("prev_amount", small_limit))
            .select("seq", "account_id", "prev_seq", cause.alias("cause"))
            .where(F.col("cause").isNotNull()))


def armed_at_end(txns: DataFrame, small_limit: float = DETAILED.small_limit,
                 timeout_ms: int = DETAILED.timeout_ms) -> DataFrame:
    """Detector state when the input ends: accounts whose last row is small and whose window
    is still open at the latest arrival, with deadline and remembered zip code."""
    rows = usable(txns, "arrival")
    last = (rows.groupBy("account_id")
            .agg(F.max(F.struct("t", "seq", "amount", "zip_code", "arrived_at")).alias("last")))
    end_t = rows.agg(F.max("t")).scalar()
    deadline_t = F.col("last.t") + F.lit(int(timeout_ms) * 1000)
    return (last.where(is_small("last.amount", small_limit) & (deadline_t > end_t))
            .select("account_id", F.col("last.seq").alias("last_seq"),
                    F.timestamp_micros(deadline_t).alias("deadline"),
                    F.col("last.zip_code").alias("zip_code")))


def armed_accounts_at_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of armed accounts, written so that a later run can start from it."""
    out = fresh_folder(spark, "armed_snapshot")
    armed_at_end(read_table(spark, tables_dir, "detailed_txns")).write.parquet(out)
    return spark.read.parquet(out)


def dedup_detailed_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction (its first delivery), written as a table and read back."""
    out = fresh_folder(spark, "detailed_dedup")
    first_delivery(read_table(spark, tables_dir, "detailed_txns")).write.parquet(out)
    return spark.read.schema(DETAILED_TXNS).parquet(out)


def dedup_basic_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basic transaction (its first delivery), written and read back."""
    out = fresh_folder(spark, "basic_dedup")
    first_delivery(read_table(spark, tables_dir, "basic_txns")).write.parquet(out)
    return spark.read.schema(BASIC_TXNS).parquet(out)


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

SCAN_DETAILED_SQL = ("SELECT DISTINCT ON (seq) txn_id, account_id, ts, amount, zip_code, seq, arrived_at "
                     "FROM detailed_txns WHERE account_id IS NOT NULL AND amount IS NOT NULL")
SCAN_BASIC_SQL = ("SELECT DISTINCT ON (seq) txn_id, account_id, ts, amount, seq, arrived_at "
                  "FROM basic_txns WHERE amount IS NOT NULL")
SMALL_WITH_DEADLINE_SQL = (f"WITH tx AS ({_usable_sql()}) SELECT seq, account_id, arrived_at, "
                           "arrived_at + INTERVAL 60 SECOND AS deadline FROM tx WHERE amount < 50")
LARGE_TRANSACTIONS_SQL = ("SELECT DISTINCT ON (seq) seq, account_id, amount FROM detailed_txns "
                          f"WHERE account_id IS NOT NULL AND amount > 500 AND {not_nan('amount')}")
AFTER_SMALL_SQL = (f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}) "
                   "SELECT seq, account_id, prev_seq, t - prev_t AS gap_us FROM p WHERE prev_amount < 50")
SAME_ZIP_AS_PREVIOUS_SQL = (f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}) "
                            "SELECT seq, account_id, prev_seq, zip_code FROM p WHERE zip_code = prev_zip")
AFTER_EXPIRY_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}) "
    "SELECT seq, account_id, prev_seq, "
    "CASE WHEN t >= prev_t + 60000000 THEN 'deadline' ELSE 'stale_timer' END AS cause FROM p "
    f"WHERE prev_amount < 50 AND (t >= prev_t + 60000000 OR NOT {no_stale_timer(50.0, 60_000_000)})")
ARMED_ACCOUNTS_AT_END_SQL = (
    f"WITH tx AS ({_usable_sql()}), "
    "last AS (SELECT DISTINCT ON (account_id) * FROM tx ORDER BY account_id, t DESC, seq DESC), "
    "e AS (SELECT max(t) AS end_t FROM tx) "
    "SELECT account_id, seq AS last_seq, arrived_at + INTERVAL 60 SECOND AS deadline, zip_code "
    "FROM last, e WHERE amount < 50 AND t + 60000000 > end_t")
DEDUP_DETAILED_TXNS_SQL = "SELECT DISTINCT ON (txn_id) * FROM detailed_txns ORDER BY txn_id, seq"
DEDUP_BASIC_TXNS_SQL = "SELECT DISTINCT ON (txn_id) * FROM basic_txns ORDER BY txn_id, seq"
