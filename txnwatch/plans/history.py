"""The stored alert table: compaction, upsert of new alerts, text replay and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import fresh_folder
from txnwatch.functions.calendar import utc_day
from txnwatch.functions.messages import alert_line, alert_message
from txnwatch.operators.detect import detect
from txnwatch.plans.reports import rule_set_alert_rows, utc_day_of_micros
from txnwatch.rules import DETAILED, Rule
from txnwatch.sinks.versioned import commit, current_version, read_current
from txnwatch.sinks.writers import write_text_lines
from txnwatch.sources.tables import ALERT_LOG, read_table
from txnwatch.plans.sql_fragments import RULE_SET_ALERT_ROWS


def distinct_alerts(alert_log: DataFrame) -> DataFrame:
    """One row per alert_id (rows sharing an alert_id are copies written after a restart)."""
    return alert_log.dropDuplicates(["alert_id"])


def compact_alert_table(spark: SparkSession, root: str) -> int:
    """Rewrite the versioned alert table at ``root`` without the doubly written rows."""
    base = current_version(spark, root)
    return commit(distinct_alerts(read_current(spark, root, ALERT_LOG)), root, base)


def _seed_store(spark: SparkSession, tables_dir: str, label: str) -> str:
    """A versioned alert table made in this run, holding alert_log as its first version."""
    root = fresh_folder(spark, label)
    commit(read_table(spark, tables_dir, "alert_log"), root, None)
    return root


def alert_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alert_log with the restart copies removed, rewritten as the table's next version."""
    root = _seed_store(spark, tables_dir, "alert_table")
    compact_alert_table(spark, root)
    return read_current(spark, root, ALERT_LOG)


def alert_log_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detailed alerts rendered as the sink's printed lines (repeats stay repeated);
    the lines are written as a text folder and returned with their alert ids."""
    log = read_table(spark, tables_dir, "alert_log").where(F.col("message").isNotNull())
    lines = log.select("alert_id", alert_line("account_id", "message").alias("line"))
    write_text_lines(lines.select("line"), fresh_folder(spark, "alert_lines"))
    return lines


def new_alert_records(txns: DataFrame, rule: Rule = DETAILED) -> DataFrame:
    """Alert-table records for the alerts of ``rule``: one per (rule_id, txn_id), the
    earliest delivery (arrival, then seq) when a re-sent transaction alerts twice."""
    alerts = detect(txns, [rule], columns=("txn_id", "zip_code", "arrived_at"))
    records = alerts.select(
        F.lit(rule.rule_id).cast("long").alias("rule_id"), "account_id", "txn_id",
        F.col("arrived_at").alias("raised_at"),
        (alert_message() if rule.same_zip else F.lit(None).cast("string")).alias("message"), "seq")
    first = F.min(F.struct("raised_at", "seq", "account_id", "message")).alias("f")
    return (records.groupBy("rule_id", "txn_id").agg(first)
            .select("rule_id", F.col("f.account_id").alias("account_id"), "txn_id",
                    F.col("f.raised_at").alias("raised_at"), F.col("f.message").alias("message"),
                    F.col("f.seq").alias("seq")))


def merge_alerts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by (rule_id, txn_id): stored rows win; new keys get fresh alert ids.

    Fresh ids are the stored maximum plus one plus the alert's offset from the smallest new
    seq: unique, deterministic and assigned without a global ordering.
    """
    kept = distinct_alerts(stored)
    kept = (kept.groupBy("rule_id", "txn_id")
            .agg(F.min(F.struct("raised_at", "alert_id", "account_id", "message")).alias("k"))
            .select(F.col("k.alert_id").alias("alert_id"), "rule_id", F.col("k.account_id").alias("account_id"),
                    "txn_id", F.col("k.raised_at").alias("raised_at"), F.col("k.message").alias("message")))
    inserts = new.join(kept.select("rule_id", "txn_id"), ["rule_id", "txn_id"], "left_anti")
    max_id = kept.agg(F.max("alert_id")).scalar()
    min_seq = inserts.agg(F.min("seq")).scalar()
    fresh = (inserts
             .select((F.coalesce(max_id, F.lit(0)) + 1 + F.col("seq") - min_seq).alias("alert_id"),
                     "rule_id", "account_id", "txn_id", "raised_at", "message"))
    return kept.unionByName(fresh)


def upsert_alerts(spark: SparkSession, root: str, new: DataFrame) -> int:
    """Merge new alert records into the versioned alert table at ``root``."""
    base = current_version(spark, root)
    merged = merge_alerts(read_current(spark, root, ALERT_LOG), new)
    return commit(merged, root, base)


def alert_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts merged into the stored alert table, one row per (rule, transaction)."""
    root = _seed_store(spark, tables_dir, "alert_upsert")
    upsert_alerts(spark, root, new_alert_records(read_table(spark, tables_dir, "detailed_txns")))
    return read_current(spark, root, ALERT_LOG)


def alert_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per rule and UTC day: stored history next to newly computed alerts."""
    stored = (distinct_alerts(read_table(spark, tables_dir, "alert_log"))
              .groupBy("rule_id", utc_day("raised_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("stored")))
    _, alerts = rule_set_alert_rows(spark, tables_dir)
    new = (alerts.groupBy("rule_id", utc_day_of_micros("t").alias("day"))
           .agg(F.count(F.lit(1)).alias("new")))
    return (stored.join(new, ["rule_id", "day"], "full")
            .select("rule_id", "day", F.coalesce("stored", F.lit(0)).alias("stored"),
                    F.coalesce("new", F.lit(0)).alias("new")))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

ALERT_LOG_COMPACTION_SQL = "SELECT DISTINCT ON (alert_id) * FROM alert_log"
ALERT_LOG_TEXT_LINES_SQL = ("SELECT alert_id, printf('Alert detected: DetailedAlert(id=%d, message=%s)', account_id, message) "
                            "AS line FROM alert_log WHERE message IS NOT NULL")
ALERT_VOLUME_TREND_SQL = (
    "WITH s AS (SELECT rule_id, CAST(make_timestamp(epoch_us(raised_at)) AS DATE) AS day, count(*) AS stored "
    "FROM (SELECT DISTINCT ON (alert_id) * FROM alert_log) GROUP BY ALL), "
    f"n AS (SELECT rule_id, CAST(make_timestamp(t) AS DATE) AS day, count(*) AS new FROM ({RULE_SET_ALERT_ROWS}) GROUP BY ALL) "
    "SELECT coalesce(s.rule_id, n.rule_id) AS rule_id, coalesce(s.day, n.day) AS day, coalesce(stored, 0) AS stored, "
    "coalesce(new, 0) AS new FROM s FULL OUTER JOIN n ON s.rule_id = n.rule_id AND s.day = n.day")
