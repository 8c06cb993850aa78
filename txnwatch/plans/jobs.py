"""The basic and detailed jobs over bounded input, plus per-rule runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.config import fresh_folder
from txnwatch.functions.messages import alert_line, alert_message
from txnwatch.operators.detect import basic_alerts, detailed_alerts, detect
from txnwatch.plans.sql_fragments import DETAILED_ALERT_ROWS, MESSAGE, RULE_SET_ALERT_ROWS, alert_where, no_stale_timer
from txnwatch.plans.sql_fragments import paired as _paired_sql
from txnwatch.plans.sql_fragments import usable as _usable_sql
from txnwatch.rules import BASIC, DETAILED, Rule, rules_from_table
from txnwatch.sinks.writers import read_alert_table, read_text_lines, write_alert_table, write_text_lines
from txnwatch.sources.tables import BASIC_TXNS, DETAILED_TXNS, read_table, table_path

BASIC_ALERT = T.StructType([T.StructField("id", T.LongType())])
DETAILED_ALERT = T.StructType([T.StructField("id", T.LongType()), T.StructField("message", T.StringType())])


def basic_job(txns: DataFrame, rule: Rule = BASIC) -> DataFrame:
    """Basic alerts (id) of ``rule`` over a bounded transaction DataFrame."""
    return basic_alerts(detect(txns, [rule], columns=()))


def detailed_job(txns: DataFrame, rule: Rule = DETAILED) -> DataFrame:
    """Detailed alerts (id, message) of ``rule`` over a bounded transaction DataFrame."""
    return detailed_alerts(detect(txns, [rule], columns=("zip_code",)))


def run_basic_job(spark: SparkSession, source: str, output: str, rule: Rule = BASIC) -> str:
    """Read basic transactions at ``source`` (declared schema) and write the alert table."""
    txns = spark.read.schema(BASIC_TXNS).parquet(source)
    return write_alert_table(basic_job(txns, rule), output)


def run_detailed_job(spark: SparkSession, source: str, output: str, rule: Rule = DETAILED) -> str:
    """Read detailed transactions at ``source`` and write one printed alert line per alert."""
    txns = spark.read.schema(DETAILED_TXNS).parquet(source)
    return write_text_lines(detailed_job(txns, rule).select(alert_line().alias("value")), output)


# ---- queries over a folder of tables -------------------------------------------------------

def detailed_alerts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts (id, message) over detailed_txns, without writing anything."""
    return detailed_job(read_table(spark, tables_dir, "detailed_txns"))


def basic_fraud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic job over basic_txns: alert table written, then read back (id)."""
    out = run_basic_job(spark, table_path(tables_dir, "basic_txns"), fresh_folder(spark, "basic_alerts"))
    return read_alert_table(spark, out, BASIC_ALERT)


def basic_stale_timers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic job with stale timers: every small row's timer fires, even after re-arming."""
    out = run_basic_job(spark, table_path(tables_dir, "basic_txns"), fresh_folder(spark, "basic_stale_alerts"),
                        BASIC.with_(stale_timers=True, rule_id=3, name="basic_as_coded"))
    return read_alert_table(spark, out, BASIC_ALERT)


def _lines_to_alerts(lines: DataFrame) -> DataFrame:
    pattern = r"^Alert detected: DetailedAlert\(id=(-?[0-9]+), message=(.*)\)$"
    return lines.select(
        F.regexp_extract("line", pattern, 1).cast("long").alias("id"),
        F.regexp_extract("line", pattern, 2).alias("message"),
    )


def detailed_fraud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed job over detailed_txns: alert lines written as text, read back as (id, message)."""
    out = run_detailed_job(spark, table_path(tables_dir, "detailed_txns"), fresh_folder(spark, "detailed_lines"))
    return _lines_to_alerts(read_text_lines(spark, out))


def detailed_stale_timers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed job with stale timers, written as alert lines and read back."""
    out = run_detailed_job(spark, table_path(tables_dir, "detailed_txns"), fresh_folder(spark, "detailed_stale_lines"),
                           DETAILED.with_(stale_timers=True, rule_id=4, name="detailed_as_coded"))
    return _lines_to_alerts(read_text_lines(spark, out))


def rule_set_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of rule_sets at once: (rule_id, seq, txn_id, account_id) per flagged row."""
    rules = rules_from_table(read_table(spark, tables_dir, "rule_sets"))
    alerts = detect(read_table(spark, tables_dir, "detailed_txns"), rules, columns=("txn_id", "zip_code"))
    return alerts.select("rule_id", "seq", "txn_id", "account_id")


def preset_alerts(txns: DataFrame, rule: Rule) -> DataFrame:
    """Alerts of one preset in its output form: id, and the message for zip rules (else null)."""
    alerts = detect(txns, [rule], columns=("zip_code",))
    message = alert_message() if rule.same_zip else F.lit(None).cast("string")
    return alerts.select(F.col("account_id").alias("id"), message.alias("message"))


def preset_job_entry(spark: SparkSession, tables_dir: str, rule_name: str = "detailed") -> DataFrame:
    """The command-line job for one named preset, run with this session; alerts read back."""
    from txnwatch.cli import parse_args, run
    out = fresh_folder(spark, f"preset_{rule_name}")
    args = parse_args(["--rule", rule_name, "--transactions", table_path(tables_dir, "detailed_txns"),
                       "--rules", table_path(tables_dir, "rule_sets"), "--output", out])
    run(spark, args)
    return spark.read.schema(DETAILED_ALERT).parquet(out)


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

BASIC_ALERTS_SQL = (f"WITH tx AS ({_usable_sql('basic_txns')}), p AS ({_paired_sql(zip_col=False)}) "
                    f"SELECT account_id AS id FROM p WHERE {alert_where(1.0, 500.0, 60_000_000, False)}")
BASIC_STALE_ALERTS_SQL = BASIC_ALERTS_SQL + f" AND {no_stale_timer(1.0, 60_000_000)}"
DETAILED_ALERTS_SQL = f"SELECT account_id AS id, {MESSAGE} AS message FROM ({DETAILED_ALERT_ROWS})"
DETAILED_STALE_ALERTS_SQL = (f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}) "
                             f"SELECT account_id AS id, {MESSAGE} AS message FROM p "
                             f"WHERE {alert_where(50.0, 500.0, 60_000_000, True)} AND {no_stale_timer(50.0, 60_000_000)}")
RULE_SET_ALERTS_SQL = f"SELECT rule_id, seq, txn_id, account_id FROM ({RULE_SET_ALERT_ROWS})"
