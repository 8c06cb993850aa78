"""Event-time alerts as a log of changes and a table of those that stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.config import fresh_folder
from txnwatch.operators.changes import CHANGES, alert_changes, event_rows, standing
from txnwatch.rules import DETAILED, Rule
from txnwatch.sinks.writers import write_alert_table
from txnwatch.sources.tables import read_table


def write_alert_changes(txns: DataFrame, changes_path: str, standing_path: str, rule: Rule = DETAILED) -> None:
    """Judge ``txns`` in order of arrival; write every change and the alerts that stand at the end."""
    write_alert_table(alert_changes(event_rows(txns), rule), changes_path)
    write_alert_table(standing(txns.sparkSession.read.schema(CHANGES).parquet(changes_path)), standing_path)


def event_time_alert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time an arriving transaction raises or withdraws a detailed alert on the transactions'
    own clock: the alert's row, the row that caused the change and its kind."""
    changes = fresh_folder(spark, "alert-changes")
    write_alert_changes(read_table(spark, tables_dir, "detailed_txns"), changes, fresh_folder(spark, "standing-alerts"))
    return spark.read.schema(CHANGES).parquet(changes).select("seq", "cause", "account_id", "change")
