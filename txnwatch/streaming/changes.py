"""Raising and withdrawing event-time alerts on a live stream, however late a row comes.

Every judged row is kept in a table by UTC day.  A micro-batch reads only the days of its own rows
(and their neighbours, where a span can begin) and judges only the spans that its rows fall into.
Rows and changes count once their micro-batch is committed, so a stop at any point loses and
repeats nothing.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.functions.calendar import US_PER_DAY
from txnwatch.operators.changes import CHANGES, ROWS, alert_changes, event_rows, standing
from txnwatch.rules import Rule
from txnwatch.sources.tables import DETAILED_TXNS
from txnwatch.streaming.batches import _path, commit, commits, committed
from txnwatch.streaming.jobs import read_stream, run_available, start_live

KEPT = "account_id long, t long, seq long, amount double, zip_code string, arrived_us long"


class ChangeDetector:
    """The ``foreachBatch`` function: writes the changes of each micro-batch under ``changes_root``."""

    def __init__(self, rule: Rule, state_root: str, changes_root: str):
        self.rule, self.state_root, self.changes_root = rule, state_root, changes_root
        self.done: int | None = None

    def _known(self, spark: SparkSession, days: list[int]) -> DataFrame | None:
        root = f"{self.state_root}/rows"
        try:
            rows = spark.read.schema(f"{KEPT}, batch long, attempt long, day long").option("basePath", root).parquet(root)
        except AnalysisException:  # no micro-batch has written yet
            return None
        near = sorted({day + k for day in days for k in (-1, 0, 1)})
        return rows.where(F.col("day").isin(near)).join(commits(spark, self.state_root), ["batch", "attempt"], "left_semi").select(*ROWS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.done is None:
            self.done = commits(spark, self.state_root).agg(F.max("batch")).first()[0]
        if self.done is not None and batch_id <= self.done:
            return
        attempt = time.time_ns() // 1000
        rows = event_rows(batch).withColumn("day", F.floor(F.col("t") / F.lit(US_PER_DAY)).cast("long")).persist()
        try:
            days = [row["day"] for row in rows.select("day").distinct().collect()]  # as many as the batch spans
            known = self._known(spark, days)
            alert_changes(rows.select(*ROWS), self.rule, known).write.parquet(_path(self.changes_root, batch_id, attempt))
            rows.repartition("day").sortWithinPartitions("account_id").write.partitionBy("day").parquet(_path(f"{self.state_root}/rows", batch_id, attempt))
        finally:
            rows.unpersist()
        commit(spark, self.state_root, batch_id, attempt, None, attempt)
        self.done = batch_id


def alert_change_stream(spark: SparkSession, source: str, state_root: str, changes_root: str, checkpoint: str, rule: Rule,
                        files_per_trigger: int | None = 1, interval: str | None = None) -> StreamingQuery:
    """Changes of the rule's event-time alerts on a stream of transaction files.  With an ``interval``
    the job stays alive; without one it ends when the files now in the folder are done."""
    detector = ChangeDetector(rule.with_(clock="event"), state_root, changes_root)
    writer = (read_stream(spark, source, DETAILED_TXNS, files_per_trigger).writeStream.foreachBatch(detector)
              .option("checkpointLocation", checkpoint))
    return start_live(writer, interval) if interval else run_available(writer)


def committed_changes(spark: SparkSession, state_root: str, changes_root: str) -> DataFrame:
    """All changes so far, with the micro-batch that each came in."""
    return committed(spark, state_root, changes_root, f"{CHANGES}, batch long")


def standing_alerts(spark: SparkSession, state_root: str, changes_root: str) -> DataFrame:
    """The alerts that stand now."""
    return standing(committed_changes(spark, state_root, changes_root), "batch")
