"""Scoring a transaction stream with a fixed model.

Each account's last row is kept in a state table, so a row's features (small predecessor, gap,
same zip) see its true predecessor even when that came in an earlier micro-batch.  A micro-batch
is paired and scored like a table, after the rows kept before it, so neither an account nor a
micro-batch has to fit one task.  Scores and state count once the micro-batch is committed: a stop
at any point loses and repeats nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnwatch.config import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_CHUNK_KEY, int_setting
from txnwatch.operators.sequence import pair_with_previous
from txnwatch.plans.labels import feature_columns, score_expression
from txnwatch.sources.tables import DETAILED_TXNS, usable
from txnwatch.streaming.batches import _path, _remove, commit, commits, committed
from txnwatch.streaming.jobs import read_stream, run_available, start_live

LAST_ROWS = "account_id long, t long, seq long, amount double, zip_code string"
SCORES = "seq long, account_id long, score double"


class BatchScorer:
    """The ``foreachBatch`` function: writes the scores of each micro-batch under ``scores_root``.
    Every account's last row stays in state: a row's predecessor may be arbitrarily old."""

    def __init__(self, coefficients: dict[str, float], state_root: str, scores_root: str):
        self.coefficients, self.state_root, self.scores_root = coefficients, state_root, scores_root
        # The last committed micro-batch and its state folder.
        self._last: tuple[int, str | None] | None = None
        self._replaced: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._last is None:
            last = commits(spark, self.state_root).orderBy(F.desc("batch")).first()
            self._last = (-1, None) if last is None else (last["batch"], _path(f"{self.state_root}/rows", last["batch"], last["attempt"]))
        done, state = self._last
        if batch_id <= done:
            return
        attempt = time.time_ns() // 1000
        names = ["account_id", "t", "seq", "amount", "zip_code"]
        rows = usable(batch, "arrival").where(~F.isnan("amount")).select(*names, F.lit(1).alias("__new"))
        # State adds one row per account at most, so no account of a smaller micro-batch needs splitting.
        split = batch.count() >= int_setting(spark, ROWS_PER_CHUNK_KEY, DEFAULT_ROWS_PER_CHUNK)
        if state is not None:
            rows = rows.unionByName(spark.read.schema(LAST_ROWS).parquet(state).withColumn("__new", F.lit(0)))
        # A kept row comes before a copy of it that arrives again, which then counts as seen.
        pairs = pair_with_previous(rows, ["amount", "zip_code"], tiebreak=["__new"], split=split).where("__new = 1")
        scores = pairs.select("seq", "account_id", *feature_columns()).select("seq", "account_id", score_expression(self.coefficients).alias("score"))
        scores.write.parquet(_path(self.scores_root, batch_id, attempt))
        # Combined before the shuffle, so that a busy account sends one row per task.
        last_rows = rows.groupBy("account_id").agg(F.max(F.struct("t", "seq", "amount", "zip_code")).alias("l")).select("account_id", "l.*")
        written = _path(f"{self.state_root}/rows", batch_id, attempt)
        last_rows.write.parquet(written)
        commit(spark, self.state_root, batch_id, attempt, None, attempt)
        # State written here earlier is of no more use; the folder of an earlier run stays.
        if self._replaced is not None:
            _remove(spark, self._replaced)
        self._replaced = written
        self._last = (batch_id, written)


def score_stream(spark: SparkSession, source: str, state_root: str, scores_root: str, checkpoint: str, coefficients: dict[str, float],
                 files_per_trigger: int | None = 1, interval: str | None = None) -> StreamingQuery:
    """Scores of every usable row on a stream of transaction files.  With an ``interval`` the job
    stays alive; without one it ends when the files now in the folder are done."""
    scorer = BatchScorer(coefficients, state_root, scores_root)
    writer = (read_stream(spark, source, DETAILED_TXNS, files_per_trigger).writeStream.foreachBatch(scorer)
              .option("checkpointLocation", checkpoint))
    return start_live(writer, interval) if interval else run_available(writer)


def committed_scores(spark: SparkSession, state_root: str, scores_root: str) -> DataFrame:
    """(seq, account_id, score) of all rows so far."""
    return committed(spark, state_root, scores_root, SCORES)
