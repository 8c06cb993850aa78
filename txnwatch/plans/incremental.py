"""Incremental and partial re-runs of the detailed job.

Daily runs: each run reads only the rows that arrived on one UTC day, plus the state the
previous run left: for every account whose last row was small and whose window is still
open at midnight, that row.  A pair spanning midnight is therefore found by the later day.
A day's alerts and its end-of-day state are written under ``day=<d>/attempt=<n>`` (n grows
with the time of the run); the state, which always holds a marker row, is written last and
commits the attempt.  Readers take each day's alerts from its newest committed attempt, so a
restart continues after the last finished day and re-running a day replaces that day only.

Backfill: alerts whose large row arrived in [start, end) need history from one timeout
before ``start`` only.  A predecessor further back is more than a timeout older than the
row, so it can never complete a pair, and a row whose predecessor lies before that history
has no predecessor in the read set, and so no alert either.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from txnwatch.config import fresh_folder
from txnwatch.functions.calendar import US_PER_DAY, utc_day
from txnwatch.functions.messages import alert_message
from txnwatch.operators.detect import detect, is_small, rule_condition
from txnwatch.config import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_CHUNK_KEY, int_setting
from txnwatch.operators.sequence import pair_with_previous, split_plan
from txnwatch.rules import DETAILED, Rule
from txnwatch.sources.tables import micros, read_table, usable
from txnwatch.plans.sql_fragments import DETAILED_ALERT_ROWS, MESSAGE

STATE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("zip_code", T.StringType()),
])

DAY_ALERTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("message", T.StringType()),
])

_STATE_FILES = T.StructType([*STATE.fields, T.StructField("day", T.DateType()), T.StructField("attempt", T.LongType())])
_ALERT_FILES = T.StructType([*DAY_ALERTS.fields, T.StructField("day", T.DateType()), T.StructField("attempt", T.LongType())])

_EPOCH = dt.date(1970, 1, 1)


def _day_bounds(day: dt.date) -> tuple[int, int]:
    start = (day - _EPOCH).days * US_PER_DAY
    return start, start + US_PER_DAY


def _attempts(spark: SparkSession, state_root: str) -> dict[dt.date, int]:
    """Newest committed attempt per day (one row per day comes back to the driver)."""
    try:
        df = spark.read.schema(_STATE_FILES).option("basePath", state_root).parquet(state_root)
    except AnalysisException:
        return {}
    return {r["day"]: int(r["a"]) for r in df.groupBy("day").agg(F.max("attempt").alias("a")).collect()}


def finished_days(spark: SparkSession, state_root: str) -> list[dt.date]:
    """Days whose end-of-day state was written."""
    return sorted(_attempts(spark, state_root))


def _day_path(root: str, day: dt.date, attempt: int) -> str:
    return f"{root}/day={day.isoformat()}/attempt={attempt}"


def run_day(spark: SparkSession, txns: DataFrame, day: dt.date, state: DataFrame | None,
            alerts_root: str, state_root: str, attempt: int, rule: Rule = DETAILED, split: bool = True) -> None:
    """Detect alerts among the rows that arrived on ``day`` and write them with the state
    to carry into the next day."""
    if rule.stale_timers or rule.clock != "arrival":
        raise ValueError("daily runs carry the last row only: arrival clock, no stale timers")
    start, end = _day_bounds(day)
    # bounds on the stored column itself reach the files, so a day reads only its own row groups
    of_day = (F.col("arrived_at") >= F.timestamp_micros(F.lit(start))) & (F.col("arrived_at") < F.timestamp_micros(F.lit(end)))
    rows = (usable(txns.where(of_day), "arrival")
            .select("account_id", "t", "seq", "amount", "zip_code", F.lit(False).alias("carried")))
    if state is not None:
        rows = rows.unionByName(state.select(*STATE.fieldNames(), F.lit(True).alias("carried")))
    pairs = pair_with_previous(rows, ["amount", "zip_code"], split=split)
    alerts = (pairs.where(~F.col("carried") & rule_condition(rule))
              .select("seq", F.col("account_id").alias("id"), alert_message().alias("message")))
    alerts.write.parquet(_day_path(alerts_root, day, attempt))
    last = rows.groupBy("account_id").agg(F.max(F.struct("t", "seq", "amount", "zip_code")).alias("l"))
    carry = (last.where(is_small("l.amount", rule.small_limit) & (F.col("l.t") + F.lit(rule.timeout_us) > F.lit(end)))
             .select("account_id", "l.t", "l.seq", "l.amount", "l.zip_code"))
    marker = spark.createDataFrame([(None, None, None, None, None)], STATE)
    carry.unionByName(marker).write.parquet(_day_path(state_root, day, attempt))


def run_daily(spark: SparkSession, txns: DataFrame, alerts_root: str, state_root: str,
              rule: Rule = DETAILED, rerun: tuple[dt.date, ...] = ()) -> DataFrame:
    """Run every arrival day not yet finished, in day order, then return all alerts
    (day, seq, id, message).  Days in ``rerun`` are run again from the previous day's state."""
    days = sorted(r["day"] for r in usable(txns, "arrival").select(utc_day("arrived_at").alias("day"))
                  .distinct().collect())
    done = _attempts(spark, state_root)
    # An account too small to split over the whole input is too small on any one day.
    rows = usable(txns, "arrival").select("account_id", "t")
    split = bool(split_plan(rows, "account_id", "t", int_setting(spark, ROWS_PER_CHUNK_KEY, DEFAULT_ROWS_PER_CHUNK), 0))
    prior: tuple[dt.date, int] | None = None
    for day in days:
        if day not in done or day in rerun:
            attempt = time.time_ns() // 1000
            state = None
            if prior is not None:
                state = (spark.read.schema(STATE).parquet(_day_path(state_root, *prior))
                         .where(F.col("account_id").isNotNull()))
            run_day(spark, txns, day, state, alerts_root, state_root, attempt, rule, split)
            done[day] = attempt
        prior = (day, done[day])
    committed = spark.createDataFrame(sorted(done.items()), "day date, attempt long")
    alerts = spark.read.schema(_ALERT_FILES).option("basePath", alerts_root).parquet(alerts_root)
    return alerts.join(F.broadcast(committed), ["day", "attempt"]).select("day", "seq", "id", "message")


def incremental_daily_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts from one run per arrival day, state carried from day to day."""
    txns = read_table(spark, tables_dir, "detailed_txns")
    return run_daily(spark, txns, fresh_folder(spark, "daily_alerts"), fresh_folder(spark, "daily_state"))


def backfill(txns: DataFrame, start: dt.datetime, end: dt.datetime, rule: Rule = DETAILED) -> DataFrame:
    """Alerts of ``rule`` whose large row arrived in [start, end), reading one timeout of
    earlier history (two with stale timers, whose look-back reaches one timeout further)."""
    if rule.clock != "arrival":
        raise ValueError("backfill ranges are in arrival time")
    history = rule.timeout_us * (2 if rule.stale_timers else 1)
    start_ts, end_ts = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    window = txns.where((F.col("arrived_at") >= start_ts - F.expr(f"INTERVAL {history} MICROSECONDS"))
                        & (F.col("arrived_at") < end_ts))
    alerts = detect(window, [rule], columns=("zip_code", "arrived_at"))
    return (alerts.where(F.col("arrived_at") >= start_ts)
            .select("seq", F.col("account_id").alias("id"), alert_message().alias("message")))


def weekly_ranges(txns: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """Week-long [start, end) ranges (UTC, from midnight) tiling the arrival span."""
    span = txns.agg(F.min(micros("arrived_at")).alias("lo"), F.max(micros("arrived_at")).alias("hi")).first()
    if span is None or span["lo"] is None:
        return []
    lo = span["lo"] // US_PER_DAY * US_PER_DAY
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    out, step = [], 7 * US_PER_DAY
    while lo <= span["hi"]:
        out.append((epoch + dt.timedelta(microseconds=lo), epoch + dt.timedelta(microseconds=lo + step)))
        lo += step
    return out


def backfill_alerts_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts recomputed range by range: week-long arrival ranges tiling the whole
    span, each read with its own history, united.  Equal to one run over the whole table."""
    txns = read_table(spark, tables_dir, "detailed_txns")
    parts = [backfill(txns, s, e) for s, e in weekly_ranges(txns)]
    if not parts:
        return spark.createDataFrame([], DAY_ALERTS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

INCREMENTAL_DAILY_ALERTS_SQL = (f"SELECT CAST(make_timestamp(t) AS DATE) AS day, seq, account_id AS id, {MESSAGE} AS message "
                                f"FROM ({DETAILED_ALERT_ROWS})")
BACKFILL_ALERTS_SQL = f"SELECT seq, account_id AS id, {MESSAGE} AS message FROM ({DETAILED_ALERT_ROWS})"
