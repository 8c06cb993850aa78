"""Laws of the maintenance jobs: upserts are idempotent, backfill ranges compose."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnwatch.config import fresh_folder
from txnwatch.plans.history import new_alert_records, upsert_alerts
from txnwatch.plans.incremental import backfill
from txnwatch.plans.reports import detailed_alert_rows
from txnwatch.sinks.versioned import commit, read_current
from txnwatch.sources.tables import ALERT_LOG, read_table

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_twice_changes_nothing_and_keeps_stored_keys(spark):
    tables = data_dir("sf0.001")
    log = read_table(spark, tables, "alert_log")
    root = fresh_folder(spark, "law_upsert")
    commit(log, root, None)
    new = new_alert_records(read_table(spark, tables, "detailed_txns"))
    upsert_alerts(spark, root, new)
    once = _rows(read_current(spark, root, ALERT_LOG))
    upsert_alerts(spark, root, new)
    twice = _rows(read_current(spark, root, ALERT_LOG))
    assert once == twice
    keys = {(r[1], r[3]) for r in once}
    assert len(keys) == len(once)
    stored = {(r["rule_id"], r["txn_id"]) for r in log.collect()}
    assert stored <= keys
    assert len({r[0] for r in once}) == len(once)


def test_backfill_range_equals_full_result_in_range(spark):
    tables = data_dir("sf0.01")
    txns = read_table(spark, tables, "detailed_txns")
    start, end = dt.datetime(2026, 3, 9, 12, tzinfo=UTC), dt.datetime(2026, 3, 16, 6, 30, tzinfo=UTC)
    full = (detailed_alert_rows(txns)
            .where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))
            .select("seq"))
    part = backfill(txns, start, end).select("seq")
    assert _rows(part) == _rows(full)
    assert len(_rows(full)) > 0


def test_stale_timer_alerts_are_a_subset(spark):
    from txnwatch.operators.detect import detect
    from txnwatch.rules import BASIC, DETAILED
    txns = read_table(spark, data_dir("odd"), "detailed_txns")
    for rule in (DETAILED, BASIC.with_(small_limit=50.0), DETAILED.with_(clock="event")):
        default = {r["seq"] for r in detect(txns, [rule]).collect()}
        stale = {r["seq"] for r in detect(txns, [rule.with_(stale_timers=True)]).collect()}
        assert stale <= default
