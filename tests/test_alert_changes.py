"""Event-time alerts that late rows raise and withdraw, against a plain restatement that judges all
of an account's rows again after every arrival."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import txns
from txnwatch.config import fresh_folder
from txnwatch.operators.changes import alert_changes, event_rows, standing
from txnwatch.plans.reports import event_time_detailed_alerts
from txnwatch.rules import DETAILED
from txnwatch.sources.tables import read_table
from txnwatch.streaming.changes import alert_change_stream, committed_changes, standing_alerts


def alerting(rows):
    found, last = set(), None
    for t, seq, amount, zip_code in sorted(rows, key=lambda r: r[:2]):
        if last and last[2] < 50 and amount > 500 and t < last[0] + 60 and zip_code is not None and zip_code == last[3]:
            found.add(seq)
        last = (t, seq, amount, zip_code)
    return found


def replayed(arrivals):
    """(seq, cause, change) over rows (account, t, seq, amount, zip code) in order of arrival."""
    rows, changes = defaultdict(dict), []
    for account, t, seq, amount, zip_code in arrivals:
        before = alerting(rows[account].values())
        rows[account][seq] = (t, seq, amount, zip_code)
        after = alerting(rows[account].values())
        changes += [(s, seq, "raised") for s in after - before] + [(s, seq, "withdrawn") for s in before - after]
    return changes


def made_up(spark, count, seed):
    """Rows that arrive in shuffled order, with copies, equal times and amounts at the limits."""
    draw = random.Random(seed)
    rows = [(draw.randrange(3), draw.randrange(1200), seq, draw.choice([1.0, 49.99, 50.0, 500.0, 500.01, 900.0, math.nan]),
             draw.choice(["1", "1", "1", "2", None])) for seq in range(count)]
    draw.shuffle(rows)
    table = txns(spark, [(a, t, amount, z, seq) for a, t, seq, amount, z in rows])
    place = spark.createDataFrame([(row[2], k) for k, row in enumerate(rows)], "seq long, place long")
    table = table.join(place, "seq").withColumn("arrived_at", F.timestamp_seconds(F.col("place") + 1_800_000_000)).drop("place")
    return rows, table.select("txn_id", "account_id", "ts", "amount", "zip_code", "seq", "arrived_at")


def test_changes_equal_judging_again_after_every_arrival(spark):
    rows, table = made_up(spark, 400, 1)
    found = alert_changes(event_rows(table.union(table.where("seq < 50"))), DETAILED)
    wanted = replayed(rows)
    assert len([w for w in wanted if w[2] == "withdrawn"]) > 5
    assert sorted((r.seq, r.cause, r.change) for r in found.collect()) == sorted(wanted)
    assert alert_changes(event_rows(table.limit(0)), DETAILED).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_standing_alerts_are_the_event_time_alerts(spark, tables):
    changes = alert_changes(event_rows(read_table(spark, data_dir(tables), "detailed_txns")), DETAILED).cache()
    wanted = {r.seq for r in event_time_detailed_alerts(spark, data_dir(tables)).collect()}
    assert {r.seq for r in standing(changes).collect()} == wanted and wanted


def test_a_stream_of_shuffled_files_stays_right_over_a_restart(spark):
    rows, table = made_up(spark, 300, 2)
    source, state, out, checkpoint = (fresh_folder(spark, name) for name in ("source", "state", "changes", "checkpoint"))
    dealt = table.withColumn("file", F.abs(F.hash("seq")) % 4).cache()
    for stop in (2, 4):  # the second start finds two more files, and rows of the first two once more
        for file in range(stop - 2, stop):
            dealt.where(f"file = {file} OR seq < 20").drop("file").coalesce(1).write.mode("append").parquet(source)
        alert_change_stream(spark, source, state, out, checkpoint, DETAILED)
    wanted = {seq for account in range(3) for seq in alerting([r[1:] for r in rows if r[0] == account])}
    assert {r.seq for r in standing_alerts(spark, state, out).collect()} == wanted and wanted
    changes = defaultdict(list)
    for row in committed_changes(spark, state, out).orderBy("batch", "arrived_us", "cause").collect():
        changes[row.seq].append(row.change)
    assert all(kinds == (["raised", "withdrawn"] * len(kinds))[:len(kinds)] for kinds in changes.values())
