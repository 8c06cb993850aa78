"""A sixteen-row sample (five accounts, three zip codes), replayed through the batch detector."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import alert_seqs, txns
from txnwatch.functions.messages import alert_line, alert_message
from txnwatch.operators.detect import detect
from txnwatch.rules import BASIC, DETAILED

# (account, amount, zip) of the sample, in arrival order; its zip codes are fixed texts.
SAMPLE = [
    (1, 7.25, "01003"), (2, 850.75, "02115"), (3, 9.50, "78712"), (4, 8.30, "01003"),
    (4, 1000.00, "01003"), (5, 600.00, "02115"), (1, 6.00, "78712"), (3, 900.00, "78712"),
    (2, 5.50, "02115"), (2, 950.00, "02115"), (1, 7.75, "01003"), (4, 650.00, "01003"),
    (5, 5.25, "02115"), (5, 700.00, "02115"), (3, 5.00, "78712"), (1, 750.50, "01003"),
]


def sample(spark, step_s, repeats=1):
    rows = []
    for rep in range(repeats):
        for i, (acct, amount, zip_code) in enumerate(SAMPLE):
            seq = rep * len(SAMPLE) + i
            rows.append((acct, seq * step_s, amount, zip_code, seq))
    return txns(spark, rows)


def test_detailed_on_arrival_time_finds_five(spark):
    assert alert_seqs(detect(sample(spark, 0.1), [DETAILED])) == [4, 7, 9, 13, 15]


def test_on_own_five_minute_timestamps_finds_none(spark):
    assert alert_seqs(detect(sample(spark, 300), [DETAILED])) == []


def test_basic_finds_none(spark):
    assert alert_seqs(detect(sample(spark, 0.1), [BASIC])) == []


def test_message_and_sink_line(spark):
    alerts = detect(sample(spark, 0.1), [DETAILED]).where(F.col("seq") == 4)
    row = alerts.select(F.col("account_id").alias("id"), alert_message().alias("message")) \
        .select("id", "message", alert_line().alias("line")).first()
    assert row["message"] == "Large transaction detected for account 4 of amount 1000.00 at zip code 01003"
    assert row["line"] == ("Alert detected: DetailedAlert(id=4, message=Large transaction detected for account 4 "
                           "of amount 1000.00 at zip code 01003)")


def test_repeated_hundred_times(spark):
    assert detect(sample(spark, 0.1, 100), [DETAILED]).count() == 500


def test_repeated_with_stale_timers(spark):
    seqs = alert_seqs(detect(sample(spark, 0.1, 100), [DETAILED.with_(stale_timers=True)]))
    assert len(seqs) == 375
    default = set(alert_seqs(detect(sample(spark, 0.1, 100), [DETAILED])))
    lost = sorted(default - set(seqs))
    assert lost[:2] == [607, 615]


@pytest.mark.parametrize("rule", [DETAILED, DETAILED.with_(stale_timers=True)])
def test_input_order_and_partitioning_do_not_matter(spark, rule):
    df = sample(spark, 0.1, 20)
    expected = alert_seqs(detect(df, [rule]))
    shuffled = df.repartition(7).orderBy(F.rand(3))
    assert alert_seqs(detect(shuffled, [rule])) == expected
