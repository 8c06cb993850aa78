"""Validation of raw bus messages: each message lands in exactly one of typed rows and
quarantine, with the first reason that applies."""

from pyspark.sql import functions as F

from txnwatch.sources.feed import parse_messages, valid_messages
from txnwatch.sources.tables import TXN_FEED

# Messages made up for the test, covering each way a value can be wrong.
MESSAGES = [
    ('{"accountId":10,"timestamp":1772412239993,"amount":43.92,"zipCode":"02115"}', None),
    ('{"accountId":11,"timestamp":1772412239993,"amount":12,"zipCode":null}', None),
    ('{"accountId":12,"timestamp":1772412239993,"amount":1e3}', None),
    ('{"accountId":13,"timestamp":1772412239993,"amount":5.5,"zipCode":"1","note":"' + "x" * 12000 + '"}', None),
    (None, "null_value"),
    ('{"accountId":1,"timestamp":2,"amount":3', "malformed"),
    ("not json: {'accountId':1}", "malformed"),
    ("[1, 2, 3]", "malformed"),
    ('{"timestamp":1772412239993,"amount":4.0}', "missing_field"),
    ('{"accountId":14,"timestamp":null,"amount":4.0}', "missing_field"),
    ('{"accountId":"15","timestamp":1772412239993,"amount":4.0}', "bad_type"),
    ('{"accountId":16,"timestamp":"2026-03-02T00:00:00Z","amount":4.0}', "bad_type"),
    ('{"accountId":17,"timestamp":1772412239993,"amount":"4.0"}', "bad_type"),
    ('{"accountId":18,"timestamp":1772412239993,"amount":4.0,"zipCode":2115}', "bad_type"),
    ('{"accountId":19.5,"timestamp":1772412239993,"amount":4.0}', "bad_type"),
]


def test_reasons_and_typed_fields(spark):
    rows = [(0, i, None, v, None) for i, (v, _) in enumerate(MESSAGES)]
    feed = spark.createDataFrame(rows, TXN_FEED).withColumn("received_at", F.current_timestamp())
    parsed = {r["offset"]: r for r in parse_messages(feed).collect()}
    for i, (_, reason) in enumerate(MESSAGES):
        assert parsed[i]["reason"] == reason, (i, MESSAGES[i][0][:60] if MESSAGES[i][0] else None)
    assert parsed[0]["account_id"] == 10 and parsed[0]["amount"] == 43.92 and parsed[0]["zip_code"] == "02115"
    assert parsed[1]["zip_code"] is None and parsed[1]["amount"] == 12.0
    assert parsed[3]["zip_code"] == "1"
    assert parsed[0]["ts"].year == 2026


def test_text_behind_the_object_is_malformed(spark):
    # deliberately corrupted messages
    good = '{"accountId": 1, "timestamp": 5, "amount": 2.5}'
    rows = [(0, i, "1", value, None) for i, value in enumerate([good, f"{good} junk", good + good, f"{good}]", f"{good}}}", f"{good}, {good}", f" {good} "])]
    feed = spark.createDataFrame(rows, "partition int, offset long, key string, value string, received_at timestamp")
    reasons = [r.reason for r in parse_messages(feed).orderBy("offset").collect()]
    assert reasons == [None, *["malformed"] * 5, None]


def test_filtering_parses_each_value_once(spark):
    feed = spark.range(3).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("k").alias("key"),
                                 F.col("id").cast("string").alias("value"), F.current_timestamp().alias("received_at"))
    plan = valid_messages(parse_messages(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.lower().count("parsejson") <= 3, plan
