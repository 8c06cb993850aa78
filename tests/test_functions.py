"""Scalar functions: zip repair and alert text."""

import pytest
from pyspark.sql import functions as F

from txnwatch.functions.calendar import utc_day, utc_hour
from txnwatch.functions.messages import alert_message
from txnwatch.functions.zipcodes import zip5

ZIPS = [
    ("02115", "02115"), (" 02115 ", "02115"), ("\t02115", "02115"), ("2115", "02115"), ("1", "00001"),
    ("02115-1234", "02115"), (" 02115-1234\t", "02115"), ("", None), ("   ", None), ("021155", None),
    ("02115-12", None), ("abcde", None), ("0211a", None), ("02115\n", None), ("0 2115", None),
    ("x" * 50, None),
]


@pytest.mark.parametrize("raw,expected", ZIPS)
def test_zip5(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "z string").select(zip5("z")).first()[0] == expected


def test_zip5_null(spark):
    assert spark.createDataFrame([(None,)], "z string").select(zip5("z")).first()[0] is None


def test_message_rounds_half_up(spark):
    df = spark.createDataFrame([(7, 500.125, "01003"), (8, 1e9, None)], "account_id long, amount double, zip_code string")
    got = [r[0] for r in df.select(alert_message()).collect()]
    assert got[0] == "Large transaction detected for account 7 of amount 500.13 at zip code 01003"
    assert got[1] == "Large transaction detected for account 8 of amount 1000000000.00 at zip code null"


def test_utc_buckets_ignore_session_zone(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day, hour = df.select(utc_day("ts"), F.unix_micros(utc_hour("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert day == dt.date(2026, 3, 2)
    assert hour == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
