"""Data-quality reports on the detailed feed: repeats, re-sends, zip text and lateness."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_CHUNK_KEY, int_setting
from txnwatch.functions.calendar import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, utc_day
from txnwatch.functions.zipcodes import is_clean_zip, zip5
from txnwatch.functions.zipcodes import zip5_sql
from txnwatch.plans.sql_fragments import is_nan
from txnwatch.sources.tables import micros, one_per_seq, read_table


def delivery_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, deliveries, repeats, re-sends and unusable values.

    Copies share txn_id and seq, and re-sends share txn_id, so one shuffle by txn_id serves
    both the copy count per delivery and the first delivery of each transaction.
    """
    txns = read_table(spark, tables_dir, "detailed_txns")
    deliveries = (
        txns.repartition("txn_id")
        .groupBy("txn_id", "seq")
        .agg(F.count(F.lit(1)).alias("copies"),
             *[F.first(c).alias(c) for c in ("account_id", "ts", "amount", "zip_code", "arrived_at")])
        .withColumn("first_seq", F.min("seq").over(Window.partitionBy("txn_id")))
    )

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return (
        deliveries.groupBy(utc_day("arrived_at").alias("day"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("deliveries"),
            count_if(F.col("seq") > F.col("first_seq")).alias("resends"),
            count_if(F.col("account_id").isNull()).alias("null_account"),
            count_if(F.col("ts").isNull()).alias("null_ts"),
            count_if(F.col("amount").isNull()).alias("null_amount"),
            count_if(F.isnan("amount")).alias("nan_amount"),
            count_if(F.col("zip_code").isNull()).alias("null_zip"),
            count_if(F.col("zip_code").isNotNull() & ~is_clean_zip("zip_code")).alias("bad_zip"),
        )
        .select("day", "rows", "deliveries", (F.col("rows") - F.col("deliveries")).alias("repeats"),
                "resends", "null_account", "null_ts", "null_amount", "nan_amount", "null_zip", "bad_zip")
    )


def normalize_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw zip text seen, how many rows carry it, and its repaired five-digit form."""
    txns = read_table(spark, tables_dir, "detailed_txns").where(F.col("zip_code").isNotNull())
    return (txns.groupBy(F.col("zip_code").alias("raw_zip"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_zip", "rows", zip5("raw_zip").alias("zip5")))


def late_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows reach the engine, by the UTC day they happened."""
    rows = one_per_seq(read_table(spark, tables_dir, "detailed_txns").where(F.col("ts").isNotNull())
                       .select("seq", "ts", "arrived_at"))
    delay = micros("arrived_at") - micros("ts")
    return (rows.withColumn("delay", delay).groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > US_PER_MINUTE, 1)).alias("late_1m"),
                 F.count(F.when(F.col("delay") > US_PER_HOUR, 1)).alias("late_1h"),
                 F.count(F.when(F.col("delay") > US_PER_DAY, 1)).alias("late_1d"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
                 F.max("delay").alias("max_delay_us")))


def running_max_before(rows: DataFrame, value: str, order: tuple[str, str], rows_per_bucket: int) -> DataFrame:
    """Adds ``max_before``: the largest ``value`` over all rows earlier in the global order.

    A global order cannot be one window partition at scale.  Rows are cut into time buckets
    of the first order column, sized from the row count so a bucket holds about
    ``rows_per_bucket`` rows.  Within a bucket a running max gives the in-bucket part;
    a running max over the per-bucket maxima (one row per bucket) gives the rest.  Also adds
    ``prev_<second order column>`` from the same window.
    """
    o1, o2 = order
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min(o1).alias("lo"), F.max(o1).alias("hi")).first()
    if not stats or not stats["n"]:
        return rows.withColumn("max_before", F.lit(None).cast(rows.schema[value].dataType))
    buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    width = max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / buckets))
    with_bucket = rows.withColumn("__bucket", F.floor((F.col(o1) - F.lit(stats["lo"])) / F.lit(width)))
    per_bucket = (with_bucket.groupBy("__bucket").agg(F.max(value).alias("__bucket_max"))
                  .withColumn("__prior", F.max("__bucket_max").over(
                      Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
                  .select("__bucket", "__prior"))
    ordered = Window.partitionBy("__bucket").orderBy(o1, o2)
    inner = F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (with_bucket.withColumn("__inner", inner)
            .withColumn(f"prev_{o2}", F.lag(o2).over(ordered))
            .join(F.broadcast(per_bucket), "__bucket", "left")
            .withColumn("max_before", F.greatest("__inner", "__prior"))
            .drop("__bucket", "__inner", "__prior"))


def event_time_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disorder of the feed in event time, to size a watermark: how far each row's ts lags the
    newest ts already delivered, in global (arrived_at, seq) order."""
    rows = (read_table(spark, tables_dir, "detailed_txns").where(F.col("ts").isNotNull())
            .select("seq", micros("arrived_at").alias("a"), micros("ts").alias("e")))
    target = int_setting(spark, ROWS_PER_CHUNK_KEY, DEFAULT_ROWS_PER_CHUNK)
    with_max = running_max_before(rows, "e", ("a", "seq"), target)
    # Copies of a delivery sit next to each other in that order; count the first only.
    lateness = F.greatest(F.coalesce(F.col("max_before") - F.col("e"), F.lit(0)), F.lit(0))
    per_row = (with_max.withColumn("lateness", lateness)
               .where(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("seq"))))
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness") > 0, 1)).alias("late_rows"),
        F.count(F.when(F.col("lateness") > US_PER_MINUTE, 1)).alias("over_1m"),
        F.count(F.when(F.col("lateness") > US_PER_HOUR, 1)).alias("over_1h"),
        F.count(F.when(F.col("lateness") > US_PER_DAY, 1)).alias("over_1d"),
        F.coalesce(F.max("lateness"), F.lit(0)).alias("max_lateness_us"),
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

DAY_OF = "CAST(make_timestamp(epoch_us({c})) AS DATE)"

DELIVERY_QUALITY_DAILY_SQL = (
    "WITH d AS (SELECT seq, count(*) AS copies, any_value(txn_id) AS txn_id, any_value(account_id) AS account_id, "
    "any_value(ts) AS ts, any_value(amount) AS amount, any_value(zip_code) AS zip_code, "
    "any_value(arrived_at) AS arrived_at FROM detailed_txns GROUP BY seq), "
    "f AS (SELECT txn_id, min(seq) AS first_seq FROM detailed_txns GROUP BY txn_id) "
    f"SELECT {DAY_OF.format(c='arrived_at')} AS day, sum(copies) AS rows, count(*) AS deliveries, "
    "sum(copies) - count(*) AS repeats, count(*) FILTER (WHERE seq > first_seq) AS resends, "
    "count(*) FILTER (WHERE account_id IS NULL) AS null_account, count(*) FILTER (WHERE ts IS NULL) AS null_ts, "
    "count(*) FILTER (WHERE amount IS NULL) AS null_amount, "
    f"count(*) FILTER (WHERE {is_nan('amount')}) AS nan_amount, "
    "count(*) FILTER (WHERE zip_code IS NULL) AS null_zip, "
    "count(*) FILTER (WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]{5}')) AS bad_zip "
    "FROM d JOIN f USING (txn_id) GROUP BY day")
NORMALIZE_ZIP_CODES_SQL = (f"SELECT zip_code AS raw_zip, count(*) AS rows, {zip5_sql('zip_code')} AS zip5 "
                           "FROM detailed_txns WHERE zip_code IS NOT NULL GROUP BY zip_code")
LATE_ARRIVALS_DAILY_SQL = (
    "WITH d AS (SELECT DISTINCT ON (seq) *, epoch_us(arrived_at) - epoch_us(ts) AS delay FROM detailed_txns "
    f"WHERE ts IS NOT NULL) SELECT {DAY_OF.format(c='ts')} AS day, count(*) AS rows, "
    "count(*) FILTER (WHERE delay > 60000000) AS late_1m, count(*) FILTER (WHERE delay > 3600000000) AS late_1h, "
    "count(*) FILTER (WHERE delay > 86400000000) AS late_1d, count(*) FILTER (WHERE delay < 0) AS early, "
    "max(delay) AS max_delay_us FROM d GROUP BY day")
EVENT_TIME_LATENESS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (seq) seq, epoch_us(arrived_at) AS a, epoch_us(ts) AS e FROM detailed_txns "
    "WHERE ts IS NOT NULL), l AS (SELECT greatest(coalesce(max(e) OVER (ORDER BY a, seq ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING) - e, 0), 0) AS lateness FROM d) "
    "SELECT count(*) AS rows, count(*) FILTER (WHERE lateness > 0) AS late_rows, "
    "count(*) FILTER (WHERE lateness > 60000000) AS over_1m, count(*) FILTER (WHERE lateness > 3600000000) AS over_1h, "
    "count(*) FILTER (WHERE lateness > 86400000000) AS over_1d, coalesce(max(lateness), 0) AS max_lateness_us FROM l")
