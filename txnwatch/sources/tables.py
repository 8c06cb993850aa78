"""Declared schemas, table readers and the intake rules every detector shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAILED_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

BASIC_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TXN_FEED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FRAUD_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("source", T.StringType()),
])

ALERT_LOG = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("raised_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

RULE_SETS = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("small_limit", T.DoubleType()),
    T.StructField("large_limit", T.DoubleType()),
    T.StructField("timeout_ms", T.LongType()),
    T.StructField("same_zip", T.BooleanType()),
    T.StructField("stale_timers", T.BooleanType()),
    T.StructField("clock", T.StringType()),
])

SCHEMAS = {
    "detailed_txns": DETAILED_TXNS,
    "basic_txns": BASIC_TXNS,
    "txn_feed": TXN_FEED,
    "fraud_reports": FRAUD_REPORTS,
    "alert_log": ALERT_LOG,
    "rule_sets": RULE_SETS,
}

CLOCK_COLUMNS = {"arrival": "arrived_at", "event": "ts"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(tables_dir, name))


def clock_column(clock: str) -> str:
    try:
        return CLOCK_COLUMNS[clock]
    except KeyError:
        raise ValueError(f"unknown clock {clock!r}; use 'arrival' or 'event'") from None


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp, independent of the session time zone."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def usable(df: DataFrame, clock: str | None = "arrival") -> DataFrame:
    """Intake shared by all detectors: rows need an account, an amount and the clock's time.

    NaN amounts stay: they are neither small nor large but still take a place in the
    account's sequence.  Adds ``t``, the clock in microseconds.  Rows that repeat a ``seq``
    are copies and are counted once by whoever orders the rows (see operators.sequence).
    """
    cond = F.col("account_id").isNotNull() & F.col("amount").isNotNull()
    if clock is None:
        return df.where(cond)
    column = clock_column(clock)
    return df.where(cond & F.col(column).isNotNull()).withColumn("t", micros(column))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Count rows that share a ``seq`` once.  Such rows are copies, so any one will do."""
    return df.dropDuplicates(["seq"])


def scan_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded scan onto the canonical columns: one row per delivery with account and amount."""
    df = read_table(spark, tables_dir, "detailed_txns")
    return one_per_seq(usable(df, clock=None)).select(*DETAILED_TXNS.fieldNames())


def scan_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded scan of the zip-less feed with the same intake rules."""
    df = read_table(spark, tables_dir, "basic_txns")
    return one_per_seq(df.where(F.col("amount").isNotNull())).select(*BASIC_TXNS.fieldNames())
