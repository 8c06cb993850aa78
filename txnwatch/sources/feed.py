"""The raw message feed: keyed bus messages whose value is a JSON transaction.

A message is valid when its value is one JSON object in which accountId and timestamp
(epoch milliseconds) are JSON integers, amount is a JSON number, all three present and not
null, and zipCode is absent, null or a JSON string.  Extra fields are ignored.  Every other
message is set aside with the first reason that applies:

    null_value     the value is null (a tombstone)
    malformed      the value is not one JSON object
    missing_field  accountId, timestamp or amount is absent or null
    bad_type       a field has the wrong JSON type (text for a number, a fraction for an id...)

Values are parsed once into Spark's VARIANT type, whose recorded JSON types make the checks
exact without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASONS = ("null_value", "malformed", "missing_field", "bad_type")

TYPED_FEED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (null for valid messages) and the typed fields."""
    # The parser stops after the first value.  Text behind it breaks an array or an object around
    # it, and no text can go unnoticed in both.
    alone = (F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit("}"))).isNotNull())
    doc = F.when(alone, F.try_parse_json(F.col("value")))
    # As a generated row the parsed value is computed once; a plain column would be parsed again for
    # each of its uses in a filter on the reason.
    staged = feed.select("*", F.explode_outer(F.array(doc)).alias("__doc"))
    d = F.col("__doc")
    acct, ts, amount, zipc = (_field(d, n) for n in ("accountId", "timestamp", "amount", "zipCode"))
    is_object = _json_type(d).startswith("OBJECT<")
    missing = ~(_present(acct) & _present(ts) & _present(amount))
    bad_type = ~(
        _json_type(acct).isin(*_INTEGER_TYPES)
        & _json_type(ts).isin(*_INTEGER_TYPES)
        & (_json_type(amount).isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | _json_type(amount).startswith("DECIMAL"))
        & (~_present(zipc) | (_json_type(zipc) == F.lit("STRING")))
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(d.isNull() | ~is_object, F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
    )
    return staged.select(
        "partition", "offset", "key", "value", "received_at",
        reason.alias("reason"),
        F.try_variant_get(d, "$.accountId", "bigint").alias("account_id"),
        F.timestamp_millis(F.try_variant_get(d, "$.timestamp", "bigint")).alias("ts"),
        F.try_variant_get(d, "$.amount", "double").alias("amount"),
        F.try_variant_get(d, "$.zipCode", "string").alias("zip_code"),
    )


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Typed transactions from the valid messages (one row per message, repeats kept)."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_FEED.fieldNames())


def invalid_messages(parsed: DataFrame) -> DataFrame:
    """The quarantine: every invalid message once, with its raw value and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
