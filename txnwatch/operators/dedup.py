"""De-duplication of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(txns: DataFrame, key: str = "txn_id", order: str = "seq") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``, all columns unchanged.

    A min over a struct led by ``order`` is an ordinary aggregate, so it is combined
    map-side before the shuffle and a transaction delivered many times costs one row
    per map task, not one group holding every copy.
    """
    others = [c for c in txns.columns if c not in (key, order)]
    first = F.min(F.struct(order, *others)).alias("__first")
    return (txns.groupBy(key).agg(first)
            .select(*[F.col(key) if c == key else F.col(f"__first.{c}").alias(c) for c in txns.columns]))
