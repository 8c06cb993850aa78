"""Dropping re-sent and repeated deliveries from a live stream.

A delivery is kept unless an earlier delivery of the same transaction (smaller seq)
arrived less than ``window`` before it, or it repeats a seq already seen.

State is kept per *bucket* of transaction ids (a hash of the id modulo
``txnwatch.stream.dedupBuckets``) rather than per id: a pandas call then handles every id of
its bucket that appears in the micro-batch at once, with vectorised group operations,
instead of paying a Python call per transaction.  A bucket's state lists, for each id seen
within the last window of arrival time, its latest arrival and largest seq.  Entries are
dropped once the arrival-time watermark is a full window past their latest arrival, after
which a new delivery would pass anyway; the bucket's timeout is set to its earliest expiry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.config import int_setting
from txnwatch.functions.calendar import US_PER_DAY

BUCKETS_KEY = "txnwatch.stream.dedupBuckets"

STATE = T.StructType([
    T.StructField("txn_id", T.ArrayType(T.LongType())),
    T.StructField("last_arrived_us", T.ArrayType(T.LongType())),
    T.StructField("max_seq", T.ArrayType(T.LongType())),
])
KEPT = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_us", T.LongType()),
    T.StructField("amount_missing", T.BooleanType()),
])


def _step(window_us: int):
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        watermark_us = int(state.getCurrentWatermarkMs()) * 1000
        if state.exists:
            ids, last, top = (np.asarray(list(v), dtype=np.int64) for v in state.get)
            known = pd.DataFrame({"txn_id": ids, "known_last": last, "known_seq": top})
        else:
            known = pd.DataFrame({"txn_id": pd.Series([], dtype=np.int64), "known_last": pd.Series([], dtype=np.int64),
                                  "known_seq": pd.Series([], dtype=np.int64)})
        frames = [c for c in chunks if len(c)]
        kept = None
        if frames:
            rows = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
            rows = rows.sort_values(["txn_id", "seq"], kind="mergesort").drop_duplicates("seq")
            rows = rows.merge(known, on="txn_id", how="left")
            fresh = rows["known_seq"].isna() | (rows["seq"] > rows["known_seq"])
            rows = rows[fresh]
            # Latest arrival among earlier deliveries: the stored one and those before it in
            # this batch (a running max within the id, shifted by one).
            running = rows.groupby("txn_id", sort=False)["arrived_us"].cummax()
            earlier = running.groupby(rows["txn_id"], sort=False).shift(1)
            prior = np.fmax(earlier.to_numpy(dtype=float), rows["known_last"].to_numpy(dtype=float))
            keep = np.isnan(prior) | (prior <= rows["arrived_us"].to_numpy(dtype=float) - window_us)
            kept = rows.loc[keep, KEPT.fieldNames()]
            seen = rows.groupby("txn_id", sort=False).agg(new_last=("arrived_us", "max"), new_seq=("seq", "max"))
            known = known.merge(seen, left_on="txn_id", right_index=True, how="outer")
            known["known_last"] = np.fmax(known["known_last"].to_numpy(float), known["new_last"].to_numpy(float))
            known["known_seq"] = np.fmax(known["known_seq"].to_numpy(float), known["new_seq"].to_numpy(float))
            known = known[["txn_id", "known_last", "known_seq"]]
        live = known[known["known_last"] + window_us > watermark_us]
        if len(live):
            state.update((live["txn_id"].astype(np.int64).tolist(), live["known_last"].astype(np.int64).tolist(),
                          live["known_seq"].astype(np.int64).tolist()))
            state.setTimeoutTimestamp(-(-(int(live["known_last"].min()) + window_us) // 1000))
        else:
            state.remove()
        if kept is not None and len(kept):
            yield kept
    return step


def dedup_stream(txns: DataFrame, window_us: int = US_PER_DAY, watermark: str = "10 minutes",
                 buckets: int | None = None) -> DataFrame:
    """Kept deliveries (all columns) of a streaming transaction DataFrame."""
    spark = txns.sparkSession
    if buckets is None:
        default = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = int_setting(spark, BUCKETS_KEY, default)
    # pandas turns NaN into null on the way back to Spark; remember which amounts were null.
    keyed = (txns.withWatermark("arrived_at", watermark)
             .select(F.pmod(F.xxhash64("txn_id"), F.lit(buckets)).alias("bucket"),
                     "txn_id", "account_id", F.unix_micros("ts").alias("ts_us"), "amount", "zip_code", "seq",
                     F.unix_micros("arrived_at").alias("arrived_us"), F.col("amount").isNull().alias("amount_missing"),
                     "arrived_at"))
    kept = keyed.groupBy("bucket").applyInPandasWithState(_step(window_us), KEPT, STATE, "append", "EventTimeTimeout")
    amount = F.when(~F.col("amount_missing"), F.coalesce(F.col("amount"), F.lit(float("nan"))))
    return kept.select("txn_id", "account_id", F.timestamp_micros("ts_us").alias("ts"), amount.alias("amount"),
                       "zip_code", "seq", F.timestamp_micros("arrived_us").alias("arrived_at"))
