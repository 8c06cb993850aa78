"""Per-account sequences: each row next to the row right before it.

Every rule here looks at an account's rows in (clock, seq) order and compares a row with
its immediate predecessor.  In Spark that is ``lag`` over a window partitioned by account.
A window partition is processed by one task, so one busy account (say a third of all rows)
would land in a single task.  To keep the work spread out, accounts with more than
``rows_per_chunk`` rows are split into time chunks of about so many rows, however unevenly
they are spread over time:

* rows are partitioned by (account, chunk) instead of account alone;
* the last row of every chunk is copied into the next non-empty chunk as a *halo* row,
  so the first row of a chunk still finds its true predecessor;
* for look-back columns (latest marked row at least ``lag_us`` earlier), marked rows from
  the last ``2 * lag_us`` before a chunk starts are copied into it as well, and chunks are
  at least that long, so every look-back stays inside one partition.

Halo rows are dropped after the window.  The split only changes where rows are processed,
never the result; light accounts keep a single partition and pay nothing extra.

Which accounts to split is decided from per-account counts, an aggregate that is combined
map-side, and where to cut them from a quantile sketch of their times.  Only accounts above
the threshold and their borders come back to the driver, at most total_rows / rows_per_chunk.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.config import (
    DEFAULT_ROWS_PER_CHUNK,
    ROWS_PER_CHUNK_KEY,
    int_setting,
)

PART = "__part"
HALO = "__halo"
BORDERS = "__borders"


@dataclass(frozen=True)
class Lookback:
    """Output column ``name``: the largest ``t`` of a row where ``mark`` holds and
    ``t <= own t - lag_us``, within the same account (null when there is none)."""

    name: str
    mark: Column
    lag_us: int


# Chunk borders of recently seen inputs (by plan hash).  They only steer where rows are
# processed, so a stale entry can never change a result.
_borders_cache: dict[tuple, list[tuple[int, list[int]]]] = {}
_borders_lock = threading.Lock()
_BORDERS_CACHE_SIZE = 256


def _row_borders(probe: DataFrame, key: str, t: str, rows_per_chunk: int) -> list[tuple[int, list[int]]]:
    """For each account with more than ``rows_per_chunk`` rows, the times that cut it into chunks
    of about so many rows."""
    cache_key = (probe.semanticHash(), key, t, rows_per_chunk)
    with _borders_lock:
        if cache_key in _borders_cache:
            return _borders_cache[cache_key]
    counts = probe.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_chunk).cast("int").alias("__chunks")).where("__chunks > 1").collect()
    borders = []
    if counts:
        most = max(r["__chunks"] for r in counts)
        schema = T.StructType([probe.schema[key], T.StructField("__chunks", T.IntegerType())])
        busy = probe.join(F.broadcast(probe.sparkSession.createDataFrame([tuple(r) for r in counts], schema)), key)
        # One sketch per account, combined map-side; smaller accounts take every few of its quantiles.
        quantiles = F.percentile_approx(t, [k / most for k in range(1, most)], max(10_000, 20 * most))
        own = F.transform(F.sequence(F.lit(1), F.col("__chunks") - 1),
                          lambda i: F.get("__quantiles", F.floor(i * F.lit(float(most)) / F.col("__chunks")).cast("int") - 1))
        found = busy.groupBy(key, "__chunks").agg(quantiles.alias("__quantiles")).select(key, own.alias("__borders"))
        borders = [(r[key], r["__borders"]) for r in found.collect()]
    with _borders_lock:
        if len(_borders_cache) >= _BORDERS_CACHE_SIZE:
            _borders_cache.pop(next(iter(_borders_cache)))
        _borders_cache[cache_key] = borders
    return borders


def split_plan(rows: DataFrame, key: str, t: str, rows_per_chunk: int, min_width: int) -> list[tuple[int, list[int]]]:
    """(key, borders) for each account to split; chunks between borders last at least ``min_width``."""
    plan = []
    for account, borders in _row_borders(rows.select(key, t), key, t, rows_per_chunk):
        kept = []
        for border in sorted(set(borders)):
            if not kept or border - kept[-1] >= min_width:
                kept.append(border)
        plan.append((account, kept))
    return plan


def with_chunks(rows: DataFrame, plan: list[tuple[int, list[int]]], key: str, t: str) -> DataFrame:
    """``rows`` with the number of their chunk (PART) and their account's borders (null if it is not split)."""
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(BORDERS, T.ArrayType(T.LongType()))])
    borders = F.broadcast(rows.sparkSession.createDataFrame(plan, schema))  # at most total rows / rows per chunk entries
    # Binary search for the number of borders at or before t.
    longest = max(len(cuts) for _, cuts in plan)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(longest.bit_length()))])
    chunk = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(BORDERS, at + step - 1) <= F.col(t), at + step).otherwise(at))
    return rows.join(borders, key, "left").withColumn(PART, chunk)


def pair_with_previous(
    rows: DataFrame,
    carry: Sequence[str] = (),
    *,
    key: str = "account_id",
    t: str = "t",
    seq: str = "seq",
    lookbacks: Sequence[Lookback] = (),
    rows_per_chunk: int | None = None,
    split: bool = True,
    probe: DataFrame | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Rows (copies sharing ``seq`` kept once) with their predecessor's values.

    Adds ``prev_seq``, ``prev_t`` and ``prev_<c>`` for each column in ``carry`` (null on an
    account's first row), plus one column per look-back.  Order within an account is
    (t, seq); ``key``, ``t`` and ``seq`` must not be null.  ``split=False`` skips the check
    for accounts to split, for callers that know none is large enough; ``probe`` (with the
    ``key`` and ``t`` columns of the same rows) lets callers share that check across queries.
    ``tiebreak`` columns order rows that share (t, seq), so that of two copies the one wanted
    as the kept row comes first.
    """
    spark = rows.sparkSession
    if rows_per_chunk is None:
        rows_per_chunk = int_setting(spark, ROWS_PER_CHUNK_KEY, DEFAULT_ROWS_PER_CHUNK)
    max_lag = max((lb.lag_us for lb in lookbacks), default=0)

    cols = list(rows.columns)
    marks = [F.coalesce(lb.mark, F.lit(False)).alias(f"__mark{i}") for i, lb in enumerate(lookbacks)]
    mark_names = [f"__mark{i}" for i in range(len(lookbacks))]
    plan = split_plan(rows if probe is None else probe, key, t, rows_per_chunk, 2 * max_lag) if split else []

    if not plan:
        staged = rows.select(*cols, *marks)
        parts = [key]
    else:
        chunked = with_chunks(rows, plan, key, t)
        own = chunked.select(*cols, *marks, PART, F.lit(False).alias(HALO))
        others = [c for c in cols if c != key] + mark_names
        split_rows = chunked.where(F.col(BORDERS).isNotNull()).select(*cols, *marks, PART, BORDERS)

        # The last row of each chunk, handed to the next non-empty chunk of its account.
        last = (
            split_rows.groupBy(key, PART)
            .agg(F.max(F.struct(t, seq, *[c for c in others if c not in (t, seq)])).alias("__last"))
            .withColumn("__next", F.lead(PART).over(Window.partitionBy(key).orderBy(PART)))
            .where(F.col("__next").isNotNull())
        )
        halos = [last.select(key, *[F.col(f"__last.{c}").alias(c) for c in others],
                             F.col("__next").alias(PART), F.lit(True).alias(HALO))]
        if lookbacks:
            # Marked rows near the end of a chunk, for look-backs that reach across the border.
            any_mark = F.greatest(*[F.col(m) for m in mark_names]) if len(mark_names) > 1 else F.col(mark_names[0])
            next_start = F.get(BORDERS, F.col(PART))  # null in the last chunk
            halos.append(
                split_rows.where(any_mark & (F.col(t) >= next_start - F.lit(2 * max_lag)))
                .select(key, *others, (F.col(PART) + 1).alias(PART), F.lit(True).alias(HALO)))
        staged = own
        for h in halos:
            staged = staged.unionByName(h)
        parts = [key, PART]

    w = Window.partitionBy(*parts).orderBy(t, seq, *tiebreak)
    out = staged.select(
        "*",
        F.lag(seq).over(w).alias("prev_seq"),
        F.lag(t).over(w).alias("prev_t"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        *[
            F.max(F.when(F.col(m), F.col(t))).over(
                Window.partitionBy(*parts).orderBy(t).rangeBetween(Window.unboundedPreceding, -lb.lag_us)
            ).alias(lb.name)
            for m, lb in zip(mark_names, lookbacks)
        ],
    )
    keep = F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col(seq))
    if plan:
        keep = keep & ~F.col(HALO)
    return out.where(keep).drop(*mark_names, PART, HALO)
