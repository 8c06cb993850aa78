"""Patterns of several steps in an account's payments.

A pattern is a list of steps, each a strict limit on the amount that one row meets, or one or more
rows in turn.  It matches a run of adjacent rows, each arriving soon enough after the one before.

Every row gets, for each step, the earliest start of a run that has come as far as that step there.
A step takes these starts from the step before it, one row earlier, and a repeating step also hands
them on while its rows last.  All steps of all patterns use windows of one order, so the rows are
exchanged and sorted once, however many patterns there are.

Accounts that are split into chunks (see operators.sequence) need more, since a run may cross
chunks.  There each row also keeps the set of steps at which a run from before the chunk would have
had to stand.  A chunk's last row thus tells how it carries on any run, and going through these few
rows in order gives the starts that enter each chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnwatch.config import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_CHUNK_KEY, int_setting
from txnwatch.operators.detect import is_large, is_small
from txnwatch.operators.sequence import BORDERS, PART, pair_with_previous, split_plan, with_chunks
from txnwatch.sources.tables import usable

MAX_STEPS = 62  # a set of steps is kept in the bits of a long


@dataclass(frozen=True)
class Step:
    """One row with an amount below ("<") or above (">") the limit; with ``many``, one or more."""

    sign: str
    limit: float
    many: bool = False

    def __post_init__(self):
        if self.sign not in ("<", ">"):
            raise ValueError(f"a step compares with '<' or '>', not {self.sign!r}")
        if isinstance(self.limit, bool) or not isinstance(self.limit, (int, float)) or not math.isfinite(self.limit):
            raise ValueError(f"a step's limit is a finite number, not {self.limit!r}")

    def met_by(self, amount: str) -> Column:
        test = is_small if self.sign == "<" else is_large
        return F.coalesce(test(amount, float(self.limit)), F.lit(False))


@dataclass(frozen=True)
class Pattern:
    name: str
    steps: tuple[Step, ...]

    def __post_init__(self):
        if not self.name or not isinstance(self.name, str):
            raise ValueError("a pattern needs a name")
        if not 1 <= len(self.steps) <= MAX_STEPS or not all(isinstance(step, Step) for step in self.steps):
            raise ValueError(f"pattern {self.name!r} needs 1 to {MAX_STEPS} steps")


PROBING = Pattern("probing", (Step("<", 50.0), Step("<", 50.0, many=True), Step(">", 500.0)))
DRAINING = Pattern("draining", (Step("<", 50.0), Step(">", 500.0), Step(">", 500.0, many=True)))


def find_patterns(txns: DataFrame, patterns: Sequence[Pattern] = (PROBING, DRAINING), within_ms: int = 60_000,
                  rows_per_chunk: int | None = None) -> DataFrame:
    """Matches of each pattern, without those inside a longer match of the same pattern.

    Per match: pattern, first_seq, last_seq, account_id and the number of its rows.  Rows are taken
    in order of (arrived_at, seq); those without account or amount are left out, and NaN meets no
    step but keeps its place.
    """
    if not patterns or len({p.name for p in patterns}) < len(patterns):
        raise ValueError("give one or more patterns with names of their own")
    if rows_per_chunk is None:
        rows_per_chunk = int_setting(txns.sparkSession, ROWS_PER_CHUNK_KEY, DEFAULT_ROWS_PER_CHUNK)
    base = usable(txns, "arrival").select("account_id", "t", "seq", "amount")
    plan = split_plan(base, "account_id", "t", rows_per_chunk, 0)
    rows = pair_with_previous(base, ["amount"], rows_per_chunk=rows_per_chunk, split=bool(plan))
    soon = F.coalesce(F.col("t") < F.col("prev_t") + F.lit(within_ms * 1000), F.lit(False))
    rows = rows.select("account_id", "t", "seq", "amount", "prev_amount", soon.alias("soon"))
    if plan:
        rows = with_chunks(rows, plan, "account_id", "t")
    return _matches(rows, patterns, bool(plan))


def _matches(rows: DataFrame, patterns: Sequence[Pattern], split: bool) -> DataFrame:
    def met(pattern: Pattern, amount: str) -> Column:
        return F.greatest(F.lit(False), *[step.met_by(amount) for step in pattern.steps])

    # Rows that meet no step of a pattern end its runs.
    rows = rows.where(F.greatest(F.lit(False), *[met(pattern, "amount") for pattern in patterns]))
    parts = ["account_id", PART] if split else ["account_id"]
    order = Window.partitionBy(*parts).orderBy("t", "seq")
    rows = rows.withColumn("at", F.row_number().over(order).cast("long"))
    entered = (F.col("at") == 1) & (F.col(PART) > 0)  # a run may come from the chunk before
    for p, pattern in enumerate(patterns):
        rows = _with_starts(rows, pattern, f"_{p}", order, entered if split else None)
    if split:
        rows = rows.join(_entering(rows, [len(pattern.steps) for pattern in patterns]), ["account_id", PART], "left")

    at, ends = F.col("at"), []
    if split:
        at = at + F.coalesce("offset", F.lit(0))
    for p, pattern in enumerate(patterns):
        last = len(pattern.steps) - 1
        start = F.col(f"start{last}_{p}")
        if split:
            before = [F.when((F.col(f"past{last}_{p}").bitwiseAND(F.lit(1 << j)) != 0) & (F.col(f"from{j}_{p}") > 0),
                             F.struct(F.col(f"from{j}_{p}").alias("at"), F.col(f"from_seq{j}_{p}").alias("seq"))) for j in range(last + 1)]
            own = F.when(start.isNotNull(), F.struct((start["at"] + F.coalesce("offset", F.lit(0))).alias("at"), start["seq"].alias("seq")))
            start = F.array_min(F.array(own, *before))
        ends.append(F.struct(F.lit(pattern.name).alias("pattern"), start.alias("start")))
    ends = (rows.select("account_id", F.struct(at.alias("at"), "seq").alias("end"), F.inline(F.filter(F.array(*ends), lambda e: e["start"].isNotNull()))))
    # Starts never go back from one end to the next, so the longest match of each start is in no other.
    return ends.groupBy("account_id", "pattern", "start").agg(F.max("end").alias("end")).select(
        "pattern", F.col("start.seq").alias("first_seq"), F.col("end.seq").alias("last_seq"), "account_id",
        (F.col("end.at") - F.col("start.at") + 1).alias("rows"))


def _with_starts(rows: DataFrame, pattern: Pattern, suffix: str, order: WindowSpec, entered: Column | None) -> DataFrame:
    """``rows`` with start<j> and, where runs may have ``entered`` a chunk, past<j> for each step j."""
    linked = F.col("soon") & F.greatest(F.lit(False), *[step.met_by("prev_amount") for step in pattern.steps])
    for j, step in enumerate(pattern.steps):
        here = step.met_by("amount")
        start = F.when(here, F.struct("at", "seq"))
        past = F.lit(0).cast("long")
        if j:
            on = here & linked
            start = F.when(on, F.lag(f"start{j - 1}{suffix}").over(order))
            if entered is not None:
                past = F.when(on, F.when(entered, F.lit(1 << (j - 1))).otherwise(F.lag(f"past{j - 1}{suffix}", 1, 0).over(order))).otherwise(0).cast("long")
        if step.many:
            stays = here & linked & step.met_by("prev_amount")
            if entered is not None:
                past = past.bitwiseOR(F.when(entered & stays, F.lit(1 << j)).otherwise(0).cast("long"))
            rows = rows.withColumns({"start": start, "stretch": F.sum(F.when(stays, 0).otherwise(1)).over(order)} | ({} if entered is None else {"past": past}))
            # The earliest start of a row's stretch so far: among all rows so far, those of the latest stretch come first.
            first = F.max(F.when(F.col("start").isNotNull(), F.struct("stretch", (-F.col("start.at")).alias("back"), F.col("start.seq").alias("seq")))).over(order)
            rows = rows.withColumn("first", first)
            start = F.when(F.col("first.stretch") == F.col("stretch"), F.struct((-F.col("first.back")).alias("at"), F.col("first.seq").alias("seq")))
            if entered is not None:
                past = F.lit(0).cast("long")
                for k in range(j + 1):
                    seen = F.max(F.when(F.col("past").bitwiseAND(F.lit(1 << k)) != 0, F.col("stretch"))).over(order)
                    past = past.bitwiseOR(F.when(seen == F.col("stretch"), F.lit(1 << k)).otherwise(0).cast("long"))
        rows = rows.withColumns({f"start{j}{suffix}": start} | ({} if entered is None else {f"past{j}{suffix}": past}))
    return rows.drop("start", "stretch", "past", "first")


def _entering(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Per chunk of a split account the rows before it (offset) and, per pattern and step, the earliest start
    of a run that stands there as the chunk begins (from, 0 if there is none, and from_seq).

    ``sizes`` are the patterns' numbers of steps."""
    steps = [(j, p) for p, size in enumerate(sizes) for j in range(size)]
    ends = rows.where(F.col(BORDERS).isNotNull()).groupBy("account_id", PART).agg(F.max("at").alias("n"), *[
        F.max_by(value, "at").alias(name) for j, p in steps for name, value in (
            (f"own{j}_{p}", F.coalesce(F.col(f"start{j}_{p}.at"), F.lit(0))), (f"seq{j}_{p}", F.coalesce(F.col(f"start{j}_{p}.seq"), F.lit(0))),
            (f"past{j}_{p}", F.col(f"past{j}_{p}")))])

    def carry(chunks: pd.DataFrame) -> pd.DataFrame:
        offset, standing, out = 0, dict.fromkeys(steps, (0, 0)), []
        for chunk in chunks.sort_values(PART).to_dict("records"):
            out.append((chunk["account_id"], chunk[PART], offset, *(value for step in steps for value in standing[step])))
            reached = {}
            for j, p in steps:
                runs = [standing[k, p] for k in range(sizes[p]) if chunk[f"past{j}_{p}"] >> k & 1 and standing[k, p][0]]
                if chunk[f"own{j}_{p}"]:
                    runs.append((chunk[f"own{j}_{p}"] + offset, chunk[f"seq{j}_{p}"]))
                reached[j, p] = min(runs, default=(0, 0))
            standing, offset = reached, offset + chunk["n"]
        return pd.DataFrame(out, columns=names)

    names = ["account_id", PART, "offset", *(name for j, p in steps for name in (f"from{j}_{p}", f"from_seq{j}_{p}"))]
    types = ", ".join(f"`{name}` {'int' if name == PART else 'long'}" for name in names)
    return ends.groupBy("account_id").applyInPandas(carry, types)
