"""Alerts on the transactions' own clock that are raised at once and withdrawn when disproved.

A late row takes its place among the rows that came before it in time.  That can change two
alerts only: its own, and that of the row right after it, which has a new predecessor.

A predecessor matters only within the rule's timeout.  So an account's rows are dealt into spans
of time, each with copies of the rows of one timeout before it, and every span is judged by
itself: one account's rows never have to be in one place.  Within a task a span's rows pass by in
order of arrival and are kept in an ordered index until the span ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.rules import Rule
from txnwatch.sources.tables import micros, usable

TIMEOUTS_PER_SPAN = 5
CHANGES = "seq long, cause long, account_id long, change string, arrived_us long"
ROWS = ["account_id", "t", "seq", "amount", "zip_code", "arrived_us"]


def event_rows(txns: DataFrame) -> DataFrame:
    """The rows that the event clock can judge, with both clocks in microseconds."""
    return usable(txns, "event").withColumn("arrived_us", micros("arrived_at")).select(*ROWS)


class Span:
    """The rows of one account and span that have arrived, in order of (t, seq)."""

    def __init__(self, rule: Rule):
        self.rule = rule
        self.keys: list[tuple[int, int]] = []
        self.rows: list[tuple[float, str | None, bool]] = []  # amount, zip code, copied from the span before

    def alerts(self, before: int, at: int) -> bool:
        """Whether the row at one place alerts with the row at another as its predecessor."""
        if before < 0:
            return False
        rule, (small, small_zip, _), (large, large_zip, copied) = self.rule, self.rows[before], self.rows[at]
        return (not copied and small < rule.small_limit and large > rule.large_limit
                and self.keys[at][0] < self.keys[before][0] + rule.timeout_us
                and (not rule.same_zip or (large_zip is not None and large_zip == small_zip)))

    def arrive(self, t: int, seq: int, amount: float, zip_code: str | None, copied: bool) -> list[tuple[int, str]]:
        """Take a row in; returns the seqs whose alert it changes.  A row seen before changes none."""
        at = bisect_left(self.keys, (t, seq))
        if at < len(self.keys) and self.keys[at] == (t, seq):
            return []
        follower = at < len(self.keys) and self.alerts(at - 1, at)
        self.keys.insert(at, (t, seq))
        self.rows.insert(at, (amount, zip_code, copied))
        changes = [(seq, "raised")] if self.alerts(at - 1, at) else []
        if at + 1 < len(self.keys) and self.alerts(at, at + 1) != follower:
            changes.append((self.keys[at + 1][1], "withdrawn" if follower else "raised"))
        return changes


def with_spans(rows: DataFrame, rule: Rule) -> DataFrame:
    """Each row in its own span and, if it can precede a row of the next one, as a copy there."""
    width = TIMEOUTS_PER_SPAN * rule.timeout_us
    own = F.floor(F.col("t") / F.lit(width)).cast("long")
    reaches = F.floor((F.col("t") + F.lit(rule.timeout_us)) / F.lit(width)).cast("long")
    return rows.withColumn("span", F.explode(F.sequence(own, reaches))).withColumn("copied", F.col("span") != own)


def alert_changes(rows: DataFrame, rule: Rule, known: DataFrame | None = None) -> DataFrame:
    """One row each time an arriving row makes a row start or stop alerting.

    ``rows`` (see ``event_rows``) arrive in (arrived_us, seq) order, after all rows of ``known``,
    which have been judged before.  Copies of a row, told by its seq, count once.
    """
    fresh = with_spans(rows, rule).withColumn("fresh", F.lit(True))
    if known is not None:
        # only spans that get new rows are looked at again
        touched = fresh.select("account_id", "span").distinct()
        fresh = fresh.unionByName(with_spans(known, rule).join(touched, ["account_id", "span"], "left_semi").withColumn("fresh", F.lit(False)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, span = None, Span(rule)
        for batch in batches:
            found = []
            for account, number, new, arrived, seq, t, amount, zip_code, copied in zip(*(column.to_pylist() for column in batch.columns)):
                if (account, number) != place:
                    place, span = (account, number), Span(rule)
                changes = span.arrive(t, seq, amount, zip_code, copied)
                if new:
                    found += [(changed, seq, account, change, arrived) for changed, change in changes]
            columns = zip(*found) if found else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["seq", "cause", "account_id", "change", "arrived_us"])

    order = ["account_id", "span", "fresh", "arrived_us", "seq"]
    dealt = fresh.repartition("account_id", "span").sortWithinPartitions(*order)
    return dealt.select(*order, "t", "amount", "zip_code", "copied").mapInArrow(judge, CHANGES)


def standing(changes: DataFrame, *order: str) -> DataFrame:
    """The alerts that stand after all changes: seq, account_id and the row that raised them last.
    ``order`` names the columns by which changes follow each other."""
    last = F.max_by(F.struct("account_id", "cause", "change"), F.struct(*order, "arrived_us", "cause")).alias("last")
    return changes.groupBy("seq").agg(last).where("last.change = 'raised'").select("seq", "last.account_id", F.col("last.cause").alias("raised_by"))
