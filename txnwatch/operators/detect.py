"""The small-then-large detector over bounded data.

For each row r with immediate predecessor p in its account's (clock, seq) order, a rule
fires when p is small, r is large, r comes less than the timeout after p and, for zip
rules, both carry exactly the same non-null zip code.  With ``stale_timers`` the rule also
requires that no earlier small row's timer fired between p and r: no small row s with
s + timeout in (p, r].  Since the timer of the latest small row at or before r - timeout
is the last one to have fired by r, that is a running maximum over a range frame.

All rules that share a clock are evaluated in one window pass over one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.messages import alert_message
from txnwatch.operators.sequence import Lookback, pair_with_previous
from txnwatch.rules import Rule
from txnwatch.sources.tables import usable


def is_small(amount: str | Column, limit: float) -> Column:
    """Strictly below the limit; zero and negative amounts are small, NaN is not."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a < F.lit(limit)) & ~F.isnan(a)


def is_large(amount: str | Column, limit: float) -> Column:
    """Strictly above the limit and not NaN (Spark orders NaN above every number)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a > F.lit(limit)) & ~F.isnan(a)


def same_zip(zip_code: str = "zip_code", prev_zip: str = "prev_zip_code") -> Column:
    """Exactly equal text; null on either side never matches."""
    return F.col(zip_code).isNotNull() & F.col(prev_zip).isNotNull() & (F.col(zip_code) == F.col(prev_zip))


def _lookback_name(rule: Rule) -> str:
    return f"last_small_{str(rule.small_limit).replace('.', '_').replace('-', 'm')}_{rule.timeout_us}"


def stale_lookbacks(rules: Iterable[Rule]) -> list[Lookback]:
    seen: dict[str, Lookback] = {}
    for r in rules:
        if r.stale_timers:
            name = _lookback_name(r)
            seen.setdefault(name, Lookback(name, is_small("amount", r.small_limit), r.timeout_us))
    return list(seen.values())


def rule_condition(rule: Rule) -> Column:
    """Whether a paired row (with prev_* columns) raises an alert under ``rule``."""
    cond = (
        F.col("prev_seq").isNotNull()
        & is_small("prev_amount", rule.small_limit)
        & is_large("amount", rule.large_limit)
        & (F.col("t") < F.col("prev_t") + F.lit(rule.timeout_us))
    )
    if rule.same_zip:
        cond = cond & same_zip()
    if rule.stale_timers:
        fired = F.col(_lookback_name(rule))
        cond = cond & (fired.isNull() | (fired <= F.col("prev_t") - F.lit(rule.timeout_us)))
    return F.coalesce(cond, F.lit(False))


def paired(txns: DataFrame, clock: str, columns: Sequence[str], lookbacks: Sequence[Lookback] = ()) -> DataFrame:
    """Intake on ``clock`` and pair each row with its predecessor (amount and zip carried)."""
    base = usable(txns, clock)
    # zip_code is always carried when present: zip rules compare it with the predecessor's.
    keep = list(dict.fromkeys(["account_id", "t", "seq", "amount", "zip_code", *columns]))
    rows = base.select(*[c for c in keep if c in base.columns])
    carry = ["amount"] + (["zip_code"] if "zip_code" in rows.columns else [])
    return pair_with_previous(rows, carry, lookbacks=lookbacks, probe=base)


def detect(txns: DataFrame, rules: Sequence[Rule], columns: Sequence[str] = ("txn_id", "zip_code", "arrived_at")) -> DataFrame:
    """Alerting rows of every rule: the large row's columns, its predecessor's prev_* columns
    and ``rule_id``.  One output row per (rule, alerting row); equal rows are kept."""
    if not rules:
        raise ValueError("no rules given")
    by_clock: dict[str, list[Rule]] = {}
    for i, r in enumerate(rules):
        if r.rule_id is None:
            r = r.with_(rule_id=i + 1)
        by_clock.setdefault(r.clock, []).append(r)
    results = []
    for clock, group in by_clock.items():
        pairs = paired(txns, clock, columns, stale_lookbacks(group))
        # Only rows whose predecessor is small under some rule can alert: filter first.
        loosest = max(r.small_limit for r in group)
        pairs = pairs.where(is_small("prev_amount", loosest))
        if len(group) == 1:
            out = pairs.where(rule_condition(group[0])).withColumn("rule_id", F.lit(group[0].rule_id).cast("long"))
        else:
            fired = F.array(*[F.when(rule_condition(r), F.lit(r.rule_id).cast("long")) for r in group])
            out = (pairs.withColumn("rule_id", F.explode(F.filter(fired, lambda x: x.isNotNull()))))
        results.append(out.drop(*[c for c in out.columns if c.startswith("last_small_")]))
    result = results[0]
    for other in results[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def basic_alerts(alerts: DataFrame) -> DataFrame:
    """Alert form of the basic job: the account id."""
    return alerts.select(F.col("account_id").alias("id"))


def detailed_alerts(alerts: DataFrame) -> DataFrame:
    """Alert form of the detailed job: account id and message text."""
    return alerts.select(F.col("account_id").alias("id"), alert_message().alias("message"))
