"""Rule parameters: what counts as small, large, how long an account stays armed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """One small-then-large rule.

    small_limit: an amount strictly below it is small (zero and refunds are small, NaN is not).
    large_limit: an amount strictly above it is large (NaN is not).
    timeout_ms: a small row arms its account for this long; a gap equal to it is too late.
    same_zip: the large row must carry exactly the small row's zip code (null never matches).
    stale_timers: every small row's timer fires and disarms the account, even after a newer
        small row re-armed it (timers that are never cancelled).
    clock: 'arrival' orders and times rows by arrived_at, 'event' by the row's own ts.
    """

    small_limit: float
    large_limit: float
    timeout_ms: int = 60_000
    same_zip: bool = False
    stale_timers: bool = False
    clock: str = "arrival"
    rule_id: int | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        if self.clock not in ("arrival", "event"):
            raise ValueError(f"clock must be 'arrival' or 'event', not {self.clock!r}")
        if self.timeout_ms <= 0:
            raise ValueError("timeout_ms must be positive")

    @property
    def timeout_us(self) -> int:
        return int(self.timeout_ms) * 1000

    def with_(self, **changes) -> "Rule":
        return replace(self, **changes)


# The two presets: small below 1.00 (basic) or 50.00 (detailed, which
# also needs the same zip code), large above 500.00, armed for one minute of arrival time.
BASIC = Rule(1.00, 500.00, 60_000, same_zip=False, stale_timers=False, clock="arrival", rule_id=1, name="basic")
DETAILED = Rule(50.00, 500.00, 60_000, same_zip=True, stale_timers=False, clock="arrival", rule_id=2, name="detailed")


RULE_SET_COLUMNS = ["rule_id", "name", "small_limit", "large_limit", "timeout_ms", "same_zip", "stale_timers", "clock"]


def rules_from_table(rule_sets: DataFrame) -> list[Rule]:
    """Rule presets from a rule table.

    A rule table is configuration: a handful of rows that does not grow with the data, so it
    is read to the driver to build one expression per rule.
    """
    rows = rule_sets.select(*RULE_SET_COLUMNS).orderBy("rule_id").collect()
    return [
        Rule(
            small_limit=float(r["small_limit"]),
            large_limit=float(r["large_limit"]),
            timeout_ms=int(r["timeout_ms"]),
            same_zip=bool(r["same_zip"]),
            stale_timers=bool(r["stale_timers"]),
            clock=str(r["clock"]),
            rule_id=int(r["rule_id"]),
            name=str(r["name"]),
        )
        for r in rows
    ]
