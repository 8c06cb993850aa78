"""Edge cases of the rule, one account per case, all loaded together."""

import math

import pytest

from tests.helpers import txns
from txnwatch.operators.detect import detect
from txnwatch.rules import BASIC, DETAILED

NAN = math.nan

# name: (rows as (seconds, amount, zip)), alerting positions under basic, detailed, detailed with stale timers
CASES = {
    "plain match": ([(0, 0.5, "A"), (10, 600, "A")], [1], [1], [1]),
    "reversed order": ([(0, 600, "A"), (10, 0.5, "A")], [], [], []),
    "exactly 1.00": ([(0, 1, "A"), (10, 600, "A")], [], [1], [1]),
    "exactly 50.00": ([(0, 50, "A"), (10, 600, "A")], [], [], []),
    "exactly 500.00": ([(0, 0.5, "A"), (10, 500, "A")], [], [], []),
    "just past both limits": ([(0, 49.99, "A"), (10, 500.01, "A")], [], [1], [1]),
    "negative amount": ([(0, -5, "A"), (10, 600, "A")], [1], [1], [1]),
    "NaN consumes the flag": ([(0, 0.5, "A"), (5, NAN, "A"), (10, 600, "A")], [], [], []),
    "mid-sized row between": ([(0, 0.5, "A"), (5, 100, "A"), (10, 600, "A")], [], [], []),
    "two large rows": ([(0, 0.5, "A"), (5, 600, "A"), (10, 700, "A")], [1], [1], [1]),
    "two identical alerts": ([(0, 0.5, "A"), (1, 600, "A"), (2, 0.5, "A"), (3, 600, "A")], [1, 3], [1, 3], [1, 3]),
    "other zip consumes the flag": ([(0, 0.5, "A"), (5, 600, "B"), (10, 600, "A")], [1], [], []),
    "latest small row sets the zip": ([(0, 0.5, "A"), (5, 0.5, "B"), (10, 600, "B")], [2], [2], [2]),
    "earlier zip is forgotten": ([(0, 0.5, "A"), (5, 0.5, "B"), (10, 600, "A")], [2], [], []),
    "null zips never match": ([(0, 0.5, None), (10, 600, None)], [1], [], []),
    "equal times ordered by seq": ([(0, 0.5, "A"), (0, 600, "A")], [1], [1], [1]),
    "just inside the deadline": ([(0, 0.5, "A"), (59.999, 600, "A")], [1], [1], [1]),
    "at the deadline": ([(0, 0.5, "A"), (60, 600, "A")], [], [], []),
    "re-armed, old timer fires": ([(0, 0.5, "A"), (50, 0.5, "A"), (70, 600, "A")], [2], [2], []),
    "old timer outlives an alert": ([(0, 0.5, "A"), (10, 600, "A"), (55, 0.5, "A"), (65, 600, "A")], [1, 3], [1, 3], [1]),
    "old timer fired before re-arming": ([(0, 0.5, "A"), (61, 0.5, "A"), (70, 600, "A")], [2], [2], [2]),
}


def all_cases(spark):
    rows, expected, seq = [], {}, 0
    for account, (name, (case_rows, basic, detailed, stale)) in enumerate(CASES.items(), start=1):
        first = seq
        for seconds, amount, zip_code in case_rows:
            rows.append((account, seconds, amount, zip_code, seq))
            seq += 1
        expected[name] = (account, first, basic, detailed, stale)
    return txns(spark, rows), expected


@pytest.mark.parametrize("which,rule", [(2, BASIC), (3, DETAILED), (4, DETAILED.with_(stale_timers=True))])
def test_cases(spark, which, rule):
    df, expected = all_cases(spark)
    got = {}
    for r in detect(df, [rule]).select("account_id", "seq").collect():
        got.setdefault(r["account_id"], []).append(r["seq"])
    for name, spec in expected.items():
        account, first = spec[0], spec[1]
        want = [first + i for i in spec[which]]
        assert sorted(got.get(account, [])) == want, name


def test_copies_count_once(spark):
    # Each row delivered twice with the same seq: copies must not break adjacency.
    base = [(1, 0, 0.5, "A", 0), (1, 10, 600, "A", 1), (1, 20, 0.5, "A", 2), (1, 30, 600, "A", 3)]
    df = txns(spark, base + base)
    assert sorted(r["seq"] for r in detect(df, [DETAILED]).collect()) == [1, 3]
