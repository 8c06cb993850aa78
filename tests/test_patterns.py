"""Patterns of several steps against trying every run of rows, with and without split accounts."""

import random

import pytest

from tests.helpers import txns
from txnwatch.operators.patterns import DRAINING, PROBING, Pattern, Step, find_patterns

OVERLAPPING = Pattern("overlapping", (Step("<", 600.0, many=True), Step(">", 20.0), Step(">", 500.0, many=True), Step("<", 50.0)))
LONE = Pattern("lone", (Step(">", 500.0, many=True),))
PATTERNS = (PROBING, DRAINING, OVERLAPPING, LONE)


def fits(amounts, steps):
    if not steps or not amounts:
        return not steps and not amounts
    first = steps[0]
    if not (amounts[0] < first.limit if first.sign == "<" else amounts[0] > first.limit):
        return False
    return fits(amounts[1:], steps[1:]) or first.many and fits(amounts[1:], steps)


def brute_matches(rows):
    accounts = {}
    for seq, (account, seconds, amount, _) in enumerate(rows):
        accounts.setdefault(account, []).append((seconds, seq, amount))
    found = set()
    for account, own in accounts.items():
        own.sort()
        for pattern in PATTERNS:
            spans = []
            for i in range(len(own)):
                for j in range(i, len(own)):
                    if j > i and own[j][0] - own[j - 1][0] >= 60:
                        break
                    if fits([amount for _, _, amount in own[i:j + 1]], pattern.steps):
                        spans.append((i, j))
            found |= {(pattern.name, own[i][1], own[j][1], account, j - i + 1) for i, j in spans
                      if not any(a <= i and j <= b and (a, b) != (i, j) for a, b in spans)}
    return found


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 40, 3])
def test_matches_equal_all_runs(spark, rows_per_chunk):
    rng = random.Random(4)
    rows = []
    for account, size in ((1, 160), (2, 25), (3, 2), (4, 60)):
        seconds = 0
        for _ in range(size):
            seconds += rng.choice([0, 1, 5, 59, 60]) if account != 4 else 1
            rows.append((account, seconds, rng.choice([5, 10, 30, 550, 700, 900, float("nan") if account == 1 else 5]), None))
    wanted = brute_matches(rows)
    frame = txns(spark, rows)
    found = find_patterns(frame.union(frame.limit(20)), PATTERNS, rows_per_chunk=rows_per_chunk).collect()
    assert {name for name, *_ in wanted} == {p.name for p in PATTERNS}
    assert sorted(tuple(r) for r in found) == sorted(wanted)


def test_a_run_through_many_chunks_is_one_match(spark):
    rows = [(1, second, 5, None) for second in range(300)] + [(1, 300, 800, None)]
    found = find_patterns(txns(spark, rows), (PROBING,), rows_per_chunk=20).collect()
    assert [tuple(r) for r in found] == [("probing", 0, 300, 1, 301)]


def test_rows_are_exchanged_and_sorted_once_for_all_patterns(spark, capsys):
    find_patterns(txns(spark, [(1, 0, 5, None)]), PATTERNS).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [account_id") == 2  # all rows by time, and the few ends of matches


def test_malformed_patterns_are_refused():
    for wrong in (lambda: Step("=", 5.0), lambda: Step("<", float("nan")), lambda: Step("<", "5"), lambda: Pattern("", (Step("<", 5.0),)),
                  lambda: Pattern("none", ()), lambda: Pattern("text", ("< 5",)), lambda: find_patterns(None, ()), lambda: find_patterns(None, (PROBING, PROBING))):
        with pytest.raises(ValueError):
            wrong()
