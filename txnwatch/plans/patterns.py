"""Fraud patterns of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators.patterns import find_patterns
from txnwatch.sources.tables import read_table


def multi_step_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of small test payments followed by a large one, and small payments followed by several large ones."""
    return find_patterns(read_table(spark, tables_dir, "detailed_txns"))


MULTI_STEP_PATTERNS_SQL = """
WITH once AS (
    SELECT DISTINCT ON (seq) seq, account_id, arrived_at,
        CASE WHEN CAST(amount AS VARCHAR) = 'nan' THEN 'other' WHEN amount < 50 THEN 'small' WHEN amount > 500 THEN 'large' ELSE 'other' END AS kind
    FROM detailed_txns WHERE account_id IS NOT NULL AND amount IS NOT NULL AND arrived_at IS NOT NULL
), linked AS (
    SELECT *, coalesce(arrived_at < lag(arrived_at) OVER w + INTERVAL 60 SECOND, false) AS soon, lag(kind) OVER w AS before
    FROM once WINDOW w AS (PARTITION BY account_id ORDER BY arrived_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT soon OR kind <> before) OVER (PARTITION BY account_id ORDER BY arrived_at, seq) AS run FROM linked
), runs AS (
    SELECT account_id, run, any_value(kind) AS kind, count(*) AS n, arg_min(seq, (arrived_at, seq)) AS first_seq,
        arg_max(seq, (arrived_at, seq)) AS last_seq, arg_min(soon, (arrived_at, seq)) AS follows
    FROM numbered GROUP BY account_id, run
), pairs AS (
    SELECT s.account_id, s.n AS smalls, l.n AS larges, s.first_seq AS s_first, s.last_seq AS s_last, l.first_seq AS l_first, l.last_seq AS l_last
    FROM runs s JOIN runs l ON l.account_id = s.account_id AND l.run = s.run + 1 AND l.follows AND s.kind = 'small' AND l.kind = 'large'
)
SELECT 'probing' AS pattern, s_first AS first_seq, l_first AS last_seq, account_id, smalls + 1 AS rows FROM pairs WHERE smalls > 1
UNION ALL
SELECT 'draining', s_last, l_last, account_id, larges + 1 FROM pairs WHERE larges > 1
"""
