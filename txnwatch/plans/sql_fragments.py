"""Pieces of reference SQL (DuckDB dialect) that state the jobs' results plainly, over the
tables registered as views under their own names.  Each query module builds its reference
statement from these.  NaN is tested through its text form, which stays correct when a
Parquet reader's statistics know nothing about NaN."""

from __future__ import annotations


def not_nan(col: str) -> str:
    return f"(CAST({col} AS VARCHAR) NOT IN ('nan', '-nan'))"


def is_nan(col: str) -> str:
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


def usable(table: str = "detailed_txns", clock: str = "arrived_at", extra_where: str = "") -> str:
    """One row per seq with account, amount and clock present; t = clock in microseconds."""
    where = f"account_id IS NOT NULL AND amount IS NOT NULL AND {clock} IS NOT NULL"
    if extra_where:
        where += f" AND {extra_where}"
    return f"SELECT DISTINCT ON (seq) *, epoch_us({clock}) AS t FROM {table} WHERE {where}"


def paired(source: str = "tx", zip_col: bool = True) -> str:
    zip_part = ", lag(zip_code) OVER w AS prev_zip" if zip_col else ""
    return (f"SELECT *, lag(seq) OVER w AS prev_seq, lag(t) OVER w AS prev_t, lag(amount) OVER w AS prev_amount"
            f"{zip_part} FROM {source} WINDOW w AS (PARTITION BY account_id ORDER BY t, seq)")


def alert_where(small: float, large: float, timeout_us: int, same_zip: bool, p: str = "p") -> str:
    cond = (f"{p}.prev_amount < {small} AND {p}.amount > {large} AND {not_nan(f'{p}.amount')} "
            f"AND {p}.t < {p}.prev_t + {timeout_us}")
    if same_zip:
        cond += f" AND {p}.zip_code = {p}.prev_zip"
    return cond


def no_stale_timer(small: float, timeout_us: int, source: str = "tx", p: str = "p") -> str:
    return (f"NOT EXISTS (SELECT 1 FROM {source} s WHERE s.account_id = {p}.account_id AND s.amount < {small} "
            f"AND s.t + {timeout_us} > {p}.prev_t AND s.t + {timeout_us} <= {p}.t)")


MESSAGE = "printf('Large transaction detected for account %d of amount %.2f at zip code %s', account_id, amount, zip_code)"
LINE = "printf('Alert detected: DetailedAlert(id=%d, message=%s)', account_id, message)"

DETAILED_ALERT_ROWS = (f"WITH tx AS ({usable()}), p AS ({paired()}) "
                       f"SELECT * FROM p WHERE {alert_where(50.0, 500.0, 60_000_000, True)}")

RULE_SET_ALERT_ROWS = f"""
WITH base AS (SELECT DISTINCT ON (seq) * FROM detailed_txns WHERE account_id IS NOT NULL AND amount IS NOT NULL),
clocked AS (
  SELECT 'arrival' AS clock, *, epoch_us(arrived_at) AS t FROM base WHERE arrived_at IS NOT NULL
  UNION ALL
  SELECT 'event' AS clock, *, epoch_us(ts) AS t FROM base WHERE ts IS NOT NULL),
p AS (SELECT *, lag(amount) OVER w AS prev_amount, lag(t) OVER w AS prev_t, lag(zip_code) OVER w AS prev_zip
      FROM clocked WINDOW w AS (PARTITION BY clock, account_id ORDER BY t, seq))
SELECT r.rule_id, r.name, p.* FROM p JOIN rule_sets r ON r.clock = p.clock
WHERE p.prev_amount < r.small_limit AND p.amount > r.large_limit AND {not_nan('p.amount')}
  AND p.t < p.prev_t + r.timeout_ms * 1000
  AND (NOT r.same_zip OR p.zip_code = p.prev_zip)
  AND (NOT r.stale_timers OR NOT EXISTS (
        SELECT 1 FROM clocked s WHERE s.clock = p.clock AND s.account_id = p.account_id
          AND s.amount < r.small_limit AND s.t + r.timeout_ms * 1000 > p.prev_t
          AND s.t + r.timeout_ms * 1000 <= p.t))
"""
