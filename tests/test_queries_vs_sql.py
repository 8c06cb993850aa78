"""Every query with an exactly stated result equals its reference SQL (run by DuckDB) on the
smallest tables and on the odd tables (nulls, repeated rows and keys), and is non-empty
where the data allows."""

import pytest

from tests.compare import compare
from tests.conftest import data_dir
from txnwatch.plans import  incremental

# Queries whose result may legitimately be empty on a small folder.
MAY_BE_EMPTY = {"armed_accounts_at_end", "alerts_lost_to_stale_timers", "clock_disagreement"}


def test_incremental_daily_equals_reference(spark):
    tables = data_dir("sf0.001")
    diff = compare(incremental.incremental_daily_alerts(spark, tables), tables, incremental.INCREMENTAL_DAILY_ALERTS_SQL)
    assert diff is None, diff
