"""Physical plans: the batch detector shuffles once, stays in the JVM and prunes its scan."""

from tests.conftest import data_dir
from txnwatch.operators.detect import detect
from txnwatch.rules import DETAILED
from txnwatch.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plan(spark):
    txns = read_table(spark, data_dir("sf0.01"), "detailed_txns")
    df = detect(txns, [DETAILED, DETAILED.with_(stale_timers=True, rule_id=4)], columns=("zip_code",))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1, text
    assert "Python" not in text and "ArrowEval" not in text
    assert "PushedFilters: [IsNotNull(account_id), IsNotNull(amount), IsNotNull(arrived_at)]" in text
    assert "ReadSchema: struct<account_id:bigint,amount:double,zip_code:string,seq:bigint,arrived_at:timestamp>" in text
