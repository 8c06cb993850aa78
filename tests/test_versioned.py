"""The versioned alert table: each rewrite is a new version; earlier versions stay."""

import shutil

from tests.conftest import data_dir
from txnwatch.config import fresh_folder
from txnwatch.plans.history import compact_alert_table
from txnwatch.sinks.versioned import commit, current_version, read_current
from txnwatch.sources.tables import ALERT_LOG, read_table


def test_compaction_writes_a_new_version(spark):
    log = read_table(spark, data_dir("odd"), "alert_log")
    root = fresh_folder(spark, "versioned")
    assert current_version(spark, root) is None
    commit(log, root, None)
    assert current_version(spark, root) == 0
    compact_alert_table(spark, root)
    assert current_version(spark, root) == 1
    compacted = read_current(spark, root, ALERT_LOG)
    assert compacted.count() == log.select("alert_id").distinct().count() < log.count()
    assert spark.read.schema(ALERT_LOG).parquet(f"{root}/version=0").count() == log.count()


def test_version_without_rows_counts_and_unfinished_one_does_not(spark, tmp_path):
    root = f"{tmp_path}/table"
    empty = spark.createDataFrame([], "id long")
    assert commit(empty, root, current_version(spark, root)) == 0
    assert commit(empty, root, current_version(spark, root)) == 1
    spark.range(3).write.parquet(f"{tmp_path}/other")
    shutil.copytree(f"{tmp_path}/other", f"{root}/version=2", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert current_version(spark, root) == 1 and read_current(spark, root, empty.schema).count() == 0
