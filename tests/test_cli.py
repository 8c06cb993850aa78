"""The command-line entry point: a named preset writes its alerts; an unknown name writes nothing."""

import os

import pytest

from tests.conftest import data_dir
from tests.test_sample_rows import sample
from txnwatch.cli import UnknownRule, parse_args, run, start
from txnwatch.config import fresh_folder
from txnwatch.sources.tables import table_path


def _args(tables, rule, out):
    return parse_args(["--rule", rule, "--transactions", table_path(tables, "detailed_txns"),
                       "--rules", table_path(tables, "rule_sets"), "--output", out])


def test_named_preset_writes_alerts(spark):
    tables = data_dir("sf0.001")
    out = fresh_folder(spark, "cli_basic")
    run(spark, _args(tables, "basic", out))
    df = spark.read.parquet(out)
    assert df.columns == ["id", "message"]
    assert df.where("message IS NOT NULL").count() == 0


def test_unknown_rule_writes_nothing(spark):
    tables = data_dir("sf0.001")
    out = fresh_folder(spark, "cli_unknown")
    with pytest.raises(UnknownRule):
        run(spark, _args(tables, "no_such_rule", out))
    assert not os.path.exists(out.removeprefix("file:"))


def test_command_line_exit_codes():
    import pathlib
    import subprocess
    import sys
    import tempfile

    tmp_path = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    tables = data_dir("sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    base = [sys.executable, "-m", "txnwatch", "--transactions", table_path(tables, "detailed_txns"),
            "--rules", table_path(tables, "rule_sets")]
    bad = subprocess.run(base + ["--rule", "no_such_rule", "--output", str(tmp_path / "bad")],
                         env=env, capture_output=True, text=True, timeout=300)
    assert bad.returncode == 2 and "unknown rule" in bad.stderr
    assert not (tmp_path / "bad").exists()
    good = subprocess.run(base + ["--rule", "detailed", "--output", str(tmp_path / "good")],
                          env=env, capture_output=True, text=True, timeout=300)
    assert good.returncode == 0, good.stderr[-2000:]
    assert (tmp_path / "good" / "_SUCCESS").exists()
