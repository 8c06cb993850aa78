"""Command line: run one named rule preset over a transaction table and write its alerts.

    python -m txnwatch --rule detailed --transactions <detailed_txns.parquet> \\
        --rules <rule_sets.parquet> --output <folder>

Alerts are written as Parquet with columns id and message (message only for zip rules,
else null).  An unknown rule name is an error and nothing is written.

With ``--live "10 seconds"`` the transactions are a folder that keeps getting files: the job runs
until stopped, looks for new files once per interval and writes alerts, their printed lines and
its own state to folders under the output.  Started again with the same output, it goes on where
it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnwatch.config import build_session
from txnwatch.plans.jobs import preset_alerts
from txnwatch.rules import Rule, rules_from_table
from txnwatch.sources.tables import DETAILED_TXNS, RULE_SETS
from txnwatch.streaming.jobs import event_time_stream, micro_batch_alert_stream


class UnknownRule(ValueError):
    pass


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="txnwatch", description=__doc__.splitlines()[0])
    p.add_argument("--rule", default="detailed", help="rule name from the rule table (default: detailed)")
    p.add_argument("--transactions", required=True, help="detailed transactions (Parquet)")
    p.add_argument("--rules", required=True, help="rule table (Parquet)")
    p.add_argument("--output", required=True, help="folder to write the alerts to (must not exist)")
    p.add_argument("--live", metavar="INTERVAL", help="keep running and take new files once per interval")
    return p.parse_args(argv)


def find_rule(spark: SparkSession, args: argparse.Namespace) -> Rule:
    rules = {r.name: r for r in rules_from_table(spark.read.schema(RULE_SETS).parquet(args.rules))}
    if args.rule not in rules:
        raise UnknownRule(f"unknown rule {args.rule!r}; known: {', '.join(sorted(rules))}")
    return rules[args.rule]


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    rule = find_rule(spark, args)
    txns = spark.read.schema(DETAILED_TXNS).parquet(args.transactions)
    preset_alerts(txns, rule).write.mode("errorifexists").parquet(args.output)
    return args.output


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """The lasting job: alerts go to <output>/alerts and <output>/lines, late rows to <output>/late."""
    rule = find_rule(spark, args)
    state, alerts, lines, late, checkpoint = (f"{args.output}/{n}" for n in ("state", "alerts", "lines", "late", "checkpoint"))
    options = {"interval": args.live, "lines_root": lines}
    if rule.clock == "event":
        return event_time_stream(spark, args.transactions, state, alerts, late, checkpoint, rule, **options)
    return micro_batch_alert_stream(spark, args.transactions, state, alerts, checkpoint, [rule], **options)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name=f"txnwatch-{args.rule}")
    try:
        if args.live:
            start(spark, args).awaitTermination()
        else:
            run(spark, args)
    except UnknownRule as e:
        print(f"txnwatch: {e}", file=sys.stderr)
        return 2
    return 0
