"""Reports over the detector's alerts and pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.functions.calendar import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND
from txnwatch.functions.messages import alert_message
from txnwatch.functions.zipcodes import zip5
from txnwatch.operators.dedup import first_delivery
from txnwatch.operators.detect import detect, is_large, is_small, paired, same_zip
from txnwatch.operators.sequence import pair_with_previous
from txnwatch.functions.zipcodes import zip5_sql
from txnwatch.plans.sql_fragments import DETAILED_ALERT_ROWS, MESSAGE, RULE_SET_ALERT_ROWS, alert_where, not_nan
from txnwatch.plans.sql_fragments import paired as _paired_sql
from txnwatch.plans.sql_fragments import usable as _usable_sql
from txnwatch.rules import BASIC, DETAILED, Rule, rules_from_table
from txnwatch.sources.tables import one_per_seq, read_table, usable


def detailed_alert_rows(txns: DataFrame, rule: Rule = DETAILED) -> DataFrame:
    """Alerting rows of the detailed rule with the columns reports need."""
    return detect(txns, [rule], columns=("txn_id", "zip_code", "arrived_at", "ts"))


def alerts_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: number of detailed alerts, first and last alert time, alerted amount."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("arrived_at").alias("first_alert"),
        F.max("arrived_at").alias("last_alert"),
        F.sum("amount").alias("alerted_amount"),
    )


def alerts_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts per zip code text as sent (no repair)."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    return alerts.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts"))


def top_alert_accounts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with the most detailed alerts; ties go to the smaller account id."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    counts = alerts.groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))
    order = [F.col("alerts").desc(), F.col("account_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "account_id", "alerts")


CASE_LENGTH_US = US_PER_DAY


def case_openings(alerts: DataFrame) -> DataFrame:
    """Each alert (account_id, t, seq, amount) with the seq and time of the alert that opened its
    case.  An account's next case opens with its first alert a day or more after the last opening.

    Which alerts open cases depends on all earlier ones, so an account's alerts pass through one
    task in order, batch by batch; only the open case is remembered between batches.
    """

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        account, seq, opened = None, 0, 0
        for batch in batches:
            accounts, times, seqs = (batch[c].to_numpy() for c in ("account_id", "t", "seq"))
            by, at = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            ends = [*(np.flatnonzero(np.diff(accounts)) + 1).tolist(), len(batch)] if len(batch) else []
            start = 0
            for end in ends:
                while start < end:
                    if accounts[start] != account or times[start] >= opened + CASE_LENGTH_US:
                        account, seq, opened = accounts[start], seqs[start], times[start]
                    stop = start + int(np.searchsorted(times[start:end], opened + CASE_LENGTH_US))
                    by[start:stop], at[start:stop] = seq, opened
                    start = stop
            yield batch.assign(opened_by=by, opened_t=at)

    ordered = alerts.select("account_id", "t", "seq", "amount").repartition("account_id").sortWithinPartitions("account_id", "t", "seq")
    return ordered.mapInPandas(assign, "account_id long, t long, seq long, amount double, opened_by long, opened_t long")


def alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed alerts bundled into cases of at most a day per account, for analysts to open."""
    alerts = detailed_alert_rows(read_table(spark, tables_dir, "detailed_txns"))
    cases = case_openings(alerts).groupBy("opened_by", "account_id", "opened_t").agg(
        F.max("t").alias("last_t"), F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("amount"))
    return cases.select("opened_by", "account_id", F.timestamp_micros("opened_t").alias("opened_at"),
                        F.timestamp_micros("last_t").alias("last_alert"), "alerts", "amount")


def rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame(
        [(r.rule_id, r.name) for r in rules],
        T.StructType([T.StructField("rule_id", T.LongType()), T.StructField("name", T.StringType())]))


def rule_set_alert_rows(spark: SparkSession, tables_dir: str) -> tuple[list[Rule], DataFrame]:
    rules = rules_from_table(read_table(spark, tables_dir, "rule_sets"))
    alerts = detect(read_table(spark, tables_dir, "detailed_txns"), rules, columns=("txn_id", "zip_code"))
    return rules, alerts


def utc_day_of_micros(col: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(col) / F.lit(US_PER_DAY)).cast("int"))


def daily_rule_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerting accounts per rule preset and UTC day of the rule's clock."""
    rules, alerts = rule_set_alert_rows(spark, tables_dir)
    counts = (alerts.withColumn("day", utc_day_of_micros("t"))
              .groupBy("rule_id", "day")
              .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("account_id").alias("accounts")))
    return (counts.join(F.broadcast(rules_frame(spark, rules)), "rule_id")
            .select("rule_id", "name", "day", "alerts", "accounts"))


def _small_large_pairs(txns: DataFrame, rule: Rule = DETAILED) -> DataFrame:
    pairs = paired(txns, rule.clock, ("zip_code",))
    return (pairs.where(is_small("prev_amount", rule.small_limit) & is_large("amount", rule.large_limit))
            .withColumn("gap_us", F.col("t") - F.col("prev_t"))
            .withColumn("zip_ok", same_zip()))


def near_miss_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-then-large pairs failing the detailed rule for one reason only: 'zip' (in time,
    different zip) or 'late' (same zip, window passed)."""
    pairs = _small_large_pairs(read_table(spark, tables_dir, "detailed_txns"))
    in_time = F.col("gap_us") < F.lit(DETAILED.timeout_us)
    reason = F.when(in_time & ~F.col("zip_ok"), F.lit("zip")).when(~in_time & F.col("zip_ok"), F.lit("late"))
    return (pairs.select("seq", "account_id", "prev_seq", reason.alias("reason"), "gap_us")
            .where(F.col("reason").isNotNull()))


def zip_mismatch_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts where more than half of the small-then-large pairs fail on the zip test alone,
    to review the same-zip condition."""
    pairs = _small_large_pairs(read_table(spark, tables_dir, "detailed_txns"))
    zip_only = (F.col("gap_us") < F.lit(DETAILED.timeout_us)) & ~F.col("zip_ok")
    return (pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(zip_only).alias("zip_only"))
            .where(F.col("zip_only") * 2 > F.col("pairs")))


# Gap buckets between a small row and the large row right after it: label, lower bound (us).
GAP_BUCKETS = [
    ("<10s", 0),
    ("10s-1m", 10 * US_PER_SECOND),
    ("1m-10m", US_PER_MINUTE),
    ("10m-1h", 10 * US_PER_MINUTE),
    ("1h-1d", US_PER_HOUR),
    (">=1d", US_PER_DAY),
]


def small_large_gap_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after a small row the next (large) row came, in six buckets."""
    pairs = _small_large_pairs(read_table(spark, tables_dir, "detailed_txns"))
    bucket = F.lit(GAP_BUCKETS[0][0])
    for label, lower in GAP_BUCKETS[1:]:
        bucket = F.when(F.col("gap_us") >= F.lit(lower), F.lit(label)).otherwise(bucket)
    counts = (pairs.withColumn("bucket", bucket).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("zip_ok").cast("long")).alias("same_zip")))
    labels = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(GAP_BUCKETS)], "bucket string, ord int")
    return (F.broadcast(labels).join(counts, "bucket", "left").orderBy("ord")
            .select("bucket", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                    F.coalesce("same_zip", F.lit(0)).cast("long").alias("same_zip")))


def clock_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seqs raising a detailed alert under exactly one of the two clocks."""
    txns = read_table(spark, tables_dir, "detailed_txns")
    arrival = detect(txns, [DETAILED], columns=("zip_code",)).select("seq", "account_id", F.lit("arrival").alias("found_by"))
    event = detect(txns, [DETAILED.with_(clock="event")], columns=("zip_code",)).select(
        "seq", "account_id", F.lit("event").alias("found_by"))
    both = arrival.unionByName(event)
    return (both.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("n"), F.first("account_id").alias("account_id"),
                 F.first("found_by").alias("found_by"))
            .where(F.col("n") == 1).select("seq", "account_id", "found_by"))


def alerts_lost_to_stale_timers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default detailed alerts that the as-coded job misses, with the small row whose old
    timer wiped the account (the earliest such row).

    The wiping row s lies in (p - T, r - T], a span shorter than T, so it falls in the same or
    the previous T-wide time bucket of r - T.  Alerts are joined to small rows on
    (account, bucket): a busy account's small rows spread over many buckets.
    """
    txns = read_table(spark, tables_dir, "detailed_txns")
    T_us = DETAILED.timeout_us
    alerts = detect(txns, [DETAILED], columns=("zip_code",)).select("seq", "account_id", "t", "prev_t")
    smalls = one_per_seq(usable(txns, "arrival").where(is_small("amount", DETAILED.small_limit))
                         .select("account_id", "seq", "t"))
    smalls = smalls.select("account_id", F.col("seq").alias("s_seq"), F.col("t").alias("s_t"),
                           F.floor(F.col("t") / F.lit(T_us)).alias("bucket"))
    hi_bucket = F.floor((F.col("t") - F.lit(T_us)) / F.lit(T_us))
    probes = alerts.withColumn("bucket", F.explode(F.array(hi_bucket - 1, hi_bucket)))
    hits = (probes.join(smalls, ["account_id", "bucket"])
            .where((F.col("s_t") > F.col("prev_t") - F.lit(T_us)) & (F.col("s_t") <= F.col("t") - F.lit(T_us))))
    return (hits.groupBy("seq", "account_id")
            .agg(F.min(F.struct("s_t", "s_seq")).alias("w"))
            .select("seq", "account_id", F.col("w.s_seq").alias("wiped_by")))


def combined_feed_basic_alerts(spark: SparkSession, tables_dir: str, rule: Rule = BASIC) -> DataFrame:
    """Basic rule over both feeds merged into one sequence per account.  At equal arrival
    times the basic feed's row comes first, then seq."""
    basic = usable(read_table(spark, tables_dir, "basic_txns"), "arrival").select(
        "account_id", "t", "seq", "amount", F.lit("basic").alias("feed"), F.lit(0).alias("feed_rank"))
    detailed = usable(read_table(spark, tables_dir, "detailed_txns"), "arrival").select(
        "account_id", "t", "seq", "amount", F.lit("detailed").alias("feed"), F.lit(1).alias("feed_rank"))
    rows = basic.unionByName(detailed).withColumn("ord", F.struct("feed_rank", "seq"))
    pairs = pair_with_previous(rows, ["amount"], seq="ord")
    cond = (is_small("prev_amount", rule.small_limit) & is_large("amount", rule.large_limit)
            & (F.col("t") < F.col("prev_t") + F.lit(rule.timeout_us)))
    return pairs.where(cond).select("feed", "seq", F.col("account_id").alias("id"))


def event_time_detailed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed rule on the transactions' own timestamps instead of arrival time."""
    alerts = detect(read_table(spark, tables_dir, "detailed_txns"), [DETAILED.with_(clock="event")],
                    columns=("txn_id", "zip_code"))
    return alerts.select("seq", "txn_id", F.col("account_id").alias("id"), alert_message().alias("message"))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account profile: rows, small and large counts, total amount, arrival span and the
    zip code the detector would remember last."""
    rows = one_per_seq(usable(read_table(spark, tables_dir, "detailed_txns"), "arrival")
                       .select("account_id", "seq", "t", "amount", "zip_code", "arrived_at"))
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_small("amount", DETAILED.small_limit), 1)).alias("small_rows"),
        F.count(F.when(is_large("amount", DETAILED.large_limit), 1)).alias("large_rows"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("total_amount"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.max(F.struct("t", "seq", "zip_code")).getField("zip_code").alias("last_zip"),
    )


def clean_detailed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed rule after cleaning: first delivery per transaction, repaired zip codes."""
    txns = first_delivery(read_table(spark, tables_dir, "detailed_txns")).withColumn("zip_code", zip5("zip_code"))
    alerts = detect(txns, [DETAILED], columns=("txn_id", "zip_code"))
    return alerts.select("txn_id", F.col("account_id").alias("id"), alert_message().alias("message"))


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of rule presets: delivered rows flagged by both, by the first only and
    by the second only, to see which presets add coverage.

    Each flagged row gets the set of the rules that flagged it; rows are then counted per set
    (at most 2^rules groups), and pairs are read off that small table.
    """
    rules, alerts = rule_set_alert_rows(spark, tables_dir)
    ids = sorted(r.rule_id for r in rules)
    masks = (alerts.groupBy("seq").agg(F.sort_array(F.collect_set("rule_id")).alias("mask"))
             .groupBy("mask").agg(F.count(F.lit(1)).alias("rows")))
    pairs = F.array(*[F.struct(F.lit(a).cast("long").alias("rule_a"), F.lit(b).cast("long").alias("rule_b"))
                      for a in ids for b in ids if a < b])

    def has(rule: str):
        return F.array_contains("mask", F.col(rule))

    per_pair = masks.select("mask", "rows", F.explode(pairs).alias("p")).select("mask", "rows", "p.rule_a", "p.rule_b")
    return per_pair.groupBy("rule_a", "rule_b").agg(
        F.sum(F.when(has("rule_a") & has("rule_b"), F.col("rows")).otherwise(0)).alias("both"),
        F.sum(F.when(has("rule_a") & ~has("rule_b"), F.col("rows")).otherwise(0)).alias("only_a"),
        F.sum(F.when(~has("rule_a") & has("rule_b"), F.col("rows")).otherwise(0)).alias("only_b"))


def zip_changes_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: how often consecutive transactions (arrival order, one row per delivery)
    move to a different zip code, among the pairs where both zip codes are known.  A card
    hopping between places is what the same-zip condition of the detailed rule guards against.
    """
    pairs = paired(read_table(spark, tables_dir, "detailed_txns"), "arrival", ("zip_code",))
    known = F.col("zip_code").isNotNull() & F.col("prev_zip_code").isNotNull()
    return (pairs.where(known).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count(F.when(F.col("zip_code") != F.col("prev_zip_code"), 1)).alias("changes"))
            .withColumn("change_share", F.col("changes") / F.col("pairs")))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

ALERTS_PER_ACCOUNT_SQL = (f"SELECT account_id, count(*) AS alerts, min(arrived_at) AS first_alert, "
                          f"max(arrived_at) AS last_alert, sum(amount) AS alerted_amount "
                          f"FROM ({DETAILED_ALERT_ROWS}) GROUP BY account_id")
ALERTS_PER_ZIP_SQL = (f"SELECT zip_code, count(*) AS alerts, count(DISTINCT account_id) AS accounts "
                      f"FROM ({DETAILED_ALERT_ROWS}) GROUP BY zip_code")
TOP_ALERT_ACCOUNTS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY alerts DESC, account_id) AS INTEGER) AS rank, "
                          f"account_id, alerts FROM (SELECT account_id, count(*) AS alerts FROM ({DETAILED_ALERT_ROWS}) "
                          f"GROUP BY account_id) QUALIFY rank <= 10")
DAILY_RULE_ALERT_COUNTS_SQL = (f"SELECT rule_id, name, CAST(make_timestamp(t) AS DATE) AS day, count(*) AS alerts, "
                               f"count(DISTINCT account_id) AS accounts FROM ({RULE_SET_ALERT_ROWS}) GROUP BY ALL")
NEAR_MISS_PAIRS_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}), "
    f"c AS (SELECT *, t < prev_t + 60000000 AS in_time, coalesce(zip_code = prev_zip, false) AS zip_ok FROM p "
    f"WHERE prev_amount < 50 AND amount > 500 AND {not_nan('amount')}) "
    "SELECT seq, account_id, prev_seq, CASE WHEN in_time THEN 'zip' ELSE 'late' END AS reason, t - prev_t AS gap_us "
    "FROM c WHERE in_time <> zip_ok")
ZIP_MISMATCH_ACCOUNTS_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}), "
    f"c AS (SELECT account_id, t < prev_t + 60000000 AND NOT coalesce(zip_code = prev_zip, false) AS zip_only FROM p "
    f"WHERE prev_amount < 50 AND amount > 500 AND {not_nan('amount')}) "
    "SELECT account_id, count(*) AS pairs, count(*) FILTER (WHERE zip_only) AS zip_only "
    "FROM c GROUP BY account_id HAVING 2 * count(*) FILTER (WHERE zip_only) > count(*)")
SMALL_LARGE_GAP_BUCKETS_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}), "
    f"c AS (SELECT t - prev_t AS gap, coalesce(zip_code = prev_zip, false) AS zip_ok FROM p "
    f"WHERE prev_amount < 50 AND amount > 500 AND {not_nan('amount')}), "
    "b AS (SELECT * FROM (VALUES ('<10s', 0, 10000000), ('10s-1m', 10000000, 60000000), "
    "('1m-10m', 60000000, 600000000), ('10m-1h', 600000000, 3600000000), ('1h-1d', 3600000000, 86400000000), "
    "('>=1d', 86400000000, 9223372036854775807)) v(bucket, lo, hi)) "
    "SELECT b.bucket, count(c.gap) AS pairs, count(c.gap) FILTER (WHERE c.zip_ok) AS same_zip "
    "FROM b LEFT JOIN c ON c.gap >= b.lo AND c.gap < b.hi GROUP BY b.bucket")
_EVENT_ALERT_ROWS = (f"WITH tx AS ({_usable_sql(clock='ts')}), p AS ({_paired_sql()}) "
                     f"SELECT * FROM p WHERE {alert_where(50.0, 500.0, 60_000_000, True)}")
CLOCK_DISAGREEMENT_SQL = (
    f"WITH a AS (SELECT seq, account_id, 'arrival' AS found_by FROM ({DETAILED_ALERT_ROWS}) "
    f"UNION ALL SELECT seq, account_id, 'event' AS found_by FROM ({_EVENT_ALERT_ROWS})) "
    "SELECT seq, any_value(account_id) AS account_id, any_value(found_by) AS found_by FROM a "
    "GROUP BY seq HAVING count(*) = 1")
ALERTS_LOST_TO_STALE_TIMERS_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}), "
    f"al AS (SELECT * FROM p WHERE {alert_where(50.0, 500.0, 60_000_000, True)}) "
    "SELECT al.seq, al.account_id, (SELECT s.seq FROM tx s WHERE s.account_id = al.account_id AND s.amount < 50 "
    "AND s.t + 60000000 > al.prev_t AND s.t + 60000000 <= al.t ORDER BY s.t, s.seq LIMIT 1) AS wiped_by "
    "FROM al WHERE wiped_by IS NOT NULL")
COMBINED_FEED_BASIC_ALERTS_SQL = (
    f"WITH b AS ({_usable_sql('basic_txns')}), d AS ({_usable_sql()}), "
    "tx AS (SELECT 'basic' AS feed, 0 AS feed_rank, account_id, t, seq, amount FROM b "
    "UNION ALL SELECT 'detailed', 1, account_id, t, seq, amount FROM d), "
    "p AS (SELECT *, lag(amount) OVER w AS prev_amount, lag(t) OVER w AS prev_t FROM tx "
    "WINDOW w AS (PARTITION BY account_id ORDER BY t, feed_rank, seq)) "
    f"SELECT feed, seq, account_id AS id FROM p WHERE {alert_where(1.0, 500.0, 60_000_000, False)}")
EVENT_TIME_DETAILED_ALERTS_SQL = f"SELECT seq, txn_id, account_id AS id, {MESSAGE} AS message FROM ({_EVENT_ALERT_ROWS})"
ACCOUNT_ACTIVITY_SUMMARY_SQL = (
    f"WITH tx AS ({_usable_sql()}), "
    "last AS (SELECT DISTINCT ON (account_id) account_id, zip_code FROM tx ORDER BY account_id, t DESC, seq DESC), "
    "agg AS (SELECT account_id, count(*) AS rows, count(*) FILTER (WHERE amount < 50) AS small_rows, "
    f"count(*) FILTER (WHERE amount > 500 AND {not_nan('amount')}) AS large_rows, "
    f"sum(amount) FILTER (WHERE {not_nan('amount')}) AS total_amount, "
    "min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival FROM tx GROUP BY account_id) "
    "SELECT agg.*, last.zip_code AS last_zip FROM agg JOIN last USING (account_id)")
CLEAN_DETAILED_ALERTS_SQL = (
    "WITH f AS (SELECT DISTINCT ON (txn_id) * FROM detailed_txns ORDER BY txn_id, seq), "
    f"c AS (SELECT * EXCLUDE (zip_code), {zip5_sql('zip_code')} AS zip_code FROM f), "
    f"tx AS ({_usable_sql('c')}), p AS ({_paired_sql()}) "
    f"SELECT txn_id, account_id AS id, {MESSAGE} AS message FROM p WHERE {alert_where(50.0, 500.0, 60_000_000, True)}")
RULE_OVERLAP_SQL = (
    f"WITH a AS (SELECT DISTINCT rule_id, seq FROM ({RULE_SET_ALERT_ROWS})), "
    "m AS (SELECT seq, bit_or(CAST(1 AS BIGINT) << CAST(rule_id AS INTEGER)) AS mask FROM a GROUP BY seq), "
    "p AS (SELECT x.rule_id AS rule_a, y.rule_id AS rule_b FROM rule_sets x JOIN rule_sets y ON x.rule_id < y.rule_id), "
    "f AS (SELECT p.rule_a, p.rule_b, ((m.mask >> CAST(p.rule_a AS INTEGER)) & 1) = 1 AS ha, "
    "((m.mask >> CAST(p.rule_b AS INTEGER)) & 1) = 1 AS hb FROM p, m) "
    "SELECT rule_a, rule_b, count(*) FILTER (WHERE ha AND hb) AS both, count(*) FILTER (WHERE ha AND NOT hb) AS only_a, "
    "count(*) FILTER (WHERE hb AND NOT ha) AS only_b FROM f GROUP BY rule_a, rule_b")
ZIP_CHANGES_PER_ACCOUNT_SQL = (
    f"WITH tx AS ({_usable_sql()}), p AS ({_paired_sql()}) "
    "SELECT account_id, count(*) AS pairs, count(*) FILTER (WHERE zip_code <> prev_zip) AS changes, "
    "count(*) FILTER (WHERE zip_code <> prev_zip) / count(*) AS change_share "
    "FROM p WHERE zip_code IS NOT NULL AND prev_zip IS NOT NULL GROUP BY account_id")
ALERT_CASES_SQL = f"""
WITH RECURSIVE a AS ({DETAILED_ALERT_ROWS}),
n AS (SELECT account_id, seq, (SELECT arg_min(b.seq, (b.t, b.seq)) FROM a b
                               WHERE b.account_id = a.account_id AND b.t >= a.t + 86400000000) AS next_seq FROM a),
o AS (SELECT seq, next_seq FROM n WHERE seq IN (SELECT arg_min(seq, (t, seq)) FROM a GROUP BY account_id)
      UNION ALL SELECT n.seq, n.next_seq FROM o JOIN n ON n.seq = o.next_seq),
c AS (SELECT *, count(*) FILTER (WHERE seq IN (SELECT seq FROM o))
             OVER (PARTITION BY account_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS number FROM a)
SELECT arg_min(seq, (t, seq)) AS opened_by, account_id, min(arrived_at) AS opened_at, max(arrived_at) AS last_alert,
       count(*) AS alerts, sum(amount) AS amount FROM c GROUP BY account_id, number"""
