"""Small frames built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from txnwatch.sources.tables import DETAILED_TXNS

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def txns(spark, rows):
    """rows: (account_id, seconds, amount, zip_code[, seq]) -> detailed transactions, with
    arrival time = ts = START + seconds and seq counting in input order unless given."""
    data = []
    for i, r in enumerate(rows):
        account, seconds, amount, zip_code = r[:4]
        seq = r[4] if len(r) > 4 else i
        at = START + dt.timedelta(seconds=seconds)
        data.append((10_000 + seq, account, at, float(amount), zip_code, seq, at))
    return spark.createDataFrame(data, DETAILED_TXNS)


def alert_seqs(df) -> list[int]:
    return sorted(r["seq"] for r in df.select("seq").collect())

