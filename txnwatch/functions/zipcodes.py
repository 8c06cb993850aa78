"""Repair of zip code text as senders deliver it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip5(raw: str | Column = "zip_code") -> Column:
    """Clean five-digit zip, or null when the text cannot be repaired.

    Leading and trailing spaces and tabs are removed; five digits stay; ZIP+4
    ('12345-6789') keeps its first five digits; one to four digits are left-padded
    with zeros; anything else (including empty text) is null.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    # \A and \z anchor at the very ends of the text (Java's $ would also accept a final newline).
    s = F.regexp_replace(c, r"\A[ \t]+|[ \t]+\z", "")
    return (
        F.when(s.rlike(r"\A[0-9]{5}\z"), s)
        .when(s.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.substring(s, 1, 5))
        .when(s.rlike(r"\A[0-9]{1,4}\z"), F.lpad(s, 5, "0"))
    )


def is_clean_zip(raw: str | Column = "zip_code") -> Column:
    """True when the text is exactly five ASCII digits."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.rlike(r"\A[0-9]{5}\z")


def zip5_sql(raw: str = "zip_code") -> str:
    """The same repair in DuckDB SQL, for reference queries."""
    s = f"regexp_replace({raw}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{5}}') THEN {s} "
            f"WHEN regexp_full_match({s}, '[0-9]{{5}}-[0-9]{{4}}') THEN substr({s}, 1, 5) "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,4}}') THEN lpad({s}, 5, '0') END")
