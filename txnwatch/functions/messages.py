"""Alert text.  Formatting runs in the JVM (java.util.Formatter, US locale), so ``%.2f``
rounds half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a detailed alert and of the printed sink line for it.
ALERT_MESSAGE_TEMPLATE = "Large transaction detected for account %d of amount %.2f at zip code %s"
ALERT_LINE_TEMPLATE = "Alert detected: DetailedAlert(id=%d, message=%s)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_message(account_id: str | Column = "account_id", amount: str | Column = "amount",
                  zip_code: str | Column = "zip_code") -> Column:
    """'Large transaction detected for account <id> of amount <x.xx> at zip code <zip>'."""
    return F.format_string(ALERT_MESSAGE_TEMPLATE, _col(account_id), _col(amount), _col(zip_code))


def alert_line(alert_id: str | Column = "id", message: str | Column = "message") -> Column:
    """The sink's printed line for one detailed alert."""
    return F.format_string(ALERT_LINE_TEMPLATE, _col(alert_id), _col(message))
