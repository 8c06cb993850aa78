"""Column expressions: alert text, zip repair and UTC calendar helpers."""

from txnwatch.functions.calendar import utc_day, utc_hour
from txnwatch.functions.messages import alert_line, alert_message
from txnwatch.functions.zipcodes import zip5

__all__ = ["alert_line", "alert_message", "utc_day", "utc_hour", "zip5"]
