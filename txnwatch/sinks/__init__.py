"""Writers for alert tables and printed alert lines."""

from txnwatch.sinks.writers import read_alert_table, read_text_lines, write_alert_table, write_text_lines

__all__ = ["read_alert_table", "read_text_lines", "write_alert_table", "write_text_lines"]
