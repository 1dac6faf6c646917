"""Column expressions over raw syslog text."""

from logloom.functions.parsing import (
    event_ts, header, host, is_error, is_session, is_start, is_started,
    mask_digits, message, process_tag, user_name,
)

__all__ = ["event_ts", "header", "host", "is_error", "is_session", "is_start",
           "is_started", "mask_digits", "message", "process_tag", "user_name"]
