"""Conversions between TIMESTAMP_NTZ values in UTC and TIMESTAMP values.

Tables store UTC as TIMESTAMP_NTZ, but watermarks require TIMESTAMP. A cast would interpret
the value in the session time zone and shift it at every daylight-saving transition.
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_to_timestamp(ntz_expr: str) -> str:
    """Return SQL that converts a TIMESTAMP_NTZ in UTC to a TIMESTAMP."""
    return f"timestamp_seconds(CAST({ntz_expr} - {_EPOCH} AS DECIMAL(20, 6)))"


def timestamp_to_ntz(timestamp_expr: str) -> str:
    """Return SQL that converts a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), {_EPOCH})"
