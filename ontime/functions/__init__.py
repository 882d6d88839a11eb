"""Column-level helpers: every function takes and returns Spark Columns."""

from ontime.functions.dates import parse_flight_date, year_month_label, unix_day
from ontime.functions.numeric import round2, nan_to_null, zero_if_missing, time_recovered, safe_ratio

__all__ = [
    "parse_flight_date",
    "year_month_label",
    "unix_day",
    "round2",
    "nan_to_null",
    "zero_if_missing",
    "time_recovered",
    "safe_ratio",
]
