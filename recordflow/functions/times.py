"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.util import as_col

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_time(ts: Column | str) -> Column:
    """The date and time in UTC of an instant, whatever the session zone."""
    micros = F.unix_micros(as_col(ts))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    seconds = F.pmod(micros, F.lit(_MICROS_PER_DAY)).cast("decimal(18,0)") / F.lit(1_000_000)
    return epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC, sub-millisecond part dropped."""
    return F.unix_millis(as_col(ts))
