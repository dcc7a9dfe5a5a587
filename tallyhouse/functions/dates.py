"""Date parsing that returns null for invalid dates, and timezone-independent time arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    dayofmonth,
    expr,
    last_day,
    lit,
    make_date,
    pmod,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    is_valid_month = year.between(1, 9999) & month.between(1, 12)
    month_start = make_date(when(is_valid_month, year), month, lit(1))
    is_valid_day = day.between(1, dayofmonth(last_day(month_start)))
    return date_add(month_start, when(is_valid_day, day) - 1)


def iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null for anything else."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def epoch_micros(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch.

    Uses interval arithmetic because `timestamp_diff` and `date_trunc` convert through the session
    time zone, which shifts timestamps that fall in a DST gap.
    """
    return call_function("div", moment - expr(_EPOCH), lit(_MICROSECOND))


def periods_since_epoch(moment: Column, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to a `timestamp_ntz`, rounded down."""
    micros = epoch_micros(moment)
    period_micros = lit(period // _MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def start_of_hour(moment: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return expr(_EPOCH) + lit(_HOUR) * periods_since_epoch(moment, _HOUR)
