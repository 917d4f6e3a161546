"""UTC date and hour expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.call_function(
        "div", _floor_micros(timestamp, _DAY_MICROS), F.lit(_DAY_MICROS)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, _HOUR_MICROS))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * _DAY_MICROS)


def _floor_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))
