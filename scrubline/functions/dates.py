"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a validity period as delivered, and the date it is capped to.
OPEN_END_TEXT = "9999-12-31"
CAPPED_END_TEXT = "2099-12-31"
DAY_FORMAT = "yyyy-MM-dd"
_EPOCH_DAY = "1970-01-01"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_sentinel(c: Column | str, old: str, new: str) -> Column:
    """Replace the whole value ``old`` with ``new``; other values pass unchanged."""
    col = _col(c)
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


def null_if_sentinel(c: Column | str, value) -> Column:
    """Null where the value equals ``value``."""
    return F.nullif(_col(c), F.lit(value))


def parse_day(c: Column | str, fmt: str = DAY_FORMAT, what: str = "date") -> Column:
    """Parse day text to a midnight ``timestamp_ntz`` with no time zone.

    Text that is not a valid date fails the job. The check is explicit, so it holds
    whether or not the session runs in ANSI mode.
    """
    col = _col(c)
    return F.when(
        col.isNotNull() & F.try_to_timestamp(col, F.lit(fmt)).isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what} text: "), col)),
    ).otherwise(F.to_timestamp_ntz(col, F.lit(fmt)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit(_EPOCH_DAY).cast("date"), days)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_day(ts), "month")


def day_of_ntz(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` value."""
    return F.to_date(_col(ts))
