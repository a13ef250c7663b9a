"""Date and time helpers: strict date parsing, load-time stamps, month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_space

# Formats of the partition values: a full timestamp, a day, and a month start.
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"
MONTH_FORMAT = "yyyy-MM-01"

# Open end of a validity interval.
OPEN_END_DATE = "2099-01-01"

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' text (surrounding white space ignored) into a date.

    Anything else, including impossible days such as 2024-02-30, gives null.
    """
    t = strip_space(text)
    return F.when(t.rlike(_ISO_DAY), F.try_to_date(t, DAY_FORMAT))


def shifted_second(clock: Column | str, offset_hours: int) -> Column:
    """The clock cut to the whole second, then moved by `offset_hours`."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.date_trunc("second", c) + F.make_dt_interval(hours=F.lit(offset_hours))


def audit_columns(clock: Column | str, offset_hours: int = 3) -> dict[str, Column]:
    """Load-time columns: update_ts, update_month ('yyyy-MM-01') and update_date.

    The shift comes first, so a clock of 21:00 UTC or later lands in the next
    day with the default three hours.  Day and month follow the session time
    zone, which the jobs expect to be UTC.
    """
    ts = shifted_second(clock, offset_hours)
    return {"update_ts": ts} | partition_values(ts)


def partition_values(ts: Column | str) -> dict[str, Column]:
    """The month and day under which the log files a load time."""
    return {"update_month": F.date_format(ts, MONTH_FORMAT), "update_date": F.date_format(ts, DAY_FORMAT)}


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def shift_month_text(month_text: Column | str, months: int) -> Column:
    """Move a 'yyyy-MM-dd' month text by whole months, keeping the text form."""
    c = F.col(month_text) if isinstance(month_text, str) else month_text
    return F.date_format(F.add_months(F.try_to_date(c, DAY_FORMAT), months), DAY_FORMAT)


def month_index(month_text: Column | str) -> Column:
    """Months since year 0 of a 'yyyy-MM-dd' text, for consecutive-month arithmetic."""
    d = F.try_to_date(F.col(month_text) if isinstance(month_text, str) else month_text, DAY_FORMAT)
    return F.year(d) * 12 + F.month(d) - 1


def previous_month_start(clock: Column | str) -> Column:
    """'yyyy-MM-dd' of the first day of the month before the clock's month."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.date_format(F.add_months(F.trunc(F.to_date(c), "month"), -1), DAY_FORMAT)
