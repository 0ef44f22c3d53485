"""Parsing of day.month.year dates, clock times and durations written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
# Clock time within one day: hours 0-23 (one or two digits), minutes and seconds 00-59.
CLOCK = r"^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$"
# Duration: any number of hours, minutes and seconds 00-59.
DURATION = r"^\d+:[0-5]\d:[0-5]\d$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(c: Column | str) -> Column:
    """``D.M.YYYY`` / ``DD.MM.YYYY`` text to a date; NULL unless it is a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d.M.yyyy"))


def _hms_seconds(c: Column, cast: str) -> Column:
    parts = F.split(c, ":")
    return F.try_add(F.try_multiply(parts[0].try_cast(cast), F.lit(3600)),
                     parts[1].try_cast(cast) * 60 + parts[2].try_cast(cast))


def parse_clock_seconds(c: Column | str) -> Column:
    """``HH:MM:SS`` within one day to seconds since midnight (int); NULL if it does not parse.

    The pattern checks every range, so the split parts always convert.
    """
    c = _col(c)
    return F.when(c.rlike(CLOCK), _hms_seconds(c, "int"))


def parse_duration_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` with any number of hours to total seconds (bigint).

    NULL if it does not parse or is too long for a bigint.
    """
    c = _col(c)
    return F.when(c.rlike(DURATION), _hms_seconds(c, "long"))


def at_seconds(day: Column | str, seconds: Column | str) -> Column:
    """A date plus seconds since midnight as a timestamp without time zone."""
    return F.timestamp_add("SECOND", _col(seconds), _col(day).cast("timestamp_ntz"))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def day_and_clock(seconds: Column | str) -> Column:
    """Seconds as ``D days HH:MM:SS`` (days unpadded, the rest zero-padded)."""
    s = _col(seconds)
    return F.format_string("%d days %02d:%02d:%02d",
                           F.floor(s / 86400), F.floor(F.pmod(s, 86400) / 3600),
                           F.floor(F.pmod(s, 3600) / 60), F.pmod(s, 60))


# Full English weekday names, Monday first, as reported by the hours-by-weekday view.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_number(day: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(day)) + 1


def weekday_name(day: Column | str) -> Column:
    return F.date_format(_col(day), "EEEE")
