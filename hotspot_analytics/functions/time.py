"""Calendar and time-label expressions.

All of them work on the UTC instant directly (through epoch microseconds), so
their results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# English month abbreviations, matched case-insensitively, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """An aware UTC datetime from a naive/aware datetime, a date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    """A calendar date from a date, a datetime (its UTC date) or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return utc(value).date()
    return value


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for the given UTC instant."""
    return F.lit(utc(value))


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic; the day is clamped to the target month's end."""
    y, m = divmod(value.month - 1 + months, 12)
    year, month = value.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (nxt - dt.timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


def retention_cutoff(as_of: dt.datetime | str, years: int) -> dt.datetime:
    """``as_of`` minus ``12 * years`` calendar months; a row exactly at it is kept."""
    return add_months(utc(as_of), -12 * years)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / MICROS_PER_DAY).cast("int"))


def utc_second_of_day(col: Column | str) -> Column:
    micros = F.unix_micros(_c(col))
    return F.pmod(F.floor(micros / MICROS_PER_SECOND), 86_400)


def utc_time_text(col: Column | str) -> Column:
    """``HH:MM:SS`` of the UTC instant."""
    sod = utc_second_of_day(col)
    return F.concat_ws(
        ":",
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor(F.pmod(sod, 3600) / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(sod, 60).cast("string"), 2, "0"),
    )


def iso_text(col: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC, with ``.ffffff`` only when the fraction is not zero."""
    c = _c(col)
    frac = F.pmod(F.unix_micros(c), MICROS_PER_SECOND)
    base = F.concat(F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit("T"), utc_time_text(c))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def compact_text(col: Column | str) -> Column:
    """``YYYYmmddHHMMSS`` in UTC (the second the instant falls in)."""
    c = _c(col)
    return F.concat(F.date_format(utc_date(c), "yyyyMMdd"),
                    F.regexp_replace(utc_time_text(c), ":", ""))


def day_label(col: Column | str) -> Column:
    """``YYYY.MM.DD`` of the UTC date."""
    return F.date_format(utc_date(col), "yyyy.MM.dd")


def month_label(col: Column | str) -> Column:
    """``YYYY_MM`` of the UTC month (half-open: a month's first instant belongs to it)."""
    return F.date_format(utc_date(col), "yyyy_MM")


def month_labels_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Every ``YYYY_MM`` label from the month of ``start`` to that of ``end``."""
    start, end = utc(start), utc(end)
    labels, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        labels.append(f"{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return labels


def second_floor(col: Column | str) -> Column:
    """The timestamp truncated to its second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(col)) / MICROS_PER_SECOND))


def syslog_timestamp(month: Column, day: Column, hour: Column, minute: Column,
                     second: Column, year: int | dt.date) -> Column:
    """The UTC instant of a syslog ``Mon d HH:MM:SS`` stamp.

    ``year`` is either the year of every stamp or a reference date: then a
    stamp whose month lies after the reference month belongs to the year
    before (December lines loaded in January). Null when the month is not an
    English abbreviation or the fields do not form a real date and time
    (``Feb 29`` in a common year, hour 24, second 60).
    """
    months = F.create_map(*[x for i, name in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(name), F.lit(i + 1))])
    month_no = F.try_element_at(months, F.lower(month))
    if isinstance(year, dt.date):
        year_col = F.when(month_no > year.month, F.lit(year.year - 1)).otherwise(F.lit(year.year))
    else:
        year_col = F.lit(year)
    sec = second.cast("int")
    valid = month_no.isNotNull() & (sec < 60)
    stamp = F.try_make_timestamp(year_col, month_no, day.cast("int"), hour.cast("int"),
                                 minute.cast("int"), sec, F.lit("UTC"))
    return F.when(valid, stamp)
