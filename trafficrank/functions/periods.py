"""Periods as columns.

A period (an hour, a day, a week, a month) is a ``TIMESTAMP_NTZ`` column that
holds its start. The hour of a row is the ``YYYYMMDD-HH`` label in the name of
the hour file it came from, never the time the file landed. Every expression
here avoids the session time zone: ``year``/``month``/``hour`` of a
``TIMESTAMP_NTZ`` and casts between ``DATE`` and ``TIMESTAMP_NTZ`` are free of
it, whereas ``date_trunc`` and ``date_format`` are not.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour files are named YYYY/YYYY-MM/pageviews-YYYYMMDD-HH0000.gz.
HOUR_FILE_FORMAT = "{y:04d}/{y:04d}-{m:02d}/pageviews-{y:04d}{m:02d}{d:02d}-{h:02d}0000.gz"

# Report directories below an output root.
DAY_DIR_FORMAT = "format=csv/year=%04d/month=%02d/day=%02d"
HOUR_DIR_FORMAT = "format=csv/year=%04d/month=%02d/day=%02d/hour=%02d"
MARKER = "_SUCCESS"

GRAINS = ("hour", "day", "week", "month", "year")


def hour_of_file(source_file: Column | str) -> Column:
    """The hour an hour file covers, from the ``YYYYMMDD-HH`` in its name; null if none.

    It runs on every row, so it cuts the label out with plain substrings
    instead of a regular expression; an invalid label gives null.
    """
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    label = F.substring_index(col, "pageviews-", -1)

    def number(pos: int, length: int) -> Column:
        return F.substring(label, pos, length).try_cast("int")

    hour = F.try_make_timestamp_ntz(number(1, 4), number(5, 2), number(7, 2), number(10, 2), F.lit(0), F.lit(0))
    return F.when(col.contains("pageviews-") & (F.substring(label, 9, 1) == "-"), hour)


def in_hours(views_hour: Column, source_file: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a row's hour lies in ``[start, end)``.

    File names sort like the hours they name, so a plain range on the name comes first. The
    Parquet reader gets that range, however long it is, and skips row groups outside it. The exact
    test on the hour follows; when the hour comes from ``year``/``month``/``day``/``hour`` partition
    columns, Spark turns that test into partition pruning.
    """
    named = (source_file >= hour_file_name(start)) & (source_file < hour_file_name(end))
    return named & (views_hour >= ntz_lit(start)) & (views_hour < ntz_lit(end))


def day_start(hour: Column) -> Column:
    """Midnight of the hour's date, as ``TIMESTAMP_NTZ``."""
    return hour.cast("date").cast("timestamp_ntz")


def week_start(hour: Column) -> Column:
    """Monday 00:00 of the hour's week."""
    d = hour.cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7).cast("timestamp_ntz")


def month_start(hour: Column) -> Column:
    return F.trunc(hour.cast("date"), "month").cast("timestamp_ntz")


def period_of(hour: Column, grain: str) -> Column:
    """Start of the period of the given grain holding ``hour``."""
    if grain == "hour":
        return hour
    if grain == "day":
        return day_start(hour)
    if grain == "week":
        return week_start(hour)
    if grain == "month":
        return month_start(hour)
    if grain == "year":
        return F.trunc(hour.cast("date"), "year").cast("timestamp_ntz")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def _epoch_days(ts: Column) -> Column:
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``, read from its fields.

    Arithmetic on ``TIMESTAMP_NTZ`` values (``timestamp_diff``,
    ``timestamp_add``) goes through the session time zone and is off by an hour
    around a daylight-saving jump; counting from the date and the hour is not.
    """
    return _epoch_days(ts) * 24 + F.hour(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``, free of the session time zone."""
    whole_minutes = hour_index(ts) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    return whole_minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def from_minute_index(minutes: Column, seconds: Column | None = None) -> Column:
    """The ``TIMESTAMP_NTZ`` that many minutes after 1970-01-01 00:00 (plus ``seconds``)."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minutes / 1440).cast("int"))
    in_day = F.pmod(minutes, F.lit(1440))
    sec = seconds if seconds is not None else F.lit(0)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), (in_day / 60).cast("int"), (in_day % 60).cast("int"), sec
    )


def from_epoch_micros(micros: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` that many microseconds after 1970-01-01 00:00, the inverse of :func:`epoch_micros`."""
    seconds = F.pmod(micros, F.lit(60_000_000)).cast("decimal(16,6)") / 1_000_000
    return from_minute_index(F.floor(micros / 60_000_000), seconds.cast("decimal(16,6)"))


def from_hour_index(hours: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` that many hours after 1970-01-01 00:00."""
    return from_minute_index(hours * 60)


def file_of_hour(hour: Column) -> Column:
    """The hour-file name for an hour, the inverse of :func:`hour_of_file`."""
    y, m, d, h = F.year(hour), F.month(hour), F.dayofmonth(hour), F.hour(hour)
    return F.format_string("%04d/%04d-%02d/pageviews-%04d%02d%02d-%02d0000.gz", y, y, m, y, m, d, h)


def output_dir_of(period: Column, grain: Column | str) -> Column:
    """Report directory of a period: ``format=csv/year=/month=/day=`` plus ``/hour=`` for hours."""
    g = F.lit(grain) if isinstance(grain, str) else grain
    y, m, d, h = F.year(period), F.month(period), F.dayofmonth(period), F.hour(period)
    return F.when(g == "hour", F.format_string(HOUR_DIR_FORMAT, y, m, d, h)).otherwise(
        F.format_string(DAY_DIR_FORMAT, y, m, d)
    )


def partition_columns(period: Column, grain: str) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` (and ``hour``) string columns for a partitioned write."""
    cols = [
        F.format_string("%04d", F.year(period)).alias("year"),
        F.format_string("%02d", F.month(period)).alias("month"),
        F.format_string("%02d", F.dayofmonth(period)).alias("day"),
    ]
    if grain == "hour":
        cols.append(F.format_string("%02d", F.hour(period)).alias("hour"))
    return cols


# ISO date-times as typed by people: "2024-03-06T14:37:00", "2024-03-06 14", "...+09:00".
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:?\d{2})?$"
)


def parse_iso_utc(text: Column) -> Column:
    """A typed ISO date-time as UTC ``TIMESTAMP_NTZ``; null when invalid.

    The hour is required; minutes and seconds are optional; a UTC offset is
    converted and a time without one is taken as UTC.
    """
    parts = F.array(*[F.regexp_extract(text, ISO_PATTERN, i) for i in range(1, 8)])
    return F.when(text.rlike(ISO_PATTERN), _once(parts, _utc_of_parts))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    Plain expressions are copied for every mention, which makes nested ones grow without bound.
    """
    return F.transform(F.array(value), use)[0]


def _utc_of_parts(parts: Column) -> Column:
    """The UTC time of the groups of ``ISO_PATTERN``; null if there is no such time."""
    year, month, day, hour, minute, second = [F.coalesce(F.nullif(parts[i], F.lit("")).try_cast("int"), F.lit(0)) for i in range(6)]
    digits = F.regexp_replace(parts[6], ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(F.length(digits) < 2, F.lit(0)).otherwise(
        sign * (F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int"))
    )
    valid = (hour < 24) & (minute < 60) & (second < 60)
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    minutes = _epoch_days(midnight) * 1440 + hour * 60 + minute - offset
    return F.when(valid, _once(minutes, lambda m: from_minute_index(m, second)))


def truncate_hour(ts: Column) -> Column:
    """Drop minutes and seconds of a ``TIMESTAMP_NTZ``."""
    return _once(ts, lambda t: F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)))


# --- the same rules for single parameters on the Spark driver ------------------------

_ISO_RE = re.compile(ISO_PATTERN)


def parse_iso_param(text: str | dt.datetime) -> dt.datetime:
    """Parse one job parameter like :func:`parse_iso_utc`; raises on bad input."""
    if isinstance(text, dt.datetime):
        value = text
    else:
        m = _ISO_RE.match(text.strip())
        if not m:
            raise ValueError(f"not an ISO date-time with at least the hour: {text!r}")
        y, mo, d, h, mi, s, off = m.groups()
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi or 0), int(s or 0))
        if off and off != "Z":
            digits = off.replace(":", "")
            minutes = int(digits[1:3]) * 60 + int(digits[3:5])
            value -= dt.timedelta(minutes=minutes if digits[0] == "+" else -minutes)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def default_run_time(clock=None) -> dt.datetime:
    """The time a run covers when none is given: 24 hours before now, in UTC.

    ``clock`` returns the current time (aware, or naive UTC); tests inject one.
    """
    now = clock() if clock is not None else dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now - dt.timedelta(hours=24)


def hour_param(at: str | dt.datetime | None, clock=None) -> dt.datetime:
    """The hour holding ``at`` (minutes and seconds dropped); 24 hours ago when ``at`` is None."""
    value = default_run_time(clock) if at is None else parse_iso_param(at)
    return value.replace(minute=0, second=0, microsecond=0)


def day_param(date: str | dt.date | dt.datetime | None, clock=None) -> dt.datetime:
    """Midnight of ``date``; of the date 24 hours ago when ``date`` is None."""
    if date is None:
        date = default_run_time(clock)
    if isinstance(date, dt.datetime):
        return date.replace(hour=0, minute=0, second=0, microsecond=0)
    if isinstance(date, dt.date):
        return dt.datetime(date.year, date.month, date.day)
    text = date.strip()
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return parse_iso_param(text).replace(hour=0, minute=0, second=0, microsecond=0)


def hour_file_name(hour: dt.datetime) -> str:
    return HOUR_FILE_FORMAT.format(y=hour.year, m=hour.month, d=hour.day, h=hour.hour)


def period_dir(period: dt.datetime, grain: str) -> str:
    if grain == "hour":
        return HOUR_DIR_FORMAT % (period.year, period.month, period.day, period.hour)
    return DAY_DIR_FORMAT % (period.year, period.month, period.day)


def ntz_lit(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that does not depend on the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def hour_range(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Hour starts in ``[start, end)`` after cutting both bounds to the hour: an end of 07:30 leaves out hour 07."""
    first, last = (t.replace(minute=0, second=0, microsecond=0) for t in (start, end))
    return [first + dt.timedelta(hours=i) for i in range((last - first) // dt.timedelta(hours=1))]
