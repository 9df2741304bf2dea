"""Calendar and clock expressions.

Local dates and minutes are those of the policy zone.  Instants are
``TimestampType`` values; the jobs pin the session zone to UTC, which is
what makes ``from_utc_timestamp`` yield local wall-clock values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Italian weekday names, Monday first.
ITALIAN_WEEKDAYS = ["lunedì", "martedì", "mercoledì", "giovedì", "venerdì", "sabato", "domenica"]
# Lower-case Italian month names, January first.
ITALIAN_MONTHS = [
    "gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno",
    "luglio", "agosto", "settembre", "ottobre", "novembre", "dicembre",
]



def lit_ts(value: dt.datetime) -> Column:
    """An instant literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_minute(ts: Column, zone: str) -> Column:
    """Whole minutes after local midnight of an instant in ``zone``."""
    local = F.from_utc_timestamp(ts, zone)
    return F.hour(local) * 60 + F.minute(local)


def local_instant(day: Column, minute: Column, zone: str) -> Column:
    """The instant of ``minute`` minutes after midnight of ``day`` in ``zone``,
    honouring summer time."""
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(minute / 60).cast("int"), (minute % 60).cast("int"), F.lit(0), F.lit(zone),
    )


def iso_weekday(day: Column) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return F.weekday(day) + 1


def hhmm(minute: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(minute / 60).cast("int"), (minute % 60).cast("int"))


def hhmmss(minute: Column) -> Column:
    return F.format_string("%02d:%02d:00", F.floor(minute / 60).cast("int"), (minute % 60).cast("int"))


def ddmmyyyy(day: Column) -> Column:
    return F.date_format(day, "dd/MM/yyyy")


def millis_key(ts: Column) -> Column:
    """An instant as yyyyMMddHHmmssSSS in UTC."""
    return F.date_format(ts, "yyyyMMddHHmmssSSS")


def italian_long_date(day: Column) -> Column:
    """'martedì 5 marzo 2024': weekday, unpadded day, month and year."""
    weekdays = F.array(*[F.lit(w) for w in ITALIAN_WEEKDAYS])
    months = F.array(*[F.lit(m) for m in ITALIAN_MONTHS])
    return F.concat_ws(
        " ",
        F.element_at(weekdays, F.weekday(day) + 1),
        F.dayofmonth(day).cast("string"),
        F.element_at(months, F.month(day)),
        F.year(day).cast("string"),
    )
