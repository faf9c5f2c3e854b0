"""Date parts, arithmetic and formatting, all independent of the session time zone."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, integer_divide


class _Locale(NamedTuple):
    months: str
    months_in_dates: str
    long_date: str


# Each locale has standalone month names, month names used within a date, and a (day, month, year) long date template.
_ENGLISH_MONTHS = "January February March April May June July August September October November December"
_LOCALES = {
    "en": _Locale(_ENGLISH_MONTHS, _ENGLISH_MONTHS, "{} {} {}"),
    "ru": _Locale(
        "Январь Февраль Март Апрель Май Июнь Июль Август Сентябрь Октябрь Ноябрь Декабрь",
        "января февраля марта апреля мая июня июля августа сентября октября ноября декабря",
        "{} {} {} г.",
    ),
}


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_end(day: ColumnOrName, month_offset: int = 0) -> Column:
    """Return the last day of the month ``month_offset`` months from ``day``."""
    return F.last_day(F.add_months(day, month_offset) if month_offset else day)


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number that is continuous across years."""
    return F.year(day) * 12 + F.month(day)


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return month_index(end) - month_index(start)


def third_of_year(day: ColumnOrName) -> Column:
    """Return 1 for January to April, 2 for May to August, and 3 for September to December."""
    return (integer_divide(F.month(day) - 1, 4) + 1).cast("int")


def try_add_days(day: ColumnOrName, days: ColumnOrName) -> Column:
    """Add ``days`` to ``day``, returning null if the result is outside the years 1 to 9999."""
    min_days, max_days = (
        F.datediff(local_timestamp(limit), day) for limit in (date.min, date.max)
    )
    return F.when(as_column(days).between(min_days, max_days), F.date_add(day, days))


def local_timestamp(value: date | datetime | None = None) -> Column:
    """Return ``value`` as a timestamp without time zone, defaulting to the current local time."""
    return (
        F.localtimestamp()
        if value is None
        else F.lit(value.isoformat()).cast("timestamp_ntz")
    )


def dotted_date(day: ColumnOrName) -> Column:
    """Format the date as ``dd.MM.yyyy``, e.g. ``05.01.2013``."""
    return F.date_format(day, "dd.MM.yyyy")


def month_name(day: ColumnOrName, locale: str = "ru") -> Column:
    """Return the standalone month name, e.g. ``Январь``."""
    return _lookup_month_name(day, _get_locale(locale).months)


def long_date(day: ColumnOrName, locale: str = "ru") -> Column:
    """The date in words, as in ``5 января 2013 г.``"""
    locale_data = _get_locale(locale)
    _, day_suffix, month_suffix, year_suffix = map(
        F.lit, locale_data.long_date.split("{}")
    )
    month = _lookup_month_name(day, locale_data.months_in_dates)
    return F.concat(
        F.day(day).cast("string"),
        day_suffix,
        month,
        month_suffix,
        F.year(day).cast("string"),
        year_suffix,
    )


def _get_locale(code: str) -> _Locale:
    if code not in _LOCALES:
        raise ValueError(f"Unknown locale {code!r}; use one of {sorted(_LOCALES)}.")
    return _LOCALES[code]


def _lookup_month_name(day: ColumnOrName, month_names: str) -> Column:
    return F.element_at(F.split(F.lit(month_names), " "), F.month(day))
