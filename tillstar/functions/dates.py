"""Sale-date parsing and calendar attributes, as Column expressions.

Sale dates arrive as free-form text. The accepted shapes, tried in order after
trimming blanks, are:

* ``yyyy-MM-dd``, optionally followed by a space or ``T`` and a time of day
  (the time is dropped);
* ``a/b/yyyy``: month ``a`` and day ``b`` when ``a`` is at most 12, otherwise
  day ``a`` and month ``b`` (month first wins when both could be months);
* ``yyyy/M/d``;
* ``yyyyMMdd``;
* ``Month d, yyyy`` with a full English month name;
* ``d Mon yyyy`` with a three-letter English month name.

Month names ignore case and day and month numbers may have one or two digits.
Anything else, or a day that does not exist, takes the fallback date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_DATE = dt.date(2017, 1, 1)

# English month names, January first.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

_TIME = r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)"
ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + r"?$"
ISO_WITH_TIME = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})" + _TIME + r"$"
SLASH_DMY_OR_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
SLASH_YMD = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
LONG_MONTH = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
SHORT_MONTH = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"


SHAPES = [ISO, SLASH_DMY_OR_MDY, SLASH_YMD, COMPACT, LONG_MONTH, SHORT_MONTH]


def _month_number(name: Column, full: bool) -> Column:
    names = MONTH_NAMES if full else [m[:3] for m in MONTH_NAMES]
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def _shape(text: Column) -> Column:
    """Index (1-based) of the first shape the text matches, 0 for none."""
    out = F.when(text.rlike(SHAPES[0]), F.lit(1))
    for i, pattern in enumerate(SHAPES[1:], start=2):
        out = out.when(text.rlike(pattern), F.lit(i))
    return out.otherwise(F.lit(0))


def _tokens(text: Column) -> Column:
    """Runs of digits or of letters, in order (e.g. '4 Mar 2025' gives 4, Mar, 2025)."""
    return F.regexp_extract_all(text, F.lit("([0-9]+|[A-Za-z]+)"), 1)


def _ymd(shape: Column, tokens: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) as ints from the shape index and the text's tokens."""
    t0, t1, t2 = (F.try_element_at(tokens, F.lit(i)) for i in (1, 2, 3))
    first_small = t0.cast("int") <= 12
    year = (
        F.when(shape.isin(1, 3), t0)
        .when(shape.isin(2, 5, 6), t2)
        .when(shape == 4, F.substring(t0, 1, 4))
        .cast("int")
    )
    month = (
        F.when(shape.isin(1, 3), t1.cast("int"))
        .when(shape == 2, F.when(first_small, t0).otherwise(t1).cast("int"))
        .when(shape == 4, F.substring(t0, 5, 2).cast("int"))
        .when(shape == 5, _month_number(t0, full=True))
        .when(shape == 6, _month_number(t1, full=False))
    )
    day = (
        F.when(shape.isin(1, 3), t2)
        .when(shape == 2, F.when(first_small, t1).otherwise(t0))
        .when(shape == 4, F.substring(t0, 7, 2))
        .when(shape == 5, t1)
        .when(shape == 6, t0)
        .cast("int")
    )
    return year, month, day


def _real_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when the day does not exist (30 February, month 0)."""
    exists = (
        year.isNotNull()
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    )
    return F.when(exists, F.make_date(year, month, day))


def day_text(c: Column) -> Column:
    """The text without outer blanks and time of day; it reads as the same date."""
    return F.regexp_replace(F.trim(F.coalesce(c, F.lit(""))), ISO_WITH_TIME, "$1")


def with_parsed_date(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the date the text column denotes, or null when it does not read as one.

    Built as successive projections so that each regular expression runs at
    most once per row.
    """
    text, shape, tokens = "__date_text", "__date_shape", "__date_tokens"
    y, m, d = "__date_y", "__date_m", "__date_d"
    staged = df.withColumn(text, F.trim(F.coalesce(F.col(column), F.lit(""))))
    staged = staged.withColumn(shape, _shape(F.col(text))).withColumn(tokens, _tokens(F.col(text)))
    year, month, day = _ymd(F.col(shape), F.col(tokens))
    staged = staged.select("*", year.alias(y), month.alias(m), day.alias(d))
    staged = staged.withColumn(out, _real_date(F.col(y), F.col(m), F.col(d)))
    return staged.drop(text, shape, tokens, y, m, d)


def parsed_date(c: Column) -> Column:
    """Column form of :func:`with_parsed_date`, for one-off use on small inputs."""
    text = F.trim(F.coalesce(c, F.lit("")))
    return _real_date(*_ymd(_shape(text), _tokens(text)))


def parse_sale_date(c: Column, fallback: dt.date = FALLBACK_DATE) -> Column:
    """Sale date text to a date, taking ``fallback`` when it does not read as one."""
    return F.coalesce(parsed_date(c), F.lit(fallback))


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week(d: Column) -> Column:
    """Week of the year 0-53 where each Sunday starts a week; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def day_type(weekday_name: Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(weekday_name.isin("Saturday", "Sunday"), "Weekend").otherwise("Weekday")


def calendar_columns(d: Column) -> list[Column]:
    """The attribute columns of the date dimension for date column ``d``."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        sunday_week(d).alias("week"),
        F.date_format(d, "EEEE").alias("weekday"),
        season(F.month(d)).alias("season"),
    ]
