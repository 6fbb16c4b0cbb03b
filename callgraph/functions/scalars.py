"""Column functions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day is usable only when it is exactly HH:mm:ss with a valid hour,
# minute and second.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_datetime_text(date: str | Column, time: str | Column) -> Column:
    """``yyyy-MM-dd'T'<time as stored>'Z'``; null when either part is null."""
    return F.concat(F.date_format(_c(date), "yyyy-MM-dd"), F.lit("T"), _c(time), F.lit("Z"))


def valid_time_of_day(time: str | Column) -> Column:
    return _c(time).rlike(TIME_OF_DAY_PATTERN)


def utc_instant(date: str | Column, time: str | Column) -> Column:
    """The UTC instant of a date and an ``HH:mm:ss`` text, independent of the
    session time zone; null unless the time text is valid."""
    d, t = _c(date), _c(time)
    ts = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(d.isNotNull() & valid_time_of_day(t), ts)


def utc_year(date: str | Column, instant: str | Column) -> Column:
    """Calendar year in UTC of an instant built from ``date``: the date's year."""
    return F.when(_c(instant).isNotNull(), F.year(_c(date)))


def utc_quarter(date: str | Column, instant: str | Column) -> Column:
    return F.when(_c(instant).isNotNull(), F.quarter(_c(date)))


def coerce_id(c: str | Column) -> Column:
    """Text or number to a BIGINT id: whole values parse, anything else is null.

    ``'123'`` and ``'123.0'`` give 123; ``'x'`` and ``'1.5'`` give null. The
    value never passes through a double.
    """
    dec = _c(c).try_cast("decimal(38,6)")
    return F.when(dec == F.floor(dec), dec.cast("bigint"))


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points; null text counts 0."""
    return F.coalesce(F.length(_c(c)), F.lit(0)).cast("bigint")


# Unicode White_Space characters, as one regular-expression class that both
# Java and RE2 read the same way.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def words(c: str | Column) -> Column:
    """Array of the maximal runs of non-white-space characters (empty for null)."""
    # The characters of WHITE_SPACE_CLASS by their property, which Java tests much faster.
    return F.array_remove(F.split(F.coalesce(_c(c), F.lit("")), r"\p{IsWhite_Space}+"), "")


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null text has 0."""
    return F.size(words(c)).cast("bigint")


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~_c(a).eqNullSafe(_c(b))


def nan_to_null(c: str | Column) -> Column:
    """A floating-point value with NaN turned into SQL null."""
    return F.when(~F.isnan(_c(c)), _c(c))


def with_default_columns(df, defaults: dict[str, object]):
    """Add each column of ``defaults`` that ``df`` lacks, as that literal value.
    Columns already present are left alone, nulls included."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    return df
