"""Date and time parsing for feed text.

Accepted forms are recognised by regular expressions and put into ISO order, which Spark's ``try_cast``
reads, so impossible dates such as February 30 give null instead of rolling over. Nothing depends on the session time zone: the
lenient profile keeps the written wall clock, the UTC profile subtracts the written offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip

# Accepted time forms, leading zeros optional.
#   yyyy-MM-dd('T'| )HH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]
#   yyyy-MM-dd
#   M/d/yyyy H:mm  and  M/d/yyyy
#   yyyy/M/d H:mm
#   M-d-yyyy
ISO_DATETIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{1,2}:[0-9]{2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
US_DATETIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YMD_SLASH_DATETIME = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
US_DASH_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# The most frequent form, recognised first. A year 0 is no valid year here, though Spark's cast takes it.
_PLAIN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"
_ANY_FORM = "|".join([ISO_DATETIME, ISO_DATE, US_DATETIME, US_DATE, YMD_SLASH_DATETIME, US_DASH_DATE])
_OFFSET = r"([+-])([0-9]{1,2}):([0-9]{2})$"

# Birth-date forms: yyyy-M-d, M/d/yyyy (month first) and yyyyMMdd.
BIRTH_DATE_FORMATS = ["yyyy-M-d", "M/d/yyyy", "yyyyMMdd"]


def _offset_seconds(text: Column) -> Column:
    """Seconds east of UTC written after an ISO date-time (0 for ``Z`` or none)."""
    sign, hours, minutes = [F.regexp_extract(text, _OFFSET, i) for i in (1, 2, 3)]
    seconds = (hours.cast("int") * 3600 + minutes.cast("int") * 60) * F.when(sign == "-", -1).otherwise(1)
    return F.when(text.rlike(_OFFSET), seconds).otherwise(0)


def _clock_text(text: Column) -> Column:
    """An accepted text as year, month, day and clock in ISO order, without fraction and offset; null for others."""
    year_first = F.translate(F.regexp_replace(text, "^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})", "$3-$1-$2"), "/", "-")
    return (F.when(text.rlike(_PLAIN), F.substring(text, 1, 19))
            .when(text.rlike(_ANY_FORM), F.regexp_extract(year_first, "^(?!0000)[0-9-]+([T ][0-9:]+)?", 0)))


def _stamp(text: Column) -> Column:
    """The wall clock written in ``text``, or null."""
    return _clock_text(text).try_cast("timestamp_ntz")


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def timestamp_lenient(c: Column) -> Column:
    """Wall clock to whole seconds with any offset ignored; missing or unreadable gives the epoch."""
    text = strip(c)
    return F.coalesce(_stamp(text), _epoch())


def timestamp_utc(c: Column) -> Column:
    """UTC wall clock: a written offset is subtracted, zoneless and ``Z`` times are UTC already.

    Unreadable text gives null.
    """
    text = strip(c)
    return F.timestamp_add("SECOND", -_offset_seconds(text), _stamp(text))


def with_parsed_time(df: DataFrame, source: str, target: str, utc: bool = False) -> DataFrame:
    """``df`` with ``target`` parsed from the text column ``source`` (lenient or UTC profile).

    Same result as :func:`timestamp_lenient` / :func:`timestamp_utc`. The stripped text is evaluated once per row as
    an intermediate column (the optimizer keeps a costly expression that is used several times in its own
    projection) instead of once per branch that mentions it.
    """
    t = f"_{target}_text"
    text = F.col(t)
    value = F.timestamp_add("SECOND", -_offset_seconds(text), _stamp(text)) if utc else F.coalesce(_stamp(text), _epoch())
    return df.withColumn(t, strip(F.col(source))).withColumn(target, value).drop(t)


def parse_birth_date(c: Column) -> Column:
    """Year-first, month-first or compact dates; impossible or unreadable values give null."""
    text = strip(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in BIRTH_DATE_FORMATS])
