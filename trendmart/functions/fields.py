"""Column expressions that turn raw feed text into typed values.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so the expressions stay inside whole-stage codegen and do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time to the second, an optional fraction and
# an optional offset ('Z' or +HH:mm / -HH:mm). Group 1 is the local date-time,
# group 3 the offset.
ISO_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# The feed's trending day: two-digit year, day and month separated by dots.
TRENDING_DAY_PATTERN = r"^\d{2}\.\d{2}\.\d{2}\z"

# \z, unlike $, does not match before a final line end.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str) -> Column:
    """Digits-only text read as an INT; anything else (signs, spaces, letters,
    overflow) becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def digits_to_long(c: Column | str) -> Column:
    """Digits-only text read as a BIGINT; anything else becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces from both ends; tabs and other spaces are kept."""
    return F.btrim(_col(c), F.lit(" "))


def utc_publish_date(c: Column | str) -> Column:
    """UTC calendar date of an ISO-8601 instant held as text.

    Text without an offset is read as UTC. The local part and the offset are
    parsed together into an absolute instant, and the date is taken from the
    instant's seconds since the epoch, so the session time zone never matters.
    Text in any other shape, or with impossible fields, gives NULL.
    """
    c = _col(c)
    local = F.regexp_extract(c, ISO_INSTANT_PATTERN, 1)
    offset = F.regexp_extract(c, ISO_INSTANT_PATTERN, 3)
    text = F.concat(local, F.when(offset == "", F.lit("Z")).otherwise(offset))
    instant = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    day_number = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.date_from_unix_date(day_number))


def parse_trending_day(c: Column | str) -> Column:
    """Trending day from ``yy.dd.MM`` text (year 2000 + yy); other shapes and
    impossible dates give NULL."""
    c = _col(c)
    return F.when(
        c.rlike(TRENDING_DAY_PATTERN),
        F.try_to_date(F.concat(F.lit("20"), c), "yyyy.dd.MM"),
    )


def calendar_key(c: Column | str) -> Column:
    """A date as the integer yyyyMMdd, e.g. 2017-11-13 gives 20171113."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


# One field of a CSV record that ends with a comma: leading spaces, then a quoted
# section with doubled quotes, or text up to the comma.
_CSV_FIELD = r' *+((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_CSV_QUOTED = r'^"((?:[^"]++|"")*+)"'


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, however many: quotes removed, an empty
    unquoted field as NULL."""

    def value(field: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(field, _CSV_QUOTED, 1), '""', '"')
        return F.when(field.startswith('"'), inner).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CSV_FIELD), 1), value)
