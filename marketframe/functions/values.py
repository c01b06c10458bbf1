"""Column functions that read text fields as typed values.

Landing files carry numbers and dates as text.  These helpers tell blank
fields (missing values) from malformed ones (rejects) and convert the rest,
all as built-in expressions that stay inside whole-stage code generation.
Plain casts raise under ANSI mode, so conversions only run on text that
has already matched its pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# A date at the start of a text: yyyy-MM-dd.
LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_blank(c: Column) -> Column:
    """True for null, empty or all-space text."""
    return c.isNull() | (F.trim(c) == "")


def is_bad_decimal(c: Column) -> Column:
    """True for non-blank text that is not a plain decimal number."""
    return ~is_blank(c) & ~F.trim(c).rlike(PLAIN_DECIMAL)


def is_bad_integer(c: Column) -> Column:
    """True for non-blank text that is not a plain integer."""
    return ~is_blank(c) & ~F.trim(c).rlike(PLAIN_INTEGER)


def to_double(c: Column) -> Column:
    """The number in a plain decimal text; null when blank or malformed."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def to_long(c: Column) -> Column:
    """The number in a plain integer text; null when blank or malformed."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def leading_date(c: Column) -> Column:
    """The calendar date in the first ten characters, null unless valid.

    The text is never parsed as a timestamp, so an offset such as
    ``+05:30`` cannot shift the date in any session time zone.
    """
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(LEADING_DATE), head.try_cast("date"))


def as_date(value) -> dt.date:
    """A date given as such or as ``yyyy-MM-dd``."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
