"""Wall-clock time arithmetic that no session time zone can shift.

Exchange times are wall-clock values (``TIMESTAMP_NTZ``).  Spark's
``date_trunc`` and event-time operators work on instants and would pass
through the session time zone, so these helpers work on microseconds
since a wall-clock epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
UNIT_MICROS = {"second": 1_000_000, "minute": MINUTE_MICROS, "hour": 60 * MINUTE_MICROS,
               "day": 24 * 60 * MINUTE_MICROS}


def wall_epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def wall_micros(c: Column) -> Column:
    """Microseconds from the wall-clock epoch, read off the clock's fields so that no time zone takes part."""
    seconds = (F.unix_date(c.cast("date")).cast("long") * 24 + F.hour(c)) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def from_wall_micros(micros: Column) -> Column:
    """The wall-clock time ``micros`` after the wall-clock epoch."""
    return F.timestamp_add("MICROSECOND", micros, wall_epoch())


def truncate_wall(c: Column, unit: str) -> Column:
    """A wall-clock time truncated to ``second``, ``minute``, ``hour`` or ``day``."""
    step = UNIT_MICROS[unit]
    micros = wall_micros(c)
    return from_wall_micros(micros - F.pmod(micros, F.lit(step)))


def interval_start(c: Column, minutes: Column) -> Column:
    """The start of the interval of ``minutes`` that a wall-clock time lies in, counted anew from each midnight."""
    micros = wall_micros(c)
    into_day = F.pmod(micros, F.lit(UNIT_MICROS["day"]))
    return from_wall_micros(micros - into_day % (minutes.cast("long") * MINUTE_MICROS))


def wall_to_instant(c: Column) -> Column:
    """A wall-clock time as the instant with the same reading in UTC."""
    return F.timestamp_micros(wall_micros(c))


def instant_to_wall(c: Column) -> Column:
    """The inverse of :func:`wall_to_instant`."""
    return from_wall_micros(F.unix_micros(c))


def event_order(time_col: Column, id_col: Column) -> Column:
    """``(time, id)`` as one exact ``decimal(38,0)`` that sorts the same way.

    The key is ``micros * 2^64 + (id + 2^63)``: the id shifted into
    ``[0, 2^64)`` can never reach the next microsecond, and the value fits
    38 digits for any date.  A single decimal ordering lets ``min_by`` and
    ``max_by`` run as hash aggregates, which a struct ordering does not.
    """
    shift = F.expr("CAST(18446744073709551616 AS DECIMAL(20,0))")
    offset = F.expr("CAST(9223372036854775808 AS DECIMAL(20,0))")
    micros = wall_micros(time_col).cast("decimal(20,0)")
    return (micros * shift + (id_col.cast("decimal(20,0)") + offset)).cast("decimal(38,0)")
