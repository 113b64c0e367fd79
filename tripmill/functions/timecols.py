"""Time expressions over wall-clock ``timestamp_ntz`` columns.

Everything here is time-zone independent: a wall-clock time is read as UTC, so
results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MONTH_PATTERN = r"(\d{4}-\d{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'yyyy-MM-dd HH:mm:ss'."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def year_start(year: int) -> Column:
    return ntz_literal(f"{year:04d}-01-01 00:00:00")


def pickup_year(ts: str | Column) -> Column:
    """Calendar year of a wall-clock time."""
    return F.year(_col(ts)).cast("int")


def pickup_month(ts: str | Column) -> Column:
    """Calendar month, 1 to 12, of a wall-clock time."""
    return F.month(_col(ts)).cast("int")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00, wall clock read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, the fraction dropped toward the past.

    ``unix_timestamp`` truncates toward zero, which is wrong before 1970, so
    the floor is taken in exact integer arithmetic instead.
    """
    micros = epoch_micros(ts)
    floored = micros - F.pmod(micros, F.lit(_MICROS))
    return (floored / F.lit(_MICROS)).cast("bigint")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Difference of whole epoch seconds divided by 60, unrounded, as a double."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)


def month_of_path(path: str | Column) -> Column:
    """The YYYY-MM in a ``yellow_tripdata_YYYY-MM.<ext>`` file name; NULL if absent."""
    m = F.regexp_extract(_col(path), r"yellow_tripdata_" + MONTH_PATTERN + r"\.[A-Za-z]+$", 1)
    return F.when(m != "", m)


def month_start(month: str | Column) -> Column:
    """First instant of a 'YYYY-MM' month as ``timestamp_ntz``."""
    m = F.lit(month) if isinstance(month, str) else month
    return F.to_date(F.concat(m, F.lit("-01"))).cast("timestamp_ntz")


def next_month_start(month: str | Column) -> Column:
    """First instant of the month after a 'YYYY-MM' month."""
    m = F.lit(month) if isinstance(month, str) else month
    return F.add_months(F.to_date(F.concat(m, F.lit("-01"))), 1).cast("timestamp_ntz")


def in_month(ts: str | Column, month: str | Column) -> Column:
    """True when a time lies in the half-open month; NULL time gives NULL."""
    t = _col(ts)
    return (t >= month_start(month)) & (t < next_month_start(month))
