"""Scalar column functions: name cleaning, time parsing and integer coercion.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls Python per row. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a message's ``datetime`` field: month first.
MESSAGE_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"
_MESSAGE_TIME_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_component_name(c: Column | str) -> Column:
    """Lower-case; each space and hyphen becomes an underscore.

    Nothing is trimmed and runs are not merged: ``' a  b'`` gives ``'_a__b'``.
    """
    return F.lower(F.translate(_col(c), " -", "__"))


def clean_person_name(c: Column | str) -> Column:
    """Return a requester as lower-case ``first.last``.

    With a comma, the text after the first comma minus its first character, a dot,
    then the text before the comma (``'Park, Ada'`` -> ``'ada.park'``, and
    ``'Park,Ada'`` -> ``'da.park'``). Without one, each space becomes a dot. Then
    lower-case by Unicode rules. Nothing is trimmed.
    """
    s = _col(c)
    comma = F.instr(s, ",")
    swapped = F.concat(
        F.substr(s, comma + F.lit(2)),
        F.lit("."),
        F.substr(s, F.lit(1), comma - F.lit(1)),
    )
    return F.lower(F.when(comma > 0, swapped).otherwise(F.translate(s, " ", ".")))


def parse_event_time(c: Column | str) -> Column:
    """Parse month-first ``MM-dd-yyyy HH:mm:ss`` text into a zone-less timestamp.

    Text of another shape, or naming a day that does not exist (month 13,
    30 February), gives null; callers that must refuse such rows test for it.
    """
    s = _col(c)
    # Text of this shape has each number at a fixed place.
    month, day, year, hour, minute, second = [
        F.substr(s, F.lit(start), F.lit(length)).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))]
    well_formed = s.rlike(_MESSAGE_TIME_PATTERN)
    return F.when(
        well_formed,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def coerce_integer(c: Column | str) -> Column:
    """Round a staged double to the nearest integer (half to even); NaN becomes null."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None)).otherwise(F.rint(x)).cast("int")


def fits_int32(c: Column | str) -> Column:
    """True when a bigint value fits a 32-bit integer column (null fits)."""
    x = _col(c)
    return x.isNull() | x.between(-(2 ** 31), 2 ** 31 - 1)


def trimmed_length(c: Column | str) -> Column:
    """Character count after removing trailing spaces only."""
    return F.char_length(F.rtrim(_col(c)))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(3_600_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(86_400_000_000.0)
