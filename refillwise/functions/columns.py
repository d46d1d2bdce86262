"""Column builders shared by every scorer.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from refillwise.config import SCALE_EPSILON

# White space removed at both ends of free text: space, tab, new line,
# vertical tab, form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# The two accepted event-time layouts: yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm:ss.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A decimal number: optional sign, digits, optional fraction.
_DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"

_MICROS_PER_DAY = 86_400_000_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Text with white space removed at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col_or_name(c), _EDGE_SPACE, "")


def scaled(c: Column | str, lo: float, hi: float) -> Column:
    """Fixed-bound scaling ``(x - lo) / (hi - lo + eps)`` clipped to [0, 1].

    A null input stays null (an unguarded ``least(greatest(...))`` would turn
    it into 0).
    """
    x = col_or_name(c)
    ratio = (x - F.lit(lo)) / F.lit(hi - lo + SCALE_EPSILON)
    return F.when(x.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))


def scaled_or_zero(c: Column | str, lo: float, hi: float) -> Column:
    """As :func:`scaled`, but a null input scores 0."""
    return F.coalesce(scaled(c, lo, hi), F.lit(0.0))


def round2_even(c: Column | str) -> Column:
    """Round to two decimals the array way: ``rint(x * 100) / 100``.

    The product is a double, rounded half to even, then divided back. This is
    the rounding of the four behaviour scores and of model predictions.
    """
    return F.rint(col_or_name(c) * F.lit(100.0)) / F.lit(100.0)


def round2_exact(c: Column | str) -> Column:
    """Round to two decimals by the exact binary value, exact halves to even.

    ``format_number`` formats the exact value with half-even rounding; its
    thousands separators are removed before reading the text back. This is
    the rounding of the demographic and adherence scores.
    """
    text = F.regexp_replace(F.format_number(col_or_name(c), 2), ",", "")
    return F.when(col_or_name(c).isNotNull(), text.cast("double"))


def parse_event_time(c: Column | str) -> Column:
    """Lenient parse of an event time stamp into ``timestamp_ntz``.

    After stripping white space at both ends, the text must read
    ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` and name a real date
    and time (year 0001 or later, seconds below 60). Anything else is null.
    """
    t = strip_edges(c)
    year = F.substring(t, 1, 4).cast("int")
    second = F.substring(t, 18, 2).cast("int")
    valid_shape = t.rlike(_EVENT_TIME_SHAPE) & (year >= 1) & (second <= 59)
    made = F.try_make_timestamp_ntz(
        year,
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        second.cast("decimal(8,6)"),
    )
    return F.when(valid_shape, made)


def coerce_number(c: Column | str) -> Column:
    """Read a decimal number from text; unreadable text (``NaN``, ``n/a``) is null."""
    t = strip_edges(col_or_name(c).cast("string"))
    return F.when(t.rlike(_DECIMAL_SHAPE), t.cast("double"))


def as_of_literal(as_of: _dt.datetime | str | Column) -> Column:
    """A ``timestamp_ntz`` literal for the evaluation time (columns pass through)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column) -> Column:
    """Floor of the 24-hour periods from ``start`` to ``end`` (one hour late is -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_or_name(start), end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY))


def flag(predicate: Column) -> Column:
    """A 0/1 integer flag; a null predicate (missing text) counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def shortest_number_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double with at least one decimal (0.5, 1.0).

    Spark's double-to-string cast already prints the shortest form that reads
    back to the same value.
    """
    return col_or_name(c).cast("string")
