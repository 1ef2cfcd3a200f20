"""Time expressions: strict parsing of exported time texts and zone-free day arithmetic.

Every expression here is a built-in Spark ``Column`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time text is valid when, after trimming white space, it reads
# ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, or the same with ``T``
# in place of the space, and names a real calendar date and time.
# White space trimmed from both ends of a time text before it is checked.
WHITE_SPACE = " \t\n\r\f\u000b"
TIME_SHAPE = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$"

MICROS_PER_DAY = 86_400_000_000.0


def parse_time_text(text: Column) -> Column:
    """Parse an exported time text into ``timestamp_ntz``; anything not valid becomes null.

    A bare cast is lenient (it accepts ``2025-1-7`` or a trailing zone), so the shape is checked first;
    the cast then rejects impossible dates (Feb 30). Hardly any text has white space around it, so only
    texts that are not valid as they stand are trimmed and looked at again.
    """
    def parsed(t: Column) -> Column:
        return F.when(t.rlike(TIME_SHAPE), t.try_cast("timestamp_ntz"))

    return F.coalesce(parsed(text), parsed(F.trim(text, F.lit(WHITE_SPACE))))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), as bigint.

    Subtracting two zone-less timestamps gives a day-time interval, which casts exactly to
    seconds with six decimals; no session time zone takes part.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``: elapsed microseconds / 86,400,000,000."""
    return elapsed_micros(start, end).cast("double") / F.lit(MICROS_PER_DAY)


def whole_days_between(start: Column, end: Column) -> Column:
    """Floor of the fractional days, as int (-12 hours gives -1)."""
    return F.floor(days_between(start, end)).cast("int")


def trial_day_int(days_into_trial: Column) -> Column:
    """Whole trial day with pre-trial events clamped to day 0; an unknown time stays null."""
    return F.when(
        days_into_trial.isNotNull(), F.floor(F.greatest(days_into_trial, F.lit(0.0)))
    ).cast("int")


def month_text(ts: Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month, kept zone-less."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")
