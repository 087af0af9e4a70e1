"""Time text, day and duration rules.

Feed times are local clock text with no zone.  The accepted shape is
``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm``,
``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally ending in ``Z``.  It is read
as UTC; any other or impossible text (day-first dates, ``n/a``, hour 24, 30
February) gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns are SQL text; \\z ends them at the very end, where $ would also match before a last line feed.
# yyyy-MM-dd [(space|T) HH:mm [:ss[.fraction]]] [Z]; groups 1 date, 3 HH:mm, 4 :ss.fraction
TIME_TEXT_PATTERN = "^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}([.][0-9]+)?)?)?Z?\\\\z"

# HH:mm or HH:mm:ss, two digits each; groups 1 hours, 2 minutes, 4 seconds
CLOCK_TEXT_PATTERN = "^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\\\\z"



def parse_utc_time_sql(col: str) -> str:
    """SQL text reading time text in ``col`` as a UTC timestamp (null if unreadable).

    The pattern check fixes the text's shape, so the text is rebuilt as
    ``yyyy-MM-ddTHH:mm:ss[.f]Z`` with plain substrings (no regex extraction)
    before the cast; the explicit ``Z`` makes the result independent of the
    session time zone.
    """
    p = TIME_TEXT_PATTERN
    n = f"(length({col}) - CASE WHEN endswith({col}, 'Z') THEN 1 ELSE 0 END)"
    clock = (f"CASE {n} WHEN 10 THEN '00:00:00' WHEN 16 THEN concat(substr({col}, 12, 5), ':00') "
             f"ELSE substr({col}, 12, {n} - 11) END")
    return (f"CASE WHEN {col} RLIKE '{p}' THEN "
            f"try_cast(concat(substr({col}, 1, 10), 'T', {clock}, 'Z') AS TIMESTAMP) END")


def parse_utc_time(col: str) -> Column:
    """Column reading time text as a UTC timestamp; see :func:`parse_utc_time_sql`."""
    return F.expr(parse_utc_time_sql(col))


def clock_seconds_sql(col: str) -> str:
    """SQL text for a ``HH:mm[:ss]`` duration in whole seconds.

    Empty, null or unreadable text and durations of 24 hours or more give null;
    ``00:00:00`` gives 0.
    """
    p = CLOCK_TEXT_PATTERN
    h = f"CAST(regexp_extract({col}, '{p}', 1) AS INT)"
    m = f"CAST(regexp_extract({col}, '{p}', 2) AS INT)"
    s = f"coalesce(try_cast(nullif(regexp_extract({col}, '{p}', 4), '') AS INT), 0)"
    return (
        f"CASE WHEN {col} RLIKE '{p}' AND {h} < 24 AND {m} < 60 AND {s} < 60 "
        f"THEN CAST(3600 * {h} + 60 * {m} + {s} AS INT) END"
    )


def clock_seconds(col: str) -> Column:
    """Column for a ``HH:mm[:ss]`` duration in seconds; see :func:`clock_seconds_sql`."""
    return F.expr(clock_seconds_sql(col))


def day_start(ts: Column | str) -> Column:
    """Midnight (UTC) of a timestamp."""
    return F.date_trunc("day", F.col(ts) if isinstance(ts, str) else ts)


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(c) + F.lit(1)).cast("int")


def day_label(ts: Column | str) -> Column:
    """Day label such as ``2025-02-03 Mon``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd E")
