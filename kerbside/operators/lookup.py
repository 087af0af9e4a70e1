"""Joins against lookup tables.

Spark copies a lookup to every executor when its files are smaller than
``spark.sql.autoBroadcastJoinThreshold``.  That keeps the large side from
shuffling at all, which also makes a hot key harmless.  A larger lookup is
joined by a shuffle, where adaptive execution splits skewed partitions.  A
lookup derived from a large input is written first
(:func:`kerbside.session.materialize`), so that its size is known too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Column | list[str], how: str = "left_outer") -> DataFrame:
    """Join a table or stream (left) to a lookup (right).

    ``on`` is a SQL boolean expression (``"cosit = siteident"``, a range
    condition, ...), a Column, or a list of shared column names.  Both key
    columns survive an expression join; no match gives nulls in a left outer
    join; a repeated lookup key repeats the row.
    """
    return df.join(lookup, F.expr(on) if isinstance(on, str) else on, how)
