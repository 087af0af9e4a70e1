"""Joins of two large tables on a range: points that lie in intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str, width: int) -> DataFrame:
    """Each row of ``points`` with each interval of the same ``keys`` that holds its time (``start`` included, ``end`` not).

    Time is cut into bins of ``width`` seconds.  An interval goes to every bin
    that it touches and a point to the one it lies in, so the tables meet by an
    ordinary join on keys and bin.  Choose a width near the usual interval: a
    much longer interval is copied once for each bin.
    """

    def bin_of(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / width)

    last = bin_of(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    binned = intervals.filter(F.col(start) < F.col(end)).withColumn("_bin", F.explode(F.sequence(bin_of(F.col(start)), last)))
    joined = points.withColumn("_bin", bin_of(F.col(at))).join(binned, [*keys, "_bin"])
    return joined.filter((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_bin")
