"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import join_spread, spans_for, stored


def _point_to_least(links: DataFrame, larger: bool, spans: int) -> DataFrame:
    """Link neighbours to the least node around: of every node its larger neighbours, or its smaller ones and itself."""
    both = links if not larger else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = join_spread(both, least, ["a"], "b", spans)
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node of ``links`` (``a``, ``b``) but the least ones.

    Alternates two steps that link neighbours to the least node around (large
    star and small star), until every node is linked to its component's least
    node alone.  The neighbours of one node are dealt to many tasks.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), job)
    state = None
    while True:
        new = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if new == state or new[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, spans = new, spans_for(new[0])
        links = stored(_point_to_least(_point_to_least(links, True, spans), False, spans), job)
