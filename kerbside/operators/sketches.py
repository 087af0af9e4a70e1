"""Stored quantile summaries that merge: one sketch per group answers any union of groups later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size; ranks are off by about 0.35% of the merged values at most times
SKETCH_SIZE = 800


def summarise(df: DataFrame, keys: list[str], value_col: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per group: ``keys``, ``readings``, ``total`` and a ``sketch`` of a whole-number column (nulls left out)."""
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(value_col).alias("total"),
        F.kll_sketch_agg_bigint(F.col(value_col).cast("long"), size).alias("sketch"))


def percentiles_of(summaries: DataFrame, keys: list[str], percents: list[int], mean_name: str = "mean") -> DataFrame:
    """Merge stored summaries per ``keys``: ``readings``, their exact mean and a column ``p<N>`` for each percent."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("_total"), F.kll_merge_agg_bigint("sketch").alias("_sketch"))
    found = F.kll_sketch_get_quantile_bigint("_sketch", F.array(*[F.lit(n / 100) for n in percents]))
    return merged.withColumn("_found", found).select(
        *keys, "readings", (F.col("_total") / F.col("readings")).alias(mean_name),
        *[F.col("_found")[at].cast("int").alias(f"p{n}") for at, n in enumerate(percents)])
