"""Congestion colours and speed bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Map colours for journey times: below the 60th percentile, below the 80th, otherwise
GREEN, ORANGE, RED = "#42f542", "#fcb43f", "#ff1f1f"

# Speed bands in mph: label, lower bound (inclusive), upper bound (exclusive; None is open)
SPEED_BANDS = [
    ("0-20", 0.0, 20.0),
    ("20-30", 20.0, 30.0),
    ("30-40", 30.0, 40.0),
    ("40-50", 40.0, 50.0),
    ("50-60", 50.0, 60.0),
    ("60+", 60.0, None),
]


def congestion_colour(value: Column, p60: Column, p80: Column) -> Column:
    """Green below p60, orange below p80, red otherwise (strict comparisons; null is red)."""
    return F.when(value < p60, F.lit(GREEN)).when(value < p80, F.lit(ORANGE)).otherwise(F.lit(RED))


def speed_bands(spark: SparkSession) -> DataFrame:
    """The speed band range table: ``band string, lo double, hi double`` (hi null = open)."""
    return spark.createDataFrame(SPEED_BANDS, "band string, lo double, hi double")
