"""Dashboard reports over the per-minute traffic table.

They read the table the traffic pipeline lands (or compute it from passages).
"Today" is the latest day in the data; no report reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.time import day_label, day_start
from kerbside.operators.latest import same_weekday_days
from kerbside.operators.steps import split_window
from kerbside.plans import recipes, traffic, workflow
from kerbside.session import use_utc
from kerbside.sources import messages
from kerbside.sources.tables import read_table


def per_minute_rows(minutes: DataFrame) -> DataFrame:
    """Per-minute traffic rows, whether computed (``window_start``) or read from the landed table (``__time``)."""
    if "__time" in minutes.columns and "window_start" not in minutes.columns:
        return minutes.withColumnRenamed("__time", "window_start")
    return minutes


def speed_count_series_from(minutes: DataFrame) -> DataFrame:
    """The dashboard's per-minute speed and count series from per-minute traffic rows or the landed table."""
    minutes = per_minute_rows(minutes)
    return minutes.select(F.col("window_start").alias("time"), "class_name", "direction_name", "site_id",
                          "avg_speed", "count_vol")


def speed_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute speed and count series, every row, no date filter."""
    return speed_count_series_from(traffic.vehicle_traffic_per_minute(spark, folder))


def daily_speed(minutes: DataFrame, keys: list[str]) -> DataFrame:
    """Vehicle-weighted mean speed and vehicles per UTC day and ``keys``: ``dt, ..., avg_speed, cnt``."""
    timed = F.col("avg_speed").isNotNull()
    return per_minute_rows(minutes).groupBy(day_start("window_start").alias("dt"), *keys).agg(
        F.try_divide(F.sum(F.when(timed, F.col("avg_speed") * F.col("count_vol"))),
                     F.sum(F.when(timed, F.col("count_vol")))).alias("avg_speed"),
        F.sum("count_vol").alias("cnt"))


def same_weekday_speed_from(minutes: DataFrame) -> DataFrame:
    """Daily vehicle-weighted mean speed and count on days sharing the latest day's weekday."""
    kept = same_weekday_days(daily_speed(minutes, []), "dt")
    return kept.select("dt", day_label("dt").alias("dt_str"), "avg_speed", "cnt")


def same_weekday_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Same-weekday daily speed and count over the whole traffic table."""
    return same_weekday_speed_from(traffic.vehicle_traffic_per_minute(spark, folder))


def same_weekday_speed_per_site_from(minutes: DataFrame) -> DataFrame:
    """As :func:`same_weekday_speed_from`, per site and its own latest day."""
    kept = same_weekday_days(daily_speed(minutes, ["site_id"]), "dt", ["site_id"])
    return kept.select("dt", day_label("dt").alias("dt_str"), "site_id", "avg_speed", "cnt")


def same_weekday_speed_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Same-weekday daily speed and count per site."""
    return same_weekday_speed_per_site_from(traffic.vehicle_traffic_per_minute(spark, folder))


def traffic_messages(passages: DataFrame) -> DataFrame:
    """Per-minute traffic rows as outgoing JSON messages, ``window`` nested and nulls left out."""
    doc = recipes.vehicle_traffic()
    return messages.to_messages(workflow.apply_steps(passages, workflow.ordered_steps(doc)))


def rows_to_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute traffic rows encoded as outgoing messages."""
    use_utc(spark)
    return traffic_messages(read_table(spark, folder, "passages"))


def traffic_from_messages(log: DataFrame) -> DataFrame:
    """Per-minute traffic rows read back from their JSON messages."""
    fields = [("window", "struct<start:timestamp,end:timestamp>"), ("site_id", "string"),
              ("direction_name", "string"), ("class_name", "string"), ("avg_speed", "double"),
              ("count_vol", "bigint")]
    return split_window(messages.decode_json(log, fields, nan_text=True))
