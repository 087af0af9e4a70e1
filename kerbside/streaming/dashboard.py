"""The dashboard's same-weekday reports, kept up to date from the feed topics.

New rows land in tables partitioned by day.  Only the days that a micro-batch
touches are summed again, from those days' files alone, and their results
replace the earlier ones.  The reports then read one row per day and name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbside.operators.latest import same_weekday_days
from kerbside.operators.steps import split_window, union_all, window_aggregate
from kerbside.plans import counts, feeds, journeys, reports
from kerbside.plans.traffic import classified_passages
from kerbside.session import use_utc
from kerbside.sources import messages, topics
from kerbside.sources.schemas import JOURNEY_FIELDS
from kerbside.streaming import versioned


@dataclass(frozen=True)
class Feed:
    """One feed of the dashboard: its rows from messages, the sums of a day, and the columns that name a day's rows."""

    name: str
    time: str
    rows: Callable[[DataFrame, DataFrame], DataFrame]
    daily: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


def _daily_speed(passages: DataFrame) -> DataFrame:
    minutes = window_aggregate(passages, "ts", "1 minute", ["site_id", "direction_name", "class_name"],
                               [F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("count_vol")])
    return reports.daily_speed(split_window(minutes), [])


FEEDS = [
    Feed("traffic", "ts", lambda log, sensors: classified_passages(feeds.decode_passages(log)), _daily_speed, ("dt",)),
    Feed("counts", "date", lambda log, sensors: counts.locate(counts.count_messages_normalised(log), sensors).select("date", "locname", "volume"),
         counts.daily_volume, ("dt", "locname")),
    Feed("journeys", "datetime", lambda log, sensors: journeys.time_journeys(
        messages.decode_json(log.filter(F.col("topic").isin(feeds.JOURNEY_TOPICS)), JOURNEY_FIELDS)).select("route", "datetime", "jt_secs"),
         journeys.daily_journeys, ("dt", "route")),
]


def _landing(feed: Feed, log: DataFrame, sensors: DataFrame) -> DataFrame:
    rows = feed.rows(log, sensors)
    return rows.filter(F.col(feed.time).isNotNull()).withColumn("day", F.date_format(feed.time, "yyyy-MM-dd"))


def keep_reports_current(spark: SparkSession, log_folder: str, sensors: DataFrame, table_folder: str, checkpoint: str, name_filter: str | None = None,
                         max_files_per_trigger: int | None = None, every: int = versioned.PARTS_PER_VERSION) -> DataStreamWriter:
    """Land passages, located counts and journeys by day and keep their daily sums current.

    Small files of landed days are merged once in ``every`` micro-batches.
    """
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, name_filter=name_filter, stream=True, max_files_per_trigger=max_files_per_trigger)
    for feed in FEEDS:
        landing = _landing(feed, topics.no_messages(spark), sensors)
        versioned.create(landing, f"{table_folder}/{feed.name}")
        versioned.create(feed.daily(landing).withColumn("_batch", F.lit(0).cast("long")), f"{table_folder}/{feed.name}_daily")

    def update(batch: DataFrame, number: int) -> None:
        for feed in FEEDS:
            landed, daily = f"{table_folder}/{feed.name}", f"{table_folder}/{feed.name}_daily"
            versioned.add_part(_landing(feed, batch, sensors), landed, number, versioned.every_row, day="day", every=every)
            changed = touched_days(spark, landed, number)
            rows = versioned.read(spark, landed, versioned.every_row, upto=number).filter(F.col("day").isin(changed))
            versioned.add_part(feed.daily(rows.drop("day")).withColumn("_batch", F.lit(number).cast("long")), daily, number,
                               versioned.newest_per_key(list(feed.keys)), every=every)

    return log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)


def touched_days(spark: SparkSession, landed: str, number: int) -> list[str]:
    """The days that part ``number`` of a landed table has rows of; their number is bounded by the calendar."""
    return [r["day"] for r in versioned.part(spark, landed, number).select("day").distinct().collect()]


def current_reports(spark: SparkSession, table_folder: str) -> DataFrame:
    """All four reports as ``report, dt, name, value``, from the daily sums alone."""
    speed, volume, journey = (
        versioned.read(spark, f"{table_folder}/{feed.name}_daily", versioned.newest_per_key(list(feed.keys))) for feed in FEEDS)
    nobody = F.lit(None).cast("string")
    days = same_weekday_days(speed, "dt")
    parts = [
        ("speed", days, nobody, "avg_speed"), ("count", days, nobody, "cnt"),
        ("volume", same_weekday_days(volume, "dt", ["locname"]), F.col("locname"), "sum_vol"),
        ("journey", same_weekday_days(journey, "dt", ["route"], keep=F.col("positive") > 0), F.col("route"), "avg_jt_secs"),
    ]
    return union_all([rows.select(F.lit(report).alias("report"), "dt", name.alias("name"), F.col(value).cast("double").alias("value"))
                      for report, rows, name, value in parts])
