"""Results that stay current while messages arrive: SQL over a live view, the congestion map, replays of a topic.

Each function returns a ``DataStreamWriter`` (not yet started) that keeps a
table of :mod:`kerbside.streaming.versioned`, and has a reader for that table.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle

from kerbside.functions.bands import congestion_colour
from kerbside.functions.sites import UNCLASSIFIED
from kerbside.functions.time import parse_utc_time
from kerbside.operators.lookup import lookup_join
from kerbside.operators.steps import query_view, split_window, window_aggregate
from kerbside.plans import feeds
from kerbside.plans.traffic import classified_passages
from kerbside.session import materialize, use_utc
from kerbside.sources import messages, topics
from kerbside.sources.schemas import PASSAGE_FIELDS
from kerbside.streaming import versioned


# ------------------------------------------------------------ SQL over a stream

def keep_query_current(rows: DataFrame, view: str, statement: str, keys: list[str], table_folder: str, checkpoint: str) -> DataStreamWriter:
    """Run an aggregating SQL ``statement`` over the stream ``rows``, named ``view``, and keep its changing groups in a table.

    ``keys`` are the result's group columns.  Spark holds one state row per
    group for the life of the query, so no row is too late to count.
    """
    groups = query_view(rows, view, statement)
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in groups.schema.fields]
    versioned.create(rows.sparkSession.range(0).select(*columns, F.lit(0).cast("long").alias("_batch")), table_folder)

    def update(batch: DataFrame, number: int) -> None:
        versioned.add_part(batch.withColumn("_batch", F.lit(number).cast("long")), table_folder, number, versioned.newest_per_key(keys))

    return groups.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)


def current_groups(spark: SparkSession, table_folder: str, keys: list[str]) -> DataFrame:
    """The latest row of each group that ``keep_query_current`` has written."""
    return versioned.read(spark, table_folder, versioned.newest_per_key(keys)).drop("_batch")


# ------------------------------------------------------------- congestion map

ROUTE_ROW = "route string, datetime timestamp, readings array<int>, p60 int, p80 int"


class RouteReadings(StatefulProcessor):
    """Keeps, per route, how often each positive journey time was read and the readings from its latest positive one on.

    A route's state is bounded by its distinct journey times (under 86,400)
    and the readings without a journey time since its latest one.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("readings", "state string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        times, latest, recent = Counter(), None, Counter()
        if self.state.exists():
            kept = json.loads(self.state.get()[0])
            times, latest = Counter(dict(kept["times"])), kept["latest"]
            recent = Counter({(at, seconds): count for at, seconds, count in kept["recent"]})
        for batch in rows:
            for at, seconds in zip(batch["at"], batch["seconds"]):
                at, seconds = None if pd.isna(at) else int(at), None if pd.isna(seconds) else int(seconds)
                if seconds and seconds > 0:
                    times[seconds] += 1
                    if at is not None:
                        latest = at if latest is None else max(latest, at)
                if at is not None:
                    recent[at, seconds] += 1
        recent = Counter({(at, seconds): count for (at, seconds), count in recent.items() if latest is None or at >= latest})
        self.state.update((json.dumps({"times": list(times.items()), "latest": latest,
                                       "recent": [(*reading, count) for reading, count in recent.items()]}),))
        if latest is not None:
            now = [seconds for (at, seconds), count in recent.items() if at == latest for _ in range(count)]
            yield pd.DataFrame({"route": [key[0]], "datetime": [pd.Timestamp(latest, unit="us")], "readings": [now],
                                "p60": [percentile(times, 60)], "p80": [percentile(times, 80)]})

    def close(self) -> None:
        pass


def percentile(times: Counter, percent: int) -> int:
    """The smallest value that at least ``percent`` in a hundred of the counted values do not exceed."""
    total, seen = sum(times.values()), 0
    for value in sorted(times):
        seen += times[value]
        if seen * 100 >= total * percent:
            return value
    raise ValueError("no values")


def live_congestion(timed: DataFrame, table_folder: str, checkpoint: str) -> DataStreamWriter:
    """Keep every route's latest reading and percentiles current from a stream of timed readings (``route, datetime, jt_secs``).

    The session must keep state in RocksDB (see :func:`kerbside.session.build_session`).
    """
    readings = timed.select("route", F.unix_micros("datetime").alias("at"), F.col("jt_secs").alias("seconds"))
    routes = readings.groupBy("route").transformWithStateInPandas(RouteReadings(), ROUTE_ROW, outputMode="Update", timeMode="None")
    versioned.create(timed.sparkSession.createDataFrame([], ROUTE_ROW + ", _batch long"), table_folder)

    def update(batch: DataFrame, number: int) -> None:
        versioned.add_part(batch.withColumn("_batch", F.lit(number).cast("long")), table_folder, number, versioned.newest_per_key(["route"]))

    return routes.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)


def congestion_map(spark: SparkSession, table_folder: str, paths: DataFrame) -> DataFrame:
    """The map as of the last micro-batch: ``route, datetime, jt_secs, color, coord``, for routes with a path."""
    routes = versioned.read(spark, table_folder, versioned.newest_per_key(["route"]))
    latest = routes.select("route", "datetime", F.explode("readings").alias("jt_secs"), "p60", "p80")
    coloured = latest.withColumn("color", congestion_colour(F.col("jt_secs"), F.col("p60"), F.col("p80")))
    return lookup_join(coloured, paths.select("routename", "coord"), "route = routename", "inner").select("route", "datetime", "jt_secs", "color", "coord")


# -------------------------------------------------------------------- replays

MINUTE_KEYS = ["window_start", "window_end", "site_id", "direction_name", "class_name"]


def merge_minutes(minutes: DataFrame) -> DataFrame:
    """Per-minute sums of several micro-batches as one row per minute, site, direction and class."""
    return minutes.groupBy(*MINUTE_KEYS).agg(*[F.sum(name).alias(name) for name in ("speed_sum", "speeds", "count_vol")])


def minute_sums(passages: DataFrame) -> DataFrame:
    """Passages summed per minute, site, direction and class, so that later ones can still be added."""
    minutes = split_window(window_aggregate(classified_passages(passages), "ts", "1 minute", MINUTE_KEYS[2:], [
        F.sum(F.col("speed").cast("double")).alias("speed_sum"), F.count("speed").alias("speeds"), F.count(F.lit(1)).alias("count_vol")]))
    return minutes.select(*MINUTE_KEYS, "speed_sum", "speeds", "count_vol")


def replay_traffic(spark: SparkSession, log_folder: str, start: str | dict, table_folder: str, checkpoint: str,
                   name_filter: str | None = None, topic: str = feeds.LIVE_TOPIC, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Build per-minute traffic anew from the live topic, read from ``start`` on.

    ``start`` is ``"earliest"``, ``"latest"``, a moment or offsets per partition (see
    :func:`kerbside.sources.topics.start_positions`).  It counts for the first run of
    ``checkpoint`` only; a later one goes on where that ended.  Minutes stay
    open, so late passages count too.
    """
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, topic, name_filter=name_filter, stream=True, max_files_per_trigger=max_files_per_trigger)
    if start != "earliest":
        whole = topics.read_message_log(spark, log_folder, topic, name_filter=name_filter)
        log = topics.from_positions(log, topics.remembered_positions(spark, whole, start, checkpoint))

    def update(batch: DataFrame, number: int) -> None:
        versioned.add_part(minute_sums(feeds.decode_passages(batch, topic)), table_folder, number, merge_minutes)

    versioned.create(minute_sums(feeds.decode_passages(topics.no_messages(spark), topic)), table_folder)
    return log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)


def replayed_minutes(spark: SparkSession, table_folder: str, since: str | None = None) -> DataFrame:
    """The per-minute traffic rows of a replay; ``since`` leaves out windows that began before that moment (UTC)."""
    minutes = versioned.read(spark, table_folder, merge_minutes)
    if since:
        minutes = minutes.filter(F.col("window_start") >= F.lit(since).cast("timestamp"))
    return minutes.select(*MINUTE_KEYS, F.try_divide("speed_sum", "speeds").alias("avg_speed"), "count_vol")


# ------------------------------------------------------------- late messages

def _greatest(maxima: DataFrame) -> DataFrame:
    return maxima.groupBy("trigger").agg(F.max("latest").alias("latest"))


def set_aside_late(spark: SparkSession, log_folder: str, table_folder: str, checkpoint: str, name_filter: str | None = None,
                   topic: str = feeds.LIVE_TOPIC, every: str = "1 hour", delay: str = "1 second") -> DataStreamWriter:
    """Keep the passages that a per-minute job triggered ``every`` so often would drop as late in a table of their own.

    A trigger reads what arrived before it.  A passage is late when its minute
    ends no later than the greatest time read by earlier triggers, less
    ``delay``.  That time is kept per trigger, so late rows are found across
    micro-batches, which need not match the triggers.
    """
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, topic, name_filter=name_filter, stream=True)
    maxima, late = f"{table_folder}/triggers", f"{table_folder}/late"

    def classified(batch: DataFrame) -> DataFrame:
        fields = [field for field in PASSAGE_FIELDS if field[0] in ("date", "class_name")]
        rows = messages.decode_json(batch, fields, keep=["kafka_partition", "msg_offset", "broker_ts", "msg_value"])
        read_at = F.window("broker_ts", every)["end"].alias("trigger")
        minute = F.window("ts", "1 minute")
        kept = rows.filter(F.col("class_name") != UNCLASSIFIED).withColumn("ts", parse_utc_time("date")).filter("ts IS NOT NULL")
        return kept.select("*", read_at).select("*", minute.alias("window")).select(
            "trigger", "ts", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "kafka_partition", "msg_offset", "msg_value")

    def update(batch: DataFrame, number: int) -> None:
        rows = materialize(classified(batch))
        versioned.add_part(rows.select("trigger", F.col("ts").alias("latest")), maxima, number, _greatest)
        earlier = Window.orderBy("trigger").rowsBetween(Window.unboundedPreceding, -1)  # one row for each trigger
        watermarks = versioned.read(spark, maxima, _greatest, upto=number).select(
            "trigger", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        versioned.add_part(rows.join(watermarks, "trigger").filter("window_end <= watermark"), late, number, versioned.every_row)

    empty = classified(topics.no_messages(spark))
    versioned.create(empty.select("trigger", F.col("ts").alias("latest")), maxima)
    versioned.create(empty.withColumn("watermark", F.col("trigger")), late)
    return log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)


def late_passages(spark: SparkSession, table_folder: str) -> DataFrame:
    """The messages set aside, each with its minute and the watermark that it missed."""
    return versioned.read(spark, f"{table_folder}/late", versioned.every_row)
