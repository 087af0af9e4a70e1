"""Streaming jobs run end to end over a folder of feed tables.

Each job runs its stream(s) with an availableNow trigger in a fresh folder
under the shared checkpoint folder, then returns what the sink holds.  A
production deployment calls the writers in :mod:`kerbside.streaming.pipelines`
with fixed checkpoint folders instead, so every run resumes the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import counts, feeds, journeys, reports
from kerbside.session import rocksdb_state, use_utc
from kerbside.sources import files, messages, topics
from kerbside.sources.schemas import JOURNEY_FIELDS, JOURNEY_HEADERS, NORMALISED_COUNT_FIELDS
from kerbside.sources.tables import read_table
from kerbside.streaming import dashboard, live, pipelines
from kerbside.streaming.runs import new_job_folders, run_until_caught_up

FEED_LOG = "feed_messages.parquet"

# Columns of the enriched journey messages and of located count messages, as decoded downstream
ENRICHED_JOURNEY_FIELDS = [("jt", "string"), ("route", "string"), ("datetime", "timestamp"),
                           ("jt_secs", "int"), ("coord", "string")]
LOCATED_COUNT_FIELDS = NORMALISED_COUNT_FIELDS + [("locname", "string"), ("lat", "string"), ("lon", "string")]
TRAFFIC_MESSAGE_FIELDS = [("window", "struct<start:timestamp,end:timestamp>"), ("site_id", "string"),
                          ("direction_name", "string"), ("class_name", "string"), ("avg_speed", "double"),
                          ("count_vol", "bigint")]
TRAFFIC_TABLE_SCHEMA = ("__time timestamp, window_end timestamp, site_id string, direction_name string, "
                        "class_name string, avg_speed double, count_vol bigint, day string")


def topic_relay(spark: SparkSession, folder: str, source_topic: str = feeds.LIVE_TOPIC) -> DataFrame:
    """Copy one topic of the feed log to a new topic; returns the copied messages."""
    f = new_job_folders(spark, "topic_relay")
    run_until_caught_up(pipelines.relay(spark, folder, source_topic, f.topic("relay"), source_topic + ".copy",
                                        f.checkpoint("relay"), name_filter=FEED_LOG))
    return pipelines.read_topic(spark, f.topic("relay")).select("msg_key", "msg_value")


def vehicle_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute traffic workflow as a stream over the live topic; returns the emitted windows."""
    use_utc(spark)
    f = new_job_folders(spark, "vehicle_traffic_stream")
    run_until_caught_up(pipelines.vehicle_traffic(spark, folder, f.topic("traffic"), f.checkpoint("traffic"),
                                                  name_filter=FEED_LOG))
    return reports.traffic_from_messages(pipelines.read_topic(spark, f.topic("traffic")))


def sliding_class_speed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding class speeds as a stream with a 10-minute watermark; returns the emitted windows."""
    use_utc(spark)
    f = new_job_folders(spark, "sliding_class_speed_stream")
    run_until_caught_up(pipelines.sliding_class_speed(spark, folder, f.table("sliding"), f.checkpoint("sliding"),
                                                      name_filter=FEED_LOG))
    return spark.read.parquet(f.table("sliding"))


def journey_stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The four journey topics as one resumable stream, enriched; returns the enriched messages' rows."""
    use_utc(spark)
    f = new_job_folders(spark, "journey_stream_enrich")
    paths = read_table(spark, folder, "route_paths")
    run_until_caught_up(pipelines.journey_enrichment(spark, folder, paths, f.topic("journeys"),
                                                     f.checkpoint("journeys"), name_filter=FEED_LOG))
    return messages.decode_json(pipelines.read_topic(spark, f.topic("journeys")), ENRICHED_JOURNEY_FIELDS)


def counts_chain_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise both count feeds into an intermediate topic, then locate them in a second stream."""
    use_utc(spark)
    f = new_job_folders(spark, "counts_chain_stream")
    run_until_caught_up(pipelines.normalised_counts(
        spark, folder, f.topic("normalised"), f.checkpoint("normalise"),
        counter_filter="counter_counts.parquet", device_filter="device_counts.parquet"))
    sensors = read_table(spark, folder, "sensors")
    run_until_caught_up(pipelines.located_counts(spark, f.topic("normalised"), sensors, f.topic("located"),
                                                 f.checkpoint("locate")))
    return messages.decode_json(pipelines.read_topic(spark, f.topic("located")), LOCATED_COUNT_FIELDS, nan_text=True)


def passage_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every passage row to the live topic, nulls written out; returns the published messages."""
    f = new_job_folders(spark, "passage_feed_publish")
    run_until_caught_up(pipelines.publish_passages(spark, folder, f.topic("live"), f.checkpoint("publish"),
                                                   name_filter="passages.parquet"))
    return pipelines.read_topic(spark, f.topic("live")).select("msg_key", "msg_value")


def live_counts_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Bring both live count topics into a located table, then refresh both volume reports from that table alone.

    The latest-day report is written beside the table; the same-weekday report is returned.
    """
    f = new_job_folders(spark, "live_counts_dashboard")
    sensors = read_table(spark, folder, "sensors")
    run_until_caught_up(pipelines.normalised_count_topics(spark, folder, f.topic("normalised"), f.checkpoint("normalise"),
                                                          name_filter=FEED_LOG))
    run_until_caught_up(pipelines.located_counts(spark, f.topic("normalised"), sensors, f.topic("located"), f.checkpoint("locate")))
    run_until_caught_up(pipelines.land_reporting_table(spark, f.topic("located"), "counts.located", LOCATED_COUNT_FIELDS, "date",
                                                       f.table("located"), f.checkpoint("land")))
    landed = spark.read.parquet(f.table("located"))
    counts.latest_day_volume_from(landed).write.parquet(f.table("latest_day_volume"))
    return counts.same_weekday_volume_from(landed)


def journey_files_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Journey sheets as long text files, published to a journey topic and enriched; returns the enriched rows."""
    f = new_job_folders(spark, "journey_files_enrich")
    rows = journeys.journey_sheets_to_rows(spark, folder)
    files.write_headed_csv(rows.select([F.col(c).alias(h) for h, c in JOURNEY_HEADERS.items()]), f.files("journeys"))
    run_until_caught_up(pipelines.publish_feed_files(spark, f.files("journeys"), JOURNEY_HEADERS, JOURNEY_FIELDS, f.topic("readings"),
                                                     feeds.JOURNEY_TOPICS[0], f.checkpoint("publish")))
    run_until_caught_up(pipelines.journey_enrichment(spark, f.topic("readings"), read_table(spark, folder, "route_paths"),
                                                     f.topic("journeys"), f.checkpoint("enrich")))
    return messages.decode_json(pipelines.read_topic(spark, f.topic("journeys")), ENRICHED_JOURNEY_FIELDS)


def feed_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every feed message by its topic's declared fields; returns those set aside, with the reason."""
    f = new_job_folders(spark, "feed_message_quarantine")
    run_until_caught_up(pipelines.sort_out_messages(spark, folder, f.table("judged"), f.checkpoint("judge"), name_filter=FEED_LOG))
    return spark.read.parquet(f.table("judged")).filter("faulty = 'true'").select("topic", "kafka_partition", "msg_offset", "reason", "msg_value")


def count_corrections_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current count per site, lane and interval, kept from live messages that are re-sent and corrected."""
    f = new_job_folders(spark, "count_corrections_table")
    run_until_caught_up(pipelines.correct_counts(spark, folder, f.table("counts"), f.checkpoint("correct"), name_filter=FEED_LOG))
    return pipelines.current_counts(spark, f.table("counts"))


def route_congestion_live(spark: SparkSession, folder: str) -> DataFrame:
    """The congestion map kept current from the journey topics; returns it as it stands after all messages."""
    use_utc(spark)
    f = new_job_folders(spark, "route_congestion_live")
    log = topics.read_message_log(spark, folder, feeds.JOURNEY_TOPICS, name_filter=FEED_LOG, stream=True)
    timed = journeys.time_journeys(messages.decode_json(log, JOURNEY_FIELDS))
    with rocksdb_state(spark):
        run_until_caught_up(live.live_congestion(timed, f.table("routes"), f.checkpoint("routes")))
    return live.congestion_map(spark, f.table("routes"), read_table(spark, folder, "route_paths"))


# Mean speed per class and direction of vehicles with a known headway, over the live view
CLASS_SPEED_SQL = """
    SELECT upper(class_name) AS class_name_up, direction_name AS compass_bearing, avg(speed) AS avg_speed
    FROM live_passages WHERE headway >= 0 GROUP BY upper(class_name), direction_name"""


def live_class_speed_sql(spark: SparkSession, folder: str, statement: str = CLASS_SPEED_SQL,
                         keys: tuple[str, ...] = ("class_name_up", "compass_bearing")) -> DataFrame:
    """An SQL statement over the live passages, its groups kept in a table; returns the table after all messages."""
    use_utc(spark)
    f = new_job_folders(spark, "live_class_speed_sql")
    log = topics.read_message_log(spark, folder, feeds.LIVE_TOPIC, name_filter=FEED_LOG, stream=True)
    run_until_caught_up(live.keep_query_current(feeds.decode_passages(log), "live_passages", statement, list(keys), f.table("groups"), f.checkpoint("groups")))
    return live.current_groups(spark, f.table("groups"), list(keys))


def live_traffic_replay(spark: SparkSession, folder: str, moment: str = "2025-03-03 00:00:00") -> DataFrame:
    """Per-minute traffic built anew from the live topic, read from ``moment`` (UTC) on."""
    f = new_job_folders(spark, "live_traffic_replay")
    run_until_caught_up(live.replay_traffic(spark, folder, moment, f.table("minutes"), f.checkpoint("replay"), name_filter=FEED_LOG))
    return live.replayed_minutes(spark, f.table("minutes"), since=moment)


def watermark_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Live passages that a per-minute job triggered every hour would drop as late, counted per minute."""
    f = new_job_folders(spark, "watermark_late_drops")
    run_until_caught_up(live.set_aside_late(spark, folder, f.table("late"), f.checkpoint("late"), name_filter=FEED_LOG))
    return live.late_passages(spark, f.table("late")).groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("dropped"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The same-weekday reports kept up to date from all feed messages; returns them as they stand after the last."""
    f = new_job_folders(spark, "dashboard_refresh")
    run_until_caught_up(dashboard.keep_reports_current(spark, folder, read_table(spark, folder, "sensors"), f.table("dashboard"),
                                                       f.checkpoint("dashboard"), name_filter=FEED_LOG))
    return dashboard.current_reports(spark, f.table("dashboard"))


def reporting_table_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute traffic messages landed in a day-partitioned reporting table; returns the table."""
    use_utc(spark)
    f = new_job_folders(spark, "reporting_table_landing")
    topics.append_message_log(reports.traffic_messages(read_table(spark, folder, "passages")),
                              f.topic("traffic"), "traffic.per_minute")
    run_until_caught_up(pipelines.land_reporting_table(
        spark, f.topic("traffic"), "traffic.per_minute", TRAFFIC_MESSAGE_FIELDS, "window.start",
        f.table("traffic"), f.checkpoint("land")))
    table = files.read_reporting_table(spark, f.table("traffic"), TRAFFIC_TABLE_SCHEMA)
    return table.select("__time", "day", "window_end", "site_id", "direction_name", "class_name",
                        "avg_speed", "count_vol")
