"""The traffic pipelines as resumable streams.

Each function wires sources, steps and a sink into a ``DataStreamWriter``
(not yet started), so the caller chooses the trigger: continuous
micro-batches in production, ``availableNow`` for scheduled runs and tests.
Topics here are message logs (Parquet files with the message columns), which
a stream tracks file by file in its checkpoint; the same steps run over Kafka
through a workflow document (:func:`kerbside.plans.workflow.start`).  Lookups
are batch tables joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbside.plans import counts, feeds, journeys, recipes, workflow
from kerbside.operators.steps import split_window, union_all
from kerbside.session import use_utc
from kerbside.sources import files, messages, topics
from kerbside.sources.schemas import COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS, PASSAGE_FIELDS, ddl
from kerbside.sources.tables import matching
from kerbside.streaming import versioned


def _stream_table(spark: SparkSession, folder: str, name_filter: str, fields: list[tuple[str, str]],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet feed files as a stream under the feed's declared schema (each file read once)."""
    reader = spark.readStream.schema(ddl(fields))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(matching(folder, name_filter))


def _passage_fields(*names: str) -> list[tuple[str, str]]:
    return [(name, kind) for name, kind in PASSAGE_FIELDS if name in names]


def relay(spark: SparkSession, log_folder: str, source_topic: str, target_folder: str, target_topic: str,
          checkpoint: str, name_filter: str | None = None) -> DataStreamWriter:
    """Copy every message of one topic to another, key and payload unchanged."""
    source = topics.read_message_log(spark, log_folder, source_topic, name_filter=name_filter, stream=True)
    return topics.message_log_writer(source.select("msg_key", "msg_value"), target_folder, target_topic, checkpoint)


def vehicle_traffic(spark: SparkSession, log_folder: str, target_folder: str, checkpoint: str,
                    topic: str = feeds.LIVE_TOPIC, target_topic: str = "traffic.per_minute",
                    name_filter: str | None = None, max_files_per_trigger: int | None = None,
                    watermark: str = "1 second") -> DataStreamWriter:
    """The per-minute traffic workflow over a live passage topic, one JSON message per closed window."""
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, topic, name_filter=name_filter, stream=True,
                                  max_files_per_trigger=max_files_per_trigger)
    rows = messages.decode_json(log, _passage_fields("site_id", "date", "direction_name", "class_name", "speed"))
    windows = workflow.apply_steps(rows, workflow.ordered_steps(recipes.vehicle_traffic(watermark=watermark)))
    return topics.message_log_writer(messages.to_messages(windows), target_folder, target_topic, checkpoint)


def sliding_class_speed(spark: SparkSession, log_folder: str, table_folder: str, checkpoint: str,
                        topic: str = feeds.LIVE_TOPIC, name_filter: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Sliding 10-minute class speeds over the live topic with a 10-minute watermark, into a table."""
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, topic, name_filter=name_filter, stream=True,
                                  max_files_per_trigger=max_files_per_trigger)
    rows = messages.decode_json(log, _passage_fields("date", "direction_name", "class_name", "headway", "speed"))
    out = split_window(workflow.apply_steps(rows, workflow.ordered_steps(recipes.sliding_class_speed())))
    return (out.writeStream.format("parquet").outputMode("append").option("path", table_folder)
            .option("checkpointLocation", checkpoint))


def journey_enrichment(spark: SparkSession, log_folder: str, paths: DataFrame, target_folder: str,
                       checkpoint: str, source_topics: list[str] | None = None,
                       target_topic: str = "journeys.enriched", name_filter: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The journey topics read as one source, enriched with paths, written to the journey target topic."""
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, source_topics or feeds.JOURNEY_TOPICS,
                                  name_filter=name_filter, stream=True,
                                  max_files_per_trigger=max_files_per_trigger)
    rows = messages.decode_json(log, recipes.JOURNEY_FIELDS)
    enriched = journeys.enrich_journeys(rows, paths)
    return topics.message_log_writer(messages.to_messages(enriched, time_format=messages.MICROSECOND_TIMES), target_folder, target_topic, checkpoint)


def normalised_counts(spark: SparkSession, table_folder: str, target_folder: str, checkpoint: str,
                      counter_filter: str = "counter_counts*.parquet", device_filter: str = "device_counts*.parquet",
                      target_topic: str = "counts.normalised",
                      max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Stage one of the counts chain: both count feeds normalised into one intermediate topic.

    Both feeds are unioned inside one query, so a single writer owns the
    intermediate topic.
    """
    use_utc(spark)
    counter = counts.normalise_counter(
        _stream_table(spark, table_folder, counter_filter, COUNTER_COUNT_FIELDS, max_files_per_trigger))
    device = counts.normalise_device(
        _stream_table(spark, table_folder, device_filter, DEVICE_COUNT_FIELDS, max_files_per_trigger))
    merged = union_all([counter, device])
    return topics.message_log_writer(messages.to_messages(merged), target_folder, target_topic, checkpoint)


def normalised_count_topics(spark: SparkSession, log_folder: str, target_folder: str, checkpoint: str,
                            counter_topic: str = feeds.COUNTER_TOPIC, device_topic: str = feeds.DEVICE_TOPIC,
                            target_topic: str = "counts.normalised", name_filter: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Both raw count topics, read from their earliest messages, decoded and normalised into the intermediate topic."""
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, [counter_topic, device_topic], name_filter=name_filter,
                                  stream=True, max_files_per_trigger=max_files_per_trigger)
    merged = counts.count_messages_normalised(log, counter_topic, device_topic)
    return topics.message_log_writer(messages.to_messages(merged), target_folder, target_topic, checkpoint)


def located_counts(spark: SparkSession, log_folder: str, sensors: DataFrame, target_folder: str,
                   checkpoint: str, source_topic: str = "counts.normalised",
                   target_topic: str = "counts.located") -> DataStreamWriter:
    """Stage two of the counts chain: re-declare the six columns (time as text), parse, locate."""
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, source_topic, stream=True)
    doc = recipes.located_counts(parse_date=True)
    located = workflow.apply_steps(messages.decode_json(log, recipes.MERGED_COUNT_FIELDS, nan_text=True),
                                   workflow.ordered_steps(doc), lookups={"sensors": sensors})
    return topics.message_log_writer(messages.to_messages(located), target_folder, target_topic, checkpoint)


def land_reporting_table(spark: SparkSession, log_folder: str, topic: str, fields: list[tuple[str, str]],
                         time_col: str, table_folder: str, checkpoint: str) -> DataStreamWriter:
    """Land a pipeline's output messages in a table indexed by ``__time`` and partitioned by day.

    ``time_col`` names the time field (``window.start`` for windowed rows);
    the field it came from is replaced by ``__time``; a window's end is kept
    as ``window_end``.
    """
    use_utc(spark)
    rows = messages.decode_json(topics.read_message_log(spark, log_folder, topic, stream=True), fields, nan_text=True)
    if "window" in rows.columns:
        rows = split_window(rows)
    source = {"window.start": "window_start"}.get(time_col, time_col)
    indexed = files.with_time_index(rows, source)
    rest = [c for c in indexed.columns if c not in ("__time", "day", source)]
    return files.reporting_table_writer(indexed.select("__time", "day", *rest), table_folder, checkpoint)


def publish_passages(spark: SparkSession, feed_folder: str, target_folder: str, checkpoint: str,
                     name_filter: str = "passages*.parquet", topic: str = feeds.LIVE_TOPIC,
                     max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Publish passage feed files as JSON messages; the checkpoint records which files are done."""
    use_utc(spark)
    rows = _stream_table(spark, feed_folder, name_filter, PASSAGE_FIELDS, max_files_per_trigger)
    return topics.message_log_writer(feeds.passage_messages(rows), target_folder, topic, checkpoint)


def publish_feed_files(spark: SparkSession, feed_folder: str, headers: dict[str, str], fields: list[tuple[str, str]],
                       target_folder: str, topic: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Publish headed CSV feed files as JSON messages under the pipeline's column names.

    ``headers`` maps the files' headers, in order, to ``fields``.  Every field is
    written, empty text as null.  The checkpoint records which files are done.
    """
    use_utc(spark)
    rows = files.read_feed_csv(spark, feed_folder, headers, fields, stream=True, max_files_per_trigger=max_files_per_trigger)
    filled = rows.select([F.nullif(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in fields])
    return topics.message_log_writer(messages.to_messages(filled, keep_nulls=True), target_folder, topic, checkpoint)


def sort_out_messages(spark: SparkSession, log_folder: str, table_folder: str, checkpoint: str,
                      name_filter: str | None = None, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Judge every message by its topic's declared fields and write it, unchanged, to one side of a table.

    The partition ``faulty=false`` holds the messages passed on and ``faulty=true``
    those set aside with a ``reason``.  One sink writes both, so every message
    is on exactly one side, also after a restart.
    """
    log = topics.read_message_log(spark, log_folder, name_filter=name_filter, stream=True, max_files_per_trigger=max_files_per_trigger)
    judged = log.withColumn("reason", feeds.message_fault()).withColumn("faulty", F.col("reason").isNotNull())
    return (judged.writeStream.format("parquet").outputMode("append").partitionBy("faulty").option("path", table_folder)
            .option("checkpointLocation", checkpoint))


def correct_counts(spark: SparkSession, log_folder: str, table_folder: str, checkpoint: str, name_filter: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Keep a table of the latest count per site, lane and interval up to date; read it with :func:`current_counts`.

    Every micro-batch is reduced to one row per key.  Neither the order of
    messages nor a restart changes what readers see.
    """
    use_utc(spark)
    log = topics.read_message_log(spark, log_folder, [feeds.COUNTER_TOPIC, feeds.DEVICE_TOPIC], name_filter=name_filter,
                                  stream=True, max_files_per_trigger=max_files_per_trigger)
    versioned.create(counts.count_deliveries(topics.no_messages(spark)), table_folder)

    def update(batch: DataFrame, number: int) -> None:
        versioned.add_part(counts.count_deliveries(batch), table_folder, number, counts.latest_counts)

    return log.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)


def current_counts(spark: SparkSession, table_folder: str) -> DataFrame:
    """One row per site, lane and interval, from its latest message, with the number of its deliveries."""
    return versioned.read(spark, table_folder, counts.latest_counts).select(
        "cosit", "lane_number", "date", "latest.volume", "latest.avg_speed", F.col("latest.broker_ts").alias("updated_at"), "deliveries")


def read_topic(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """What a message-log topic holds (committed files only)."""
    return topics.read_message_log(spark, folder, topic)
