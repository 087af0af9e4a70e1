"""Topics: Kafka, or a message log of Parquet files with the same message columns.

Both kinds read as the message columns ``topic, kafka_partition, msg_offset,
broker_ts, msg_key, msg_value`` (key and value as text), in batch or as a
stream.  Several topics read as one source with duplicates kept.  A message
log is what the pipelines use where no broker runs: the stream tracks which
files it has read in its checkpoint, so a restart neither repeats nor skips
messages.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbside.sources.schemas import MESSAGE_LOG_FIELDS, ddl
from kerbside.sources.tables import matching

MESSAGE_COLUMNS = [name for name, _ in MESSAGE_LOG_FIELDS]


def _topic_list(topics: str | list[str] | None) -> list[str] | None:
    if topics is None:
        return None
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


# ---------------------------------------------------------------- Kafka

def kafka_read_options(broker: str, topics: str | list[str], starting_offsets: str = "earliest") -> dict:
    """Reader options: subscribe to one or more topics and tolerate expired offsets."""
    return {
        "kafka.bootstrap.servers": broker,
        "subscribe": ",".join(_topic_list(topics)),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }


def kafka_write_options(broker: str, topic: str) -> dict:
    """Writer options for one Kafka topic."""
    return {"kafka.bootstrap.servers": broker, "topic": topic}


def read_kafka(spark: SparkSession, broker: str, topics: str | list[str],
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Messages from Kafka as message columns (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**kafka_read_options(broker, topics, starting_offsets)).load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def kafka_writer(messages: DataFrame, broker: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Append messages (``msg_key``, ``msg_value``) to a Kafka topic, at least once."""
    out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    return (out.writeStream.format("kafka").options(**kafka_write_options(broker, topic))
            .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------- message logs

def read_message_log(spark: SparkSession, folder: str, topics: str | list[str] | None = None,
                     name_filter: str | None = None, stream: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages held as Parquet files under ``folder``.

    ``name_filter`` is a glob picking the log by name when the folder holds
    other tables too; the log may be a file or a folder of part files.  As a stream, each file is read once; progress is
    kept in the query's checkpoint.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(ddl(MESSAGE_LOG_FIELDS)).format("parquet")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(matching(folder, name_filter))
    wanted = _topic_list(topics)
    if wanted:
        df = df.filter(F.col("topic").isin(wanted))
    return df


def no_messages(spark: SparkSession) -> DataFrame:
    """An empty message log."""
    return spark.createDataFrame([], ddl(MESSAGE_LOG_FIELDS))


def start_positions(log: DataFrame, start: str | dict) -> list[tuple[str, int, int]]:
    """The first offset to read of each topic and partition of ``log`` (a message log as a table).

    ``start`` is ``"latest"``, a moment such as ``"2025-03-03 00:00:00"`` (UTC), or
    offsets as Kafka takes them, ``{"topic": {"0": 17}}`` with -2 for the
    earliest and -1 for the next new message.  From a moment on means from the
    smallest offset that arrived then or later, whatever follows it.  A
    partition that is not named is read whole.
    """
    known = log.filter("msg_offset IS NOT NULL").groupBy("topic", "kafka_partition")
    following = (F.max("msg_offset") + 1).alias("first")
    if isinstance(start, dict):
        ends = {(r["topic"], r["kafka_partition"]): r["first"] for r in known.agg(following).collect()}
        given = [(topic, int(part), int(at)) for topic, parts in start.items() for part, at in parts.items()]
        return [(topic, part, ends.get((topic, part), 0) if at == -1 else max(at, 0)) for topic, part, at in given]
    if start != "latest":
        arrived = F.min(F.when(F.col("broker_ts") >= F.lit(start).cast("timestamp"), F.col("msg_offset")))
        following = F.coalesce(arrived, F.max("msg_offset") + 1).alias("first")
    return [tuple(r) for r in known.agg(following).collect()]


def from_positions(log: DataFrame, positions: list[tuple[str, int, int]]) -> DataFrame:
    """Leave out the messages before ``positions``; the number of conditions is that of the partitions."""
    early = [(F.col("topic") == topic) & F.col("kafka_partition").eqNullSafe(part) & (F.col("msg_offset") < first) for topic, part, first in positions]
    return log.filter(~F.coalesce(reduce(or_, early), F.lit(False))) if early else log


def remembered_positions(spark: SparkSession, log: DataFrame, start: str | dict, checkpoint: str) -> list[tuple[str, int, int]]:
    """``start_positions`` as the query of ``checkpoint`` first found them, so that a restart begins at the same messages."""
    path, schema = f"{checkpoint}-start", "topic string, kafka_partition int, first long"
    try:
        return [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()]
    except AnalysisException:
        positions = start_positions(log, start)
        spark.createDataFrame(positions, schema).coalesce(1).write.parquet(path)
        return positions


def as_log_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Stamp outgoing messages with their topic and write time, in message-log columns."""
    return messages.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"), F.current_timestamp().alias("broker_ts"),
        F.col("msg_key").cast("string").alias("msg_key"), F.col("msg_value").cast("string").alias("msg_value"),
    )


def message_log_writer(messages: DataFrame, folder: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream of messages to a message log, exactly once per file-sink commit."""
    return (as_log_rows(messages, topic).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", folder))


def is_stream_log(spark: SparkSession, folder: str) -> bool:
    """Whether a stream writes to ``folder``: readers then see only the files in the stream's own list."""
    try:
        spark.read.format("binaryFile").load(f"{folder}/_spark_metadata/*")
    except AnalysisException:
        return False
    return True


def append_message_log(messages: DataFrame, folder: str, topic: str) -> None:
    """Append a batch of messages to a message log that no stream writes to; messages beside a stream's would be unseen."""
    if is_stream_log(messages.sparkSession, folder):
        raise ValueError(f"a stream writes to {folder}: give the batch a folder of its own and read both as one topic")
    as_log_rows(messages, topic).write.mode("append").parquet(folder)
