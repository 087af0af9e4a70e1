import json
import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.plans.sql import result_sql
from kerbside.sources import messages, topics
from kerbside.sources.schemas import MESSAGE_LOG_FIELDS, ddl
from kerbside.streaming import jobs, pipelines
from kerbside.streaming.runs import JobFolders, progress_summary, run_until_caught_up

JOBS = {
    "topic_relay": jobs.topic_relay,
    "vehicle_traffic_stream": jobs.vehicle_traffic_stream,
    "sliding_class_speed_stream": jobs.sliding_class_speed_stream,
    "journey_stream_enrich": jobs.journey_stream_enrich,
    "counts_chain_stream": jobs.counts_chain_stream,
    "reporting_table_landing": jobs.reporting_table_landing,
}


def _write_log_parts(log, folder, parts):
    """Split a message log into ``parts`` files by arrival order, oldest file first."""
    ordered = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("broker_ts", "kafka_partition", "msg_offset")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_traffic_stream_resumes_without_loss_or_repeat(spark, small, scratch):
    # the live topic arrives in three files; each run adds one and resumes from the checkpoint
    log = spark.read.parquet(os.path.join(small, "feed_messages.parquet")).filter(F.col("topic") == "pvr.live")
    parts = os.path.join(scratch, "all")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    f = JobFolders(os.path.join(scratch, "job"))
    emitted_per_run = []
    _write_log_parts(log, parts, 3)
    files = sorted((n for n in os.listdir(parts) if n.endswith(".parquet")), key=lambda n: os.path.getmtime(os.path.join(parts, n)))
    for i, name in enumerate(files):
        target = os.path.join(source, name)
        os.link(os.path.join(parts, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
        run_until_caught_up(pipelines.vehicle_traffic(spark, source, f.topic("t"), f.checkpoint("t")))
        emitted_per_run.append(pipelines.read_topic(spark, f.topic("t")).count())
    out = messages.decode_json(pipelines.read_topic(spark, f.topic("t")),
                               [("window", "struct<start:timestamp,end:timestamp>"), ("site_id", "string"),
                                ("direction_name", "string"), ("class_name", "string")])
    keys = out.groupBy("window", "site_id", "direction_name", "class_name").count()
    assert keys.filter("count > 1").count() == 0, "a window was emitted twice"
    assert emitted_per_run == sorted(emitted_per_run) and emitted_per_run[-1] > 0


def _passage_message(event_time: str) -> str:
    # made-up live passage message: only the fields the traffic job reads are filled
    return json.dumps({"site_id": "'000000001157", "date": event_time, "direction_name": "East",
                       "class_name": "Car", "speed": 40.0})


def test_progress_counts_late_messages(spark, scratch):
    # four consecutive arrival minutes, one micro-batch each; 10:00:20 arrives after its window closed
    arrivals = [
        ("2025-02-03 10:00:59", ["2025-02-03 10:00:10.00", "2025-02-03 10:00:50.00", "2025-02-03 10:01:30.00"]),
        ("2025-02-03 10:01:59", ["2025-02-03 10:01:40.00"]),
        ("2025-02-03 10:02:30", ["2025-02-03 10:00:20.00", "2025-02-03 10:01:05.00"]),
        ("2025-02-03 10:03:10", ["2025-02-03 10:05:00.00"]),
    ]
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    offset = 0
    for i, (arrival, events) in enumerate(arrivals):
        rows = []
        for event in events:
            rows.append(("pvr.live", 0, offset, datetime.fromisoformat(arrival), None, _passage_message(event)))
            offset += 1
        staged = os.path.join(scratch, f"staged{i}")
        spark.createDataFrame(rows, ddl(MESSAGE_LOG_FIELDS)).coalesce(1).write.parquet(staged)
        name = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        target = os.path.join(source, f"{i:04d}.parquet")
        os.link(os.path.join(staged, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1000")
    f = JobFolders(os.path.join(scratch, "job"))
    query = run_until_caught_up(pipelines.vehicle_traffic(spark, source, f.topic("t"), f.checkpoint("t"),
                                                          max_files_per_trigger=1))
    assert progress_summary(query)["late_rows"] == 1


def test_message_log_round_trip(spark, scratch):
    # made-up messages written to a topic folder and read back by topic
    rows = [("a", '{"x":1}'), (None, '{"x":2}')]
    df = spark.createDataFrame(rows, "msg_key string, msg_value string")
    topics.append_message_log(df, os.path.join(scratch, "log"), "demo")
    back = topics.read_message_log(spark, os.path.join(scratch, "log"), "demo")
    assert back.columns == [n for n, _ in MESSAGE_LOG_FIELDS]
    assert sorted((r.msg_key or "", r.msg_value) for r in back.collect()) == [("", '{"x":2}'), ("a", '{"x":1}')]
    assert ddl(MESSAGE_LOG_FIELDS).startswith("`topic` string")
