"""Jobs on live messages and feed files: sorting out faults, corrections, dashboards, journey files, spells and forecasts."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kerbside.plans import counts, feeds, journeys
from kerbside.sources import topics
from kerbside.sources.schemas import JOURNEY_FIELDS, JOURNEY_HEADERS, MESSAGE_LOG_FIELDS, ddl
from kerbside.streaming import jobs, pipelines
from kerbside.streaming.runs import JobFolders, run_until_caught_up
from tests.compare import normalise

GOOD = {"time": "10:00:00", "date": "2025-02-03", "jt": "00:05:00", "route": "R"}
# made-up key-value and journey messages with the fault each has
MESSAGES = [
    ("jt.r1", json.dumps(GOOD), None), ("jt.r1", json.dumps(GOOD | {"extra": [1]}), None), ("jt.r1", json.dumps(GOOD | {"jt": None}), None),
    ("other", json.dumps(GOOD), "unknown_topic"), ("jt.r2", None, "empty"), ("jt.r2", " \n", "empty"),
    ("jt.r3", json.dumps(GOOD)[:-3], "not_object"), ("jt.r3", "[1]", "not_object"), ("jt.r3", json.dumps(GOOD) + " x", "not_object"),
    ("jt.r3", json.dumps(GOOD) * 2, "not_object"), ("jt.r3", json.dumps(GOOD) + "} x", "not_object"),
    ("jt.r4", '{"time":"10:00:00"}', "missing_field"), ("jt.r4", json.dumps(GOOD | {"jt": 310}), "wrong_type"),
    ("kv.demo", '{"k1":"a","k2":"b","k3":"c","k4":1,"k5":2}', None), ("kv.demo", '{"k1":"a","k2":"b","k3":"c","k4":1.0,"k5":2}', "wrong_type"),
    ("kv.demo", '{"k1":"a","k2":"b","k3":"c","k4":3000000000,"k5":2}', "wrong_type"), ("kv.demo", '{"K1":"a","k2":"b","k3":"c","k4":1,"k5":2}', "missing_field"),
    ("kv.demo", '{"k1":"a","k2":"b","k3":"c","k4":1,"k5":"2"}', "wrong_type"),
]


def test_every_message_is_passed_on_or_set_aside(spark, scratch):
    rows = [(topic, 0, i, datetime(2025, 2, 3), None, value) for i, (topic, value, _) in enumerate(MESSAGES)]
    spark.createDataFrame(rows, ddl(MESSAGE_LOG_FIELDS)).write.parquet(f"{scratch}/feed_messages.parquet")
    aside = {r.msg_offset: (r.reason, r.msg_value) for r in jobs.feed_message_quarantine(spark, scratch).collect()}
    assert aside == {i: (fault, value) for i, (_, value, fault) in enumerate(MESSAGES) if fault}


def test_sorting_out_agrees_with_a_json_parser(spark, medium):
    log = spark.read.parquet(os.path.join(medium, "feed_messages.parquet"))
    kinds = {"string": str, "int": int, "float": (int, float)}

    def fault(topic, text):
        if not (text or "").strip():
            return "empty"
        try:
            value = json.loads(text)
        except ValueError:
            return "not_object"
        if not isinstance(value, dict):
            return "not_object"
        fields = feeds.TOPIC_FIELDS[topic]
        if any(name not in value for name, _ in fields):
            return "missing_field"
        good = all(value[n] is None or isinstance(value[n], kinds[t]) and not isinstance(value[n], bool) for n, t in fields)
        return None if good else "wrong_type"

    expected = {(r.topic, r.kafka_partition, r.msg_offset): fault(r.topic, r.msg_value) for r in log.collect()}
    got = {(r.topic, r.kafka_partition, r.msg_offset): r.reason for r in jobs.feed_message_quarantine(spark, medium).collect()}
    assert got == {k: v for k, v in expected.items() if v} and got


def test_corrections_do_not_depend_on_order_or_restarts(spark, small, scratch):
    log = spark.read.parquet(os.path.join(small, "feed_messages.parquet")).filter(F.col("topic").startswith("counts."))
    f = JobFolders(scratch)
    for part in (2, 0, 1):  # later messages first
        log.filter(F.pmod("msg_offset", F.lit(3)) == part).write.mode("append").parquet(f.topic("log"))
        run_until_caught_up(pipelines.correct_counts(spark, f.topic("log"), f.table("t"), f.checkpoint("c")))
    got = normalise(map(tuple, pipelines.current_counts(spark, f.table("t")).collect()))
    assert got == normalise(map(tuple, jobs.count_corrections_table(spark, small).collect()))
    latest = {}
    for r in counts.count_deliveries(log).collect():
        key = (r.cosit, r.lane_number, r.date)
        place, n = latest.get(key, ((), 0))
        latest[key] = (max(place, tuple(r.latest)[:4]), n + 1)
    assert sorted((k, n) for k, (_, n) in latest.items()) == sorted((row[:3], row[-1]) for row in got.elements())


def test_dashboard_from_the_landed_table_matches_the_messages(spark, medium):
    located = counts.locate(counts.count_topics_normalise(spark, medium), spark.read.parquet(os.path.join(medium, "sensors.parquet")))
    expected = counts.same_weekday_volume_from(located).select("dt", "dt_str", "sum_vol", "locname")
    assert normalise(map(tuple, jobs.live_counts_dashboard(spark, medium).collect())) == normalise(map(tuple, expected.collect()))


def test_journey_files_keep_every_row_and_text(spark, small, scratch):
    got = jobs.journey_files_enrich(spark, small)
    expected = journeys.enrich_journeys(journeys.journey_sheets_to_rows(spark, small), spark.read.parquet(os.path.join(small, "route_paths.parquet")))
    expected = expected.withColumn("jt", F.nullif("jt", F.lit("")))
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, expected.collect())) and got.columns == expected.columns
    # made-up readings with quotes, commas and outer spaces
    from kerbside.sources.files import write_headed_csv
    rows = [("10:00:00", "2025-02-03", jt, route) for jt, route in [(' 1"2 ', 'a, "b" '), ("", "\\x\\"), ("n/a", '"q"'), ("'", " ")]]
    write_headed_csv(spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in JOURNEY_HEADERS)), f"{scratch}/files")
    f = JobFolders(scratch)
    run_until_caught_up(pipelines.publish_feed_files(spark, f"{scratch}/files", JOURNEY_HEADERS, JOURNEY_FIELDS, f.topic("t"), "jt.r1", f.checkpoint("c")))
    sent = [tuple(json.loads(r.msg_value).values()) for r in pipelines.read_topic(spark, f.topic("t")).collect()]
    assert set(sent) == {(time, date, jt or None, route) for time, date, jt, route in rows} and len(sent) == len(rows)


def _readings(spark, values, start=datetime(2025, 2, 3)):
    return spark.createDataFrame([("R", start + timedelta(minutes=m), v) for m, v in values], "route string, datetime timestamp, jt_secs int")


def test_episodes_end_at_calm_points_and_gaps(spark):
    # made-up readings; the 80th percentile is 100, and one moment has two readings
    red = [(0, 100), (15, 120), (15, 10), (30, 60), (45, 110), (75, 130), (90, 140), (1425, 100), (1440, 100)]
    calm = [(3000 + 15 * i, 50) for i in range(24)]
    got = sorted(tuple(r)[1:] for r in journeys.congestion_episodes(_readings(spark, red + calm)).collect())
    expected = [(0, 15, 2, 120), (45, 45, 1, 110), (75, 90, 2, 140), (1425, 1440, 2, 100)]
    start = datetime(2025, 2, 3)
    assert got == [(start + timedelta(minutes=a), start + timedelta(minutes=b), n, worst) for a, b, n, worst in expected]


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_forecast_beats_the_mean_and_ignores_the_predicted_day(spark, request, scale):
    timed = journeys.timed_readings(spark, request.getfixturevalue(scale))
    rows = journeys.forecast_latest_day(timed).collect()
    last = timed.filter("jt_secs > 0").groupBy("route").agg(F.to_date(F.max("datetime")).alias("day"))
    marked = timed.join(last, "route").withColumn("target", F.to_date("datetime") == F.col("day"))
    mean = {r.route: r.m for r in marked.filter("jt_secs > 0 AND NOT target").groupBy("route").agg(F.avg("jt_secs").alias("m")).collect()}
    error = sum(abs(r.actual_jt_secs - r.predicted_jt_secs) for r in rows)
    assert rows and error <= 0.8 * sum(abs(r.actual_jt_secs - mean[r.route]) for r in rows)
    changed = marked.withColumn("jt_secs", F.when(F.col("target") & (F.col("jt_secs") > 0), 7).otherwise(F.col("jt_secs")))
    again = journeys.forecast_latest_day(changed.select("route", "datetime", "jt_secs")).collect()
    assert sorted((r.route, r.datetime, r.predicted_jt_secs) for r in again) == sorted((r.route, r.datetime, r.predicted_jt_secs) for r in rows)


def test_a_batch_does_not_write_beside_a_stream(spark, scratch):
    f = JobFolders(scratch)
    one = spark.createDataFrame([(None, "{}")], "msg_key string, msg_value string")
    topics.append_message_log(one, f.topic("a"), "t")
    topics.append_message_log(one, f.topic("a"), "t")
    run_until_caught_up(pipelines.relay(spark, f.topic("a"), "t", f.topic("b"), "t", f.checkpoint("c")))
    assert pipelines.read_topic(spark, f.topic("b")).count() == 2
    with pytest.raises(ValueError, match="a stream writes to"):
        topics.append_message_log(one, f.topic("b"), "t")
