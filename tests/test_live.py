"""Linked workflow documents, start positions, and results kept current by streams, also across restarts."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.functions.time import parse_utc_time
from kerbside.operators.steps import query_view
from kerbside.plans import counts, feeds, journeys, recipes, reports, traffic
from kerbside.session import rocksdb_state
from kerbside.sources import topics
from kerbside.sources.files import write_headed_csv
from kerbside.streaming import dashboard, jobs, linked, live, versioned
from kerbside.streaming.runs import JobFolders, run_until_caught_up
from tests.compare import normalise


def append_messages(spark, folder, rows):
    """Append made-up messages, given as (topic, partition, offset, arrival, payload)."""
    made = [(topic, part, at, datetime.fromisoformat(when), None, json.dumps(value)) for topic, part, at, when, value in rows]
    spark.createDataFrame(made, topics.no_messages(spark).schema).coalesce(1).write.mode("append").parquet(folder)


def documents(f, log):
    source = {"source_type": "messages", "path": log, "topic": "kv.in"}
    first = recipes.key_value(source, {"target_type": "messages", "path": f.topic("first"), "topic": "kv.mid", "checkpointLocation": f.checkpoint("first")})
    second = recipes.key_value({"source_type": "messages", "topic": "kv.mid"},
                               {"target_type": "messages", "path": f.topic("second"), "topic": "kv.out", "checkpointLocation": f.checkpoint("second")})
    second["workflow"]["source"]["schema"] = [{"name": "k1added", "datatype": "string"}, {"name": "name", "datatype": "string"}]
    second["workflow"]["ops"] = [{"ops_order": "1", "ops_type": "Join", "params_join": {
        "join_to_csv_dataset": f.files("names.csv"), "join_expr": "k1added = key", "lookup_null": "-"}}]
    return [second | {"id": "second", "execution": {}}, first | {"id": "first", "execution": {}}]


def test_linked_documents_run_in_order_and_resume(spark, scratch):
    f, log = JobFolders(scratch), f"{scratch}/log"
    write_headed_csv(spark.createDataFrame([("A", ""), ("B", None)], "key string, label string"), f.files("names.csv"))
    docs = documents(f, log)
    append_messages(spark, log, [("kv.in", 0, 0, "2025-02-03", {"k1": "a", "k2": "v2"}), ("kv.in", 0, 1, "2025-02-03", {"k1": "x", "k2": "v3"})])
    assert linked.run(spark, docs) == {"first": 0, "second": 1}
    append_messages(spark, log, [("kv.in", 0, 2, "2025-02-04", {"k1": "b", "k2": "v2"})])
    linked.run(spark, docs)
    found = linked.final_messages(spark, docs).collect()
    assert {(r.workflow, r.stage) for r in found} == {("second", 1)}
    assert sorted((json.loads(r.msg_value) for r in found), key=str) == [{"k1added": "A", "key": "A", "label": ""}, {"k1added": "B", "key": "B"}]


def test_documents_in_a_circle_are_refused():
    docs = [recipes.key_value({"topic": a}, {"topic": b}) | {"id": a} for a, b in [("x", "y"), ("y", "z"), ("z", "x"), ("free", "x")]]
    with pytest.raises(ValueError, match="circle: x, y, z"):
        linked.stages(docs)
    assert linked.stages(docs[1:]) == {"y": 0, "z": 1, "free": 0}


@pytest.mark.parametrize("start, expected", [
    ("2025-02-03 10:00:00", {(0, 1), (0, 2), (0, 3), (1, 6)}), ("latest", {(0, 3), (1, 6)}), ({"t": {"0": 2, "1": -1}}, {(0, 2), (0, 3), (1, 6)}),
    ({"t": {"0": -2, "1": 6}}, {(0, 0), (0, 1), (0, 2), (0, 3), (1, 6)})])
def test_reading_starts_where_it_is_told_and_stays_there(spark, scratch, start, expected):
    log, checkpoint = f"{scratch}/log", f"{scratch}/checkpoint"
    # made-up messages, of which one arrived out of order
    append_messages(spark, log, [("t", 0, 0, "2025-02-03 09:00", 0), ("t", 0, 1, "2025-02-03 10:00", 0), ("t", 0, 2, "2025-02-03 09:30", 0),
                                 ("t", 1, 5, "2025-02-03 08:00", 0)])
    first = topics.remembered_positions(spark, topics.read_message_log(spark, log), start, checkpoint)
    append_messages(spark, log, [("t", 0, 3, "2025-02-04", 0), ("t", 1, 6, "2025-02-04", 0)])
    again = topics.remembered_positions(spark, topics.read_message_log(spark, log), start, checkpoint)
    assert sorted(first) == sorted(again)
    read = topics.from_positions(topics.read_message_log(spark, log), again).collect()
    assert {(r.kafka_partition, r.msg_offset) for r in read} == expected


def split_log(spark, folder, scratch, topic_names, parts=3):
    """The log's messages of some topics, in files that arrive one after another in no order of time."""
    log = spark.read.parquet(f"{folder}/feed_messages.parquet").filter(F.col("topic").isin(topic_names))
    return [log.filter(F.pmod(F.xxhash64("msg_offset"), F.lit(parts)) == part) for part in range(parts)], log


def test_live_map_equals_the_batch_map_after_restarts(spark, small, scratch):
    f = JobFolders(scratch)
    slices, log = split_log(spark, small, scratch, feeds.JOURNEY_TOPICS)
    for part in slices:
        part.write.mode("append").parquet(f"{scratch}/log")
        stream = topics.read_message_log(spark, f"{scratch}/log", stream=True)
        with rocksdb_state(spark):
            run_until_caught_up(live.live_congestion(journeys.time_journeys(live_readings(stream)), f.table("map"), f.checkpoint("map")))
    timed = journeys.time_journeys(live_readings(log))
    paths = spark.read.parquet(f"{small}/route_paths.parquet")
    expected = journeys.congestion(timed, paths, journeys.exact_route_percentiles(timed, [60, 80], "datetime"))
    found = live.congestion_map(spark, f.table("map"), paths)
    assert normalise(found.select(expected.columns).collect()) == normalise(expected.collect()) and found.count()
    latest = {r.route: r.latest for r in journeys.exact_route_percentiles(timed, [60], "datetime").collect()}
    assert all(r.datetime == latest[r.route] for r in found.collect())


def live_readings(log):
    return jobs.messages.decode_json(log, jobs.JOURNEY_FIELDS)


def test_sql_over_a_stream_equals_the_batch_statement(spark, small, scratch):
    f, keys = JobFolders(scratch), ["class_name_up", "compass_bearing"]
    slices, log = split_log(spark, small, scratch, [feeds.LIVE_TOPIC])
    for part in slices:
        part.write.mode("append").parquet(f"{scratch}/log")
        rows = feeds.decode_passages(topics.read_message_log(spark, f"{scratch}/log", stream=True))
        run_until_caught_up(live.keep_query_current(rows, "live_passages", jobs.CLASS_SPEED_SQL, keys, f.table("groups"), f.checkpoint("groups")))
    expected = query_view(feeds.decode_passages(log), "live_passages", jobs.CLASS_SPEED_SQL).collect()
    assert normalise(live.current_groups(spark, f.table("groups"), keys).collect()) == normalise(expected)


def test_replay_from_a_moment_counts_whole_minutes(spark, small):
    moment = "2025-03-03 00:00:00"
    log = spark.read.parquet(f"{small}/feed_messages.parquet").filter(F.col("topic") == feeds.LIVE_TOPIC)
    first = log.filter(F.col("broker_ts") >= F.lit(moment).cast("timestamp")).groupBy("kafka_partition").agg(F.min("msg_offset").alias("first"))
    taken = log.join(first, "kafka_partition").filter("msg_offset >= first")
    expected = traffic.traffic_per_minute(feeds.decode_passages(taken)).filter(F.col("window_start") >= F.lit(moment).cast("timestamp"))
    found = jobs.live_traffic_replay(spark, small, moment)
    assert normalise(found.collect()) == normalise(expected.collect()) and found.columns == expected.columns


def test_versions_replace_parts_without_a_mixture(spark, scratch):
    merge = versioned.newest_per_key(["key"])

    def part(number, *keys):
        return spark.createDataFrame([(key, number, number) for key in keys], "key string, value long, _batch long")

    versioned.create(part(0), scratch)
    assert versioned.read(spark, scratch, merge).count() == 0
    for number, keys in enumerate(["ab", "b", "c", "a", "a"]):
        versioned.add_part(part(number, *keys), scratch, number, merge, every=2)
    assert versioned.newest_version(spark, scratch) == 3
    versioned.add_part(part(3, "a"), scratch, 3, merge, every=2)  # a repeated batch changes nothing
    assert {(r.key, r.value) for r in versioned.read(spark, scratch, merge).collect()} == {("a", 4), ("b", 1), ("c", 2)}


def passage(at, class_name="Car"):
    return {"date": at, "class_name": class_name}


def test_late_passages_are_set_aside_once(spark, scratch):
    f, log = JobFolders(scratch), f"{scratch}/log"
    # made-up passages: the one at 10:20 arrives after the hour's trigger has read 10:40
    first = [(10, passage("2025-02-03 10:40:00")), (50, passage("2025-02-03 10:10:00")), (55, passage("bad"))]
    second = [(61, passage("2025-02-03 10:20:00")), (62, passage("2025-02-03 10:39:30")), (63, passage("2025-02-03 10:40:10")),
              (64, passage("2025-02-03 10:15:00", "Class 0")), (65, passage("2025-02-03 11:01:00"))]
    for at, part in enumerate([first, second]):
        append_messages(spark, log, [(feeds.LIVE_TOPIC, at, i, f"2025-02-03 {10 + minute // 60}:{minute % 60:02}", value) for i, (minute, value) in enumerate(part)])
        run_until_caught_up(live.set_aside_late(spark, log, f.table("late"), f.checkpoint("late")))
    found = live.late_passages(spark, f.table("late")).collect()
    assert [(r.kafka_partition, r.msg_offset, r.window_start) for r in found] == [(1, 0, datetime(2025, 2, 3, 10, 20))]


def test_late_drops_equal_a_replay_of_the_triggers(spark, medium):
    log = spark.read.parquet(f"{medium}/feed_messages.parquet").filter(F.col("topic") == feeds.LIVE_TOPIC)
    rows = jobs.messages.decode_json(log, [("date", "string"), ("class_name", "string")], keep=["broker_ts"])
    timed = rows.filter("class_name <> 'Class 0'").select("broker_ts", parse_utc_time("date").alias("ts")).filter("ts IS NOT NULL").collect()
    latest, read, dropped = None, None, {}
    for r in sorted(timed, key=lambda r: r.broker_ts):
        hour = r.broker_ts.replace(minute=0, second=0, microsecond=0)
        if hour != read:
            watermark, read = latest, hour
        minute = r.ts.replace(second=0, microsecond=0)
        if watermark and (watermark - minute).total_seconds() >= 61:
            dropped[minute] = dropped.get(minute, 0) + 1
        latest = max(latest or r.ts, r.ts)
    assert {r.window_start: r.dropped for r in jobs.watermark_late_drops(spark, medium).collect()} == dropped and dropped


def report_rows(log, sensors):
    speeds = reports.same_weekday_speed_from(traffic.traffic_per_minute(feeds.decode_passages(log)))
    volumes = counts.same_weekday_volume_from(counts.locate(counts.count_messages_normalised(log), sensors))
    times = journeys.same_weekday_journeys(journeys.time_journeys(live_readings(log.filter(F.col("topic").isin(feeds.JOURNEY_TOPICS)))))
    return [("speed", r.dt, None, r.avg_speed) for r in speeds.collect()] + [("count", r.dt, None, float(r.cnt)) for r in speeds.collect()] + [
        ("volume", r.dt, r.locname, float(r.sum_vol)) for r in volumes.collect()] + [("journey", r.dt, r.route, r.avg_jt_secs) for r in times.collect()]


def test_reports_kept_current_equal_one_run_over_everything(spark, small, scratch):
    f, sensors = JobFolders(scratch), spark.read.parquet(f"{small}/sensors.parquet")
    log = spark.read.parquet(f"{small}/feed_messages.parquet")
    for part in range(3):
        log.filter(F.pmod(F.xxhash64("topic", "msg_offset"), F.lit(3)) == part).write.mode("append").parquet(f"{scratch}/log")
        run_until_caught_up(dashboard.keep_reports_current(spark, f"{scratch}/log", sensors, f.table("reports"), f.checkpoint("reports"), every=2))
    assert normalise(dashboard.current_reports(spark, f.table("reports")).collect()) == normalise(report_rows(log, sensors))


def test_only_touched_days_are_read_again(spark, small, scratch):
    f, log, sensors = JobFolders(scratch), f"{scratch}/log", spark.read.parquet(f"{small}/sensors.parquet")
    for at, day in enumerate(["2025-02-03", "2025-02-04"]):
        append_messages(spark, log, [(feeds.LIVE_TOPIC, 0, at, day, passage(f"{day} 10:00:00"))])
        run_until_caught_up(dashboard.keep_reports_current(spark, log, sensors, f.table("reports"), f.checkpoint("reports")))
    landed = f"{f.table('reports')}/traffic"
    assert dashboard.touched_days(spark, landed, 1) == ["2025-02-04"]
    again = versioned.read(spark, landed, versioned.every_row).filter(F.col("day").isin(["2025-02-04"]))
    assert len(again.inputFiles()) >= 1 and "PartitionFilters: [" in again._jdf.queryExecution().executedPlan().toString()
    daily = versioned.part(spark, f"{landed}_daily", 1).collect()
    assert [r.dt for r in daily] == [datetime(2025, 2, 4)]
