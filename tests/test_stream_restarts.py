import json
import os

from pyspark.sql import functions as F

from kerbside.plans import counts
from kerbside.sources import messages
from kerbside.streaming import jobs, pipelines
from kerbside.streaming.runs import JobFolders, progress_summary, run_until_caught_up
from tests.compare import normalise


def _split_copy(spark, table, staging, target, name, parts):
    """Stage ``table``'s rows as ``parts`` files; yields (staged file, final path ``<target>/<name>-<i>.parquet``)."""
    rows = table.withColumn("_part", F.abs(F.xxhash64(*table.columns)) % parts)
    for i in range(parts):
        staged = os.path.join(staging, f"staged_{name}_{i}")
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staged)
        produced = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        yield os.path.join(staged, produced), os.path.join(target, f"{name}-{i}.parquet")


def test_counts_chain_survives_restarts_of_each_stage(spark, small, scratch):
    feeds = os.path.join(scratch, "feeds")
    os.makedirs(feeds)
    pending = []
    for name in ("counter_counts", "device_counts"):
        table = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        pending += list(_split_copy(spark, table, scratch, feeds, name, 2))
    sensors = spark.read.parquet(os.path.join(small, "sensors.parquet"))
    f = JobFolders(os.path.join(scratch, "job"))

    def stage_one():
        run_until_caught_up(pipelines.normalised_counts(spark, feeds, f.topic("n"), f.checkpoint("one")))

    def stage_two():
        run_until_caught_up(pipelines.located_counts(spark, f.topic("n"), sensors, f.topic("l"), f.checkpoint("two")))

    for i, (staged, final) in enumerate(sorted(pending, key=lambda p: p[1][-10:])):
        os.link(staged, final)
        os.utime(final, (1_000_000 + i, 1_000_000 + i))
        stage_one()
        if i % 2:
            stage_two()
    stage_one()
    stage_two()
    stage_two()
    got = messages.decode_json(pipelines.read_topic(spark, f.topic("l")), jobs.LOCATED_COUNT_FIELDS, nan_text=True)
    expected = counts.located_counts_merge(spark, small)
    assert normalise(map(tuple, got.collect()), 3) == normalise(map(tuple, expected.collect()), 3)


def test_passage_publishing_resumes_file_by_file(spark, small, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    table = spark.read.parquet(os.path.join(small, "passages.parquet"))
    parts = list(_split_copy(spark, table, scratch, feed, "passages", 3))
    f = JobFolders(os.path.join(scratch, "job"))
    for i, (staged, final) in enumerate(parts):
        os.link(staged, final)
        run_until_caught_up(pipelines.publish_passages(spark, feed, f.topic("p"), f.checkpoint("p")))
        run_until_caught_up(pipelines.publish_passages(spark, feed, f.topic("p"), f.checkpoint("p")))
    sent = pipelines.read_topic(spark, f.topic("p")).collect()
    assert len(sent) == table.count()
    assert {m.topic for m in sent} == {"pvr.live"}
    sites = sorted(json.loads(m.msg_value)["site_id"] for m in sent)
    assert sites == sorted(r.site_id for r in table.select("site_id").collect())


def test_located_counts_land_in_a_day_partitioned_table(spark, small, scratch):
    f = JobFolders(os.path.join(scratch, "job"))
    located = counts.located_counts_merge(spark, small).filter(F.col("date").isNotNull())
    from kerbside.sources import topics
    topics.append_message_log(messages.to_messages(located), f.topic("located"), "counts.located")
    run_until_caught_up(pipelines.land_reporting_table(spark, f.topic("located"), "counts.located",
                                                       jobs.LOCATED_COUNT_FIELDS, "date", f.table("t"),
                                                       f.checkpoint("land")))
    run_until_caught_up(pipelines.land_reporting_table(spark, f.topic("located"), "counts.located",
                                                       jobs.LOCATED_COUNT_FIELDS, "date", f.table("t"),
                                                       f.checkpoint("land")))
    table = spark.read.parquet(f.table("t"))
    assert table.count() == located.count()
    assert sorted(d for d in os.listdir(f.table("t")) if d.startswith("day="))[0] == "day=2025-02-03"
    assert {"__time", "cosit", "locname"} <= set(table.columns) and "date" not in table.columns


def test_traffic_stream_runs_on_the_rocksdb_state_store(spark, small, scratch):
    from kerbside.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        f = JobFolders(os.path.join(scratch, "job"))
        run_until_caught_up(pipelines.vehicle_traffic(spark, small, f.topic("t"), f.checkpoint("t"),
                                                      name_filter="feed_messages.parquet"))
        emitted = pipelines.read_topic(spark, f.topic("t")).count()
    finally:
        spark.conf.unset(key)
    assert emitted == jobs.vehicle_traffic_stream(spark, small).count() > 0


def test_lateness_and_restart_across_three_runs(spark, scratch):
    from kerbside.functions.time import parse_utc_time_sql
    from kerbside.plans import workflow
    from kerbside.sources import topics

    log = os.path.join(scratch, "log")
    doc = {"id": "per_minute_count", "workflow": {
        "source": {"source_type": "messages", "path": log, "topic": "events", "schema": [{"name": "t", "datatype": "string"}]},
        "ops": [
            {"ops_order": "1", "ops_type": "Add", "params_add": [{"new_name": "ts", "expr": parse_utc_time_sql("t")}]},
            {"ops_order": "2", "ops_type": "Agg", "params_agg": {
                "WatermarkColumn": "ts", "WatermarkDelayThreshold": "5 seconds", "WindowTimeColumn": "ts",
                "WindowDuration": "1 minute", "groupByCols": [], "aggCols": ["count(*) as n"]}}],
        "target": {"target_type": "parquet", "path": os.path.join(scratch, "out"),
                   "checkpointLocation": os.path.join(scratch, "ckpt")}}}
    runs = [["10:00:10", "10:00:50", "10:01:30"], ["10:00:20", "10:01:05"], ["10:05:00"]]
    emitted, dropped = [], []
    for i, times in enumerate(runs):
        # made-up event messages, one file per run
        rows = spark.createDataFrame([(None, json.dumps({"t": f"2025-02-03 {t}"})) for t in times],
                                     "msg_key string, msg_value string")
        topics.append_message_log(rows, log, "events")
        query = workflow.start(spark, doc, available_now=True)
        query.awaitTermination()
        dropped.append(progress_summary(query)["late_rows"])
        out = spark.read.parquet(os.path.join(scratch, "out")) if os.path.exists(os.path.join(scratch, "out")) else None
        emitted.append(sorted((r.window.start.strftime("%H:%M"), r.n) for r in out.collect()) if out else [])
    assert emitted == [[("10:00", 2)], [("10:00", 2)], [("10:00", 2), ("10:01", 2)]]
    assert dropped == [0, 1, 0]


def test_relay_and_journey_streams_resume_without_loss_or_repeat(spark, small, scratch):
    log = spark.read.parquet(os.path.join(small, "feed_messages.parquet"))
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    paths = spark.read.parquet(os.path.join(small, "route_paths.parquet"))
    f = JobFolders(os.path.join(scratch, "job"))
    for i, (staged, final) in enumerate(_split_copy(spark, log, scratch, source, "feed_messages", 3)):
        os.link(staged, final)
        os.utime(final, (1_000_000 + i, 1_000_000 + i))
        run_until_caught_up(pipelines.relay(spark, source, "pvr.live", f.topic("copy"), "pvr.copy", f.checkpoint("relay")))
        run_until_caught_up(pipelines.journey_enrichment(spark, source, paths, f.topic("jt"), f.checkpoint("jt")))
    copied = sorted((m.msg_key or "", m.msg_value or "") for m in pipelines.read_topic(spark, f.topic("copy")).collect())
    original = sorted((m.msg_key or "", m.msg_value or "") for m in log.filter(F.col("topic") == "pvr.live").collect())
    assert copied == original
    enriched = messages.decode_json(pipelines.read_topic(spark, f.topic("jt")), jobs.ENRICHED_JOURNEY_FIELDS)
    assert normalise(map(tuple, enriched.collect())) == normalise(map(tuple, jobs.journey_stream_enrich(spark, small).collect()))


def test_enriched_journeys_land_by_reading_time(spark, small, scratch):
    f = JobFolders(os.path.join(scratch, "job"))
    paths = spark.read.parquet(os.path.join(small, "route_paths.parquet"))
    run_until_caught_up(pipelines.journey_enrichment(spark, small, paths, f.topic("jt"), f.checkpoint("jt"),
                                                     name_filter="feed_messages.parquet"))
    run_until_caught_up(pipelines.land_reporting_table(spark, f.topic("jt"), "journeys.enriched",
                                                       jobs.ENRICHED_JOURNEY_FIELDS, "datetime", f.table("t"),
                                                       f.checkpoint("land")))
    table = spark.read.parquet(f.table("t"))
    enriched = messages.decode_json(pipelines.read_topic(spark, f.topic("jt")), jobs.ENRICHED_JOURNEY_FIELDS)
    assert table.count() == enriched.count() > 0
    assert table.columns[:1] == ["__time"] and "datetime" not in table.columns
    assert table.filter(F.date_format("__time", "yyyy-MM-dd") != F.col("day")).count() == 0
