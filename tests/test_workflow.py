import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.operators import steps
from kerbside.plans import recipes, traffic, workflow
from kerbside.sources import topics
from kerbside.sources.schemas import MESSAGE_LOG_FIELDS, PASSAGE_FIELDS, ddl
from kerbside.streaming.runs import run_until_caught_up


def _op(order, kind, params):
    return {"ops_order": order, "ops_type": kind, f"params_{kind.lower()}": params}


def _doc(ops, schema=None, source=None, target=None):
    return {"id": "t", "workflow": {"source": {**(source or {}), "schema": schema or []}, "ops": ops,
                                    "target": target or {}}}


@pytest.fixture()
def letters(spark):
    return spark.createDataFrame([("a", 1, None), ("b", 2, True), ("c", None, False)], "s string, n int, flag boolean")


def test_steps_run_in_numeric_order_and_ties_keep_document_order():
    doc = _doc([_op("10", "Drop", ["x"]), _op("2", "Drop", ["y"]), _op("2", "Drop", ["z"]), _op("1.5", "Drop", ["w"])])
    assert [s.params[0] for s in workflow.ordered_steps(doc)] == ["w", "y", "z", "x"]


def test_no_steps_changes_nothing(spark, letters):
    out = workflow.apply_steps(letters, workflow.ordered_steps(_doc([])))
    assert out.collect() == letters.collect()


@pytest.mark.parametrize("op, message", [
    (_op("first", "Drop", ["x"]), "ops_order must be a number"),
    (_op("1", "Pivot", ["x"]), "unknown ops_type"),
    ({"ops_order": "1", "ops_type": "Drop"}, "params_drop is missing"),
])
def test_bad_steps_are_errors_naming_the_step(op, message):
    with pytest.raises(ValueError, match=message):
        workflow.ordered_steps(_doc([op]))


def test_every_predicate_must_hold_and_null_counts_as_false(spark, letters):
    out = steps.filter_rows(letters, ["n >= 1", "flag"])
    assert [r.s for r in out.collect()] == ["b"]


def test_rename_chains_pair_by_pair_and_ignores_unknown_names(spark, letters):
    out = steps.rename_columns(letters, [("s", "x"), ("x", "y"), ("missing", "z")])
    assert out.columns == ["y", "n", "flag"]


def test_add_sees_earlier_results_and_replaces_in_place(spark, letters):
    out = steps.add_columns(letters, [("n", "n * 10"), ("m", "n + 1"), ("n", "n + 1")])
    assert out.columns == ["s", "n", "flag", "m"]
    assert [(r.n, r.m) for r in out.collect()] == [(11, 11), (21, 21), (None, None)]


def test_window_aggregate_drops_null_times_and_keeps_boundaries(spark):
    rows = [(datetime(2025, 2, 3, 10, 0, 0), 1.0), (datetime(2025, 2, 3, 10, 0, 59), 3.0),
            (datetime(2025, 2, 3, 10, 1, 0), 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "t timestamp, v double")
    out = steps.split_window(steps.window_aggregate(df, "t", "1 minute", [], ["avg(v) as a", "count(*) as n"]))
    got = sorted((r.window_start.minute, r.a, r.n) for r in out.collect())
    assert got == [(0, 2.0, 2), (1, 5.0, 1)]


def test_sliding_windows_count_a_row_in_each_overlapping_window(spark):
    df = spark.createDataFrame([(datetime(2025, 2, 3, 10, 7), 4.0)], "t timestamp, v double")
    out = steps.split_window(steps.window_aggregate(df, "t", "10 minutes", [], ["avg(v) as a"], slide="5 minutes"))
    assert sorted(r.window_start.minute for r in out.collect()) == [0, 5]


def test_key_value_worked_example(spark):
    # messages made up for this test; the second one's k2 ends in a space
    log = spark.createDataFrame([('{"k1":"north gate","k2":"v2","k3":"x","k4":-3,"k5":0.25}',),
                                 ('{"k1":"south gate","k2":"v2 ","k3":"x","k4":4,"k5":1.5}',)], "msg_value string")
    from kerbside.sources.messages import decode_json, to_messages
    rows = decode_json(log, recipes.KEY_VALUE_FIELDS)
    out = workflow.apply_steps(rows, workflow.ordered_steps(recipes.key_value()))
    assert [json.loads(m.msg_value) for m in to_messages(out).collect()] == [
        {"k1": "north gate", "k2new": "v2", "k4": -3, "k5": 0.25, "k1added": "NORTH GATE"}]


# Passages made up for these tests: two sites, both with and without an apostrophe, on either side of window bounds.
# The unclassified one is left out, and a null speed counts as a vehicle but not in the mean.
PASSAGES = [
    ("'000000000930", "2025-02-05 08:59:59.90", "Van", 30.0, "North"),
    ("000000000930", "2025-02-05 09:00:00.00", "Van", 20.0, "North"),
    ("'000000000930", "2025-02-05 09:00:59.99", "Van", 26.0, "North"),
    ("000000000930", "2025-02-05 09:00:30.00", "Van", 50.0, "South"),
    ("'000000064200", "2025-02-05 09:00:10.00", "Rigid", 18.0, "South"),
    ("000000064200", "2025-02-05 09:03:00.00", "Bus", None, "South"),
    ("000000064200", "2025-02-05 09:03:05.00", "Bus", 12.5, "South"),
    ("000000064200", "2025-02-05 09:03:06.00", "Class 0", 99.0, "South"),
    ("000000000930", "2025-02-05 09:07:00.00", "Van", 40.0, "South"),
]
# minute, site, direction, class as reported, mean speed, vehicles
EXPECTED = [
    (0, "64200", "South", "Heavy Rigid", 18.0, 1), (0, "930", "North", "Others", 23.0, 2), (0, "930", "South", "Others", 50.0, 1),
    (3, "64200", "South", "Heavy Rigid", 12.5, 2), (7, "930", "South", "Others", 40.0, 1), (59, "930", "North", "Others", 30.0, 1),
]


def _passage_rows(spark):
    full = []
    for site, date, cls, speed, direction in PASSAGES:
        row = {n: None for n, _ in PASSAGE_FIELDS}
        row.update(site_id=site, date=date, class_name=cls, speed=speed, direction_name=direction)
        full.append(tuple(row[n] for n, _ in PASSAGE_FIELDS))
    return spark.createDataFrame(full, ddl(PASSAGE_FIELDS))


def _minutes(rows):
    return sorted((r.window_start.minute, r.site_id, r.direction_name, r.class_name, r.avg_speed, r.count_vol) for r in rows)


def test_vehicle_traffic_worked_example_in_batch(spark):
    out = traffic.traffic_per_minute(_passage_rows(spark)).collect()
    assert _minutes(out) == EXPECTED


def test_vehicle_traffic_stream_holds_back_the_open_window(spark, scratch):
    from kerbside.sources.messages import to_messages
    log = to_messages(_passage_rows(spark), keep_nulls=True).select(
        F.lit("pvr.live").alias("topic"), F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
        F.current_timestamp().alias("broker_ts"), "msg_key", "msg_value")
    log.write.parquet(os.path.join(scratch, "log"))
    source = {"source_type": "messages", "path": os.path.join(scratch, "log"), "topic": "pvr.live"}
    target = {"target_type": "messages", "path": os.path.join(scratch, "out"), "topic": "traffic",
              "checkpointLocation": os.path.join(scratch, "ckpt")}
    query = workflow.start(spark, recipes.vehicle_traffic(source=source, target=target), available_now=True)
    query.awaitTermination()
    from kerbside.plans.reports import traffic_from_messages
    emitted = traffic_from_messages(topics.read_message_log(spark, os.path.join(scratch, "out"))).collect()
    assert _minutes(emitted) == [row for row in EXPECTED if row[0] != 7]


def test_stateless_workflow_gives_the_same_rows_in_batch_and_stream(spark, small, scratch):
    source = {"source_type": "messages", "path": small, "name_filter": "feed_messages.parquet", "topic": "kv.demo"}
    target = {"target_type": "parquet", "path": os.path.join(scratch, "out"), "checkpointLocation": os.path.join(scratch, "c")}
    doc = recipes.key_value(source=source, target=target)
    batch = sorted(map(tuple, workflow.build(spark, doc).collect()), key=str)
    workflow.start(spark, doc, available_now=True).awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "out")).collect()), key=str)
    assert batch == streamed and batch


def test_join_step_reads_a_headed_csv_lookup_with_quoted_commas(spark, scratch):
    path = os.path.join(scratch, "paths.csv")
    with open(path, "w") as handle:
        # made-up route lookup; the path text holds commas inside quotes
        handle.write('routename,coord\nR1,"[[53.0, -1.6],[53.1, -1.7]]"\nR1,"[[1.0, 2.0]]"\nR2,"[[0.0, 0.0]]"\n')
    rows = spark.createDataFrame([("R1",), ("R3",), (None,)], "route string")
    for how, expected in [("left_outer", 4), ("inner", 2), ("left_semi", 1), ("left_anti", 2)]:
        doc = _doc([_op("1", "Join", {"join_type": how, "join_to_csv_dataset": path, "join_expr": "route = routename"})])
        out = workflow.build(spark, doc, source=rows)
        assert out.count() == expected, how
    doc = _doc([_op("1", "Join", {"join_type": "left_outer", "join_to_csv_dataset": path, "join_expr": "route = routename"})])
    coords = {r.coord for r in workflow.build(spark, doc, source=rows).collect()}
    assert "[[53.0, -1.6],[53.1, -1.7]]" in coords


def test_theta_join_step(spark):
    rows = spark.createDataFrame([(5.0,), (25.0,), (70.0,)], "speed double")
    bands = spark.createDataFrame([("low", 0.0, 20.0), ("mid", 20.0, 60.0)], "band string, lo double, hi double")
    doc = _doc([_op("1", "Join", {"join_type": "left_outer", "join_to_csv_dataset": "bands",
                                  "join_expr": "speed >= lo AND speed < hi"})])
    out = workflow.build(spark, doc, source=rows, lookups={"bands": bands})
    assert sorted((r.speed, r.band) for r in out.collect()) == [(5.0, "low"), (25.0, "mid"), (70.0, None)]


def test_message_log_rows_follow_the_message_columns(spark, scratch):
    df = spark.createDataFrame([("k", "v")], "msg_key string, msg_value string")
    topics.append_message_log(df, os.path.join(scratch, "t"), "x")
    assert spark.read.parquet(os.path.join(scratch, "t")).schema.simpleString() == \
        "struct<" + ",".join(f"{n}:{t}" for n, t in MESSAGE_LOG_FIELDS) + ">"


def test_kafka_options():
    assert topics.kafka_read_options("b:9092", "a, b ,c") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "a,b,c", "startingOffsets": "earliest",
        "failOnDataLoss": "false"}
    assert topics.kafka_write_options("b:9092", "out") == {"kafka.bootstrap.servers": "b:9092", "topic": "out"}


def test_run_until_caught_up_reports_a_failed_stream(spark, scratch):
    spark.createDataFrame([(1,)], "v int").write.parquet(os.path.join(scratch, "in"))
    bad = spark.readStream.schema("v int").parquet(os.path.join(scratch, "in")).selectExpr("assert_true(v < 0) AS x")
    with pytest.raises(Exception):
        run_until_caught_up(bad.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, "c")))


def test_command_line_runs_a_job_and_a_workflow(spark, small, scratch):
    from kerbside.__main__ import main
    out = os.path.join(scratch, "hourly")
    assert main(["job", "hourly_site_traffic", small, out]) == 0
    assert spark.read.parquet(out).count() == traffic.hourly_site_traffic(spark, small).count()
    source = {"source_type": "messages", "path": small, "name_filter": "feed_messages.parquet", "topic": "kv.demo"}
    target = {"target_type": "messages", "path": os.path.join(scratch, "kv"), "topic": "kv.reshaped"}
    path = os.path.join(scratch, "kv.json")
    with open(path, "w") as handle:
        json.dump(recipes.key_value(source=source, target=target), handle)
    assert main(["workflow", path]) == 0
    sent = topics.read_message_log(spark, os.path.join(scratch, "kv"), "kv.reshaped").collect()
    assert sent and all(set(json.loads(m.msg_value)) <= {"k1", "k2new", "k4", "k5", "k1added"} for m in sent)


def test_unwindowed_stream_aggregate_publishes_changed_rows(spark, small, scratch):
    source = {"source_type": "messages", "path": small, "name_filter": "feed_messages.parquet", "topic": "pvr.live"}
    target = {"target_type": "messages", "path": os.path.join(scratch, "out"), "topic": "speeds",
              "outputMode": "update", "checkpointLocation": os.path.join(scratch, "ckpt")}
    doc = _doc([_op("1", "Filter", [{"expr": "headway >= 0"}]),
                _op("2", "Agg", {"groupByCols": ["upper(class_name) as class_name_up", "direction_name as compass_bearing"],
                                 "aggCols": ["avg(speed) as avg_speed"]})],
               schema=[{"name": n, "datatype": t} for n, t in PASSAGE_FIELDS], source=source, target=target)
    workflow.start(spark, doc, available_now=True).awaitTermination()
    sent = topics.read_message_log(spark, os.path.join(scratch, "out"), "speeds").collect()
    batch = {(r.class_name_up, r.compass_bearing): r.avg_speed for r in workflow.build(spark, doc).collect()}
    latest = {}
    for m in sent:
        payload = json.loads(m.msg_value)
        latest[(payload.get("class_name_up"), payload.get("compass_bearing"))] = payload.get("avg_speed")
    assert latest.keys() == batch.keys()
    assert all(abs(latest[k] - batch[k]) < 1e-9 for k in batch if batch[k] is not None)


def test_chained_window_aggregates_on_a_stream(spark, small, scratch):
    source = {"source_type": "messages", "path": small, "name_filter": "feed_messages.parquet", "topic": "pvr.live"}
    target = {"target_type": "parquet", "path": os.path.join(scratch, "out"), "checkpointLocation": os.path.join(scratch, "c")}
    doc = recipes.vehicle_traffic(source=source, target=target)
    doc["workflow"]["ops"].append({"ops_order": "5", "ops_type": "Agg", "params_agg": {
        "WatermarkColumn": "window", "WatermarkDelayThreshold": "1 second", "WindowTimeColumn": "window",
        "WindowDuration": "1 hour", "groupByCols": ["site_id"], "aggCols": ["sum(count_vol) as vehicles"]}})
    workflow.start(spark, doc, available_now=True).awaitTermination()
    streamed = {(r.window.start, r.site_id): r.vehicles for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    batch = {(r.window.start, r.site_id): r.vehicles for r in workflow.build(spark, doc).collect()}
    assert streamed and set(streamed) <= set(batch)
    assert all(batch[k] == v for k, v in streamed.items())
    # every hour closed by the watermark is emitted: all but the last hours of the data
    assert len(streamed) >= len(batch) - 3 * len({s for _, s in batch})


def test_join_step_types_and_prefixes_a_csv_lookup(spark, scratch):
    path = os.path.join(scratch, "sensors.csv")
    with open(path, "w") as handle:
        # made-up sensor lookup whose column name clashes with the stream's
        handle.write("siteident,locname,lat,lon\n1157,Station Rd,53.09,-1.79\n")
    rows = spark.createDataFrame([("1157", "Old name")], "cosit string, locname string")
    doc = _doc([_op("1", "Join", {"join_type": "left_outer", "join_to_csv_dataset": path,
                                  "join_expr": "cosit = s_siteident", "lookup_prefix": "s_",
                                  "lookup_schema": "siteident string, locname string, lat double, lon double"})])
    out = workflow.build(spark, doc, source=rows)
    assert out.columns == ["cosit", "locname", "s_siteident", "s_locname", "s_lat", "s_lon"]
    row = out.first()
    assert (row.locname, row.s_locname, row.s_lat) == ("Old name", "Station Rd", 53.09)


def test_documents_written_for_lenient_sql_run_with_ansi_off(spark, small):
    # a document in the older style: plain to_timestamp and CASE recodes, over passages with bad time text
    doc = {"id": "legacy", "execution": {"app_name": "legacy"}, "workflow": {
        "source": {"source_type": "parquet", "path": small, "name_filter": "passages.parquet",
                   "schema": [{"name": n, "datatype": t} for n, t in PASSAGE_FIELDS]},
        "ops": [{"ops_order": "1", "ops_type": "Filter", "params_filter": [{"expr": "class_name != 'Class 0'"}],
                 "params_rename": None, "params_drop": None, "params_add": None, "params_agg": None, "params_join": None},
                {"ops_order": "2", "ops_type": "Add", "params_add": [{"new_name": "date", "expr": "to_timestamp(date)"}],
                 "params_rename": None, "params_drop": None, "params_filter": None, "params_agg": None, "params_join": None}],
        "target": {}}}
    with pytest.raises(Exception):
        workflow.build(spark, doc).write.format("noop").mode("overwrite").save()
    doc["execution"]["sql_ansi"] = False
    rows = workflow.build(spark, doc)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert rows.filter("date IS NULL").count() > 0 and rows.filter("date IS NOT NULL").count() > 0


def test_kafka_source_reaches_spark_and_names_the_missing_connector(spark):
    try:
        topics.read_kafka(spark, "localhost:9", "pvr.live", stream=True)
    except Exception as error:
        assert "kafka" in str(error).lower()
    else:
        # the connector is on the classpath: the stream is defined but not started
        pass
