import os

from pyspark.sql import functions as F

from kerbside.operators.reshape import tag_source_file, unpivot_days
from kerbside.operators.steps import query_view
from kerbside.plans import counts, journeys, traffic
from kerbside.sources import files
from kerbside.sources.schemas import COUNT_HEADERS, COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS
from kerbside.streaming.runs import run_until_caught_up

# a made-up device export with display headers; the id is a spreadsheet formula with doubled quotes
DEVICE_CSV = (
    "Sdate,Cosit,LaneNumber,LaneDescription,LaneDirection,DirectionDescription,Volume,Flags,Flag Text,AvgSpeed,PmlHGV\n"
    '2025-02-03 10:00:00,"=""MAC09000207041""",1,Channel 1,1,Northbound,12,0,,41.5,20\n'
    '2025-02-03 10:05:00,"=""MAC09000207041""",2,"Channel 2",1,Northbound,,0,"a, b",,\n'
)


def test_feed_csv_ingest_maps_headers_and_types(spark, scratch):
    os.makedirs(os.path.join(scratch, "feed"))
    with open(os.path.join(scratch, "feed", "device.csv"), "w") as handle:
        handle.write(DEVICE_CSV)
    rows = files.read_feed_csv(spark, os.path.join(scratch, "feed"), COUNT_HEADERS, DEVICE_COUNT_FIELDS)
    assert rows.columns == [n for n, _ in DEVICE_COUNT_FIELDS]
    got = rows.collect()
    assert got[0].cosit == '="MAC09000207041"' and got[0].volume == 12 and got[1].volume is None
    assert got[1].flag_text == "a, b"
    normalised = counts.normalise_device(rows).collect()
    assert [(r.cosit, r.lane_description) for r in normalised] == [("207041", "SB_1"), ("207041", "SB_2")]


def test_feed_csv_stream_reads_each_file_once(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    with open(os.path.join(feed, "a.csv"), "w") as handle:
        handle.write(DEVICE_CSV)
    fields = DEVICE_COUNT_FIELDS
    headers = {k: v for k, v in COUNT_HEADERS.items() if v in dict(fields)}
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = files.read_feed_csv(spark, feed, headers, fields, stream=True)
        run_until_caught_up(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt))
        return spark.read.parquet(out).count()

    assert run() == 2
    with open(os.path.join(feed, "b.csv"), "w") as handle:
        handle.write(DEVICE_CSV)
    assert run() == 4
    assert run() == 4


def test_headed_csv_sink_round_trips_sheet_rows(spark, small, scratch):
    folder = journeys.export_sheet_rows(spark, small, os.path.join(scratch, "rows"))
    back = spark.read.option("header", "true").csv(folder)
    assert back.columns == ["time", "date", "jt", "route"]
    assert back.count() == journeys.journey_sheets_to_rows(spark, small).count()


def test_wide_matrix_unpivot_with_file_tags(spark, scratch):
    folder = os.path.join(scratch, "matrix")
    os.makedirs(folder)
    with open(os.path.join(folder, "JT_R7.csv"), "w") as handle:
        # a made-up journey matrix export: a blank footer row, an empty cell and a no-reading cell
        handle.write("time,Mon 03/02/25,Tue 04/02/25,note\n00:00:00,00:01:10,-,x\n00:15:00,,00:02:05,y\n,00:09:00,,\n")
    wide = tag_source_file(spark.read.option("header", "true").csv(folder), r"^(.*)\.csv$", "route")
    long = unpivot_days(wide, route_col="route").collect()
    assert sorted(tuple(r) for r in long) == [
        ("00:00:00", "2025-02-03", "00:01:10", "JT_R7"), ("00:00:00", "2025-02-04", "00:00:00", "JT_R7"),
        ("00:15:00", "2025-02-03", "", "JT_R7"), ("00:15:00", "2025-02-04", "00:02:05", "JT_R7")]


def test_sql_over_a_named_view(spark, small):
    rows = traffic.vehicle_traffic_per_minute(spark, small)
    out = query_view(rows, "minutes", "SELECT site_id, sum(count_vol) AS n FROM minutes GROUP BY site_id")
    assert out.agg(F.sum("n")).first()[0] == rows.agg(F.sum("count_vol")).first()[0]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookups_are_broadcast_and_nothing_runs_in_python(spark, small):
    for df in (counts.located_counts_merge(spark, small), journeys.journey_times_enrich(spark, small),
               traffic.speed_band_counts(spark, small), traffic.passages_at_known_sites(spark, small)):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan, plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_the_columns_used(spark, small):
    plan = traffic.vehicle_traffic_per_minute(spark, small)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read.startswith("ReadSchema: struct<site_id:string,date:string,direction_name:string,class_name:string,speed:float>")
    assert "PushedFilters: [IsNotNull(class_name), Not(EqualTo(class_name,Class 0))]" in plan


def test_counter_feed_fields_cover_the_header_dictionary():
    assert [COUNT_HEADERS[h] for h in COUNT_HEADERS] == [n for n, _ in COUNTER_COUNT_FIELDS]


def test_batch_landing_prunes_day_folders(spark, small, scratch):
    folder = os.path.join(scratch, "traffic")
    files.land_batch(traffic.vehicle_traffic_per_minute(spark, small), "window_start", folder)
    schema = ("__time timestamp, window_end timestamp, site_id string, direction_name string, class_name string, "
              "avg_speed double, count_vol bigint, day string")
    table = files.read_reporting_table(spark, folder, schema)
    one_day = table.filter(F.col("day") == "2025-02-03")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-02-03" in plan
    assert one_day.count() == traffic.vehicle_traffic_per_minute(spark, small).filter(
        F.to_date("window_start") == "2025-02-03").count() > 0
    assert table.count() == traffic.vehicle_traffic_per_minute(spark, small).count()


def test_overwriting_a_landing_replaces_only_its_days(spark, small, scratch):
    folder = os.path.join(scratch, "traffic")
    minutes = traffic.vehicle_traffic_per_minute(spark, small)
    files.land_batch(minutes, "window_start", folder)
    one_day = minutes.filter(F.to_date("window_start") == "2025-02-03")
    files.land_batch(one_day, "window_start", folder, mode="overwrite")
    files.land_batch(one_day, "window_start", folder, mode="overwrite")
    assert spark.read.parquet(folder).count() == minutes.count()


def test_local_session_without_a_checkpoint_setting_gets_its_own_folder(scratch):
    import subprocess
    import sys
    conf_dir = os.path.join(scratch, "conf")
    os.makedirs(conf_dir)
    script = (
        "from kerbside.session import build_session, materialize, shared_dir\n"
        "spark = build_session(master='local[1]')\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "folder = shared_dir(spark)\n"
        "assert folder == shared_dir(spark)\n"
        "print(materialize(spark.range(3)).count())\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir,
               PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "3"
