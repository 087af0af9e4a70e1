"""Jobs read a table alike whether it is one file or a folder of part files; rare rows keep their defined results."""

import os

import pytest
from pyspark.sql import functions as F

from kerbside.functions.time import clock_seconds, parse_utc_time
from kerbside.operators.reshape import unpivot_sheets
from kerbside.plans import counts, feeds, journeys, traffic
from kerbside.streaming import jobs

FEEDS = ["feed_messages", "counter_counts", "device_counts", "sensors", "route_paths"]


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory):
    """The small feed tables written as folders of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in FEEDS:
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [jobs.topic_relay, jobs.vehicle_traffic_stream, jobs.sliding_class_speed_stream,
                                 jobs.journey_stream_enrich, jobs.counts_chain_stream, feeds.configured_workflow_run])
def test_part_files_give_the_rows_of_a_single_file(spark, small, parts, job):
    expected = job(spark, small)
    assert 0 < expected.count() == job(spark, parts).count()


def test_a_route_with_two_paths_counts_each_reading_once(spark, scratch):
    # readings and paths made up for this test
    readings = [(f"10:{m:02d}:00", "2025-02-03", f"00:0{1 + m // 15}:00", "R1") for m in (0, 15, 30, 45)]
    spark.createDataFrame(readings, "time string, date string, jt string, route string").write.parquet(f"{scratch}/journey_times.parquet")
    spark.createDataFrame([("R1", "[[1.0,2.0]]"), ("R1", "[[3.0,4.0]]")], "routename string, coord string").write.parquet(f"{scratch}/route_paths.parquet")
    assert journeys.route_journey_quantiles(spark, scratch).first()["rows"] == 4
    assert journeys.journey_missing_readings(spark, scratch).first()["readings"] == 4
    assert journeys.journey_band_all_readings(spark, scratch).count() == 4
    assert journeys.route_latest_reading(spark, scratch).count() == 1
    assert journeys.journey_time_reliability(spark, scratch).first()["readings"] == 4
    assert journeys.route_congestion(spark, scratch).count() == 2


def test_text_ending_in_a_line_feed_is_no_time(spark):
    rows = spark.createDataFrame([("2025-02-03 10:00:00", "00:05:10"), ("2025-02-03 10:00:00\n", "00:05:10\n")], "t string, d string")
    got = rows.select(parse_utc_time("t").isNull(), clock_seconds("d")).collect()
    assert [tuple(r) for r in got] == [(False, 310), (True, None)]


def test_a_sheet_row_without_cells_gives_nothing(spark):
    rows = [("R", 0, ["time", "Mon 03/02/25"]), ("R", 1, []), ("R", 2, ["10:00:00", "00:01:00"])]
    out = unpivot_sheets(spark.createDataFrame(rows, "sheet_route string, row_no int, cells array<string>"))
    assert [r.time for r in out.collect()] == ["10:00:00"]


def test_unknown_sites_and_odd_speeds(spark, small, scratch):
    # one site that no sensor row names, made up for this test
    unknown = F.lit("'000009999999")
    for name, site in [("passages", "site_id"), ("counter_counts", "cosit"), ("device_counts", "cosit")]:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        rare = table.limit(3).withColumn(site, unknown if name == "passages" else F.lit('="000009999999"' if name == "counter_counts" else '="MAC090009999999"'))
        if name == "passages":
            rare = rare.withColumn("speed", F.lit(float("nan")).cast("float")).unionAll(rare.limit(1).withColumn("speed", F.lit(65.0).cast("float")))
        table.unionAll(rare).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{small}/sensors.parquet").write.parquet(f"{scratch}/sensors.parquet")
    assert [(r.site, r.passage_count) for r in traffic.passages_at_unknown_sites(spark, scratch).collect()] == [("9999999", 4)]
    assert [(r.cosit, r.rows) for r in counts.unlocated_count_sites(spark, scratch).collect()] == [("9999999", 6)]
    bands = traffic.speed_band_counts(spark, scratch).where("site = '9999999'").collect()
    assert [(r.band, r.passages) for r in bands] == [("60+", 1)]
