import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.functions import bands, clock_seconds, parse_utc_time
from kerbside.functions.paths import path_points_expr
from kerbside.operators.lookup import lookup_join
from kerbside.plans import journeys
from kerbside.sources.messages import decode_json, to_messages

FIELDS = [("k1", "string"), ("k2", "string"), ("k4", "int"), ("k5", "float")]


def test_decode_keeps_every_message_and_nulls_what_does_not_fit(spark):
    # made-up payloads covering the feed's dirt
    payloads = [
        '{"k1":"a","k2":"v2","k4":1,"k5":2.5}',      # clean
        '{"k1":"a","k4":1.0,"k5":"2.5"}',             # 1.0 in an int, text in a float, k2 missing
        '{"K1":"a","k2":" v2 ","extra":true}',       # wrong case, spaces kept, extra field
        '[{"k1":"a"}]', '', '{"k1":"a","k2":"v', None,
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "msg_value string")
    got = [tuple(r) for r in decode_json(df, FIELDS).collect()]
    assert got == [("a", "v2", 1, 2.5), ("a", None, None, None), (None, " v2 ", None, None),
                   (None, None, None, None), (None, None, None, None), (None, None, None, None),
                   (None, None, None, None)]


def test_messages_leave_out_or_keep_nulls(spark):
    df = spark.createDataFrame([("a", None, float("nan"), datetime(2025, 2, 3, 10, 0, 0, 123456))],
                               "s string, n int, x double, t timestamp")
    nested = df.select(F.struct(F.col("t").alias("start"), F.col("t").alias("end")).alias("window"), "s", "n", "x")
    left_out = json.loads(to_messages(nested).first().msg_value)
    assert left_out["window"] == {"start": "2025-02-03T10:00:00.123Z", "end": "2025-02-03T10:00:00.123Z"}
    assert "n" not in left_out
    kept = json.loads(to_messages(df, keep_nulls=True).first().msg_value)
    assert kept["n"] is None and kept["x"] is None and kept["t"] == "2025-02-03T10:00:00.123Z"


@pytest.mark.parametrize("text, seconds", [
    ("00:00:00", 0), ("00:01:10", 70), ("23:59:59", 86399), ("01:02", 3720), ("24:00:00", None),
    ("26:13:00", None), ("00:60:00", None), ("", None), (None, None), ("1:02:03", None), ("ab:cd:ef", None),
])
def test_clock_seconds(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "jt string")
    assert df.select(clock_seconds("jt").alias("s")).first().s == seconds


def test_time_text_reads_as_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2025-02-03T10:00:00Z",), ("2025-02-03 10:00:00",)], "d string")
        epochs = [r.e for r in df.select(F.unix_seconds(parse_utc_time("d")).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epochs == [1738576800, 1738576800]


def test_colour_bands_are_strict(spark):
    df = spark.createDataFrame([(59,), (60,), (79,), (80,), (None,)], "v int")
    colours = [r.c for r in df.select(bands.congestion_colour(F.col("v"), F.lit(60), F.lit(80)).alias("c")).collect()]
    assert colours == [bands.GREEN, bands.ORANGE, bands.ORANGE, bands.RED, bands.RED]


def test_path_text_that_is_not_pairs_gives_nothing(spark):
    df = spark.createDataFrame([("[[1.5, 2.5],[3, 4]]",), ("[[1.5, 2.5],[3]]",), ("[[1.5, 2.5",), ("[]",)], "coord string")
    got = [r.p for r in df.select(path_points_expr("coord").alias("p")).collect()]
    assert got == [[[1.5, 2.5], [3.0, 4.0]], None, None, []]


def test_latest_day_of_only_zero_readings_still_sets_the_weekday(spark):
    # made-up readings: the route's latest day (a Monday) has only zero readings
    rows = [("00:05:00", "R", datetime(2025, 2, 3, 8), 300), ("00:06:00", "R", datetime(2025, 2, 4, 8), 360),
            ("00:00:00", "R", datetime(2025, 2, 10, 8), 0)]
    enriched = spark.createDataFrame(rows, "jt string, route string, datetime timestamp, jt_secs int")
    out = journeys.same_weekday_journeys(enriched).collect()
    assert [(r.dt, r.dt_str, r.avg_jt_secs) for r in out] == [(datetime(2025, 2, 3), "2025-02-03 Mon", 300.0)]


def test_lookup_join_keeps_unmatched_and_null_keys(spark):
    rows = spark.createDataFrame([("1",), ("2",), (None,)], "cosit string")
    sensors = spark.createDataFrame([("1", "A"), ("1", "B")], "siteident string, locname string")
    got = sorted((r.cosit or "", r.locname or "") for r in lookup_join(rows, sensors, "cosit = siteident").collect())
    assert got == [("", ""), ("1", "A"), ("1", "B"), ("2", "")]


def test_right_outer_lookup_join_on_a_stream_is_rejected(spark, scratch):
    spark.createDataFrame([("1",)], "cosit string").write.parquet(scratch + "/in")
    stream = spark.readStream.schema("cosit string").parquet(scratch + "/in")
    sensors = spark.createDataFrame([("1", "A")], "siteident string, locname string")
    joined = stream.join(sensors, stream.cosit == sensors.siteident, "right_outer")
    with pytest.raises(Exception):
        joined.writeStream.format("noop").option("checkpointLocation", scratch + "/c").start().awaitTermination(30)


def test_a_lookup_of_few_but_long_rows_is_joined_by_shuffle(spark, scratch):
    # made-up lookups of 40 rows: short names, and 400 kB of text each
    keys = spark.range(40).select(F.col("id").cast("string").alias("siteident"))
    long_text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(6000)), lambda i: F.sha2(F.concat("siteident", i.cast("string")), 256)), "")
    keys.withColumn("locname", F.concat(F.lit("Road "), "siteident")).write.parquet(scratch + "/short")
    keys.withColumn("locname", long_text).write.parquet(scratch + "/long")
    spark.range(1000).select((F.col("id") % 50).cast("string").alias("cosit")).write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows")
    for name, broadcast in (("short", True), ("long", False)):
        joined = lookup_join(rows, spark.read.parquet(f"{scratch}/{name}"), "cosit = siteident")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast and ("SortMergeJoin" in plan) != broadcast
        assert joined.count() == 1000 and joined.filter("locname IS NULL").count() == 200


def test_decoding_keeps_only_values_of_the_declared_type(spark):
    # made-up payloads: numbers, booleans and objects as text, and text or endless numbers as floats
    texts = ['{"k1":310,"k5":"NaN"}', '{"k1":true,"k5":1e999}', '{"k1":{"a":1},"k5":NaN}', '{"k1":"310","k5":3}', '{"k1":null,"k5":true}']
    df = spark.createDataFrame([(x,) for x in texts], "msg_value string")
    got = [tuple(r) for r in decode_json(df, [("k1", "string"), ("k5", "float")]).collect()]
    assert got == [(None, None), (None, None), (None, None), ("310", 3.0), (None, None)]


def test_sheet_unpivot_handles_footers_blank_cells_and_other_headers(spark):
    from kerbside.operators.reshape import unpivot_sheets
    # a made-up sheet: a notes column, an impossible day, a footer and a row without a time
    rows = [
        ("R9", 0, ["time", "Mon 03/02/25", "Notes", "Sun 30/02/25", "Tue 04/02/99"]),
        ("R9", 1, ["00:00:00", "00:01:10", "x", "00:02:00", "-"]),
        ("R9", 2, ["00:15:00", None, "y", "00:03:00", "00:04:00"]),
        ("R9", 97, ["", "Source: loop survey", None, None, None]),
        ("R9", 98, [None, None, None, None, None]),
    ]
    df = spark.createDataFrame(rows, "sheet_route string, row_no int, cells array<string>")
    got = sorted(tuple(r) for r in unpivot_sheets(df).collect())
    assert got == [
        ("00:00:00", "2025-02-03", "00:01:10", "R9"), ("00:00:00", "2099-02-04", "00:00:00", "R9"),
        ("00:15:00", "2025-02-03", "", "R9"), ("00:15:00", "2099-02-04", "00:04:00", "R9"),
    ]
