import os

import pytest
from pyspark.sql import functions as F

from kerbside.plans import traffic
from kerbside.plans.sql import result_sql
from tests.compare import duck_rows

WITH_SQL = [
    "vehicle_traffic_per_minute", "hourly_site_traffic", "daily_class_mix", "latest_day_site_traffic",
    "weekday_hour_speed_profile", "sliding_class_speed", "class_direction_speed_totals",
    "passages_at_known_sites", "speeding_share", "passages_at_unknown_sites", "speed_band_counts", "unusual_site_hours",
]

# every passage site of the medium tables has a lookup row
MAY_BE_EMPTY = {"passages_at_unknown_sites"}


def test_site_speed_quantiles_rank_within_tolerance(spark, medium):
    df = traffic.site_speed_quantiles(spark, medium)
    assert df.columns == ["site_id", "direction_name", "p50", "p85", "rows"]
    got = {(r.site_id, r.direction_name): r for r in df.collect()}
    _, rows = duck_rows(medium, """
        SELECT regexp_replace(site_id, '^''?0*', '') AS s, direction_name, speed FROM passages
        WHERE speed IS NOT NULL""")  # these tables hold no NaN
    groups = {}
    for s, d, v in rows:
        groups.setdefault((s, d), []).append(v)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].rows == n
        for p, q in ((0.5, got[key].p50), (0.85, got[key].p85)):
            below = sum(1 for v in values if v < q)
            at_or_below = sum(1 for v in values if v <= q)
            # some rank of q lies within 1% of p
            assert below / n - 0.01 <= p <= at_or_below / n + 0.01, (key, p, q)


def test_speed_bands_leave_out_negative_and_null_speeds(spark):
    # made-up passages covering band edges, a negative and a null speed
    rows = [("'0001", 0.0), ("'0001", 19.99), ("0001", 20.0), ("1", 60.0), ("1", 250.0), ("1", -1.0), ("1", None)]
    df = spark.createDataFrame(rows, "site_id string, speed float")
    bands = traffic.speed_bands(spark)
    joined = df.join(F.broadcast(bands), (df.speed >= bands.lo) & (bands.hi.isNull() | (df.speed < bands.hi)))
    got = sorted((r.band, r["count"]) for r in joined.groupBy("band").count().collect())
    assert got == [("0-20", 2), ("20-30", 1), ("60+", 2)]


def test_site_speed_quantiles_count_every_speed(spark, scratch):
    # made-up passages, one with a NaN speed and one without any
    rows = spark.createDataFrame([("1", "North", 30.0), ("1", "North", float("nan")), ("1", "North", None)], "site_id string, direction_name string, speed float")
    rows.write.parquet(f"{scratch}/passages.parquet")
    assert [r.rows for r in traffic.site_speed_quantiles(spark, scratch).collect()] == [2]
