import os

import pytest

from kerbside.plans import counts
from kerbside.plans.sql import result_sql

WITH_SQL = [
    "counter_counts_normalise", "device_counts_normalise", "located_counts_merge", "inner_located_counts",
    "unlocated_count_sites", "daily_location_volume", "latest_reading_per_site", "hourly_location_counts",
    "latest_day_volume", "same_weekday_volume", "counter_class_mix", "site_feed_gaps", "lane_balance",
]

# every count site of the medium tables has a sensor row
MAY_BE_EMPTY = {"unlocated_count_sites"}


def test_device_site_keeps_inner_zeros_and_lane_codes(spark):
    # made-up device rows: wrapped and bare ids, lane texts that must not match
    rows = [('="MAC09000207041"', "Channel 1"), ("MAC09000100203", "Channel 2"), ('="MAC09000207041"', "channel 1"),
            ('="MAC09000207041"', "Channel 1 "), ('="MAC09000207041"', None)]
    df = spark.createDataFrame([(None, c, 1, lane, 1, "N", 3, 0, None, 30.0, 1) for c, lane in rows],
                               "date string, cosit string, lane_number int, lane_description string, "
                               "lane_direction int, direction_description string, volume int, flags int, "
                               "flag_text string, avg_speed float, pmlhgv int")
    got = [(r.cosit, r.lane_description) for r in counts.normalise_device(df).collect()]
    assert got == [("207041", "SB_1"), ("100203", "SB_2"), ("207041", "Others"), ("207041", "Others"),
                   ("207041", "Others")]


def test_feed_gaps_count_each_interval_once(spark, scratch):
    import os

    from kerbside.sources.schemas import COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS, ddl
    # made-up counts: one site, two lanes in one interval, a re-sent row, another interval, an unreadable time
    base = {n: None for n, _ in COUNTER_COUNT_FIELDS}
    rows = []
    for date, lane in [("2025-02-03 10:00:00", "Channel 1"), ("2025-02-03 10:00:00", "Channel 2"),
                       ("2025-02-03 10:00:00", "Channel 2"), ("2025-02-03 10:05:00", "Channel 1"), ("n/a", "Channel 1")]:
        row = dict(base, date=date, cosit='="000000001157"', lane_description=lane, volume=3)
        rows.append(tuple(row[n] for n, _ in COUNTER_COUNT_FIELDS))
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, ddl(COUNTER_COUNT_FIELDS)).write.parquet(os.path.join(folder, "counter_counts.parquet"))
    spark.createDataFrame([], ddl(DEVICE_COUNT_FIELDS)).write.parquet(os.path.join(folder, "device_counts.parquet"))
    got = [tuple(r) for r in counts.site_feed_gaps(spark, folder).collect()]
    from datetime import datetime
    assert got == [("1157", datetime(2025, 2, 3), 2, 286, 4)]


def test_shares_sum_to_one_per_site_and_day(spark, medium):
    from pyspark.sql import functions as F
    for df, key in ((counts.lane_balance(spark, medium), "cosit"), (counts.counter_class_mix(spark, medium), "site")):
        sums = df.filter(F.col("share").isNotNull()).groupBy(key, "dt").agg(F.sum("share").alias("s"))
        assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0 and sums.count() > 0
