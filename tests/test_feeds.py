import json
import math
import os

import pytest

from kerbside.plans import counts, feeds, reports
from kerbside.plans.sql import result_sql
from kerbside.streaming import jobs

JOBS = {
    "decode_vehicle_messages": feeds.decode_vehicle_messages,
    "export_header_mapping": feeds.export_header_mapping,
    "key_value_reshape": feeds.key_value_reshape,
    "count_topics_normalise": counts.count_topics_normalise,
    "configured_workflow_run": feeds.configured_workflow_run,
    "speed_count_series": reports.speed_count_series,
    "same_weekday_speed": reports.same_weekday_speed,
    "same_weekday_speed_per_site": reports.same_weekday_speed_per_site,
}


def test_published_passages_round_trip(spark, small):
    published = jobs.passage_feed_publish(spark, small)
    assert published.columns == ["msg_key", "msg_value"]
    source = spark.read.parquet(os.path.join(small, "passages.parquet")).collect()
    sent = published.collect()
    assert len(sent) == len(source)
    for row, message in zip(source, sent):
        assert message.msg_key is None
        payload = json.loads(message.msg_value)
        assert list(payload) == list(row.asDict())
        for name, value in row.asDict().items():
            got = payload[name]
            if isinstance(value, float) and not math.isnan(value):
                assert got is not None and abs(got - value) <= 1e-6 * max(1.0, abs(value))
            elif isinstance(value, float):
                assert got is None
            else:
                assert got == value


def test_traffic_messages_round_trip(spark, small):
    rows = reports.rows_to_json_messages(spark, small)
    first = json.loads(rows.first().msg_value)
    assert list(first) [:4] == ["window", "site_id", "direction_name", "class_name"]
    assert set(first["window"]) == {"start", "end"}
    back = reports.traffic_from_messages(rows)
    direct = reports.traffic.vehicle_traffic_per_minute(spark, small)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_reports_read_the_landed_table(spark, small, scratch):
    from kerbside.sources.files import land_batch
    minutes = reports.traffic.vehicle_traffic_per_minute(spark, small)
    folder = os.path.join(scratch, "landed")
    land_batch(minutes, "window_start", folder)
    landed = spark.read.parquet(folder)
    for build in (reports.same_weekday_speed_from, reports.same_weekday_speed_per_site_from,
                  reports.speed_count_series_from):
        a = sorted(map(str, build(landed).collect()))
        b = sorted(map(str, build(minutes).collect()))
        assert a == b and a
