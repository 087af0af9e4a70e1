import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kerbside.operators.ranges import interval_join
from kerbside.plans import journeys
from kerbside.plans.sql import result_sql
from tests.compare import duck_rows

WITH_SQL = [
    "journey_times_enrich", "route_journey_quantiles_exact", "journey_band_all_readings", "route_latest_reading",
    "journey_missing_readings", "route_congestion", "same_weekday_journey_time", "route_path_points",
    "journey_sheets_to_rows", "sheets_to_route_congestion", "journey_time_reliability",
    "journey_time_by_volume", "congestion_vehicle_speeds",
]


def _positive_times(folder):
    one_path = "(SELECT routename, min(coord) AS coord FROM route_paths GROUP BY routename)"
    sql = result_sql("journey_times_enrich").replace("JOIN route_paths", f"JOIN {one_path}")
    _, rows = duck_rows(folder, f"SELECT route, jt_secs FROM ({sql}) WHERE jt_secs > 0")
    groups = {}
    for route, secs in rows:
        groups.setdefault(route, []).append(secs)
    return groups


def test_route_journey_quantiles_within_rank_tolerance(spark, medium):
    df = journeys.route_journey_quantiles(spark, medium)
    assert df.columns == ["route", "p20", "p40", "p60", "p80", "avg_jt_secs", "rows"]
    groups = _positive_times(medium)
    got = {r.route: r for r in df.collect()}
    assert set(got) == set(groups)
    for route, values in groups.items():
        n = len(values)
        assert got[route].rows == n
        assert abs(got[route].avg_jt_secs - sum(values) / n) < 1e-9
        for p, q in ((0.2, got[route].p20), (0.4, got[route].p40), (0.6, got[route].p60), (0.8, got[route].p80)):
            below = sum(1 for v in values if v < q)
            upto = sum(1 for v in values if v <= q)
            assert q in values and below / n - 0.01 <= p <= upto / n + 0.01


def test_route_congestion_approx_differs_only_between_percentiles(spark, medium):
    exact = sorted(tuple(r) for r in journeys.route_congestion(spark, medium).collect())
    approx = sorted(tuple(r) for r in journeys.route_congestion_approx(spark, medium).collect())
    assert [(r, s, c) for r, s, _, c in exact] == [(r, s, c) for r, s, _, c in approx]
    assert exact


def test_journey_time_breakdown_pivots_the_same_weekday_rows(spark, medium):
    wide = journeys.journey_time_breakdown(spark, medium)
    long = journeys.same_weekday_journey_time(spark, medium).collect()
    labels = sorted({r.dt_str for r in long})
    assert wide.columns == ["route"] + labels
    cells = {(r.route, r.dt_str): r.avg_jt_secs for r in long}
    rows = wide.collect()
    assert {r.route for r in rows} == {route for route, _ in cells}
    for row in rows:
        for label in labels:
            expected = cells.get((row.route, label))
            got = row[label]
            assert (got is None and expected is None) or abs(got - expected) < 1e-9


def test_enrichment_matches_routes_exactly_and_reads_durations(spark):
    # made-up readings and paths: a trailing space, a route with two paths, odd durations
    rows = spark.createDataFrame([
        ("08:00:00", "2025-02-03", "00:05:10", "R1"), ("08:00:00", "2025-02-03", "24:00:00", "R1 "),
        ("08:15:00", "2025-02-03", "", "R2"), ("08:30:00", None, None, "R2"),
    ], "time string, date string, jt string, route string")
    paths = spark.createDataFrame([("R1", "[[1.0, 2.0]]"), ("R2", "[[3.0, 4.0]]"), ("R2", "[[5.0, 6.0]]")],
                                  "routename string, coord string")
    got = sorted((r.route, r.jt_secs, r.coord, r.datetime is None) for r in journeys.enrich_journeys(rows, paths).collect())
    assert got == [
        ("R1", 310, "[[1.0, 2.0]]", False), ("R1 ", None, None, False),
        ("R2", None, "[[3.0, 4.0]]", False), ("R2", None, "[[3.0, 4.0]]", True),
        ("R2", None, "[[5.0, 6.0]]", False), ("R2", None, "[[5.0, 6.0]]", True),
    ]


@pytest.mark.parametrize("days", [1, 7, 30])
def test_trend_of_any_span_comes_from_the_stored_summaries(spark, medium, days):
    timed = journeys.timed_readings(spark, medium).filter("datetime IS NOT NULL AND jt_secs > 0").collect()
    found = {(r.route, r.dt): r for r in journeys.spread_over_days(journeys.daily_summaries(journeys.timed_readings(spark, medium)), days).collect()}
    by_day = {}
    for r in timed:
        by_day.setdefault((r.route, r.datetime.replace(hour=0, minute=0, second=0)), []).append(r.jt_secs)
    assert set(found) == set(by_day)
    for (route, dt), r in found.items():
        values = [v for back in range(days) for v in by_day.get((route, dt - timedelta(days=back)), [])]
        n = len(values)
        assert r.readings == n and abs(r.avg_jt_secs - sum(values) / n) < 1e-9 and r.p20 <= r.p40 <= r.p60 <= r.p80
        for share, q in ((0.2, r.p20), (0.4, r.p40), (0.6, r.p60), (0.8, r.p80)):
            assert q in values and sum(v < q for v in values) / n <= share + 0.01 and sum(v <= q for v in values) / n >= share - 0.01


def test_interval_join_equals_the_plain_condition(spark):
    start = datetime(2025, 2, 3)
    # made-up times and intervals, of which some are long, empty or end where a bin does
    points = spark.createDataFrame([(i % 3 or None, start + timedelta(minutes=7 * i)) for i in range(300)], "site int, at timestamp")
    spans = spark.createDataFrame([(i % 3, start + timedelta(minutes=20 * i), start + timedelta(minutes=20 * i + [0, 40, 60, 500][i % 4])) for i in range(60)],
                                  "site int, since timestamp, until timestamp")
    joined = interval_join(points, spans, ["site"], "at", "since", "until", width=3600)
    plain = points.join(spans, "site").filter((F.col("at") >= F.col("since")) & (F.col("at") < F.col("until")))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.select(joined.columns).collect()))
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
