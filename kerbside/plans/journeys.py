"""Journey-time jobs: enrichment, percentiles, congestion bands, latest readings, sheets.

Journey rows are quarter-hour readings per route.  The path lookup and the
per-route statistics (one row per route) are small beside them; exact percentiles work on per-value counts, so a route's cost is
bounded by its distinct durations (under 86,400), not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.bands import congestion_colour
from kerbside.functions.paths import path_points_expr
from kerbside.functions.time import clock_seconds, day_label, day_start, parse_utc_time
from kerbside.operators.lookup import lookup_join
from kerbside.operators.quantiles import DEFAULT_ACCURACY, approx_percentiles, exact_percentiles
from kerbside.operators.latest import rows_at_latest, same_weekday_days
from kerbside.operators.ranges import interval_join
from kerbside.operators.reshape import unpivot_sheets
from kerbside.operators.sketches import percentiles_of, summarise
from kerbside.plans import recipes, workflow
from kerbside.plans.counts import merged_counts
from kerbside.plans.traffic import timed_speeds
from kerbside.session import materialize, use_utc
from kerbside.sources.files import write_headed_csv
from kerbside.sources.tables import read_table

QUARTILE_PERCENTS = [20, 40, 60, 80]


def enrich_journeys(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Journey rows with ``datetime``, ``jt_secs`` and the route's path (table or stream).

    Output: ``jt, route, datetime, jt_secs, coord``; a route with two paths
    gives two rows, a route with none a null ``coord``.
    """
    doc = recipes.journey_times()
    return workflow.apply_steps(rows, workflow.ordered_steps(doc), lookups={"route_paths": paths})


def journey_times_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-hour journey readings as timed rows with seconds and the route's path."""
    use_utc(spark)
    return enrich_journeys(read_table(spark, folder, "journey_times"), read_table(spark, folder, "route_paths"))


def time_journeys(rows: DataFrame) -> DataFrame:
    """Journey rows with ``datetime`` and ``jt_secs``, one for each reading: ``jt, route, datetime, jt_secs``."""
    return rows.select("jt", "route", parse_utc_time("concat(date, ' ', time)").alias("datetime"), clock_seconds("jt").alias("jt_secs"))


def timed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter-hour readings of ``journey_times`` with their time and seconds."""
    use_utc(spark)
    return time_journeys(read_table(spark, folder, "journey_times"))


def _positive(timed: DataFrame) -> DataFrame:
    return timed.filter(F.col("jt_secs") > 0)


def exact_route_percentiles(timed: DataFrame, percents: list[int] = QUARTILE_PERCENTS, latest_of: str | None = None) -> DataFrame:
    """Exact percentiles of positive journey times per route: ``route, p<N>...``, with ``latest_of`` also ``latest``."""
    return exact_percentiles(_positive(timed), ["route"], "jt_secs", percents, latest_of=latest_of)


def route_journey_quantiles(spark: SparkSession, folder: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate 20/40/60/80th percentiles, exact mean and count of positive journey times per route."""
    timed = timed_readings(spark, folder)
    return approx_percentiles(
        _positive(timed), ["route"], "jt_secs", [0.2, 0.4, 0.6, 0.8], accuracy=accuracy,
        extra=[F.avg("jt_secs").alias("avg_jt_secs"), F.count(F.lit(1)).alias("rows")])


def route_journey_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 20/40/60/80th percentiles of positive journey times per route."""
    return exact_route_percentiles(timed_readings(spark, folder))


def band_readings(timed: DataFrame, stats: DataFrame) -> DataFrame:
    """Colour positive, timed readings against their route's p60 and p80."""
    readings = _positive(timed).filter(F.col("datetime").isNotNull())
    small = materialize(stats.select(F.col("route").alias("_route"), "p60", "p80"))
    joined = readings.join(small, readings["route"] == small["_route"], "inner")
    return joined.select("route", "datetime", "jt_secs",
                         congestion_colour(F.col("jt_secs"), F.col("p60"), F.col("p80")).alias("color"))


def journey_band_all_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every positive journey reading coloured against its route's 60th and 80th percentiles."""
    timed = timed_readings(spark, folder)
    return band_readings(timed, exact_route_percentiles(timed, [60, 80]))


def latest_readings(timed: DataFrame) -> DataFrame:
    """Rows of each route at its latest positive reading's time, whatever their own reading."""
    return rows_at_latest(timed, ["route"], "datetime", among=F.col("jt_secs") > 0)


def route_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's latest positive reading time and every reading taken at that moment."""
    return latest_readings(timed_readings(spark, folder)).select("route", "datetime", "jt_secs")


def journey_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and UTC day: readings, zero readings, unreadable readings and positive readings."""
    timed = timed_readings(spark, folder).filter(F.col("datetime").isNotNull())
    return timed.groupBy("route", day_start("datetime").alias("dt")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("jt_secs") == 0, 1)).alias("zero_readings"),
        F.count(F.when(F.col("jt_secs").isNull(), 1)).alias("bad_readings"),
        F.count(F.when(F.col("jt_secs") > 0, 1)).alias("positive_readings"))


def congestion(timed: DataFrame, paths: DataFrame, stats: DataFrame) -> DataFrame:
    """Colour each route's readings at its latest positive time and attach the route's path.

    ``stats`` holds ``route, p60, p80`` and ``latest``, the time of the latest
    positive reading.  Routes without a path drop out; a route with two paths
    gives both.
    """
    small = materialize(stats.select(F.col("route").alias("_route"), "p60", "p80", "latest"))
    at_latest = (timed["route"] == small["_route"]) & (timed["datetime"] == small["latest"])
    banded = timed.join(small, at_latest, "inner").select(
        "route", "jt_secs", congestion_colour(F.col("jt_secs"), F.col("p60"), F.col("p80")).alias("color"))
    located = lookup_join(banded, paths.select("routename", "coord"), "route = routename", "inner")
    return located.select("route", "jt_secs", "color", "coord")


def route_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's latest positive reading coloured against its exact percentiles, with its path."""
    timed = timed_readings(spark, folder)
    return congestion(timed, read_table(spark, folder, "route_paths"), exact_route_percentiles(timed, [60, 80], "datetime"))


def route_congestion_approx(spark: SparkSession, folder: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The congestion map with approximate percentiles (a mergeable sketch per route)."""
    timed = timed_readings(spark, folder)
    stats = approx_percentiles(_positive(timed), ["route"], "jt_secs", [0.6, 0.8], accuracy=accuracy,
                               extra=[F.max("datetime").alias("latest")])
    return congestion(timed, read_table(spark, folder, "route_paths"), stats)


def daily_journeys(timed: DataFrame) -> DataFrame:
    """Mean and number of positive journey times per route and UTC day with readings: ``route, dt, avg_jt_secs, positive``."""
    return timed.filter(F.col("datetime").isNotNull()).groupBy("route", day_start("datetime").alias("dt")).agg(
        F.avg(F.when(F.col("jt_secs") > 0, F.col("jt_secs"))).alias("avg_jt_secs"),
        F.count(F.when(F.col("jt_secs") > 0, 1)).alias("positive"))


def same_weekday_journeys(timed: DataFrame) -> DataFrame:
    """Daily mean positive journey time per route on days sharing the weekday of the route's latest day.

    The latest day counts every timed row, zero and unreadable readings
    included; a day is reported only if it holds a positive reading.
    """
    kept = same_weekday_days(daily_journeys(timed), "dt", ["route"], keep=F.col("positive") > 0)
    return kept.select("dt", day_label("dt").alias("dt_str"), "avg_jt_secs", "route")


def same_weekday_journey_time(spark: SparkSession, folder: str) -> DataFrame:
    """Same-weekday daily mean positive journey time per route."""
    return same_weekday_journeys(timed_readings(spark, folder))


def journey_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Same-weekday mean journey time per route, one column per day label, for a bar chart.

    The day labels become columns, so their number is bounded by the calendar
    days in the data; they are found with a distinct query before the pivot.
    """
    daily = materialize(same_weekday_journey_time(spark, folder))
    labels = [r[0] for r in daily.select("dt_str").distinct().orderBy("dt_str").collect()]
    return daily.groupBy("route").pivot("dt_str", labels).agg(F.sum("avg_jt_secs"))


def path_points(paths: DataFrame) -> DataFrame:
    """One row per route path and ``[lat, lon]`` pair: ``routename, path_no, seq, lat, lon``.

    ``path_no`` ranks a route's distinct path texts from 0; text that is not an
    array of pairs gives no points.
    """
    ranked = paths.filter(F.col("coord").isNotNull()).withColumn(
        "path_no", (F.dense_rank().over(Window.partitionBy("routename").orderBy("coord")) - 1).cast("int"))
    points = ranked.select("routename", "path_no", F.posexplode(path_points_expr("coord")).alias("seq", "pair"))
    return points.select("routename", "path_no", F.col("seq").cast("int").alias("seq"),
                         F.col("pair")[0].alias("lat"), F.col("pair")[1].alias("lon"))


def route_path_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's path text decoded into ordered coordinate points."""
    return path_points(read_table(spark, folder, "route_paths"))


def journey_sheets_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Journey-time sheets unpivoted into ``time, date, jt, route`` rows for the journey-times job."""
    use_utc(spark)
    return unpivot_sheets(read_table(spark, folder, "journey_sheets"))


def export_sheet_rows(spark: SparkSession, folder: str, out_folder: str) -> str:
    """Unpivot the sheets and write the long rows as headed CSV files into a new folder."""
    write_headed_csv(journey_sheets_to_rows(spark, folder), out_folder)
    return out_folder


def sheets_to_route_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets unpivoted, timed, then banded as the congestion map."""
    rows = journey_sheets_to_rows(spark, folder)
    paths = read_table(spark, folder, "route_paths")
    timed = time_journeys(rows)
    return congestion(timed, paths, exact_route_percentiles(timed, [60, 80], "datetime"))


def journey_time_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and hour of day: positive readings, exact median and 95th percentile, and the buffer index.

    The buffer index, ``(p95 - p50) / p50``, is the extra share of the typical
    journey time a traveller must allow to arrive on time 19 times out of 20.
    The percentiles count readings per value first, so an hour's cost is its
    distinct durations.
    """
    timed = timed_readings(spark, folder).filter(F.col("datetime").isNotNull())
    hourly = timed.select("route", F.hour("datetime").alias("hour"), "jt_secs")
    positive = hourly.filter(F.col("jt_secs") > 0)
    stats = exact_percentiles(positive, ["route", "hour"], "jt_secs", [50, 95], count_name="readings")
    return stats.select("route", "hour", "readings", "p50", "p95",
                      F.try_divide(F.col("p95") - F.col("p50"), F.col("p50")).alias("buffer_index"))


def journey_time_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Mean journey time per route and quarter hour beside the vehicles counted on the route's sites.

    Readings and counts are summed on their own before they meet, so repeated
    readings never raise the volume.  A route without counts in a quarter hour
    has a null ``volume`` and 0 ``sites``.
    """
    quarter = F.window("at", "15 minutes")["start"].alias("window_start")
    sites = read_table(spark, folder, "route_sites").select(F.col("routename").alias("route"), "siteident").distinct()
    readings = _positive(timed_readings(spark, folder)).filter(F.col("datetime").isNotNull()).withColumnRenamed("datetime", "at")
    times = readings.groupBy(quarter, "route").agg(F.avg("jt_secs").alias("avg_jt_secs")).join(
        sites.select("route").distinct(), "route", "left_semi")
    counted = merged_counts(spark, folder).filter("date IS NOT NULL AND volume IS NOT NULL").withColumnRenamed("date", "at")
    per_site = counted.groupBy(quarter, F.col("cosit").alias("siteident")).agg(F.sum("volume").alias("volume"))
    volumes = per_site.join(sites, "siteident").groupBy("window_start", "route").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("sites"))
    return times.join(volumes, ["window_start", "route"], "left").select(
        "window_start", "route", "avg_jt_secs", "volume", F.coalesce("sites", F.lit(0)).alias("sites"))


# Longest time between two points of one episode
EPISODE_STEP = "15 minutes"


def congestion_episodes(timed: DataFrame) -> DataFrame:
    """Unbroken spells in which a route stays in the red band: ``route, start_time, end_time, points, worst_jt_secs``.

    Readings of one moment form one point with their greatest value.  A point
    is red from the route's 80th percentile on.  An episode ends before a point
    that is not red or comes more than a quarter of an hour later.  The windows
    order points, of which a route has one for each moment, not readings.
    """
    positive = _positive(timed)
    red = exact_route_percentiles(timed, [80])
    points = positive.filter(F.col("datetime").isNotNull()).groupBy("route", "datetime").agg(F.max("jt_secs").alias("value"))
    in_time = Window.partitionBy("route").orderBy("datetime")
    is_red = F.col("value") >= F.col("p80")
    goes_on = F.lag(is_red).over(in_time) & (F.col("datetime") <= F.lag("datetime").over(in_time) + F.expr(f"INTERVAL {EPISODE_STEP}"))
    numbered = (
        points.join(red, "route").withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("_episode", F.sum("_new").over(in_time)).filter(is_red))
    return numbered.groupBy("route", "_episode").agg(
        F.min("datetime").alias("start_time"), F.max("datetime").alias("end_time"), F.count(F.lit(1)).alias("points"),
        F.max("value").alias("worst_jt_secs")).drop("_episode")


def route_congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which a route's journey time stayed in the red band."""
    return congestion_episodes(timed_readings(spark, folder))


# A quarter hour is predicted from readings up to this many quarter hours earlier or later in the day
NEARBY_SLOTS = 3


def forecast_latest_day(timed: DataFrame) -> DataFrame:
    """Predict each route's latest day from the days before it: ``route, datetime, actual_jt_secs, predicted_jt_secs``.

    The prediction is the median of the route's earlier readings around the same
    time of day, which a single jam does not move; where there are none, it is
    the route's median.  Routes with a single day are left out.
    """
    readings = _positive(timed).filter(F.col("datetime").isNotNull())
    slot = (F.hour("datetime") * 4 + F.floor(F.minute("datetime") / 15)).cast("int")
    latest = materialize(readings.groupBy("route").agg(day_start(F.max("datetime")).alias("_day")))
    marked = readings.join(latest, "route").select("route", "datetime", "jt_secs", slot.alias("slot"), (day_start("datetime") == F.col("_day")).alias("_target"))
    past = marked.filter("NOT _target").groupBy("route", "slot", "jt_secs").agg(F.count(F.lit(1)).alias("n"))
    around = F.explode(F.sequence(F.lit(-NEARBY_SLOTS), F.lit(NEARBY_SLOTS)))
    nearby = (
        past.withColumn("_by", around).groupBy("route", F.pmod(F.col("slot") + F.col("_by"), F.lit(96)).alias("slot"))
        .agg(F.expr("percentile(jt_secs, 0.5, n)").alias("_near")))
    typical = past.groupBy("route").agg(F.expr("percentile(jt_secs, 0.5, n)").alias("_typical"))
    actual = marked.filter("_target").groupBy("route", "datetime", "slot").agg(F.avg("jt_secs").alias("actual_jt_secs"))
    return actual.join(typical, "route").join(nearby, ["route", "slot"], "left").select(
        "route", "datetime", "actual_jt_secs", F.coalesce("_near", "_typical").alias("predicted_jt_secs"))


def journey_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and measured journey times of each route's latest day."""
    return forecast_latest_day(timed_readings(spark, folder))


def daily_summaries(timed: DataFrame) -> DataFrame:
    """One summary of positive journey times per route and UTC day, to be stored: ``route, dt, readings, total, sketch``."""
    readings = _positive(timed).filter(F.col("datetime").isNotNull())
    return summarise(readings.withColumn("dt", day_start("datetime")), ["route", "dt"], "jt_secs")


def spread_over_days(summaries: DataFrame, days: int) -> DataFrame:
    """How journey times were spread over the ``days`` up to each day with readings, from ``daily_summaries`` alone."""
    ending = summaries.withColumn("dt", F.explode(F.sequence("dt", F.col("dt") + F.expr(f"INTERVAL {days - 1} DAYS"), F.expr("INTERVAL 1 DAY"))))
    reported = summaries.select("route", "dt")
    return percentiles_of(ending.join(reported, ["route", "dt"], "left_semi"), ["route", "dt"], QUARTILE_PERCENTS, "avg_jt_secs")


def journey_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, mean and percentiles of each route's week up to every day, from stored daily summaries."""
    return spread_over_days(materialize(daily_summaries(timed_readings(spark, folder))), 7)


def speeds_in_episodes(episodes: DataFrame, route_sites: DataFrame, passages: DataFrame) -> DataFrame:
    """Vehicles and their speed at each site of a congested route, beside the site's speed outside the route's spells.

    ``passages`` has ``site_id, ts, speed``.  A spell lasts until a quarter of an
    hour after its last reading.  Passages meet spells by site and hour, so a
    busy site is spread over the hours of its spells.
    """
    until = F.col("end_time") + F.expr(f"INTERVAL {EPISODE_STEP}")
    next_start = F.lead("start_time").over(Window.partitionBy("route").orderBy("start_time"))
    spells = episodes.select("route", "start_time", "end_time", until.alias("until"), F.least(until, next_start).alias("alone_until"))
    sites = route_sites.select(F.col("routename").alias("route"), F.col("siteident").alias("site_id")).distinct()
    met = interval_join(passages, spells.join(sites, "route"), ["site_id"], "ts", "start_time", "until", width=3600)
    # a passage in two spells of a route that run into each other is taken off the site's total once
    once = F.when(F.col("ts") < F.col("alone_until"), F.col("speed"))
    per_spell = materialize(met.groupBy("route", "start_time", "end_time", "site_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("speed").alias("avg_speed"), F.count(once).alias("_n"), F.sum(once).alias("_sum")))
    inside = per_spell.groupBy("route", "site_id").agg(F.sum("_n").alias("_in"), F.sum("_sum").alias("_in_sum"))
    whole = passages.groupBy("site_id").agg(F.count(F.lit(1)).alias("_all"), F.sum("speed").alias("_all_sum"))
    usual = inside.join(whole, "site_id").select("route", "site_id", F.try_divide(
        F.col("_all_sum") - F.coalesce("_in_sum", F.lit(0.0)), F.col("_all") - F.col("_in")).alias("usual_speed"))
    return per_spell.join(usual, ["route", "site_id"]).select("route", "start_time", "end_time", "site_id", "vehicles", "avg_speed", "usual_speed")


def congestion_vehicle_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """For each red spell of a route and each of its counting sites: vehicles, their mean speed and the usual one."""
    episodes = materialize(route_congestion_episodes(spark, folder))
    return speeds_in_episodes(episodes, read_table(spark, folder, "route_sites"), timed_speeds(read_table(spark, folder, "passages")))
