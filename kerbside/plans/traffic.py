"""Vehicle passage jobs: per-minute traffic and the reports built on passages.

Passages are the largest feed and one site may carry a large share of them,
so every job here aggregates partially before it shuffles (Spark's map-side
combine) and joins only aggregated rows or lookups of checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.bands import speed_bands
from kerbside.functions.sites import UNCLASSIFIED, bare_site, recode_class
from kerbside.functions.time import day_start, iso_weekday, parse_utc_time
from kerbside.operators.lookup import lookup_join
from kerbside.operators.quantiles import DEFAULT_ACCURACY, approx_percentiles
from kerbside.operators.steps import aggregate, split_window, window_aggregate
from kerbside.plans import recipes, workflow
from kerbside.session import materialize, use_utc
from kerbside.sources.tables import read_table


def traffic_per_minute(passages: DataFrame) -> DataFrame:
    """Per-minute traffic rows from passage rows (a table or a stream).

    Columns: ``window_start, window_end, site_id, direction_name, class_name,
    avg_speed, count_vol``.
    """
    doc = recipes.vehicle_traffic()
    return split_window(workflow.apply_steps(passages, workflow.ordered_steps(doc)))


def vehicle_traffic_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed and vehicle count per minute, site, direction and class over all passages."""
    use_utc(spark)
    return traffic_per_minute(read_table(spark, folder, "passages"))


def classified_passages(passages: DataFrame) -> DataFrame:
    """Classified passages with a readable time: ``site_id`` stripped, ``class_name`` recoded, ``ts`` in UTC.

    Rows with a null or unclassified class, or an unreadable time, are removed.
    """
    return (passages
            .filter(F.col("class_name").isNotNull() & (F.col("class_name") != F.lit(UNCLASSIFIED)))
            .select(bare_site("site_id").alias("site_id"), "direction_name",
                    recode_class("class_name").alias("class_name"), "speed",
                    parse_utc_time("date").alias("ts"))
            .filter(F.col("ts").isNotNull()))


def hourly_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vehicle count and mean speed per site and direction."""
    use_utc(spark)
    rows = classified_passages(read_table(spark, folder, "passages"))
    out = window_aggregate(rows, "ts", "1 hour", ["site_id", "direction_name"],
                           [F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("count_vol")])
    return split_window(out)


def daily_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per site, UTC day and reported class, with each class's share of the site's day.

    The share's denominator is a window over the already aggregated rows (a
    handful of classes per site and day), not over passages.
    """
    use_utc(spark)
    rows = classified_passages(read_table(spark, folder, "passages"))
    counted = (rows.groupBy("site_id", day_start("ts").alias("dt"), "class_name")
                   .agg(F.count(F.lit(1)).alias("vehicles")))
    day = Window.partitionBy("site_id", "dt")
    return counted.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(day))


def site_speed_quantiles(spark: SparkSession, folder: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median and 85th-percentile speed per site and direction, with the exact row count."""
    use_utc(spark)
    rows = read_table(spark, folder, "passages").filter("speed IS NOT NULL").select(bare_site("site_id").alias("site_id"), "direction_name", "speed")
    return approx_percentiles(rows, ["site_id", "direction_name"], "speed", [0.5, 0.85], ["p50", "p85"],
                              accuracy=accuracy, extra=[F.count(F.lit(1)).alias("rows")])


def latest_day_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the per-minute traffic rows of its latest UTC day.

    Each site's latest day is found first, so that only that day's passages are
    aggregated by minute.
    """
    use_utc(spark)
    passages = read_table(spark, folder, "passages")
    latest = materialize(classified_passages(passages).groupBy(F.col("site_id").alias("_site")).agg(day_start(F.max("ts")).alias("_day")))
    wanted = bare_site("site_id").eqNullSafe(latest["_site"]) & (day_start(parse_utc_time("date")) == latest["_day"])
    return traffic_per_minute(passages.join(latest, wanted, "left_semi"))


def weekday_hour_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical traffic per site, ISO weekday and hour: vehicles, days seen, vehicles per day, mean speed.

    Aggregates per site, date and hour first, so counting distinct days needs
    no distinct aggregate and the second shuffle moves only hourly rows.
    """
    use_utc(spark)
    rows = classified_passages(read_table(spark, folder, "passages"))
    hourly = (rows.groupBy("site_id", day_start("ts").alias("dt"), F.hour("ts").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speed_sum"),
                       F.count("speed").alias("speed_n")))
    profile = (hourly.groupBy("site_id", iso_weekday("dt").alias("dow"), "hour")
                     .agg(F.sum("n").alias("vehicles"), F.count(F.lit(1)).alias("days"),
                          F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed")))
    return profile.select("site_id", "dow", "hour", "vehicles", "days",
                          F.try_divide(F.col("vehicles"), F.col("days")).alias("per_hour"), "avg_speed")


def sliding_speeds(passages: DataFrame) -> DataFrame:
    """Mean speed per upper-cased class and direction, 10-minute windows every 5 minutes."""
    doc = recipes.sliding_class_speed()
    return split_window(workflow.apply_steps(passages, workflow.ordered_steps(doc)))


def sliding_class_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 10-minute mean speed per class and direction for passages with a known headway."""
    use_utc(spark)
    return sliding_speeds(read_table(spark, folder, "passages"))


def class_direction_speed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per upper-cased class and direction over all passages with a known headway."""
    use_utc(spark)
    rows = read_table(spark, folder, "passages").filter(F.col("headway") >= 0)
    return aggregate(rows, ["upper(class_name) as class_name_up", "direction_name as compass_bearing"],
                     ["avg(speed) as avg_speed"])


def _site_counts(passages: DataFrame, with_times: bool = False) -> DataFrame:
    site = passages.select(bare_site("site_id").alias("site"),
                           *([parse_utc_time("date").alias("ts")] if with_times else []))
    measures = [F.count(F.lit(1)).alias("passage_count")]
    if with_times:
        measures += [F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")]
    return site.groupBy("site").agg(*measures)


def passages_at_known_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Passages per site for sites listed in the sensor lookup.

    Passages are counted per site before the lookup is consulted, so the
    semi-join sees one row per site; a site listed twice still counts once.
    """
    use_utc(spark)
    counts = _site_counts(read_table(spark, folder, "passages"))
    sensors = read_table(spark, folder, "sensors").select("siteident")
    return lookup_join(counts, sensors, counts["site"] == sensors["siteident"], "left_semi")


def passages_at_unknown_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Passages per site, with first and last time seen, for sites missing from the sensor lookup."""
    use_utc(spark)
    counts = _site_counts(read_table(spark, folder, "passages"), with_times=True)
    sensors = read_table(spark, folder, "sensors").select("siteident")
    return lookup_join(counts, sensors, counts["site"] == sensors["siteident"], "left_anti")


def speed_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passages per site and speed band, by a range join to the speed band table.

    The band table is built, six rows, so it is always broadcast: the range
    join runs beside the scan without shuffling passages.
    """
    use_utc(spark)
    rows = (read_table(spark, folder, "passages").filter("abs(speed) < double('Infinity')")  # leaves out null, NaN and infinite speeds
            .select(bare_site("site_id").alias("site"), F.col("speed").cast("double").alias("speed")))
    bands = F.broadcast(speed_bands(spark))
    in_band = (rows["speed"] >= bands["lo"]) & (bands["hi"].isNull() | (rows["speed"] < bands["hi"]))
    joined = rows.join(bands, in_band, "inner")
    return joined.groupBy("site", "band").agg(F.count(F.lit(1)).alias("passages"))


def timed_speeds(passages: DataFrame) -> DataFrame:
    """Passages of every class with a readable time and a finite speed: ``site_id, ts, speed``."""
    return (passages.filter("abs(speed) < double('Infinity')")
            .select(bare_site("site_id").alias("site_id"), parse_utc_time("date").alias("ts"), F.col("speed").cast("double").alias("speed"))
            .filter(F.col("ts").isNotNull()))


def speeding_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of vehicles above the posted speed limit per site and hour.

    Vehicles of every class count, at sites with a posted limit and with a
    finite speed.  Passages are counted per site, hour and speed before the
    limits are joined, so a busy site is no hot key.
    """
    use_utc(spark)
    rows = (read_table(spark, folder, "passages").filter("abs(speed) < double('Infinity')")
            .select(bare_site("site_id").alias("site_id"), parse_utc_time("date").alias("ts"), "speed")
            .filter(F.col("ts").isNotNull()))
    counted = split_window(window_aggregate(rows, "ts", "1 hour", ["site_id", "speed"], [F.count(F.lit(1)).alias("n")]))
    limits = read_table(spark, folder, "site_limits").filter(F.col("limit_mph").isNotNull())
    limited = lookup_join(counted, limits, counted["site_id"] == limits["siteident"], "inner")
    return limited.groupBy("window_start", "window_end", "site_id", "limit_mph").agg(
        F.sum("n").alias("vehicles"),
        F.sum(F.when(F.col("speed") > F.col("limit_mph"), F.col("n")).otherwise(0)).alias("speeding"),
    ).withColumn("share", F.col("speeding") / F.col("vehicles"))


# An hour is unusual from this many square roots of the usual count on
UNUSUAL = 3


def unusual_hours(hourly: DataFrame) -> DataFrame:
    """Hours whose traffic is far from the median of the site's other days with the same weekday.

    ``hourly`` holds ``site_id, window_start, count_vol``.  Hours without a row
    count as 0 on days that have one.  Lists gathered here are bounded by the
    calendar: 24 hours a day, and one value a week for a site, weekday and hour.
    """
    counted = hourly.groupBy("site_id", "window_start").agg(F.sum("count_vol").alias("vehicles"))
    days = counted.groupBy("site_id", day_start("window_start").alias("dt")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.hour("window_start"), "vehicles"))).alias("by_hour"))
    full = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("vehicles", F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0)))
    alike = full.groupBy("site_id", F.weekday("dt"), "hour").agg(F.array_sort(F.collect_list(F.struct("vehicles", "dt"))).alias("all"))
    each = alike.filter(F.size("all") > 1).select("site_id", "hour", "all", F.posexplode("all").alias("at", "one"))
    # the middle of the other days, in a sorted list that skips this one
    others = F.size("all") - 1

    def other(place: Column) -> Column:
        return F.col("all")[F.when(place < F.col("at"), place).otherwise(place + 1).cast("int")]["vehicles"]

    usual = (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2
    judged = each.select("site_id", (F.col("one.dt") + F.make_dt_interval(hours="hour")).alias("window_start"), F.col("one.vehicles").alias("vehicles"), usual.alias("usual"))
    deviation = (F.col("vehicles") - F.col("usual")) / F.when(F.col("usual") < 1, 1.0).otherwise(F.sqrt("usual"))
    return judged.withColumn("deviation", deviation).filter(F.abs("deviation") >= UNUSUAL)


def unusual_site_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a site's traffic was far from usual for that weekday and hour."""
    return unusual_hours(hourly_site_traffic(spark, folder))
