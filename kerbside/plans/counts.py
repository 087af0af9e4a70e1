"""Five-minute count jobs: normalise both feeds, merge them, locate sites, report volumes.

Counter and device feeds arrive with different columns; both are reduced to
the same six columns (parsed UTC time, bare site number, lane, direction,
volume, mean speed), merged with duplicates kept, and enriched from the
sensor lookup.  Spark broadcasts the lookup while its files are small, so
the merged counts do not shuffle for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.sites import counter_site, device_site
from kerbside.functions.time import day_label, day_start, iso_weekday, parse_utc_time
from kerbside.operators.latest import rows_at_latest, same_weekday_days
from kerbside.operators.lookup import lookup_join
from kerbside.operators.steps import split_window, union_all, window_aggregate
from kerbside.plans import recipes, workflow
from kerbside.session import use_utc
from kerbside.sources import messages
from kerbside.sources.schemas import COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS
from kerbside.sources.tables import read_table

# A location the same-weekday volume report leaves out
EXCLUDED_LOCATION = "Chester Rd"


def _run(document: dict, rows: DataFrame, lookups: dict | None = None) -> DataFrame:
    return workflow.apply_steps(rows, workflow.ordered_steps(document), lookups=lookups)


def normalise_counter(rows: DataFrame) -> DataFrame:
    """Counter rows as the six shared columns (table or stream)."""
    return _run(recipes.counter_counts(), rows)


def normalise_device(rows: DataFrame) -> DataFrame:
    """Device rows as the six shared columns, lanes recoded (table or stream)."""
    return _run(recipes.device_counts(), rows)


def locate(counts: DataFrame, sensors: DataFrame, how: str = "left_outer") -> DataFrame:
    """Attach ``locname, lat, lon`` to count rows by site number (a null site matches nothing).

    A left outer join keeps unknown sites with null location (the located-counts
    workflow); an inner join keeps located sites only.
    """
    if how == "left_outer":
        return _run(recipes.located_counts(), counts, {"sensors": sensors})
    return lookup_join(counts, sensors, "cosit = siteident", how).drop("siteident")


def counter_counts_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """The loop-counter feed as the six shared columns."""
    use_utc(spark)
    return normalise_counter(read_table(spark, folder, "counter_counts"))


def device_counts_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """The roadside-device feed as the six shared columns."""
    use_utc(spark)
    return normalise_device(read_table(spark, folder, "device_counts"))


def merged_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Both normalised feeds as one, duplicates kept."""
    return union_all([counter_counts_normalise(spark, folder), device_counts_normalise(spark, folder)])


def located_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merged counts with each site's location name and coordinates (null when the site is unknown)."""
    return locate(merged_counts(spark, folder), read_table(spark, folder, "sensors"))


def inner_located_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged counts of located sites only, with their location."""
    return locate(merged_counts(spark, folder), read_table(spark, folder, "sensors"), how="inner")


def unlocated_count_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites without a sensor lookup row, with their row count and total volume.

    Counts are totalled per site first; the anti-join then sees one row per site.
    """
    per_site = (merged_counts(spark, folder).groupBy("cosit")
                .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("volume"), F.lit(0)).alias("total_volume")))
    sensors = read_table(spark, folder, "sensors").select("siteident")
    return lookup_join(per_site, sensors, per_site["cosit"] == sensors["siteident"], "left_anti")


def _with_place(located: DataFrame) -> DataFrame:
    """Located rows with a name and a time, whether computed (``date``) or read from the landed table (``__time``)."""
    if "__time" in located.columns:
        located = located.withColumnRenamed("__time", "date")
    return located.filter(F.col("locname").isNotNull() & F.col("date").isNotNull())


def daily_location_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Total vehicles and rows per location and UTC day."""
    located = _with_place(located_counts_merge(spark, folder))
    daily = located.groupBy(day_start("date").alias("dt"), "locname").agg(
        F.sum("volume").alias("sum_vol"), F.count(F.lit(1)).alias("rows"))
    return daily.select("dt", iso_weekday("dt").alias("dow"), "locname", "sum_vol", "rows")


def latest_reading_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's latest interval, its UTC day, and how many rows report exactly that interval.

    Rows are counted per site and interval first (partial aggregation), then
    the latest interval per site is picked with its count in a second pass.
    """
    merged = merged_counts(spark, folder).filter(F.col("date").isNotNull())
    per_interval = merged.groupBy("cosit", "date").agg(F.count(F.lit(1)).alias("n"))
    latest = per_interval.groupBy("cosit").agg(F.max("date").alias("latest"),
                                               F.max_by("n", "date").alias("rows_at_latest"))
    return latest.select("cosit", "latest", day_start("latest").alias("latest_day"), "rows_at_latest")


def hourly_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume and volume-weighted mean speed per location and lane."""
    located = located_counts_merge(spark, folder).filter(F.col("date").isNotNull())
    weight = F.when(F.col("avg_speed").isNotNull() & ~F.isnan("avg_speed"), F.col("volume"))
    out = window_aggregate(
        located, "date", "1 hour", ["locname", "lane_description"],
        [F.sum("volume").alias("volume"),
         F.try_divide(F.sum(F.col("avg_speed").cast("double") * weight), F.sum(weight)).alias("avg_speed")])
    return split_window(out)


def latest_day_volume_from(located: DataFrame) -> DataFrame:
    """The rows of each location's own latest UTC day, from located counts or the table they landed in."""
    latest = rows_at_latest(_with_place(located), ["locname"], "date", by_day=True)
    return latest.select(F.col("date").alias("time"), "locname", "lon", "lat", "volume")


def latest_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    """All located rows from each location's own latest UTC day, for the volume map."""
    return latest_day_volume_from(located_counts_merge(spark, folder))


def daily_volume(located: DataFrame, excluded: str = EXCLUDED_LOCATION) -> DataFrame:
    """Vehicles per UTC day and location, one location left out: ``dt, locname, sum_vol``."""
    located = _with_place(located).filter(F.col("locname") != F.lit(excluded))
    return located.groupBy(day_start("date").alias("dt"), "locname").agg(F.sum("volume").alias("sum_vol"))


def same_weekday_volume_from(located: DataFrame, excluded: str = EXCLUDED_LOCATION) -> DataFrame:
    """Daily volume per location on days like its latest one, from located counts or the table they landed in."""
    kept = same_weekday_days(daily_volume(located, excluded), "dt", ["locname"])
    return kept.select("dt", day_label("dt").alias("dt_str"), "sum_vol", "locname")


def same_weekday_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume per location on every day sharing the weekday of that location's latest day."""
    return same_weekday_volume_from(located_counts_merge(spark, folder))


def count_messages_normalised(log: DataFrame, counter_topic: str = "counts.counter",
                              device_topic: str = "counts.device") -> DataFrame:
    """Decode raw count messages by topic and normalise them into the six shared columns."""
    counter = normalise_counter(messages.decode_json(log.filter(F.col("topic") == counter_topic),
                                                     COUNTER_COUNT_FIELDS))
    device = normalise_device(messages.decode_json(log.filter(F.col("topic") == device_topic),
                                                   DEVICE_COUNT_FIELDS))
    return union_all([counter, device])


def count_topics_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw count topics of the feed log, decoded and normalised, one row per message."""
    use_utc(spark)
    return count_messages_normalised(read_table(spark, folder, "feed_messages"))


def count_deliveries(log: DataFrame, counter_topic: str = "counts.counter") -> DataFrame:
    """Count messages by site, lane and interval, each as ``latest`` (with its place in the log) and 1 of ``deliveries``.

    Messages without a readable site, lane or time are left out.
    """
    place = ["broker_ts", "topic", "kafka_partition", "msg_offset"]
    fields = [x for x in DEVICE_COUNT_FIELDS if x[0] in ("date", "cosit", "lane_number", "volume", "avg_speed")]
    site = F.when(F.col("topic") == counter_topic, counter_site("cosit")).otherwise(device_site("cosit"))
    rows = messages.decode_json(log, fields, keep=place).select(
        site.alias("cosit"), "lane_number", parse_utc_time("date").alias("date"),
        F.struct(*place, "volume", "avg_speed").alias("latest"), F.lit(1).cast("long").alias("deliveries"))
    return rows.dropna(subset=["cosit", "lane_number", "date"])


def latest_counts(deliveries: DataFrame) -> DataFrame:
    """One row per site, lane and interval: its latest message and all its deliveries.  Results can be merged again."""
    return deliveries.groupBy("cosit", "lane_number", "date").agg(
        F.max("latest").alias("latest"), F.sum("deliveries").alias("deliveries"))


# Intervals a counter reports per day: one every five minutes
INTERVALS_PER_DAY = 24 * 12


def counter_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume of each of the six counter vehicle classes per site, with its share of the site's day.

    The six class columns are unpivoted into rows, summed per site, day and
    class (partial aggregation before the shuffle), and the share's
    denominator is a window over those few rows per site and day.  Rows
    without a readable time are left out; a day whose classes sum to zero has
    a null share.
    """
    use_utc(spark)
    rows = read_table(spark, folder, "counter_counts").select(
        counter_site("cosit").alias("site"), day_start(parse_utc_time("date")).alias("dt"),
        *[F.col(f"class{i}vol") for i in range(1, 7)])
    long = rows.filter(F.col("dt").isNotNull()).unpivot(
        ["site", "dt"], [f"class{i}vol" for i in range(1, 7)], "class_col", "vol")
    daily = long.groupBy("site", "dt", F.substring("class_col", 6, 1).cast("int").alias("class_no")).agg(
        F.sum("vol").alias("volume"))
    day = Window.partitionBy("site", "dt")
    return daily.withColumn("share", F.try_divide(F.col("volume"), F.sum("volume").over(day)))


def site_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day of both count feeds: five-minute intervals reported and missing.

    An interval counts as reported when any row (any lane) carries its start
    time; duplicates count once.  Distinct intervals are found by grouping on
    site and interval first, so no distinct aggregate holds a day's values.
    """
    merged = merged_counts(spark, folder).filter(F.col("date").isNotNull())
    intervals = merged.groupBy("cosit", "date").agg(F.count(F.lit(1)).alias("_rows"))
    per_day = intervals.groupBy("cosit", day_start("date").alias("dt")).agg(
        F.count(F.lit(1)).alias("intervals_reported"), F.sum("_rows").alias("rows"))
    return per_day.select("cosit", "dt", "intervals_reported",
                          (F.lit(INTERVALS_PER_DAY) - F.col("intervals_reported")).alias("intervals_missing"), "rows")


def lane_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per count site, UTC day and lane: volume and the lane's share of the site's day.

    A lane whose share drops towards zero while the others carry on points at
    a lane counter that stopped counting.  The share's denominator is a window
    over the few lane rows of each site and day, after aggregation.
    """
    merged = merged_counts(spark, folder).filter(F.col("date").isNotNull())
    daily = merged.groupBy("cosit", day_start("date").alias("dt"), "lane_description").agg(
        F.sum("volume").alias("volume"))
    day = Window.partitionBy("cosit", "dt")
    return daily.withColumn("share", F.try_divide(F.col("volume"), F.sum("volume").over(day)))
