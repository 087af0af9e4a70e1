"""Column functions for the traffic feeds.

Each rule is written once as Spark SQL text (``*_sql``) so that workflow
documents, which carry SQL expressions, and the Python API (the Column
wrappers) share one definition.  Everything stays inside built-in
expressions, so whole-stage code generation covers it.
"""

from kerbside.functions.time import (
    clock_seconds, clock_seconds_sql, day_label, day_start, iso_weekday,
    parse_utc_time, parse_utc_time_sql,
)
from kerbside.functions.sites import (
    bare_site, bare_site_sql, counter_site, counter_site_sql, device_site,
    device_site_sql, recode_class, recode_class_sql, recode_lane, recode_lane_sql,
)
from kerbside.functions.bands import congestion_colour, speed_bands
from kerbside.functions.paths import path_points_expr

__all__ = [
    "bare_site", "bare_site_sql", "clock_seconds", "clock_seconds_sql", "congestion_colour",
    "counter_site", "counter_site_sql", "day_label", "day_start", "device_site", "device_site_sql",
    "iso_weekday", "parse_utc_time", "parse_utc_time_sql", "path_points_expr", "recode_class",
    "recode_class_sql", "recode_lane", "recode_lane_sql", "speed_bands",
]
