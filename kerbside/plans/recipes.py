"""Ready-made workflow documents for the road-traffic feeds.

Each function returns a workflow document (see :mod:`kerbside.plans.workflow`)
for a source and target the caller names, so the same pipeline runs over a
table, a message log or Kafka.  ``json.dumps`` of a document gives a file
that can be kept with other workflow documents.
"""

from __future__ import annotations

from kerbside.functions.sites import (
    UNCLASSIFIED, bare_site_sql, counter_site_sql, device_site_sql, recode_class_sql, recode_lane_sql,
)
from kerbside.functions.time import clock_seconds_sql, parse_utc_time_sql
from kerbside.sources.schemas import (
    COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS, JOURNEY_FIELDS, KEY_VALUE_FIELDS, PASSAGE_FIELDS,
)

# Passage columns the per-minute traffic job does not use
PASSAGE_UNUSED = [
    "lane", "lane_name", "direction", "reverse", "class_scheme", "class", "length", "headway", "gap",
    "weight", "vehicle_id", "flags", "flag_text", "num_axles", "axle_weights", "axle_spacings",
]
# Count-feed columns dropped when normalising to the six shared columns
COUNTER_UNUSED = ["lane_number", "lane_direction", "flags", "flag_text", "pmlhgv"] + [f"class{i}vol" for i in range(1, 7)]
DEVICE_UNUSED = ["lane_number", "lane_direction", "flags", "flag_text", "pmlhgv"]


def _schema(fields):
    return [{"name": n, "datatype": t} for n, t in fields]


def _op(order, kind, params):
    slots = {f"params_{k}": None for k in ("filter", "rename", "drop", "add", "agg", "join")}
    slots[f"params_{kind.lower()}"] = params
    return {"ops_order": str(order), "ops_type": kind, **slots}


def _document(doc_id, name, source, fields, ops, target):
    return {
        "id": doc_id,
        "config": {"name": name},
        "workflow": {"source": {**(source or {}), "schema": _schema(fields)}, "ops": ops,
                     "target": target or {}},
        "execution": {"app_name": doc_id},
    }


def vehicle_traffic(source=None, target=None, watermark="1 second") -> dict:
    """Mean speed and vehicle count per minute, site, direction and reported class.

    Drops unused columns, removes unclassified rows, recodes the class, reads
    the time as UTC and strips the site id, then aggregates 1-minute windows
    with a 1-second watermark.
    """
    return _document("vehicle_traffic", "Vehicle traffic per minute", source, PASSAGE_FIELDS, [
        _op(1, "Drop", PASSAGE_UNUSED),
        _op(2, "Filter", [{"expr": f"class_name != '{UNCLASSIFIED}'"}]),
        _op(3, "Add", [
            {"new_name": "class_name", "expr": recode_class_sql("class_name")},
            {"new_name": "date", "expr": parse_utc_time_sql("date")},
            {"new_name": "site_id", "expr": bare_site_sql("site_id")},
        ]),
        _op(4, "Agg", {
            "WatermarkColumn": "date", "WatermarkDelayThreshold": watermark,
            "WindowTimeColumn": "date", "WindowDuration": "1 minute",
            "groupByCols": ["site_id", "direction_name", "class_name"],
            "aggCols": ["avg(speed) as avg_speed", "count(*) as count_vol"],
        }),
    ], target)


def sliding_class_speed(source=None, target=None, watermark="10 minutes") -> dict:
    """Mean speed per upper-cased class and direction over 10-minute windows sliding every 5."""
    return _document("sliding_class_speed", "Sliding class speed", source, PASSAGE_FIELDS, [
        _op(1, "Filter", [{"expr": "headway >= 0"}]),
        _op(2, "Add", [{"new_name": "date", "expr": parse_utc_time_sql("date")}]),
        _op(3, "Agg", {
            "WatermarkColumn": "date", "WatermarkDelayThreshold": watermark,
            "WindowTimeColumn": "date", "WindowDuration": "10 minutes", "WindowSlideDuration": "5 minutes",
            "groupByCols": ["upper(class_name) as class_name_up", "direction_name as compass_bearing"],
            "aggCols": ["avg(speed) as avg_spd"],
        }),
    ], target)


def counter_counts(source=None, target=None) -> dict:
    """Loop-counter counts reduced to the six shared columns, with a parsed time and bare site number."""
    return _document("counter_counts", "Normalise counter counts", source, COUNTER_COUNT_FIELDS, [
        _op(1, "Drop", COUNTER_UNUSED),
        _op(2, "Add", [
            {"new_name": "date", "expr": parse_utc_time_sql("date")},
            {"new_name": "cosit", "expr": counter_site_sql("cosit")},
        ]),
    ], target)


def device_counts(source=None, target=None) -> dict:
    """Roadside-device counts reduced to the six shared columns, with lanes recoded."""
    return _document("device_counts", "Normalise device counts", source, DEVICE_COUNT_FIELDS, [
        _op(1, "Drop", DEVICE_UNUSED),
        _op(2, "Add", [
            {"new_name": "date", "expr": parse_utc_time_sql("date")},
            {"new_name": "cosit", "expr": device_site_sql("cosit")},
            {"new_name": "lane_description", "expr": recode_lane_sql("lane_description")},
        ]),
    ], target)


# The six count columns as a downstream pipeline declares them: the time arrives as text
MERGED_COUNT_FIELDS = [
    ("date", "string"), ("cosit", "string"), ("lane_description", "string"),
    ("direction_description", "string"), ("volume", "int"), ("avg_speed", "float"),
]


def located_counts(sensors="sensors", source=None, target=None, parse_date=False) -> dict:
    """Attach each count row's location from the sensor lookup (left join on the site number).

    With ``parse_date`` the time arrives as message text and is parsed first.
    """
    ops = []
    if parse_date:
        ops.append(_op(0, "Add", [{"new_name": "date", "expr": parse_utc_time_sql("date")}]))
    ops += [
        _op(1, "Join", {"join_type": "left_outer", "join_to_csv_dataset": sensors,
                        "join_expr": "cosit = siteident"}),
        _op(2, "Drop", ["siteident"]),
    ]
    return _document("located_counts", "Locate merged counts", source, MERGED_COUNT_FIELDS, ops, target)


def journey_times(paths="route_paths", source=None, target=None) -> dict:
    """Timed journey readings with the duration in seconds and the route's path attached."""
    return _document("journey_times", "Journey times", source, JOURNEY_FIELDS, [
        _op(1, "Add", [
            {"new_name": "datetime", "expr": parse_utc_time_sql("concat(date, ' ', time)")},
            {"new_name": "jt_secs", "expr": clock_seconds_sql("jt")},
        ]),
        _op(2, "Join", {"join_type": "left_outer", "join_to_csv_dataset": paths,
                        "join_expr": "route = routename"}),
        _op(3, "Drop", ["date", "time", "routename"]),
    ], target)


def key_value(source=None, target=None) -> dict:
    """Stateless reshape: keep k2 = 'v2', rename it to k2new, drop k3, add upper-cased k1."""
    return _document("key_value", "Key-value reshape", source, KEY_VALUE_FIELDS, [
        _op(1, "Filter", [{"expr": "k2 = 'v2'"}]),
        _op(2, "Rename", [{"old_name": "k2", "new_name": "k2new"}]),
        _op(3, "Drop", ["k3"]),
        _op(4, "Add", [{"new_name": "k1added", "expr": "upper(k1)"}]),
    ], target)
