"""Declared schemas of the feeds, and the header dictionaries that map display headers to them.

A workflow declares its input schema as ``[{"name", "datatype"}]`` pairs; the
helpers here turn such declarations into Spark DDL.  Any Spark DDL type is
accepted, which covers the ``string``, ``int`` and ``float`` of the shipped
documents.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# One vehicle seen by a roadside counter
PASSAGE_FIELDS = [
    ("site_id", "string"), ("date", "string"), ("lane", "int"), ("lane_name", "string"),
    ("direction", "int"), ("direction_name", "string"), ("reverse", "int"), ("class_scheme", "int"),
    ("class", "int"), ("class_name", "string"), ("length", "float"), ("headway", "float"),
    ("gap", "float"), ("speed", "float"), ("weight", "float"), ("vehicle_id", "string"),
    ("flags", "int"), ("flag_text", "string"), ("num_axles", "int"), ("axle_weights", "string"),
    ("axle_spacings", "string"),
]

# Five-minute counts from roadside devices
DEVICE_COUNT_FIELDS = [
    ("date", "string"), ("cosit", "string"), ("lane_number", "int"), ("lane_description", "string"),
    ("lane_direction", "int"), ("direction_description", "string"), ("volume", "int"),
    ("flags", "int"), ("flag_text", "string"), ("avg_speed", "float"), ("pmlhgv", "int"),
]

# Five-minute counts from loop counters: the device columns plus volume by class
COUNTER_COUNT_FIELDS = DEVICE_COUNT_FIELDS + [(f"class{i}vol", "int") for i in range(1, 7)]

# The six columns both count feeds are normalised to
NORMALISED_COUNT_FIELDS = [
    ("date", "timestamp"), ("cosit", "string"), ("lane_description", "string"),
    ("direction_description", "string"), ("volume", "int"), ("avg_speed", "float"),
]

# Quarter-hour journey time readings
JOURNEY_FIELDS = [("time", "string"), ("date", "string"), ("jt", "string"), ("route", "string")]

# Key-value demonstration messages
KEY_VALUE_FIELDS = [("k1", "string"), ("k2", "string"), ("k3", "string"), ("k4", "int"), ("k5", "float")]

# Display headers of exported passage files, in column order, and the column each maps to
PASSAGE_HEADERS = {
    "Site ID": "site_id",
    "Date": "date",
    "Lane": "lane",
    "Lane Name": "lane_name",
    "Direction": "direction",
    "Direction Name": "direction_name",
    "Reverse": "reverse",
    "Class Scheme": "class_scheme",
    "Class": "class",
    "Class Name": "class_name",
    "Length (m)": "length",
    "Headway (s)": "headway",
    "Gap (s)": "gap",
    "Speed (mph)": "speed",
    "Weight (tonnes)": "weight",
    "Vehicle Id": "vehicle_id",
    "Flags": "flags",
    "Flag Text": "flag_text",
    "Num Axles": "num_axles",
    "Axle Weights (tonnes)...": "axle_weights",
    "Axle Spacings (m)...": "axle_spacings",
}

# Display headers of exported count files (both count feeds share it) and the column each maps to
COUNT_HEADERS = {
    "Sdate": "date",
    "Cosit": "cosit",
    "LaneNumber": "lane_number",
    "LaneDescription": "lane_description",
    "LaneDirection": "lane_direction",
    "DirectionDescription": "direction_description",
    "Volume": "volume",
    "Flags": "flags",
    "Flag Text": "flag_text",
    "AvgSpeed": "avg_speed",
    "PmlHGV": "pmlhgv",
    "Class1Volume": "class1vol",
    "Class2Volume": "class2vol",
    "Class3Volume": "class3vol",
    "Class4Volume": "class4vol",
    "Class5Volume": "class5vol",
    "Class6Volume": "class6vol",
}

# Headers of the long journey files and the column each maps to
JOURNEY_HEADERS = {"time": "time", "date": "date", "value": "jt", "Route": "route"}

# A topic held as files: the columns of one delivered message
MESSAGE_LOG_FIELDS = [
    ("topic", "string"), ("kafka_partition", "int"), ("msg_offset", "bigint"),
    ("broker_ts", "timestamp"), ("msg_key", "string"), ("msg_value", "string"),
]


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL and DDL."""
    return "`" + name.replace("`", "``") + "`"


def ddl(fields: list[tuple[str, str]]) -> str:
    """Spark DDL for ``(name, type)`` pairs; names may hold spaces, dots or brackets."""
    return ", ".join(f"{quote_name(n)} {t}" for n, t in fields)


def struct_type(fields: list[tuple[str, str]]) -> StructType:
    """The Spark struct type of ``(name, type)`` pairs."""
    return StructType.fromDDL(ddl(fields))


def fields_from_declaration(declaration: list[dict]) -> list[tuple[str, str]]:
    """Turn a workflow's ``[{"name", "datatype"}]`` list into ``(name, type)`` pairs."""
    fields = []
    for i, item in enumerate(declaration):
        name, datatype = item.get("name"), item.get("datatype")
        if not name or not datatype:
            raise ValueError(f"schema entry {i} needs a name and a datatype: {item!r}")
        fields.append((name, datatype))
    return fields


def renamed(fields: list[tuple[str, str]], headers: dict[str, str]) -> list[tuple[str, str]]:
    """The display-header form of ``fields``: each column under its header."""
    by_column = {column: header for header, column in headers.items()}
    return [(by_column[n], t) for n, t in fields]
