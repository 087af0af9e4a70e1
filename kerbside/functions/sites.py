"""Site identifiers and category recodes used by the traffic feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet wrapper characters around exported ids, as in ="000000207040"
WRAPPER_CHARACTERS = '()^="$'

# Text every roadside-device id starts with, before the site number
DEVICE_PREFIX = "MAC09000"

# Vehicle class names and the class each is reported under; anything else is 'Others'
VEHICLE_CLASSES = {
    "Artic": "Articulated",
    "Bus": "Heavy Rigid",
    "Car": "Car",
    "Car+T": "Car",
    "Mcl": "Motorcycle",
    "Rigid": "Heavy Rigid",
}
OTHER_CLASS = "Others"

# Lane descriptions of the device feed and their southbound lane codes; anything else is 'Others'
DEVICE_LANES = {"Channel 1": "SB_1", "Channel 2": "SB_2"}
OTHER_LANE = "Others"

# The class a roadside counter gives to vehicles it could not classify
UNCLASSIFIED = "Class 0"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _wrapper_class() -> str:
    return "[" + WRAPPER_CHARACTERS.replace('"', '\\"') + "]"


def bare_site_sql(col: str) -> str:
    """SQL text: a passage site id without one leading apostrophe and its leading zeros."""
    return f"regexp_replace({col}, \"^'?0*\", '')"


def counter_site_sql(col: str) -> str:
    """SQL text: a counter id without its spreadsheet wrapper and leading zeros (inner zeros stay)."""
    return f"regexp_replace(regexp_replace({col}, '{_wrapper_class()}', ''), '^0+', '')"


def device_site_sql(col: str) -> str:
    """SQL text: a device id without its spreadsheet wrapper and the device prefix."""
    return f"replace(regexp_replace({col}, '{_wrapper_class()}', ''), {_quote(DEVICE_PREFIX)}, '')"


def _case_sql(col: str, mapping: dict[str, str], other: str) -> str:
    arms = " ".join(f"WHEN {col} = {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {arms} ELSE {_quote(other)} END"


def recode_class_sql(col: str) -> str:
    """SQL text mapping a vehicle class name to its reported class (exact match)."""
    return _case_sql(col, VEHICLE_CLASSES, OTHER_CLASS)


def recode_lane_sql(col: str) -> str:
    """SQL text mapping a device lane description to SB_1, SB_2 or Others (exact match)."""
    return _case_sql(col, DEVICE_LANES, OTHER_LANE)


def bare_site(col: str) -> Column:
    """Column: a passage site id without one leading apostrophe and its leading zeros."""
    return F.expr(bare_site_sql(col))


def counter_site(col: str) -> Column:
    """Column: a counter id without its spreadsheet wrapper and leading zeros."""
    return F.expr(counter_site_sql(col))


def device_site(col: str) -> Column:
    """Column: a device id without its spreadsheet wrapper and the device prefix."""
    return F.expr(device_site_sql(col))


def recode_class(col: str) -> Column:
    """Column: the reported vehicle class for a class name (exact match, else Others)."""
    return F.expr(recode_class_sql(col))


def recode_lane(col: str) -> Column:
    """Column: SB_1, SB_2 or Others for a device lane description (exact match)."""
    return F.expr(recode_lane_sql(col))
