"""Route path text: JSON arrays of [lat, lon] pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_TYPE = "array<array<double>>"


def path_points_expr(coord: Column | str) -> Column:
    """Decode path text to ``array<array<double>>``; null unless every element is a [lat, lon] pair."""
    c = F.col(coord) if isinstance(coord, str) else coord
    parsed = F.from_json(c, PATH_TYPE)
    valid = F.forall(parsed, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
    return F.when(valid, parsed)
