"""Reshaping wide journey-time sheets into long rows.

A sheet has a header row (row 0: the time column, then one ``EEE dd/MM/yy``
day label per column) and one row per quarter-hour slot.  Each body row is
paired with its sheet's header and exploded cell by cell, so the work is
spread over all sheets and rows; no sheet is gathered in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A day header such as 'Mon 03/02/25': weekday, then day/month/two-digit year
DAY_HEADER_PATTERN = "^[A-Za-z]{3} [0-9]{2}/[0-9]{2}/[0-9]{2}$"

# The cell text of a slot with no reading, and the duration it stands for
NO_READING, ZERO_DURATION = "-", "00:00:00"


def day_header_date(header):
    """``yyyy-MM-dd`` for a day header (two-digit years are 20yy); null for any other text."""
    parsed = F.try_to_timestamp(F.substring(header, 5, 8), F.lit("dd/MM/yy"))
    return F.when(header.rlike(DAY_HEADER_PATTERN), F.date_format(parsed, "yyyy-MM-dd"))


def unpivot_sheets(sheets: DataFrame, route_col: str = "sheet_route", row_col: str = "row_no",
                   cells_col: str = "cells") -> DataFrame:
    """Long rows ``time, date, jt, route`` from sheet rows ``(route, row number, cells)``.

    Body rows with a null or empty time cell (footers) give nothing.  A null
    cell becomes ``''`` and a ``-`` cell ``00:00:00``; other text is copied.
    """
    headers = sheets.filter(F.col(row_col) == 0).select(
        F.col(route_col).alias("_route"), F.col(cells_col).alias("_header"))
    body = sheets.filter((F.col(row_col) > 0) & F.get(F.col(cells_col), F.lit(0)).isNotNull() & (F.get(F.col(cells_col), F.lit(0)) != ""))
    paired = body.join(headers, body[route_col] == F.col("_route"), "inner")
    cells = paired.select(
        F.col(route_col).alias("route"), F.get(F.col(cells_col), F.lit(0)).alias("time"),
        F.posexplode(F.arrays_zip(F.col("_header").alias("h"), F.col(cells_col).alias("c"))))
    days = cells.filter(F.col("pos") > 0).select(
        "time", day_header_date(F.col("col.h")).alias("date"), F.col("col.c").alias("cell"), "route")
    jt = (F.when(F.col("cell").isNull(), F.lit(""))
           .when(F.col("cell") == NO_READING, F.lit(ZERO_DURATION)).otherwise(F.col("cell")))
    return days.filter(F.col("date").isNotNull()).select("time", "date", jt.alias("jt"), "route")


def unpivot_days(wide: DataFrame, time_col: str = "time", route: str | None = None,
                 route_col: str | None = None) -> DataFrame:
    """Long ``time, date, jt, route`` rows from a wide table with one column per day label.

    The wide form is a journey matrix exported as CSV: a time column, then one
    ``EEE dd/MM/yy`` column per day.  Columns that are not day labels are
    ignored; empty cells are kept (as ``''``), ``-`` becomes ``00:00:00`` and
    rows with a blank time are dropped.  The route is ``route`` for the whole
    table, or taken from ``route_col`` (for example a source-file tag).
    """
    days = [c for c in wide.columns if c != time_col and c != route_col and _is_day_header(c)]
    ids = [time_col] + ([route_col] if route_col else [])
    long = wide.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in ids + days]).unpivot(
        ids, days, "day_header", "cell")
    jt = (F.when(F.col("cell").isNull(), F.lit(""))
           .when(F.col("cell") == NO_READING, F.lit(ZERO_DURATION)).otherwise(F.col("cell")))
    route_value = F.col(route_col) if route_col else F.lit(route)
    return (long.filter(F.col(time_col).isNotNull() & (F.trim(F.col(time_col)) != ""))
                .select(F.col(time_col).alias("time"), day_header_date(F.col("day_header")).alias("date"),
                        jt.alias("jt"), route_value.cast("string").alias("route")))


def _is_day_header(name: str) -> bool:
    return re.fullmatch(DAY_HEADER_PATTERN[1:-1], name) is not None


def tag_source_file(df: DataFrame, pattern: str, name: str = "source_tag") -> DataFrame:
    """Label each row with the part of its source file name matched by ``pattern`` (group 1).

    Works on file-based tables and streams through Spark's hidden ``_metadata``
    column, so many files can be read at once and still be told apart.
    """
    return df.withColumn(name, F.regexp_extract(F.col("_metadata.file_name"), pattern, 1))
