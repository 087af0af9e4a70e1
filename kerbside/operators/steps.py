"""The six pipeline steps: filter, rename, drop, add, aggregate and join.

Steps take SQL expression text, as workflow documents carry it, and return a
new DataFrame.  They never collect rows; Spark resolves each expression when
the step is applied, so a bad column name fails at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.operators.lookup import lookup_join


def filter_rows(df: DataFrame, predicates: list[str] | str) -> DataFrame:
    """Keep rows where every predicate is true; a null predicate counts as false."""
    if isinstance(predicates, str):
        predicates = [predicates]
    for predicate in predicates:
        df = df.filter(F.expr(predicate))
    return df


def rename_columns(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rename pair by pair, so ``a->x`` then ``x->y`` gives ``y``; unknown names are ignored."""
    for old, new in pairs:
        df = df.withColumnRenamed(old, new)
    return df


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*names)


def add_columns(df: DataFrame, pairs: list[tuple[str, str | Column]]) -> DataFrame:
    """Add or replace columns in order; each expression sees the results before it."""
    for name, expression in pairs:
        df = df.withColumn(name, F.expr(expression) if isinstance(expression, str) else expression)
    return df


def _exprs(items: list[str | Column]) -> list[Column]:
    return [F.expr(i) if isinstance(i, str) else i for i in items]


def window_aggregate(df: DataFrame, time_col: str, duration: str, keys: list[str | Column],
                     measures: list[str | Column], slide: str | None = None,
                     watermark_col: str | None = None, watermark_delay: str | None = None) -> DataFrame:
    """Aggregate per event-time window and keys.

    Windows are epoch-aligned ``[start, end)``; with ``slide`` they overlap and
    a row counts in each window holding it.  Rows with a null time are dropped.
    Keys and measures are SQL text (``"upper(class_name) as class_name_up"``,
    ``"avg(speed) as avg_speed"``).  On a stream the watermark bounds state and
    lets append mode emit each window once it closes; on a table it has no
    effect.  Output columns: ``window``, the keys, then the measures.

    Spark aggregates partially before the shuffle, so a hot key costs one
    partial row per task instead of all its rows in one task.

    A time column holding an earlier step's ``window`` struct aggregates those
    windows into larger ones; the earlier watermark carries through the
    struct, so no second watermark is set (on a stream, one set on a derived
    column would hold every window back).
    """
    if watermark_col and not isinstance(df.schema[watermark_col].dataType, StructType):
        df = df.withWatermark(watermark_col, watermark_delay or "0 seconds")
    df = df.filter(F.col(time_col).isNotNull())
    window = F.window(F.col(time_col), duration, slide) if slide else F.window(F.col(time_col), duration)
    return df.groupBy(window.alias("window"), *_exprs(keys)).agg(*_exprs(measures))


def aggregate(df: DataFrame, keys: list[str | Column], measures: list[str | Column]) -> DataFrame:
    """Aggregate by key expressions with no time window."""
    return df.groupBy(*_exprs(keys)).agg(*_exprs(measures))


def split_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a ``window`` struct with flat ``window_start`` and ``window_end`` columns, in place."""
    cols = []
    for c in df.columns:
        if c == window_col:
            cols += [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]
        else:
            cols.append(F.col(c))
    return df.select(cols)


def join_lookup(df: DataFrame, lookup: DataFrame, on: str, how: str = "left_outer") -> DataFrame:
    """Enrich rows from a lookup table; see :func:`kerbside.operators.lookup.lookup_join`."""
    return lookup_join(df, lookup, on, how)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Rows of several same-schema inputs as one, duplicates kept, matched by column name."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def query_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` (a table or a stream) as a temporary view and run ``sql`` over it.

    The statement may use every Spark SQL feature the input supports; on a
    stream, aggregates follow the usual output-mode rules.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
