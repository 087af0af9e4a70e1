"""Intermediate tables and distributed running totals shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import run_folder

# Rows of one key that a single task orders when totals run along a hot key
ROWS_PER_SPAN = 2000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The table is computed once however often it is used, and a lost executor
    only costs reading it again.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_ids(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``documents`` with a ``doc_id`` in every row that no other row has, and a table of the replaced ones.

    The first row of each ``doc_id`` keeps it.  Rows that repeat one or have
    none get numbers above all ids, and all rows are stored so that the numbers
    stay the same.  Where every row has its own ``doc_id`` already, nothing is
    replaced or stored and there is no second table.
    """
    rows, ids, top = documents.agg(F.count("*"), F.count_distinct("doc_id"), F.coalesce(F.max("doc_id"), F.lit(0)).cast("long")).first()
    if rows == ids:
        return documents, None
    # the caller's columns stay packed up, so that their names cannot clash
    numbered = stored(documents.select("doc_id", F.struct("*").alias("given"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    repeated = stored(
        numbered.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "repeated-ids")
    new = F.col("doc_id").isNull() | F.coalesce(F.col("row") > F.col("first"), F.lit(False))
    marked = numbered.join(repeated, "doc_id", "left").withColumn(
        "unique", F.when(new, F.lit(max(top, 0) + 1) + F.col("row")).otherwise(F.col("doc_id").cast("long")))
    replaced = stored(marked.where(new).select("unique", F.col("doc_id").alias("original")), "replaced-ids")
    return marked.select(F.col("given").withField("doc_id", F.col("unique")).alias("given")).select("given.*"), replaced


def given_ids(df: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """``df`` with the ids that ``unique_ids`` replaced put back in ``doc_id``."""
    if replaced is None:
        return df
    packed = df.select(F.col("doc_id").alias("unique"), F.struct("*").alias("row")).join(replaced.withColumn("found", F.lit(True)), "unique", "left")
    return packed.select(F.col("row").withField("doc_id", F.when(F.col("found"), F.col("original")).otherwise(F.col("unique"))).alias("row")).select("row.*")


def join_spread(df: DataFrame, lookup: DataFrame, keys: list[str], by: str, spans: int) -> DataFrame:
    """``df`` joined to the one row that ``lookup`` has for each of its ``keys``.

    The rows of a key are dealt to spans by their unique column ``by``, and the
    lookup row is copied to those spans alone, so a very common key is no
    burden for one task.
    """
    spread = df.withColumn("_span", F.pmod(F.xxhash64(by), F.lit(spans)))
    copies = spread.select(*keys, "_span").distinct().join(lookup, keys)
    return spread.join(copies, [*keys, "_span"]).drop("_span")


def spans_for(rows: int) -> int:
    """Number of spans into which ``with_running_total`` cuts each key of a table of ``rows`` rows."""
    return max(1, math.ceil(rows / ROWS_PER_SPAN))


def with_running_total(df: DataFrame, key: str, order: str, value: str, total: str, spans: int) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``key`` that come earlier.

    Rows are ordered by a hash of the unique ``order`` column, so the order is
    shuffled but the same on every run.  The hash range is cut into ``spans``:
    totals run inside a span, and each span starts from the sum of the spans
    before it.  A key that holds a third of all rows is thus spread over many
    tasks.  ``df`` is read twice; pass a stored table.  ``key`` is never null.
    """
    mixed = df.withColumn("_mix", F.xxhash64(order, F.lit("shuffle"))).withColumn("_span", F.pmod("_mix", F.lit(spans)))
    starts = (
        mixed.groupBy(key, "_span").agg(F.sum(value).alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(
            Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(key, "_span").orderBy("_mix", order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        mixed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [key, "_span"])
        .withColumn(total, F.col("_start") + F.col("_inside"))
        .drop("_mix", "_span", "_start", "_inside")
    )


def in_order(df: DataFrame, key: str, order: list[Column], job: str) -> DataFrame:
    """``df`` stored with ``_span``: the rows of each ``key``, in this ``order``, cut into stretches numbered upwards.

    Rows are dealt by ranges of key and order, so a key that holds a third of
    all rows lies in many spans.  Equal rows are told apart by ``_place``.
    """
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    return stored(placed.repartitionByRange(F.col(key), *order, F.col("_place")).withColumn("_span", F.spark_partition_id()), job)


def running_sums(df: DataFrame, key: str, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add the sum of each of ``values`` over the rows of the same ``key`` up to and with this one.

    ``df`` comes from ``in_order`` with the same key and order, and is read
    twice.  Sums run inside a span, and each span starts from those before it.
    """
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(key, "_span").agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in values.items()]).select(
        key, "_span", *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_start_{name}") for name in values])
    inside = Window.partitionBy(key, "_span").orderBy(*order, "_place").rowsBetween(Window.unboundedPreceding, 0)
    return df.join(starts, [key, "_span"]).withColumns(
        {name: F.col(f"_start_{name}") + F.sum(value).over(inside) for name, value in values.items()}).drop(*[f"_start_{name}" for name in values])
