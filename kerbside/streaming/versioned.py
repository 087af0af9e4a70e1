"""Tables that a stream keeps up to date: one part per micro-batch, merged into new versions from time to time.

A micro-batch writes its rows to a part of its own, which a repeated batch
overwrites.  Readers see the newest published version together with the parts
after it, so they never meet half a version.  ``merge`` reduces rows to what
readers need, such as one row per key; it must give the same result whether it
meets all rows at once or its own earlier results.

A version is named by the last part in it and is published by one small file,
written after it is complete.  Parts and versions that no reader needs any
more stay in place for the store's own retention rules to clear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

Merge = Callable[[DataFrame], DataFrame]

# Micro-batches between two new versions
PARTS_PER_VERSION = 50


def create(empty: DataFrame, folder: str) -> None:
    """Make the table, unless it exists, with the columns of ``empty``."""
    empty.limit(0).write.mode("ignore").parquet(f"{folder}/columns")


def add_part(rows: DataFrame, folder: str, number: int, merge: Merge, day: str | None = None, every: int = PARTS_PER_VERSION) -> None:
    """Write the rows of micro-batch ``number``; every so many batches, publish a new version.

    With ``day``, files are sorted into folders by that column, so that readers
    of few days open only those.
    """
    _write(merge(rows), f"{folder}/parts/part={number}", day)
    if (number + 1) % every == 0:
        publish_version(rows.sparkSession, folder, number, merge, day)


def publish_version(spark: SparkSession, folder: str, number: int, merge: Merge, day: str | None = None) -> None:
    """Merge the table as it is after part ``number`` into a version and let readers switch to it."""
    if number > newest_version(spark, folder):
        merged = read(spark, folder, merge, upto=number)
        # a day's small files become one for each task that holds rows of it
        _write(merged.repartition(day, F.pmod(F.xxhash64(*merged.columns), F.lit(8))) if day else merged, f"{folder}/versions/version={number}", day)
        spark.createDataFrame([(number,)], "version long").coalesce(1).write.mode("append").parquet(f"{folder}/published")


def _write(rows: DataFrame, path: str, day: str | None) -> None:
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(day) if day else writer).parquet(path)


def newest_version(spark: SparkSession, folder: str) -> int:
    """The last part in the newest published version, or -1."""
    try:
        return spark.read.schema("version long").parquet(f"{folder}/published").agg(F.max("version")).first()[0]
    except AnalysisException:
        return -1


def read(spark: SparkSession, folder: str, merge: Merge, upto: int | None = None) -> DataFrame:
    """The table's merged rows: its newest version and the parts after it (up to part ``upto``, if given)."""
    version, columns = newest_version(spark, folder), spark.read.parquet(f"{folder}/columns").schema
    parts = _load(spark, f"{folder}/parts", StructType([*columns, StructField("part", LongType())])).filter(F.col("part") > version)
    rows = (parts if upto is None else parts.filter(F.col("part") <= upto)).drop("part")
    if version >= 0:
        rows = rows.unionByName(_load(spark, f"{folder}/versions/version={version}", columns))
    return merge(rows)


def part(spark: SparkSession, folder: str, number: int) -> DataFrame:
    """The rows of one part."""
    return _load(spark, f"{folder}/parts/part={number}", spark.read.parquet(f"{folder}/columns").schema)


def _load(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], columns)


def every_row(rows: DataFrame) -> DataFrame:
    """A ``merge`` that keeps all rows."""
    return rows


def newest_per_key(keys: list[str]) -> Merge:
    """A ``merge`` that keeps, for each of ``keys``, the row with the greatest ``_batch``."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [name for name in rows.columns if name not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_batch").alias("_newest"))
        return newest.select(*[F.col(name) if name in keys else F.col("_newest")[name].alias(name) for name in rows.columns])

    return merge
