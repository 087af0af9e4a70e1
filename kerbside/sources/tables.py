"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def matching(folder: str, name_filter: str | None) -> str:
    """Path of the tables in ``folder`` whose names match a glob, be they single files or folders of part files."""
    return f"{folder.rstrip('/')}/{{{name_filter}}}" if name_filter else folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
