"""CSV lookups, CSV feed files, headed CSV output and reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbside.sources.schemas import ddl, quote_name

# CSV options for feed exports: a doubled quote inside a quoted field is a literal quote, and outer spaces belong to the text
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_lookup_csv(spark: SparkSession, path: str, schema: str | None = None,
                    prefix: str | None = None, null_text: str | None = None) -> DataFrame:
    """A headed lookup CSV.  Without a schema every column is text; quoted fields may hold commas.

    Empty fields are null.  With ``null_text``, that text is null too, and empty
    fields in quotes are empty text.

    ``prefix`` is put before every column name, so lookup columns cannot clash
    with the stream's.
    """
    reader = spark.read.options(**CSV_OPTIONS, **({"nullValue": null_text} if null_text else {}))
    df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    if prefix:
        df = df.toDF(*[prefix + c for c in df.columns])
    return df


def map_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename display headers by dictionary, all at once; headers outside it keep their names."""
    return df.toDF(*[headers.get(c, c) for c in df.columns])


def typed(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Select ``fields`` from text columns, each cast to its type (unreadable values become null)."""
    return df.select([F.col(quote_name(n)).try_cast(t).alias(n) for n, t in fields])


def read_feed_csv(spark: SparkSession, path: str, headers: dict[str, str],
                  fields: list[tuple[str, str]], stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files with display headers, as typed rows under the pipeline's column names.

    In batch the header line names the columns.  As a stream the files must
    carry the dictionary's headers in order; each file is read once and a
    restart resumes from the checkpoint.
    """
    if stream:
        display = [(h, "string") for h in headers]
        reader = spark.readStream.options(**CSV_OPTIONS).schema(ddl(display))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.csv(path)
    else:
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    return typed(map_headers(raw, headers), fields)


def write_headed_csv(df: DataFrame, folder: str) -> None:
    """Write rows as headed CSV text files into a new folder (fails if it exists)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


# --------------------------------------------------------- reporting tables

def with_time_index(df: DataFrame, time_col: str) -> DataFrame:
    """Add the reporting table's ``__time`` and its UTC ``day`` (``yyyy-MM-dd``) partition column."""
    return (df.withColumn("__time", F.col(time_col))
              .withColumn("day", F.date_format(F.col(time_col), "yyyy-MM-dd")))


def reporting_table_writer(df: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Stream rows into a Parquet table partitioned by day, exactly once per commit."""
    return (df.writeStream.format("parquet").outputMode("append").partitionBy("day")
            .option("checkpointLocation", checkpoint).option("path", folder))


def land_batch(df: DataFrame, time_col: str, folder: str, mode: str = "append") -> None:
    """Land a batch result in a reporting table: ``__time`` replaces ``time_col``, partitioned by day.

    Every task writes the days it holds, sorted within the task so it keeps
    one file open at a time; no shuffle gathers a day into one task, however
    large the day is.  With ``mode="overwrite"`` only the days present in the
    result are replaced, so re-running a day's job after a failure is safe.
    """
    indexed = with_time_index(df, time_col)
    rest = [c for c in indexed.columns if c not in ("__time", "day", time_col)]
    ordered = indexed.select("__time", "day", *rest).sortWithinPartitions("day")
    writer = ordered.write.mode(mode).partitionBy("day")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder)


def read_reporting_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a landed table; the schema keeps ``day`` as text and lets a day filter prune folders."""
    return spark.read.schema(schema).parquet(folder)
