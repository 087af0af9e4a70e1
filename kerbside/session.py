"""Session settings the jobs rely on.

All times are read and bucketed in UTC, so every job pins the session time
zone.  Streaming jobs and lineage cuts write under the shared folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in when
a local session leaves it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; tests use the same ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store kept in RocksDB on executor disk instead of the JVM heap, for streams with large state
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "kerbside", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` also fixes the state partitioning of a stream at its
    first run (it is kept in the checkpoint), so set it for the largest data
    the stream will see.  ``rocksdb_state`` keeps stream state in RocksDB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, as custom state needs; the setting is then put back."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def use_utc(spark: SparkSession) -> None:
    """Interpret and bucket all timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh folder, registered as
    its context's checkpoint folder (the setting itself cannot change at
    runtime); a cluster session without it is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    folder = tempfile.mkdtemp(prefix="kerbside-")
    _set_context_checkpoint_dir(spark, folder)
    return _context_checkpoint_dir(spark) or folder


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None  # a remote session has no local context


def _set_context_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    try:
        context = spark.sparkContext
    except Exception:
        return  # a remote session has no local context; the server uses spark.checkpoint.dir
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "kerbside-runs", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used for small intermediates, such as one row per key, that feed a join: they
    are computed once, a lost executor reads the files again, and Spark knows
    their size when it decides whether to broadcast them.
    """
    spark = df.sparkSession
    path = run_folder(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
