"""Running streaming jobs to completion and laying out their folders.

A scheduled run uses ``availableNow``: it processes everything that has
arrived, emits what the watermark allows, and stops; the next run resumes from
the checkpoint.  Each stage of a job has its own checkpoint folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.session import run_folder


@dataclass(frozen=True)
class JobFolders:
    """Folders of one job: checkpoints per stage, topics (message logs) and tables."""

    root: str

    def checkpoint(self, stage: str) -> str:
        return os.path.join(self.root, "checkpoints", stage)

    def topic(self, name: str) -> str:
        return os.path.join(self.root, "topics", name)

    def table(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def files(self, name: str) -> str:
        return os.path.join(self.root, "files", name)


def new_job_folders(spark: SparkSession, job: str) -> JobFolders:
    """Folders for a fresh run of ``job`` under the shared checkpoint folder."""
    return JobFolders(run_folder(spark, job))


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an availableNow trigger and wait until it has processed all input."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception():
        raise query.exception()
    return query


def progress_summary(query: StreamingQuery) -> dict:
    """Totals over a query's recent progress reports: batches, input rows, and rows dropped as late.

    ``late_rows`` is what the stateful operators discarded because their event
    time window had closed (keep ``spark.sql.streaming.numRecentProgressUpdates``
    above the number of batches to total a whole run).
    """
    reports = query.recentProgress
    late = sum(op.get("numRowsDroppedByWatermark", 0) for p in reports for op in p.get("stateOperators") or [])
    return {"batches": len(reports), "input_rows": sum(p.get("numInputRows", 0) for p in reports), "late_rows": late}
