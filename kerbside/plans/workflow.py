"""Workflow documents: one source, an ordered list of steps, one target.

A document is a dict (or a JSON file) laid out as::

    {"id": "...", "config": {...descriptive...}, "execution": {"app_name": "...", "sql_ansi": true},
     "workflow": {
        "source": {"source_type": "kafka" | "messages" | "parquet", "topic": "a,b",
                   "broker": ..., "path": ..., "name_filter": ..., "startingOffsets": "earliest",
                   "schema": [{"name": ..., "datatype": ...}, ...]},
        "ops": [{"ops_order": "1", "ops_type": "Filter" | "Rename" | "Drop" | "Add" | "Agg" | "Join",
                 "params_filter": [{"expr": ...}], "params_rename": [{"old_name", "new_name"}],
                 "params_drop": [name, ...], "params_add": [{"new_name", "expr"}],
                 "params_agg": {"WatermarkColumn", "WatermarkDelayThreshold", "WindowTimeColumn",
                                "WindowDuration", "WindowSlideDuration", "groupByCols", "aggCols"},
                 "params_join": {"join_type", "join_to_csv_dataset", "join_expr",
                                 "lookup_schema" (optional DDL), "lookup_prefix" (optional),
                                 "lookup_null" (optional text that stands for null)}}, ...],
        "target": {"target_type": "kafka" | "messages" | "parquet", "topic": ..., "broker": ...,
                   "path": ..., "checkpointLocation": ...}}}

Steps run in ascending numeric ``ops_order``; ties keep document order and an
empty list changes nothing.  The same document runs as a batch job over a
table or message log, or as a Structured Streaming query.  Expressions are
Spark SQL, so any built-in function (or one the caller registered on the
session) can be used.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators import steps as S
from kerbside.session import shared_dir, use_utc
from kerbside.sources import files, messages, topics
from kerbside.sources.schemas import ddl, fields_from_declaration
from kerbside.sources.tables import matching

STEP_TYPES = ("Filter", "Rename", "Drop", "Add", "Agg", "Join")


@dataclass
class Step:
    order: float
    kind: str
    params: object
    position: int = 0
    label: str = field(default="")


def load_workflow(document: dict | str) -> dict:
    """A workflow document from a dict, a JSON file path or JSON text."""
    if isinstance(document, dict):
        return document
    if os.path.exists(document):
        with open(document, encoding="utf-8") as handle:
            return json.load(handle)
    return json.loads(document)


def ordered_steps(document: dict) -> list[Step]:
    """The document's steps in run order; an unknown type or non-numeric order is an error."""
    ops = (document.get("workflow") or {}).get("ops") or []
    out = []
    for position, op in enumerate(ops):
        kind = op.get("ops_type")
        label = f"step {position} ({kind})"
        if kind not in STEP_TYPES:
            raise ValueError(f"{label}: unknown ops_type; expected one of {', '.join(STEP_TYPES)}")
        try:
            order = float(op.get("ops_order"))
        except (TypeError, ValueError):
            raise ValueError(f"{label}: ops_order must be a number, got {op.get('ops_order')!r}") from None
        params = op.get(f"params_{kind.lower()}")
        if params is None:
            raise ValueError(f"{label}: params_{kind.lower()} is missing")
        out.append(Step(order, kind, params, position, label))
    return sorted(out, key=lambda s: (s.order, s.position))


def resolve_lookup(spark: SparkSession, dataset: str, lookups: dict[str, DataFrame] | None,
                   schema: str | None = None, prefix: str | None = None, null_text: str | None = None) -> DataFrame:
    """A join's right side: a named DataFrame, a headed CSV or a Parquet table.

    A CSV lookup is all text unless ``schema`` (Spark DDL) types it; ``prefix``
    goes before every lookup column so its names cannot clash with the stream's.
    """
    if lookups and dataset in lookups:
        lookup = lookups[dataset]
    elif dataset.lower().endswith(".csv"):
        return files.read_lookup_csv(spark, dataset, schema=schema, prefix=prefix, null_text=null_text)
    else:
        lookup = spark.read.parquet(dataset)
    return lookup.toDF(*[prefix + c for c in lookup.columns]) if prefix else lookup


def apply_step(df: DataFrame, step: Step, spark: SparkSession | None = None,
               lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply one step to a table or stream."""
    p = step.params
    if step.kind == "Filter":
        return S.filter_rows(df, [item["expr"] for item in p])
    if step.kind == "Rename":
        return S.rename_columns(df, [(item["old_name"], item["new_name"]) for item in p])
    if step.kind == "Drop":
        return S.drop_columns(df, list(p))
    if step.kind == "Add":
        return S.add_columns(df, [(item["new_name"], item["expr"]) for item in p])
    if step.kind == "Agg":
        keys, measures = p.get("groupByCols") or [], p.get("aggCols") or []
        if not measures:
            raise ValueError(f"{step.label}: aggCols needs at least one aggregate")
        if not p.get("WindowDuration"):
            return S.aggregate(df, keys, measures)
        return S.window_aggregate(
            df, p["WindowTimeColumn"], p["WindowDuration"], keys, measures,
            slide=p.get("WindowSlideDuration"), watermark_col=p.get("WatermarkColumn"),
            watermark_delay=p.get("WatermarkDelayThreshold"))
    if step.kind == "Join":
        session = spark or df.sparkSession
        lookup = resolve_lookup(session, p["join_to_csv_dataset"], lookups,
                                schema=p.get("lookup_schema"), prefix=p.get("lookup_prefix"), null_text=p.get("lookup_null"))
        return S.join_lookup(df, lookup, p["join_expr"], p.get("join_type", "left_outer"))
    raise ValueError(f"{step.label}: unknown step")


def apply_steps(df: DataFrame, steps: list[Step], spark: SparkSession | None = None,
                lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Transform a table or stream by each step in turn."""
    for step in steps:
        df = apply_step(df, step, spark, lookups)
    return df


def declared_fields(document: dict) -> list[tuple[str, str]]:
    """The source schema a document declares, as ``(name, type)`` pairs."""
    return fields_from_declaration(document["workflow"]["source"].get("schema") or [])


def read_source(spark: SparkSession, document: dict, stream: bool = False) -> DataFrame:
    """The document's source as typed rows under its declared schema.

    Messages (Kafka or a message log) are decoded from JSON; a Parquet source is
    read as rows and narrowed to the declared columns.  ``startingOffsets`` says
    where reading starts (see :func:`kerbside.sources.topics.start_positions`);
    a stream over a message log keeps the place beside its checkpoint.
    """
    source = document["workflow"]["source"]
    kind = source.get("source_type", "kafka")
    fields = declared_fields(document)
    if kind == "parquet":
        reader = spark.readStream if stream else spark.read
        if stream:
            reader = reader.schema(ddl(fields) if fields else _parquet_schema(spark, source))
        rows = reader.format("parquet").load(matching(source["path"], source.get("name_filter")))
        return files.typed(rows, fields) if fields else rows
    if kind == "kafka":
        raw = topics.read_kafka(spark, source["broker"], source["topic"],
                                source.get("startingOffsets", "earliest"), stream=stream)
    elif kind == "messages":
        raw = topics.read_message_log(spark, source["path"], source.get("topic"),
                                      name_filter=source.get("name_filter"), stream=stream,
                                      max_files_per_trigger=source.get("maxFilesPerTrigger"))
        start = source.get("startingOffsets", "earliest")
        if start != "earliest":
            log = topics.read_message_log(spark, source["path"], source.get("topic"), name_filter=source.get("name_filter"))
            raw = topics.from_positions(raw, topics.remembered_positions(spark, log, start, checkpoint_location(spark, document))
                                        if stream else topics.start_positions(log, start))
    else:
        raise ValueError(f"unknown source_type {kind!r}")
    return messages.decode_json(raw, fields)


def _parquet_schema(spark: SparkSession, source: dict):
    return spark.read.parquet(matching(source["path"], source.get("name_filter"))).schema


def build(spark: SparkSession, document: dict | str, stream: bool = False,
          lookups: dict[str, DataFrame] | None = None, source: DataFrame | None = None) -> DataFrame:
    """The workflow's result as a DataFrame (batch, or streaming with ``stream``), not yet run.

    ``source`` replaces the document's source with rows the caller already has.
    """
    use_utc(spark)
    doc = load_workflow(document)
    with execution_settings(spark, doc):
        df = source if source is not None else read_source(spark, doc, stream)
        return apply_steps(df, ordered_steps(doc), spark, lookups)


@contextmanager
def execution_settings(spark: SparkSession, document: dict) -> Iterator[None]:
    """Session settings a document asks for in ``execution``, while its steps are resolved.

    ``sql_ansi: false`` resolves the document's expressions without ANSI mode, so
    documents written for older Spark (``to_timestamp`` or ``CAST`` on bad
    text giving null) keep working.  Expressions keep the mode they were resolved
    in, and the session's own setting is put back for later jobs.
    """
    execution, name = document.get("execution") or {}, "spark.sql.ansi.enabled"
    before = spark.conf.get(name)
    if "sql_ansi" in execution:
        spark.conf.set(name, "true" if execution["sql_ansi"] else "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_location(spark: SparkSession, document: dict) -> str:
    """The target's checkpoint folder; by default one folder per workflow id under the shared folder."""
    target = document["workflow"].get("target") or {}
    if target.get("checkpointLocation"):
        return target["checkpointLocation"]
    return os.path.join(shared_dir(spark), "kerbside-checkpoints", document.get("id", "workflow"))


def start(spark: SparkSession, document: dict | str, lookups: dict[str, DataFrame] | None = None,
          available_now: bool = False, source: DataFrame | None = None) -> StreamingQuery:
    """Start the workflow as a streaming query writing to its target.

    The target's ``outputMode`` defaults to append: aggregates emit each window
    once, after the watermark passes its end.  An aggregate without a window
    needs ``update`` (changed rows each batch) or ``complete``; a message-log
    target then appends each batch's rows as messages, at least once, as a
    Kafka topic would receive them.  ``trigger`` (such as ``"1 minute"``) sets a
    processing-time trigger; ``available_now`` processes what is there and
    stops, which suits scheduled runs.  A later start resumes from the checkpoint.
    """
    doc = load_workflow(document)
    df = build(spark, doc, stream=True, lookups=lookups, source=source)
    target = doc["workflow"].get("target") or {}
    kind = target.get("target_type", "kafka")
    mode = target.get("outputMode", "append")
    checkpoint = checkpoint_location(spark, doc)
    if kind == "kafka":
        writer = topics.kafka_writer(messages.to_messages(df), target["broker"], target["topic"], checkpoint)
    elif kind == "messages" and mode != "append":
        folder, topic = target["path"], target["topic"]
        writer = (messages.to_messages(df).writeStream
                  .foreachBatch(lambda batch, _: topics.append_message_log(batch, folder, topic))
                  .option("checkpointLocation", checkpoint))
    elif kind == "messages":
        writer = topics.message_log_writer(messages.to_messages(df), target["path"], target["topic"], checkpoint)
    elif kind == "parquet":
        writer = (df.writeStream.format("parquet").option("path", target["path"])
                  .option("checkpointLocation", checkpoint))
    else:
        raise ValueError(f"unknown target_type {kind!r}")
    writer = writer.outputMode(mode)
    app_name = (doc.get("execution") or {}).get("app_name")
    if app_name:
        writer = writer.queryName(app_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif target.get("trigger"):
        writer = writer.trigger(processingTime=target["trigger"])
    return writer.start()


def run_batch(spark: SparkSession, document: dict | str, lookups: dict[str, DataFrame] | None = None,
              source: DataFrame | None = None, mode: str = "append") -> DataFrame:
    """Run the workflow once as a batch job and write its result to the target; returns the result plan.

    Targets: ``parquet`` (rows, optionally ``partitionBy``), ``messages`` (JSON
    messages appended to a message log) or ``kafka``.
    """
    doc = load_workflow(document)
    df = build(spark, doc, lookups=lookups, source=source)
    target = doc["workflow"].get("target") or {}
    kind = target.get("target_type", "kafka")
    if kind == "parquet":
        writer = df.write.mode(mode)
        if target.get("partitionBy"):
            writer = writer.partitionBy(*target["partitionBy"])
        writer.parquet(target["path"])
    elif kind == "messages":
        topics.append_message_log(messages.to_messages(df), target["path"], target["topic"])
    elif kind == "kafka":
        (messages.to_messages(df).select("msg_key", "msg_value").withColumnsRenamed({"msg_key": "key", "msg_value": "value"})
         .write.format("kafka").options(**topics.kafka_write_options(target["broker"], target["topic"])).save())
    else:
        raise ValueError(f"unknown target_type {kind!r}")
    return df
