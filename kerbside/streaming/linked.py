"""Several workflow documents run as one job, linked by the topics they read and write.

A document that reads a topic runs after every document that writes it.  The
links follow from the documents alone, so the order in which they are listed
changes nothing, and documents that feed each other in a circle are refused
before any of them starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.steps import union_all
from kerbside.plans import workflow
from kerbside.sources import messages, topics


def read_topics(document: dict) -> set[str]:
    """The topics a document reads."""
    return {name.strip() for name in (document["workflow"]["source"].get("topic") or "").split(",") if name.strip()}


def written_topic(document: dict) -> str | None:
    """The topic a document writes, if its target is one."""
    return (document["workflow"].get("target") or {}).get("topic")


def feeders(documents: list[dict], document: dict) -> list[dict]:
    """The documents that write a topic which ``document`` reads, in order of their ids."""
    return sorted((other for other in documents if written_topic(other) in read_topics(document)), key=lambda other: other["id"])


def stages(documents: list[dict]) -> dict[str, int]:
    """Each document's id with its stage: 0 if no other feeds it, else one more than the latest stage among those that do."""
    ids = [document["id"] for document in documents]
    if len(set(ids)) < len(ids):
        raise ValueError(f"workflow ids must differ, got {', '.join(sorted(ids))}")
    found: dict[str, int] = {}
    while len(found) < len(documents):
        ready = {}
        for document in documents:
            before = [other["id"] for other in feeders(documents, document)]
            if document["id"] not in found and all(other in found for other in before):
                ready[document["id"]] = max((found[other] + 1 for other in before), default=0)
        if not ready:
            raise ValueError(f"workflow documents feed each other in a circle: {', '.join(sorted(set(ids) - set(found)))}")
        found |= ready
    return found


def linked_source(spark: SparkSession, documents: list[dict], document: dict) -> DataFrame | None:
    """The document's rows as a stream: its own source, if it names one, and what the others write for it.

    Documents that write to one topic each keep a log of their own, as a log has
    a single writer.  Kafka topics need no such union; the result is then None.
    """
    source = document["workflow"]["source"]
    if source.get("source_type", "kafka") != "messages":
        return None
    fields = workflow.declared_fields(document)
    own = [workflow.read_source(spark, document, stream=True)] if source.get("path") else []
    return union_all(own + [
        messages.decode_json(topics.read_message_log(spark, other["workflow"]["target"]["path"], written_topic(other), stream=True), fields, nan_text=True)
        for other in feeders(documents, document)])


def run(spark: SparkSession, documents: list[dict | str], lookups: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Bring all documents up to date, stage by stage, and return their stages.

    Documents of one stage run side by side.  Each resumes from its own
    checkpoint, so a run after a stop or with new messages goes on where the
    last one ended.
    """
    loaded = [workflow.load_workflow(document) for document in documents]
    order = stages(loaded)
    for stage in range(max(order.values(), default=-1) + 1):
        queries: list[StreamingQuery] = []
        try:
            for document in loaded:
                if order[document["id"]] == stage:
                    queries.append(workflow.start(spark, document, lookups, available_now=True, source=linked_source(spark, loaded, document)))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
    return order


def final_messages(spark: SparkSession, documents: list[dict]) -> DataFrame:
    """Every message on a topic that no document reads: ``workflow`` (the document that wrote it), ``stage, msg_value``."""
    order, read = stages(documents), set().union(*map(read_topics, documents))
    return union_all([
        topics.read_message_log(spark, document["workflow"]["target"]["path"], written_topic(document)).select(
            F.lit(document["id"]).alias("workflow"), F.lit(order[document["id"]]).alias("stage"), "msg_value")
        for document in documents if written_topic(document) not in read])
