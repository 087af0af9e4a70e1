"""Message jobs: decode feed topics, map display headers, reshape key-value messages, publish rows.

Every job here is a per-row map (no shuffle): it scales with the number of
messages and runs the same way over a table, a message log or a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import recipes, workflow
from kerbside.session import use_utc
from kerbside.sources import messages
from kerbside.sources.schemas import (
    COUNTER_COUNT_FIELDS, DEVICE_COUNT_FIELDS, JOURNEY_FIELDS, KEY_VALUE_FIELDS, PASSAGE_FIELDS, PASSAGE_HEADERS, ddl, renamed,
)
from kerbside.sources.tables import read_table

LIVE_TOPIC = "pvr.live"
EXPORT_TOPIC = "pvr.export"
COUNTER_TOPIC, DEVICE_TOPIC = "counts.counter", "counts.device"
KEY_VALUE_TOPIC = "kv.demo"
JOURNEY_TOPICS = ["jt.r1", "jt.r2", "jt.r3", "jt.r4"]


def _topic(log: DataFrame, topic: str | list[str]) -> DataFrame:
    topics = [topic] if isinstance(topic, str) else topic
    return log.filter(F.col("topic").isin(topics))


def decode_passages(log: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Passage messages of ``topic`` as typed passage rows, one per message."""
    return messages.decode_json(_topic(log, topic), PASSAGE_FIELDS)


def decode_vehicle_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Live passage messages decoded under the declared passage schema."""
    use_utc(spark)
    return decode_passages(read_table(spark, folder, "feed_messages"))


def decode_exported_passages(log: DataFrame, topic: str = EXPORT_TOPIC) -> DataFrame:
    """Passage messages carrying display headers, decoded and renamed by the header dictionary at once."""
    display = renamed(PASSAGE_FIELDS, PASSAGE_HEADERS)
    return messages.decode_json(_topic(log, topic), display, headers=PASSAGE_HEADERS)


def export_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Exported passage messages under the pipeline's column names."""
    use_utc(spark)
    return decode_exported_passages(read_table(spark, folder, "feed_messages"))


def reshape_key_values(log: DataFrame, topic: str = KEY_VALUE_TOPIC) -> DataFrame:
    """Key-value messages through the stateless reshape workflow."""
    rows = messages.decode_json(_topic(log, topic), KEY_VALUE_FIELDS)
    return workflow.apply_steps(rows, workflow.ordered_steps(recipes.key_value()))


def key_value_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Keep k2 = 'v2', rename it to k2new, drop k3 and add an upper-cased copy of k1."""
    use_utc(spark)
    return reshape_key_values(read_table(spark, folder, "feed_messages"))


def passage_messages(passages: DataFrame) -> DataFrame:
    """Passage rows as feed messages: every column in table order, nulls and NaN written as null."""
    return messages.to_messages(passages.select([c for c, _ in PASSAGE_FIELDS]), keep_nulls=True)


# What each topic's messages declare
TOPIC_FIELDS = {
    LIVE_TOPIC: PASSAGE_FIELDS, EXPORT_TOPIC: renamed(PASSAGE_FIELDS, PASSAGE_HEADERS),
    COUNTER_TOPIC: COUNTER_COUNT_FIELDS, DEVICE_TOPIC: DEVICE_COUNT_FIELDS,
    KEY_VALUE_TOPIC: KEY_VALUE_FIELDS, **dict.fromkeys(JOURNEY_TOPICS, JOURNEY_FIELDS),
}


def _is_one_object(value: str) -> Column:
    """Whether text is a single JSON object and nothing else.

    The parser stops after the first value, so the text is put inside an object,
    before a field named after its checksum that only a clean text leaves in place.
    """
    end = F.md5(F.col(value).cast("binary"))
    outer = F.try_parse_json(F.concat(F.lit('{"message":'), value, F.lit(',"'), end, F.lit('":0}'))).cast("map<string,variant>")
    inner = F.schema_of_variant(F.try_element_at(outer, F.lit("message")))
    return F.coalesce((F.size(outer) == 2) & F.map_contains_key(outer, end) & inner.startswith("OBJECT"), F.lit(False))


def _fits(value: Column, kind: str) -> Column:
    found = F.schema_of_variant(value)
    if kind == "string":
        return found.isin("VOID", "STRING")
    if kind == "int":
        return (found == "VOID") | (found == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull()
    return found.isin("VOID", "BIGINT", "DOUBLE") | found.startswith("DECIMAL")


def _field_fault(fields: list[tuple[str, str]], value: str) -> Column:
    def fault(payload: Column) -> Column:
        values = [(payload.getField(name), kind) for name, kind in fields]
        missing = reduce(or_, [x.isNull() for x, _ in values])
        return F.when(missing, "missing_field").when(~reduce(and_, [_fits(x, kind) for x, kind in values]), "wrong_type")

    parsed = F.from_json(value, ddl([(name, "variant") for name, _ in fields]))
    return F.transform(F.array(parsed), fault)[0]


def message_fault(topic: str = "topic", value: str = "msg_value") -> Column:
    """Why a message does not keep to its topic's declared fields; null where it does.

    The first that applies: ``unknown_topic``, ``empty``, ``not_object`` (also an
    object that names a field twice), ``missing_field``, ``wrong_type``.
    """
    by_fields: dict[tuple, list[str]] = {}
    for name, fields in TOPIC_FIELDS.items():
        by_fields.setdefault(tuple(fields), []).append(name)
    out = F.when(~F.coalesce(F.col(topic).isin(list(TOPIC_FIELDS)), F.lit(False)), "unknown_topic").when(
        ~F.coalesce(F.col(value).rlike(r"\S"), F.lit(False)), "empty").when(~_is_one_object(value), "not_object")
    for fields, names in by_fields.items():
        out = out.when(F.col(topic).isin(names), _field_fault(list(fields), value))
    return out


def configured_workflow_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a workflow document in batch: the journey-times workflow over the four journey topics.

    The document reads the feed log as its source (decoding each message
    against the declared schema), adds time and seconds, joins the route path
    lookup and drops helper columns; any other document runs the same way.
    """
    use_utc(spark)
    source = {"source_type": "messages", "path": folder, "name_filter": "feed_messages.parquet",
              "topic": ",".join(JOURNEY_TOPICS)}
    doc = recipes.journey_times(paths="route_paths", source=source)
    return workflow.build(spark, doc, lookups={"route_paths": read_table(spark, folder, "route_paths")})
