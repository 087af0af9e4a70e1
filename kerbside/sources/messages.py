"""JSON message payloads: decode against a declared schema, encode rows back to JSON.

Decoding rules: field names match exactly (case
included), missing fields are null, extra fields are ignored, a field whose
JSON value does not fit its type is null while the others are kept (only JSON
strings are text, and only finite numbers are floats), and an empty, cut-off or
non-object payload gives a row of nulls.  The row itself is
always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.schemas import ddl

# Decoding options: keep malformed payloads as nulls instead of failing the job
DECODE_OPTIONS = {"mode": "PERMISSIVE"}

# Times in messages that must keep their microseconds
MICROSECOND_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def decode_json(df: DataFrame, fields: list[tuple[str, str]], value_col: str = "msg_value",
                headers: dict[str, str] | None = None, keep: list[str] | None = None, nan_text: bool = False) -> DataFrame:
    """Parse ``value_col`` as one JSON object per row and flatten it to typed columns.

    ``fields`` are the payload's ``(name, type)`` pairs.  With ``headers`` (display
    name to column name) the payload carries display names and every field is
    renamed at once, so the mapping does not chain.  ``keep`` names message
    columns (such as ``broker_ts``) carried along after the payload's.  With
    ``nan_text`` a float field may hold the text ``NaN``, as :func:`to_messages`
    writes it.  Each message is parsed once, so declare only the fields needed.
    """
    carried = list(keep or [])
    declared = ddl([(n, "variant" if t == "string" else t) for n, t in fields])
    parsed = F.from_json(F.col(value_col), declared, DECODE_OPTIONS)
    out = df.select(F.explode(F.array(parsed)).alias("_payload"), *carried)
    names = headers or {}
    return out.select([_fitting(F.col("_payload").getField(n), t, nan_text).alias(names.get(n, n)) for n, t in fields] + carried)


def _fitting(value: Column, kind: str, nan_text: bool) -> Column:
    """A decoded field, null where the JSON value was not of its declared type."""
    if kind == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if kind in ("float", "double") and not nan_text:
        return F.when(F.abs(value) < float("inf"), value)
    return value


def encode_json(columns: list[str | Column], keep_nulls: bool = False, time_format: str | None = None) -> Column:
    """One JSON object per row with ``columns`` in order.

    Nulls are left out by default.  With ``keep_nulls`` they are written as JSON
    null; a NaN or infinite float is written as null too, since JSON has neither.  Times have
    milliseconds unless ``time_format`` says otherwise.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*cols), options | ({"timestampFormat": time_format} if time_format else {}))


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite numbers in float and double columns with null."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("float", "double"):
            out.append(F.when(F.abs(F.col(name)) < float("inf"), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(out)


def to_messages(df: DataFrame, keep_nulls: bool = False, time_format: str | None = None) -> DataFrame:
    """Pack every column of each row into one JSON message with a null key.

    Struct columns such as ``window`` stay nested.  The result has the message
    columns ``msg_key`` and ``msg_value``.
    """
    source = finite_or_null(df) if keep_nulls else df
    return source.select(
        F.lit(None).cast("string").alias("msg_key"),
        encode_json(source.columns, keep_nulls, time_format).alias("msg_value"),
    )
