"""Encode and decode observations as one UTF-8 JSON object each, in batch or streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    length,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from airtrace.functions.logic import any_of, is_finite
from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.schemas import MEASURES, OBSERVATION, STRING, WIRE_KEYS, schema

_WIRE_TYPES = {WIRE_KEYS[field.name]: field.dataType for field in OBSERVATION}
_MEASURE_KEYS = "|".join(WIRE_KEYS[name] for name in MEASURES)
_QUOTED_NON_FINITE = rf'("(?:{_MEASURE_KEYS})":)"(NaN|-?Infinity)"'


def encode_messages(observations: DataFrame) -> DataFrame:
    """Serialize each observation to a JSON ``msg_value`` with all eight keys, including nulls."""
    fields = struct(*(col(name).alias(key) for name, key in WIRE_KEYS.items()))
    text = to_json(fields, {"ignoreNullFields": "false"})
    # Spark quotes NaN and Infinity, which other consumers would parse as strings.
    non_finite = any_of(~is_finite(col(name)) for name in MEASURES)
    text = when(non_finite, regexp_replace(text, _QUOTED_NON_FINITE, "$1$2")).otherwise(
        text
    )
    return observations.select(text.cast("binary").alias("msg_value"))


def message_text() -> Column:
    """Decode ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def message_fields() -> Column:
    """Parse ``msg_value`` into a string map of top-level fields, or null if not a JSON object."""
    return from_json(message_text(), "map<string,string>")


def decode_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each record into exactly one observation, preceded by the ``keep`` columns.

    Missing or mistyped fields are null. If a value is not a JSON object, all its fields are null.
    """
    body = from_json(message_text(), schema(**_WIRE_TYPES))
    return with_columns_evaluated_once(records, body=body).select(
        *keep, *_observation_fields()
    )


def validate_messages(records: DataFrame) -> DataFrame:
    """Add the decoded fields and a failure ``reason``, which is null for valid messages.

    The reason is 'empty' for a null or empty value, 'malformed' for anything but a complete JSON
    object, and 'mistyped' when a numeric field has the wrong type. Missing and extra keys
    are allowed. Only messages that fail the typed parse are parsed a second time.
    """
    body = from_json(
        message_text(),
        schema(**_WIRE_TYPES, _broken=STRING),
        {"columnNameOfCorruptRecord": "_broken"},
    )
    reason = (
        when(col("body").isNotNull() & col("body._broken").isNull(), None)
        .when(col("msg_value").isNull() | (length("msg_value") == 0), "empty")
        .when(message_fields().isNull(), "malformed")
        .otherwise("mistyped")
    )
    return with_columns_evaluated_once(records, body=body).select(
        *records.columns, *_observation_fields(), reason.alias("reason")
    )


def _observation_fields() -> list[Column]:
    return [col("body")[key].alias(name) for name, key in WIRE_KEYS.items()]
