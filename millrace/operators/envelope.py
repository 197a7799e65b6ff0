"""Parse JSON CDC envelopes into bronze rows, and flatten bronze rows into silver rows.

A message is `{"payload": {after, before, op, source, ts_ms}}`, where `after` and `before` are images
of the changed row. Everything here is a projection, so it needs no shuffle and supports streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.instants import from_epoch_millis
from millrace.functions.json_values import (
    extract_parsed_object,
    object_at,
    parse_document,
    parse_with_sentinel,
)
from millrace.functions.once import pushdown_barrier
from millrace.functions.sql_text import quote_name

Fields = Mapping[str, str]

# Default row image schema: a sensor tag's settings and last reading, in source table column order.
TAG_IMAGE: Fields = {
    "blnChangeThresh": "bigint",
    "blnDropNonPrint": "bigint",
    "blnEnabled": "bigint",
    "blnIgnoreBlank": "bigint",
    "blnTrim": "bigint",
    "intColor": "bigint",
    "intLastTime": "bigint",
    "intLineStyle": "bigint",
    "intPlottingMethod": "bigint",
    "intPointType": "bigint",
    "intTimeThresh": "bigint",
    "nvcLastWriteValue": "string",
    "reaLastWriteValue": "double",
    "reaLimitHi": "string",
    "reaLimitLo": "string",
    "reaOffset": "bigint",
    "reaSlope": "bigint",
    "reaValThresh": "bigint",
    "sinAnalogID": "bigint",
    "sinAnalogOrder": "bigint",
    "sinDataType": "bigint",
    "sinLineID": "bigint",
    "sinMachID": "bigint",
    "txtComments": "string",
    "vchAddress": "string",
    "vchAnalogName": "string",
    "vchServer": "string",
    "vchTopic": "string",
    "vchUnits": "string",
}

# Source metadata: the database and log position that a change was read from.
SOURCE_BLOCK: Fields = {
    "change_lsn": "string",
    "commit_lsn": "string",
    "connector": "string",
    "db": "string",
    "event_serial_no": "bigint",
    "name": "string",
    "schema": "string",
    "snapshot": "string",
    "table": "string",
    "ts_ms": "bigint",
    "version": "string",
}

MACHINE_KEY = ("sinMachID",)
TAG_KEY = ("sinMachID", "sinAnalogID")
TAG_VALUE = "reaLastWriteValue"

PAYLOAD_COLUMNS = ("after", "before", "op", "source", "ts_ms")
ORIGIN_COLUMNS = ("name", "db", "schema", "table")
# Deduplication key: the source block fields shared by all duplicates of a change.
EVENT_KEY = ("db", "commit_lsn", "change_lsn", "event_serial_no")
DELETE_OP = "d"


def select_fields(fields: Fields, *names: str) -> Fields:
    """Return a subset of a schema. Parsing skips the other fields, which is much cheaper than dropping them later."""
    return {name: fields[name] for name in names}


def image_from_ddl(ddl: str) -> Fields:
    """Parse a DDL string such as `id bigint, name string` into a row image schema."""
    return {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)
    }


def _struct_ddl(fields: Fields) -> str:
    return (
        "struct<"
        + ", ".join(
            f"{quote_name(name)}: {data_type}" for name, data_type in fields.items()
        )
        + ">"
    )


def payload_fields(image: Fields) -> Fields:
    types = (
        _struct_ddl(image),
        _struct_ddl(image),
        "string",
        _struct_ddl(SOURCE_BLOCK),
        "bigint",
    )
    return dict(zip(PAYLOAD_COLUMNS, types))


def parse_changes(
    messages: DataFrame, json_col: str = "value", image: Fields = TAG_IMAGE
) -> DataFrame:
    """Add the five payload columns. Fields of the wrong type are null, as are all five for a malformed message."""
    parsed = messages.withColumn(
        "_parsed",
        pushdown_barrier(
            parse_with_sentinel(
                json_col, f"payload: {_struct_ddl(payload_fields(image))}"
            )
        ),
    )
    payload = parsed.withColumn("_parsed", extract_parsed_object("_parsed")["payload"])
    return payload.select(*messages.columns, "_parsed.*")


def to_bronze(
    messages: DataFrame, image: Fields = TAG_IMAGE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message with the `keep` columns, the payload parsed from `value` and the processing time."""
    return parse_changes(messages, "value", image).select(
        *keep,
        *PAYLOAD_COLUMNS,
        F.current_timestamp().alias("processed_ts"),
        F.current_date().alias("processed_dt"),
    )


def reparse(bronze: DataFrame, image: Fields) -> DataFrame:
    """Reparse bronze rows that still have `value` with a corrected `image` schema. Other columns are unchanged."""
    return parse_changes(bronze.drop(*PAYLOAD_COLUMNS), "value", image).select(
        bronze.columns
    )


def updated_ts() -> Column:
    """Return the timestamp at which the change was emitted."""
    return from_epoch_millis("ts_ms").alias("updated_ts")


def source_fields(*names: str) -> list[str]:
    return [f"source.{name}" for name in names]


def flatten_to_silver(
    bronze: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Flatten each bronze row into its origin, after-image, both timestamps and the `keep` columns, such as `op`."""
    return bronze.select(
        *source_fields(*ORIGIN_COLUMNS), "after.*", "processed_ts", updated_ts(), *keep
    )


def is_delete() -> Column:
    return F.col("op").eqNullSafe(DELETE_OP)


def affected_row_image() -> Column:
    """Return the image that identifies the changed row: `after`, except for deletes, which only have `before`."""
    return F.when(is_delete(), F.col("before")).otherwise(F.col("after"))


def rejection_reason(json_col: str, keys: Sequence[str]) -> Column:
    """Return the reason a parsed message is invalid, or null if valid. Only invalid messages are parsed again."""
    has_key = " OR ".join(
        " AND ".join(f"{image}.{quote_name(key)} IS NOT NULL" for key in keys)
        for image in ("after", "before")
    )
    return (
        F.when(F.col("ts_ms").isNotNull(), F.when(~F.expr(has_key), "no_key"))
        .when(F.col(json_col).rlike(r"\A[ \t]*\z"), "blank")
        .when(parse_document(json_col).isNull(), "not_json")
        .when(object_at(parse_document(json_col), "$.payload").isNull(), "no_payload")
        .otherwise("no_time")
    )
