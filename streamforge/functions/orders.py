"""Decoding and encoding of order messages.

An order message is one JSON object whose eight fields are all text.  Decoding
uses the declared schema, never an inferred one: field names match exactly and
case-sensitively, missing or JSON-null fields are null, extra fields are
ignored, and a non-string JSON value is kept as its JSON text.  A value that is
not one JSON object (truncated, random bytes, empty, with text after the object)
or a null value decodes to eight nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight text fields of an order message, in declared order.
ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

ORDER_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ORDER_FIELDS])

# Newer producers also send the sales channel; older ones leave it out.
ORDER_SCHEMA_WITH_CHANNEL = T.StructType(list(ORDER_SCHEMA.fields) + [T.StructField("channel", T.StringType())])

# Envelope columns kept next to the decoded fields by default.
ENVELOPE_KEEP = ("partition", "offset", "timestamp")


def value_text(value: Column | str = "value") -> Column:
    """The message value as text; invalid UTF-8 bytes become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse_order(value: Column | str = "value", schema: T.StructType = ORDER_SCHEMA) -> Column:
    """The message value parsed by ``schema`` as a struct column, null unless it is one JSON object.

    Spark's parser stops after the first object.  So the value is parsed as the
    first of two elements of an array: text after the object breaks the array or
    adds elements.  Single-quoted names and texts are not JSON.
    """
    col = (F.col(value) if isinstance(value, str) else value).cast("string")
    elements = F.from_json(F.concat(F.lit("["), col, F.lit(",null]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    closed = F.rtrim(col, F.lit(" \t\r\n")).endswith("}")
    return F.when(closed & (F.size(elements) == 2), F.get(elements, F.lit(0)))


def decode_orders(
    messages: DataFrame,
    fields: list[str] | None = None,
    keep: tuple[str, ...] = ENVELOPE_KEEP,
    value_col: str = "value",
    schema: T.StructType = ORDER_SCHEMA,
) -> DataFrame:
    """Decode the JSON value of each message into order fields.

    One output row per input row; ``fields`` picks a subset of the declared
    fields (all of ``schema`` by default) and ``keep`` lists envelope columns
    copied through.  Works on streams and tables alike.
    """
    names = fields or schema.fieldNames()
    # only the fields asked for are parsed
    parsed = parse_order(value_col, T.StructType([schema[name] for name in names])).alias("_order")
    return messages.select(parsed, *keep).select(
        *[F.col(f"_order.{n}").alias(n) for n in names], *keep
    )


def encode_json(columns: list[str]) -> Column:
    """A JSON object of ``columns``; null fields are left out of the object."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def encode_row_text(columns: list[str]) -> Column:
    """Positional row text ``{a, b, null, 3}``: raw values joined by ', '.

    This is the legacy write-only form; it is not escaped, so JSON is the
    format to use when messages must be read back.
    """
    return F.struct(*[F.col(c) for c in columns]).cast("string")


def utc_date(ts: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def parse_utc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` as UTC.

    Any other text, or a null, gives null rather than an error, so dirty
    payload times never fail a stream.
    """
    col = F.col(text) if isinstance(text, str) else text
    plain = F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    return F.coalesce(plain, iso)
