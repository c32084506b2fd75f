"""Reading the JSON text columns of the event table.

``payload`` and ``context`` are stored as JSON text and read on demand with
``from_json``. Every leaf is declared as a string: Spark then returns strings
as their value, numbers as their literal text and objects as JSON text, which
lets one typed conversion accept both ``2500`` and ``"2500"``. Catalyst prunes
the declared fields to those a query actually uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Payload keys read by the analyses; resource URLs live in payload.url and
# resource sizes in payload.transferSize.
PAYLOAD_SCHEMA = StructType([
    StructField(name, StringType()) for name in (
        "value", "rating", "navigationType", "message", "filename", "lineno",
        "colno", "stack", "url", "duration", "transferSize", "status",
        "screen_name", "previous_screen", "exception_type")
])

CONTEXT_SCHEMA = StructType([
    StructField("url", StringType()),
    StructField("screen_name", StringType()),
    StructField("device", StructType([
        StructField("os", StringType()),
        StructField("browser", StringType()),
        StructField("model", StringType()),
    ])),
    StructField("connection", StructType([
        StructField("type", StringType()),
        StructField("rtt", StringType()),
    ])),
])

DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INT_RANGE = 2 ** 31
_LONG_RANGE = 2 ** 63


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _closed(text: Column) -> Column:
    """The text if it ends as an object does; the parser would ignore what follows one."""
    return F.when(F.rtrim(text, F.lit(" \n\r\t")).endswith("}"), text)


def payload(col: str | Column = "payload") -> Column:
    """The event payload as a struct of text fields (null when not an object)."""
    return F.from_json(_closed(_col(col)), PAYLOAD_SCHEMA)


def context(col: str | Column = "context") -> Column:
    """The event context as a struct of text fields (null when not an object)."""
    return F.from_json(_closed(_col(col)), CONTEXT_SCHEMA)


def string_at(col: str | Column, key: str) -> Column:
    """The value of a top-level key if it is a JSON string; null for numbers, objects and missing keys."""
    value = F.from_json(_closed(_col(col)), f"`{key}` variant").getField(key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def to_double(text: Column) -> Column:
    """A JSON number or numeric string as a double; null when not finite or unreadable."""
    number = F.trim(text)
    # The cast alone also reads type suffixes and hexadecimal digits.
    d = _try_cast(F.when(number.rlike(DECIMAL), number), "double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def to_long(text: Column) -> Column:
    """A JSON number or numeric string as a bigint, fractions truncated toward zero."""
    t = F.trim(text)
    d = to_double(text)
    return F.coalesce(
        _try_cast(t, "bigint"),
        F.when(F.abs(d) < float(_LONG_RANGE), d.cast("bigint")))


def to_int(text: Column) -> Column:
    """A JSON number or numeric string as an int, fractions truncated toward zero."""
    t = F.trim(text)
    d = to_double(text)
    return F.coalesce(
        _try_cast(t, "int"),
        F.when(F.abs(d) < float(_INT_RANGE), d.cast("int")))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def normalize_rating(text: Column) -> Column:
    """Android writes ``needs_improvement``; the other clients use the hyphen."""
    return F.when(text == "needs_improvement", F.lit("needs-improvement")).otherwise(text)
