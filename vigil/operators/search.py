"""One search over stored events and over those that never reached the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.fence import fence
from vigil.operators.ingest import as_object, parsed_records

FIELDS = ("session_id", "user_id", "device_id", "timestamp", "platform", "app_version", "event_type", "event_name", "payload", "context")


def _as_written(field: str) -> Column:
    """A field's text; a number that the parser would render anew is taken from the line itself."""
    value = F.col(f"event.{field}")
    spellings = F.regexp_extract_all("text", F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(spellings, lambda n: n.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9]+(\.|E)"), F.coalesce(F.get(same, 0), value)).otherwise(value).alias(field)


def failed_events(dead_letters: DataFrame) -> DataFrame:
    """The fields of each failed record that is a JSON object, as text.

    Numbers are spelled as sent, objects are JSON text; missing keys and JSON null are null.
    """
    lines = parsed_records(dead_letters, "raw_data")
    event = F.from_json("text", ", ".join(f"{f} string" for f in FIELDS))
    found = fence(lines.select("text", event.alias("event"), as_object(F.col("e")).isNotNull().alias("readable")))
    return found.where("readable").select(*[_as_written(f) for f in FIELDS])


def find_events(stored: DataFrame, dead_letters: DataFrame, condition: str) -> DataFrame:
    """Every stored and failed event that fits a SQL condition over the envelope fields.

    All fields are text in both sources. The condition is a filter on the
    stored table like any other, so Spark hands what it can of it to the scan.
    """
    sources = {"stored": stored.select(*[F.col(f).cast("string").alias(f) for f in FIELDS]), "failed": fence(failed_events(dead_letters))}
    found = [events.where(condition).select(F.lit(name).alias("source"), *FIELDS) for name, events in sources.items()]
    return found[0].unionByName(found[1])
