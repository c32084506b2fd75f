"""Error messages grouped by what they have in common.

Ids, times and counts change from one message to the next, while the words
around them stay. A message's pattern is its first line with every word that
holds a digit replaced by a star.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.operators.fence import fence


def message_pattern(message: Column) -> Column:
    """The fixed words of a message's first line, with stars for the changing ones, joined by single blanks."""
    line = F.regexp_extract(message, r"^[^\r\n]*", 0)
    words = F.filter(F.split(line, "[ \t]+"), lambda word: word != "")
    return F.array_join(F.transform(words, lambda word: F.when(word.rlike("[0-9]"), "*").otherwise(word)), " ")


def error_patterns(ev: DataFrame, logs: DataFrame) -> DataFrame:
    """Per source and pattern: occurrences, distinct messages, first and last time.

    Clients' errors and the server's error and timeout log lines are grouped
    alike, so a fault can be followed from one side to the other.
    """
    client = fence(ev.where(F.col("event_type") == "error").select(
        F.lit("client").alias("source"), J.string_at("payload", "message").alias("message"), F.timestamp_millis("timestamp").alias("time")))
    failed = F.col("message").startswith("[ERROR]") | F.col("message").contains("Task timed out")
    server = logs.where(failed).select(F.lit("server").alias("source"), "message", F.col("event_ts").alias("time"))
    # Equal messages become one row before their pattern is worked out.
    messages = client.where(F.col("message").isNotNull()).unionByName(server).groupBy("source", "message").agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    return messages.groupBy("source", message_pattern(F.col("message")).alias("pattern")).agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
