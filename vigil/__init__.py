"""vigil: real-user-monitoring analytics on Apache Spark.

Web, iOS and Android telemetry arrives as JSON ingest requests, is validated,
scrubbed of client IP addresses and stored as Parquet partitioned by platform
and UTC hour. Everything downstream -- dashboard panels, rollups, session and
error analysis, service health -- is a DataFrame transformation over that table
that Catalyst plans and Spark executes in parallel.

Subpackages
-----------
functions  column expressions: JSON fields, time ranges, user-agent rules
sources    readers and writers of the lake: event table, dead letters, listings
operators  DataFrame -> DataFrame analytics and ingest transforms
plans      ready-made jobs that read a data folder and return one result
streaming  Structured Streaming versions of ingest and live metrics
"""

__version__ = "0.1.0"
