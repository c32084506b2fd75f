"""Reports over days, weeks and months from stored summaries.

``summarize_events_job`` adds the summaries of newly stored events to the
summary tables below ``root``, and the reports read only those. The reports
over a data folder summarize all its events into a scratch folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import summaries as S
from vigil.session import scratch_folder
from vigil.sources.parts import add_part, fold_parts, read_parts
from vigil.sources.tables import read_events

#: How each summary table is made from events, merged, and laid out.
TABLES = {"hours": (S.summarize_hours, S.merge_hours, S.HOUR_SUMMARY),
          "values": (S.summarize_values, S.merge_values, S.VALUE_SUMMARY),
          "activity": (S.summarize_activity, S.merge_activity, S.ACTIVITY_SUMMARY)}


def summarize_events_job(spark: SparkSession, new_events: DataFrame, root: str, run: str, *tables: str) -> None:
    """Add newly stored events to the summary tables, by default all; repeating a run changes nothing.

    Run ids must sort in the order of their runs.
    """
    for name in tables or TABLES:
        add_part(TABLES[name][0](new_events), f"{root}/{name}", run)


def fold_summaries_job(spark: SparkSession, root: str) -> None:
    """Merge the summaries of past runs, so that readers open few files."""
    for name, (_, merge, schema) in TABLES.items():
        fold_parts(spark, f"{root}/{name}", schema, merge)


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_parts(spark, f"{root}/{name}", TABLES[name][2])


def _summary_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = scratch_folder(spark, "summaries")
    summarize_events_job(spark, read_events(spark, data_dir), root, "0", name)
    return read_summary(spark, root, name)


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, errors, users, sessions and vitals of every day, week and month, per platform."""
    return S.period_report(_summary_of(spark, data_dir, "hours"))


def period_top_values_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The busiest pages and most frequent error messages of every week and month."""
    return S.period_top_values(_summary_of(spark, data_dir, "values"), k)


def active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, and how many of a day's users came back."""
    return S.active_users(_summary_of(spark, data_dir, "activity"))
