"""Which records a step works on: semi and anti joins over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records_in_scope(records: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Rows whose record_id is in ``ids`` (all rows when ``ids`` is None)."""
    if ids is None:
        return records
    return records.join(ids.select("record_id"), "record_id", "left_semi")


def records_without_link(records: DataFrame, links: DataFrame) -> DataFrame:
    """Record ids with no link decision of any kind."""
    return records.select("record_id").join(links.select("record_id"), "record_id", "left_anti")


def records_passing(records: DataFrame, issues: DataFrame) -> DataFrame:
    """Record ids with no stored issue, including records never checked."""
    return records.select("record_id").join(issues.select("record_id"), "record_id", "left_anti")


def pending_records(records: DataFrame, issues: DataFrame, links: DataFrame) -> DataFrame:
    """Record ids ready for linking: no stored issue and no decision."""
    return records_without_link(records_passing(records, issues), links)


def recheck_scope(records: DataFrame, issues: DataFrame, links: DataFrame, since) -> DataFrame:
    """Records to validate: fetched since ``since``, or still pending; with both flags."""
    fetched = records.where(F.col("fetched_at") >= F.lit(since).cast("timestamp")).select(
        "record_id", F.lit(True).alias("fetched")
    )
    pending = pending_records(records, issues, links).withColumn("pending", F.lit(True))
    return fetched.join(pending, "record_id", "full").select(
        "record_id",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        F.coalesce("pending", F.lit(False)).alias("pending"),
    )


# Reference SQL (DuckDB dialect, tables as views) for the scope queries.
PENDING_RECORDS_SQL = """
SELECT t.record_id FROM titles t
WHERE NOT EXISTS (SELECT 1 FROM title_issues i WHERE i.record_id = t.record_id)
  AND NOT EXISTS (SELECT 1 FROM link_decisions d WHERE d.record_id = t.record_id)
"""

RECORDS_WITHOUT_LINK_SQL = """
SELECT t.record_id FROM titles t
WHERE NOT EXISTS (SELECT 1 FROM link_decisions d WHERE d.record_id = t.record_id)
"""

RECORDS_PASSING_SQL = """
SELECT t.record_id FROM titles t
WHERE NOT EXISTS (SELECT 1 FROM title_issues i WHERE i.record_id = t.record_id)
"""

RECORDS_IN_SCOPE_SQL = """
SELECT record_id, title, title_english, title_japanese FROM titles
WHERE record_id IN (SELECT record_id FROM title_issues)
"""
