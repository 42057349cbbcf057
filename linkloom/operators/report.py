"""Linkage reporting: counts, match rate, confidence bands and table census.

The report over three tables is one aggregation over their union, so it
reads each table once and needs no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import ratio_half_even

STATUSES = ("matched", "unmatched", "review")
BAND_HIGH = 0.95
BAND_MEDIUM = 0.85


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def status_exprs(status: F.Column) -> list[F.Column]:
    return [_count_if(status == s).alias(s) for s in STATUSES]


def band_exprs(conf: F.Column) -> list[F.Column]:
    return [
        _count_if(conf >= BAND_HIGH).alias("band_high"),
        _count_if((conf >= BAND_MEDIUM) & (conf < BAND_HIGH)).alias("band_medium"),
        _count_if((conf > 0) & (conf < BAND_MEDIUM)).alias("band_low"),
        _count_if(conf == 0).alias("band_none"),
    ]


def match_rate_expr(matched: F.Column, decided: F.Column) -> F.Column:
    """100 * matched / decided, rounded half-to-even to one decimal; NULL when nothing is decided."""
    return ratio_half_even(F.lit(100) * matched, decided, 1)


def record_count(records: DataFrame) -> DataFrame:
    return records.agg(F.count(F.lit(1)).cast("bigint").alias("total_records"))


def flagged_record_count(issues: DataFrame) -> DataFrame:
    return issues.agg(F.count_distinct("record_id").cast("bigint").alias("flagged_records"))


def status_counts(links: DataFrame) -> DataFrame:
    return links.agg(*status_exprs(F.col("status")))


def confidence_bands(links: DataFrame) -> DataFrame:
    return links.agg(*band_exprs(F.col("confidence")))


def match_rate(links: DataFrame) -> DataFrame:
    counts = status_counts(links)
    decided = F.col("matched") + F.col("unmatched") + F.col("review")
    return counts.select(match_rate_expr(F.col("matched"), decided).alias("match_rate"))


def linkage_report(records: DataFrame, issues: DataFrame, links: DataFrame) -> DataFrame:
    """One row: records, flagged records, decisions by status, match rate and bands."""
    u = (
        records.select(F.lit(1).alias("_t"), F.lit(None).cast("bigint").alias("rid"),
                       F.lit(None).cast("string").alias("st"), F.lit(None).cast("double").alias("cf"))
        .unionByName(issues.select(F.lit(2).alias("_t"), F.col("record_id").alias("rid"),
                                   F.lit(None).cast("string").alias("st"), F.lit(None).cast("double").alias("cf")))
        .unionByName(links.select(F.lit(3).alias("_t"), F.lit(None).cast("bigint").alias("rid"),
                                  F.col("status").alias("st"), F.col("confidence").alias("cf")))
    )
    is_link = F.col("_t") == 3
    agg = u.agg(
        _count_if(F.col("_t") == 1).alias("total_records"),
        F.count_distinct(F.when(F.col("_t") == 2, F.col("rid"))).cast("bigint").alias("flagged_records"),
        *[_count_if(is_link & (F.col("st") == s)).alias(s) for s in STATUSES],
        *[e for e in band_exprs(F.when(is_link, F.col("cf")))],
    )
    decided = F.col("matched") + F.col("unmatched") + F.col("review")
    return agg.select(
        "total_records", "flagged_records", *STATUSES,
        match_rate_expr(F.col("matched"), decided).alias("match_rate"),
        "band_high", "band_medium", "band_low", "band_none",
    )


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (0 for an empty table)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_decisions(links: DataFrame) -> DataFrame:
    """Records holding two or more stored decisions."""
    tup = F.struct("entity_id", "match_method", "confidence", "status")
    return (
        links.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_decisions"),
            F.count_distinct(tup).cast("bigint").alias("n_distinct"),
            F.min("matched_at").alias("first_matched_at"),
        )
        .where(F.col("n_decisions") >= 2)
    )


def round_stats(accepted_lines: DataFrame, records: DataFrame, issues: DataFrame, links: DataFrame, since, until) -> DataFrame:
    """Counters over the half-open window [since, until): fetched, quality and decisions by method."""
    lo = F.lit(since).cast("timestamp")
    hi = F.lit(until).cast("timestamp")

    def inside(c: str) -> F.Column:
        return (F.col(c) >= lo) & (F.col(c) < hi)

    fetched = accepted_lines.where(inside("landed_at")).agg(F.count(F.lit(1)).cast("bigint").alias("fetched"))
    flagged = issues.select("record_id").distinct().withColumn("_flag", F.lit(True))
    quality = (
        records.where(inside("fetched_at")).select("record_id")
        .join(flagged, "record_id", "left")
        .agg(_count_if(F.col("_flag").isNull()).alias("quality_passed"),
             _count_if(F.col("_flag").isNotNull()).alias("quality_failed"))
    )
    methods = links.where(inside("matched_at")).agg(
        _count_if(F.col("match_method") == "exact_id").alias("exact_matched"),
        _count_if(F.col("match_method") == "fuzzy_title").alias("fuzzy_matched"),
        _count_if(F.col("match_method") == "none").alias("unmatched"),
    )
    # Three one-row aggregates side by side, aligned on a constant key.
    k = F.lit(1).alias("_k")
    return (
        fetched.select(k, "*").join(quality.select(k, "*"), "_k").join(methods.select(k, "*"), "_k")
        .select("fetched", "quality_passed", "quality_failed", "exact_matched", "fuzzy_matched", "unmatched")
    )


# Reference SQL (DuckDB dialect, tables as views) for the report queries.
RECORD_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM titles"

FLAGGED_RECORD_COUNT_SQL = "SELECT CAST(count(DISTINCT record_id) AS BIGINT) AS flagged_records FROM title_issues"

STATUS_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'unmatched') AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE status = 'review') AS BIGINT) AS review
FROM link_decisions
"""

CONFIDENCE_BANDS_SQL = """
SELECT CAST(count(*) FILTER (WHERE confidence >= 0.95) AS BIGINT) AS band_high,
       CAST(count(*) FILTER (WHERE confidence >= 0.85 AND confidence < 0.95) AS BIGINT) AS band_medium,
       CAST(count(*) FILTER (WHERE confidence > 0 AND confidence < 0.85) AS BIGINT) AS band_low,
       CAST(count(*) FILTER (WHERE confidence = 0) AS BIGINT) AS band_none
FROM link_decisions
"""

MATCH_RATE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'matched') AS m,
         count(*) FILTER (WHERE status IN ('matched', 'unmatched', 'review')) AS n
  FROM link_decisions
)
SELECT CASE WHEN n = 0 THEN NULL
            ELSE CAST(round_even(CAST(1000 * m AS DECIMAL(38, 10)) / n, 0) / 10 AS DOUBLE) END AS match_rate
FROM c
"""

TABLE_CENSUS_SQL = """
SELECT 'titles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM titles
UNION ALL SELECT 'title_issues', CAST(count(*) AS BIGINT) FROM title_issues
UNION ALL SELECT 'kb_entities', CAST(count(*) AS BIGINT) FROM kb_entities
UNION ALL SELECT 'link_decisions', CAST(count(*) AS BIGINT) FROM link_decisions
UNION ALL SELECT 'stage_marks', CAST(count(*) AS BIGINT) FROM stage_marks
"""

DUPLICATE_DECISIONS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS n_decisions,
       CAST(count(DISTINCT (entity_id, match_method, confidence, status)) AS BIGINT) AS n_distinct,
       min(matched_at) AS first_matched_at
FROM link_decisions GROUP BY record_id HAVING count(*) >= 2
"""
