"""Where each catalog record came from: its last arrival, how often it arrived, and what became of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ("source", "source_file", "line_no", "page", "position", "arrived_at")


def record_lineage(records: DataFrame, csv_rows: DataFrame, api_items: DataFrame, issues: DataFrame, links: DataFrame) -> DataFrame:
    """One row per record with its last arrival, its arrivals by source, its failed rules and its last link time.

    ``csv_rows`` are (record_id, source_file, line_no, arrived_at), ``api_items``
    (record_id, page, position, arrived_at), one for each arrival.  API items count as later than
    CSV lines, as in the merged catalog.  All arrivals of a key are combined in
    one aggregation, so a key that arrives very often costs one row per task.
    """
    csv = csv_rows.select("record_id", F.lit("csv").alias("source"), "source_file", "line_no", "arrived_at")
    api = api_items.select("record_id", F.lit("api").alias("source"), "page", "position", "arrived_at")
    is_api = F.col("source") == "api"
    order = F.struct(is_api, "source_file", "line_no", F.when(is_api, F.col("arrived_at")), "page", "position")
    arrivals = csv.unionByName(api, allowMissingColumns=True).groupBy("record_id").agg(
        F.max_by(F.struct(*PLACE), order).alias("last"),
        F.count(F.when(~is_api, 1)).alias("csv_lines"),
        F.count(F.when(is_api, 1)).alias("api_items"),
    )
    failed = issues.groupBy("record_id").agg(F.array_sort(F.collect_set("rule_name")).alias("failed_rules"))
    linked = links.groupBy("record_id").agg(F.max("matched_at").alias("linked_at"))
    every = records.select("record_id").join(arrivals, "record_id", "left").join(failed, "record_id", "left").join(linked, "record_id", "left")
    return every.select(
        "record_id",
        *[F.col(f"last.{name}").alias(name) for name in PLACE],
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("csv_lines", "api_items")],
        F.coalesce("failed_rules", F.array().cast("array<string>")).alias("failed_rules"),
        "linked_at",
    )
