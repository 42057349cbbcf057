"""Keyed writes: merging a round's changes into the stored tables.

Each is a function ``(stored, incoming) -> next``.  Latest-per-key selection is
a ``max_by`` aggregation, which combines map-side, so a key sent thousands of
times shuffles one partial row per task rather than every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = (
    "title", "title_english", "title_japanese", "type", "episodes", "status", "score",
    "scored_by", "rank", "popularity", "synopsis", "year", "studios", "genres",
)


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """For each key, the named fields of its row with the largest ``order`` tuple."""
    arrival = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in fields])
    return rows.groupBy(key).agg(F.max_by(payload, arrival).alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in fields]
    )


def upsert_records(
    stored: DataFrame, incoming: DataFrame, order: Sequence[str], run_ts, fields: Sequence[str] = RECORD_FIELDS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Last arrival per key replaces the whole stored row (NULLs overwrite); fetched_at = run_ts."""
    latest = latest_per_key(incoming, "record_id", order, list(fields) + list(extra)).withColumn(
        "fetched_at", F.lit(run_ts).cast("timestamp")
    )
    kept = stored.join(latest.select("record_id"), "record_id", "left_anti")
    cols = ["record_id", *fields, *extra, "fetched_at"]
    return kept.select(*cols).unionByName(latest.select(*cols))


def append_links(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored decisions unchanged, plus new ones for records that have none (replay-safe)."""
    fresh = new.join(stored.select("record_id"), "record_id", "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def replace_links(stored: DataFrame, new: DataFrame) -> DataFrame:
    """All decisions of the records in ``new`` give way to the new ones; every other row stays, repeats included."""
    return stored.join(new.select("record_id"), "record_id", "left_anti").select(*stored.columns).unionByName(new.select(*stored.columns))


def record_changes(stored: DataFrame, incoming: DataFrame, order: Sequence[str], fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """What an upsert of ``incoming`` would do to each of its keys: (record_id, change, changed_fields).

    ``change`` is 'new', 'changed' or 'same'.  Only the last arrival of a key
    counts, and NULL equals NULL only.
    """
    latest = latest_per_key(incoming, "record_id", order, fields).select("record_id", F.struct(*fields).alias("new"))
    known = stored.select("record_id", F.struct(*fields).alias("old"))
    differs = [F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in fields]
    names = F.when(F.col("old").isNotNull(), F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    compared = latest.join(known, "record_id", "left").select("record_id", F.col("old").isNull().alias("_new"), names.alias("changed_fields"))
    change = F.when(F.col("_new"), "new").when(F.size("changed_fields") > 0, "changed").otherwise("same")
    return compared.select("record_id", change.alias("change"), "changed_fields")


def upsert_entities(stored: DataFrame, linked: DataFrame, facts: DataFrame, run_ts) -> DataFrame:
    """Cache linked entities: labels from the graph, claim and description for key links.

    ``linked`` holds (record_id, entity_id, match_method) of this round's
    decisions; ``facts`` the graph's per-entity labels and description.  The
    first fetch time of a stored entity is kept.
    """
    per_entity = linked.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.max(F.when(F.col("match_method") == "exact_id", F.col("record_id"))).alias("claimed_id"),
        F.max(F.col("match_method") == "exact_id").alias("by_key"),
    )
    fresh = per_entity.join(facts.select("entity_id", "label_en", "label_ja", "description_en"), "entity_id", "left")
    fresh = fresh.select(
        "entity_id",
        F.coalesce("label_en", F.lit("")).alias("label_en"),
        F.coalesce("label_ja", F.lit("")).alias("label_ja"),
        F.when(F.col("by_key"), F.col("claimed_id")).cast("bigint").alias("claimed_id"),
        F.when(F.col("by_key"), F.coalesce("description_en", F.lit(""))).otherwise(F.lit("")).alias("description_en"),
    )
    first_seen = stored.select("entity_id", F.col("fetched_at").alias("_stored_at"))
    updated = fresh.join(first_seen, "entity_id", "left").select(
        *fresh.columns, F.coalesce("_stored_at", F.lit(run_ts).cast("timestamp")).alias("fetched_at")
    )
    kept = stored.join(fresh.select("entity_id"), "entity_id", "left_anti")
    cols = ["entity_id", "label_en", "label_ja", "claimed_id", "description_en", "fetched_at"]
    return kept.select(*cols).unionByName(updated.select(*cols))
