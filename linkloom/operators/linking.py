"""Linking pending records to graph entities: by claimed key, then by title, else unmatched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import ratio_half_even
from linkloom.operators.similarity import best_candidate, best_per_record, similarity_join
from linkloom.sources.graph import claiming_entities, claims, resolve_claims, unclaimed_entities

DECISION_COLUMNS = ("record_id", "entity_id", "match_method", "confidence", "status")
DEFAULT_THRESHOLD = 0.85
DEFAULT_CONFIRM = 0.85
# Thresholds, in percent, at which the accuracy of linking by title is measured.
ACCURACY_PERCENTS = (70, 75, 80, 85, 90, 95, 100)


def link_exact(pending: DataFrame, triples: DataFrame) -> DataFrame:
    """Pending records whose key is claimed, linked to the largest claimant, confidence 1.0.

    Claims are resolved to one claimant per key before the join, so a key
    claimed by thousands of entities is a single row on the join's build side.
    """
    return link_to_claimants(pending, resolve_claims(triples).select("claim", "entity_id"))


def link_to_claimants(pending: DataFrame, claimants: DataFrame) -> DataFrame:
    """Link records by key to ``claimants(claim, entity_id)``, one for each claimed key."""
    return (
        pending.select("record_id", F.col("record_id").cast("string").alias("claim"))
        .join(claimants, "claim")
        .select(
            "record_id", "entity_id",
            F.lit("exact_id").alias("match_method"),
            F.lit(1.0).alias("confidence"),
            F.lit("matched").alias("status"),
        )
    )


def classify(confidence: F.Column, confirm: float) -> F.Column:
    """'matched' when the confidence rounded half-to-even to 4 places reaches ``confirm``."""
    return F.when(F.bround(confidence, 4) >= F.lit(confirm), F.lit("matched")).otherwise(F.lit("review"))


def link_fuzzy(
    candidates: DataFrame,
    triples: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    confirm: float = DEFAULT_CONFIRM,
    mode: str = "exact",
) -> DataFrame:
    """Each candidate record's best unclaimed series entity when its score reaches ``threshold``.

    ``candidates`` are catalog rows (with their titles).  Confidence is the
    exact fraction 2L/N rounded half-to-even to 4 places.
    """
    return link_to_pool(candidates, unclaimed_entities(triples), threshold, confirm, mode)


def link_to_pool(candidates: DataFrame, pool: DataFrame, threshold: float, confirm: float, mode: str = "exact") -> DataFrame:
    """Link records by title to the entities of ``pool(entity_id, label_en, label_ja)``."""
    if mode == "exact":
        best = best_candidate(candidates, pool, threshold)
    else:
        best = best_per_record(similarity_join(candidates, pool, threshold, mode))
    confidence = ratio_half_even(F.lit(2) * F.col("lcs"), F.col("n"), 4)
    return best.where(F.col("score") > 0).select(
        "record_id", "entity_id",
        F.lit("fuzzy_title").alias("match_method"),
        confidence.alias("confidence"),
        classify(confidence, confirm).alias("status"),
    )


def unmatched(ids: DataFrame) -> DataFrame:
    """The explicit 'no match' decision for each id."""
    return ids.select(
        "record_id",
        F.lit(None).cast("string").alias("entity_id"),
        F.lit("none").alias("match_method"),
        F.lit(0.0).alias("confidence"),
        F.lit("unmatched").alias("status"),
    )


def link_cascade(
    pending_rows: DataFrame,
    triples: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    confirm: float = DEFAULT_CONFIRM,
    mode: str = "exact",
) -> DataFrame:
    """Exactly one decision per pending record: exact, else fuzzy, else unmatched."""
    exact = link_exact(pending_rows, triples)
    rest = pending_rows.join(exact.select("record_id"), "record_id", "left_anti")
    fuzzy = link_fuzzy(rest, triples, threshold, confirm, mode)
    # One left join gives the records without a link their decision, so the search runs once.
    decided = rest.select("record_id").join(fuzzy, "record_id", "left").select(
        "record_id",
        "entity_id",
        F.coalesce("match_method", F.lit("none")).alias("match_method"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        F.coalesce("status", F.lit("unmatched")).alias("status"),
    )
    return exact.unionByName(decided)


def relinked(records: DataFrame, issues: DataFrame, links: DataFrame, triples: DataFrame,
             threshold: float = DEFAULT_THRESHOLD, confirm: float = DEFAULT_CONFIRM) -> DataFrame:
    """New links of valid records whose decisions so far are all 'unmatched'; those that still don't link give no row."""
    closed = links.groupBy("record_id").agg(F.min(F.col("status") == "unmatched").alias("_closed")).where("_closed")
    candidates = records.join(closed, "record_id", "left_semi").join(issues, "record_id", "left_anti")
    return link_cascade(candidates, triples, threshold, confirm).where("entity_id is not null")


def recheck_links(records: DataFrame, links: DataFrame, triples: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD, confirm: float = DEFAULT_CONFIRM) -> DataFrame:
    """Today's decision for every record that is matched to an entity, beside the entities stored for it.

    ``change`` is 'lost' if nothing links today, 'same' if the only stored entity
    is today's, else 'changed'.
    """
    matched = links.where("status = 'matched' and entity_id is not null")
    stored = matched.groupBy("record_id").agg(F.array_sort(F.collect_set("entity_id")).alias("stored_entities"))
    today = link_cascade(records.join(stored, "record_id", "left_semi"), triples, threshold, confirm)
    change = F.when(F.col("entity_id").isNull(), "lost").when(F.col("stored_entities") == F.array("entity_id"), "same").otherwise("changed")
    return today.join(stored, "record_id").select("*", change.alias("change"))


def link_accuracy(records: DataFrame, triples: DataFrame, percents: tuple[int, ...] = ACCURACY_PERCENTS) -> DataFrame:
    """How often linking by title finds the right entity, for each threshold.

    Entities that claim keys serve as candidates, as their claims tell which
    links are right.  ``known`` counts the records that any entity claims,
    ``linked`` those whose best candidate reaches the threshold and ``correct``
    those where it claims the record.
    """
    keys = records.select("record_id", F.col("record_id").cast("string").alias("claim"))
    right = claims(triples).join(keys, "claim").select("record_id", "entity_id", F.lit(True).alias("right"))
    known = right.select("record_id", F.lit(True).alias("known")).distinct()
    best = best_candidate(records, claiming_entities(triples), min(percents) / 100)
    judged = (
        records.select("record_id").join(known, "record_id", "left")
        .join(best, "record_id", "left").join(right, ["record_id", "entity_id"], "left")
    )
    counts = [F.count("known").alias("known")]
    for p in percents:
        linked = F.lit(200) * F.col("lcs") >= F.lit(p) * F.col("n")
        counts += [F.count_if(linked).alias(f"linked_{p}"), F.count_if(linked & F.col("right")).alias(f"correct_{p}")]
    each = F.array(*[
        F.struct(F.lit(p).alias("threshold_pct"), "known", F.col(f"linked_{p}").alias("linked"), F.col(f"correct_{p}").alias("correct"))
        for p in percents
    ])
    return judged.agg(*counts).select(F.inline(each)).select(
        "*", F.try_divide("correct", "linked").alias("precision"), F.try_divide("correct", "known").alias("recall")
    )


def mark_unmatched(pending_rows: DataFrame, triples: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pending records that neither key nor title could link."""
    exact = link_exact(pending_rows, triples)
    rest = pending_rows.join(exact.select("record_id"), "record_id", "left_anti")
    fuzzy = link_fuzzy(rest, triples, threshold)
    return unmatched(rest.select("record_id").join(fuzzy.select("record_id"), "record_id", "left_anti"))


def classify_links(decisions: DataFrame, confirm: float = DEFAULT_CONFIRM) -> DataFrame:
    """Re-derive the status of stored title links from their confidence."""
    return decisions.where(F.col("match_method") == "fuzzy_title").select(
        "record_id", "entity_id", "confidence", classify(F.col("confidence"), confirm).alias("status_new")
    )


# Reference SQL (DuckDB dialect, tables as views): exact links of pending records.
LINK_EXACT_SQL = """
WITH p AS (
  SELECT t.record_id FROM titles t
  WHERE NOT EXISTS (SELECT 1 FROM title_issues i WHERE i.record_id = t.record_id)
    AND NOT EXISTS (SELECT 1 FROM link_decisions d WHERE d.record_id = t.record_id)
),
c AS (
  SELECT object AS claim, max(regexp_extract(subject, '[^/]*$')) AS entity_id
  FROM kb_triples WHERE predicate = 'P4086' GROUP BY object
)
SELECT p.record_id, c.entity_id, 'exact_id' AS match_method, 1.0::DOUBLE AS confidence, 'matched' AS status
FROM p JOIN c ON c.claim = CAST(p.record_id AS VARCHAR)
"""

CLASSIFY_LINKS_SQL = """
SELECT record_id, entity_id, confidence,
       CASE WHEN round_even(confidence, 4) >= 0.85 THEN 'matched' ELSE 'review' END AS status_new
FROM link_decisions WHERE match_method = 'fuzzy_title'
"""
