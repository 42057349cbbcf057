"""Knowledge-graph statements: entities, labels, key claims and the fuzzy pool.

The graph arrives as ``triples(subject, predicate, object, lang)``.  Every
per-entity fact is computed in one aggregation over the triples, with map-side
partial aggregation, so a subject with many statements costs no more than a
counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.text import entity_id_from_uri, strict_json

# Graph vocabulary used by default.
CLAIM_PREDICATE = "P4086"
CLASS_PREDICATE = "P31"
SERIES_CLASS = "Q63952888"
LABEL_PREDICATE = "rdfs:label"
DESCRIPTION_PREDICATE = "schema:description"
CLAIM_VARIABLE = "malId"


def entity_ids(triples: DataFrame) -> DataFrame:
    """One row per distinct subject with its short id."""
    return triples.select("subject").distinct().withColumn("entity_id", entity_id_from_uri(F.col("subject")))


def entity_facts(
    triples: DataFrame,
    claim_predicate: str = CLAIM_PREDICATE,
    class_predicate: str = CLASS_PREDICATE,
    series_class: str = SERIES_CLASS,
) -> DataFrame:
    """Per entity: labels (smallest per language, '' if none), English description, class and claim flags."""
    t = triples.select(
        entity_id_from_uri(F.col("subject")).alias("entity_id"), "predicate", "object", "lang"
    )

    def smallest(pred: str, lang: str) -> F.Column:
        return F.min(F.when((F.col("predicate") == pred) & (F.col("lang") == lang), F.col("object")))

    return t.groupBy("entity_id").agg(
        F.coalesce(smallest(LABEL_PREDICATE, "en"), F.lit("")).alias("label_en"),
        F.coalesce(smallest(LABEL_PREDICATE, "ja"), F.lit("")).alias("label_ja"),
        F.coalesce(smallest(DESCRIPTION_PREDICATE, "en"), F.lit("")).alias("description_en"),
        F.max(
            (F.col("predicate") == class_predicate) & (entity_id_from_uri(F.col("object")) == series_class)
        ).alias("is_series"),
        F.max(F.col("predicate") == claim_predicate).alias("has_claim"),
    )


def claims(triples: DataFrame, claim_predicate: str = CLAIM_PREDICATE) -> DataFrame:
    """Distinct (entity_id, claim) pairs; the claim is the object text, untrimmed."""
    return (
        triples.where(F.col("predicate") == claim_predicate)
        .select(entity_id_from_uri(F.col("subject")).alias("entity_id"), F.col("object").alias("claim"))
        .distinct()
    )


def resolve_claims(triples: DataFrame) -> DataFrame:
    """One claimant per claimed key: the largest entity_id, and the number of claimants."""
    return claims(triples).groupBy("claim").agg(
        F.max("entity_id").alias("entity_id"), F.count("entity_id").alias("n_claimants")
    )


def claim_conflicts(triples: DataFrame, titles: DataFrame) -> DataFrame:
    """Claims held by several entities, or by an entity that claims several keys."""
    c = claims(triples)
    per_entity = c.groupBy("entity_id").agg(F.count("claim").alias("_keys"))
    flagged = c.join(per_entity, "entity_id").groupBy("claim").agg(
        F.count("entity_id").alias("n_claimants"),
        F.max("entity_id").alias("kept_entity"),
        F.max(F.col("_keys") > 1).alias("_multi"),
    ).where((F.col("n_claimants") >= 2) | F.col("_multi"))
    keys = titles.select(F.col("record_id").cast("string").alias("claim")).distinct().withColumn("in_catalog", F.lit(True))
    return (
        flagged.join(keys, "claim", "left")
        .select("claim", "n_claimants", "kept_entity", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def entities_by_claim(triples: DataFrame, titles: DataFrame) -> DataFrame:
    """Entities whose claim equals a catalog key written in plain decimal, with labels and description."""
    keys = titles.select("record_id", F.col("record_id").cast("string").alias("claim")).distinct()
    matched = claims(triples).join(keys, "claim")
    facts = entity_facts(triples).select("entity_id", "label_en", "label_ja", "description_en")
    return matched.join(facts, "entity_id").select("record_id", "entity_id", "label_en", "label_ja", "description_en")


def unclaimed_entities(triples: DataFrame) -> DataFrame:
    """The fuzzy pool: series-class entities with no claim at all, with their labels."""
    return (
        entity_facts(triples)
        .where(F.col("is_series") & ~F.col("has_claim"))
        .select("entity_id", "label_en", "label_ja")
    )


def claiming_entities(triples: DataFrame) -> DataFrame:
    """Series-class entities that claim at least one key, with their labels."""
    return entity_facts(triples).where(F.col("is_series") & F.col("has_claim")).select("entity_id", "label_en", "label_ja")


def bounded_pool(triples: DataFrame, offset: int = 0, limit: int = 1000) -> DataFrame:
    """A window of the pool in entity_id order: positions offset+1 .. offset+limit."""
    # A top-k over the pool (each task keeps at most offset + limit rows),
    # then ranks over that small window only.
    window = unclaimed_entities(triples).orderBy("entity_id").offset(offset).limit(limit)
    ranked = window.withColumn("pool_rank", (F.row_number().over(Window.orderBy("entity_id")) + offset).cast("bigint"))
    return ranked.select("pool_rank", "entity_id", "label_en", "label_ja")


def _parsed(responses: DataFrame) -> DataFrame:
    """Landed responses with their list of bindings, NULL where the body is not a JSON object that has one."""
    found = F.try_variant_get(strict_json(F.col("body")), "$.results.bindings", "array<variant>")
    return responses.select("response_id", "query_kind", "body", found.alias("bindings"))


def response_bindings(responses: DataFrame) -> DataFrame:
    """One row per binding of each readable response; absent labels and description become ''."""
    parsed = _parsed(responses).select("response_id", "query_kind", F.posexplode("bindings").alias("position", "binding"))

    def value(var: str) -> F.Column:
        return F.try_variant_get("binding", f"$.{var}.value", "string")

    return parsed.select(
        "response_id",
        "query_kind",
        F.col("position").cast("int").alias("position"),
        entity_id_from_uri(value("item")).alias("entity_id"),
        value(CLAIM_VARIABLE).alias("claimed"),
        F.coalesce(value("itemLabel"), F.lit("")).alias("label_en"),
        F.coalesce(value("jaLabel"), F.lit("")).alias("label_ja"),
        F.coalesce(value("description"), F.lit("")).alias("description_en"),
    )


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Responses that can't be read, which is not the same as having no bindings."""
    return _parsed(responses).where("bindings is null").select("response_id", "query_kind", "body")


def claimants_and_pool(bindings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``response_bindings``: one claimant per key, and the labels of pool entities that claim nothing anywhere.

    An entity may have several rows in the pool, one for each pair of labels it was given.
    """
    named = bindings.where("entity_id is not null")
    claiming = named.where("claimed is not null")
    claimants = claiming.groupBy(F.col("claimed").alias("claim")).agg(F.max("entity_id").alias("entity_id"))
    labels = named.where("query_kind = 'pool'").select("entity_id", "label_en", "label_ja").distinct()
    return claimants, labels.join(claiming.select("entity_id"), "entity_id", "left_anti")


# Reference SQL (DuckDB dialect, tables as views) for the graph queries.
ENTITY_ID_FROM_URI_SQL = """
SELECT DISTINCT subject, regexp_extract(subject, '[^/]*$') AS entity_id FROM kb_triples
"""

RESOLVE_CLAIMS_SQL = """
WITH c AS (
  SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS entity_id, object AS claim
  FROM kb_triples WHERE predicate = 'P4086'
)
SELECT claim, max(entity_id) AS entity_id, CAST(count(*) AS BIGINT) AS n_claimants FROM c GROUP BY claim
"""

UNCLAIMED_ENTITIES_SQL = """
WITH t AS (
  SELECT regexp_extract(subject, '[^/]*$') AS entity_id, predicate, object, lang FROM kb_triples
)
SELECT entity_id,
       coalesce(min(object) FILTER (WHERE predicate = 'rdfs:label' AND lang = 'en'), '') AS label_en,
       coalesce(min(object) FILTER (WHERE predicate = 'rdfs:label' AND lang = 'ja'), '') AS label_ja
FROM t GROUP BY entity_id
HAVING bool_or(predicate = 'P31' AND regexp_extract(object, '[^/]*$') = 'Q63952888')
   AND NOT bool_or(predicate = 'P4086')
"""

ENTITIES_BY_CLAIM_SQL = """
WITH t AS (
  SELECT regexp_extract(subject, '[^/]*$') AS entity_id, predicate, object, lang FROM kb_triples
),
f AS (
  SELECT entity_id,
         coalesce(min(object) FILTER (WHERE predicate = 'rdfs:label' AND lang = 'en'), '') AS label_en,
         coalesce(min(object) FILTER (WHERE predicate = 'rdfs:label' AND lang = 'ja'), '') AS label_ja,
         coalesce(min(object) FILTER (WHERE predicate = 'schema:description' AND lang = 'en'), '') AS description_en
  FROM t GROUP BY entity_id
),
m AS (
  SELECT DISTINCT k.record_id, t.entity_id FROM t
  JOIN (SELECT DISTINCT record_id FROM titles) k ON t.object = CAST(k.record_id AS VARCHAR)
  WHERE t.predicate = 'P4086'
)
SELECT m.record_id, m.entity_id, f.label_en, f.label_ja, f.description_en FROM m JOIN f USING (entity_id)
"""

BOUNDED_POOL_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY entity_id) AS BIGINT) AS pool_rank, entity_id, label_en, label_ja
  FROM (""" + UNCLAIMED_ENTITIES_SQL + """)
) WHERE pool_rank <= 1000
"""
