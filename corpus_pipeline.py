"""Prepare a corpus for training: known languages only, no copies, sources mixed by weight, texts as token ids.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
and read again before the next one.  The first adds the column ``_row_key``, as
``doc_id`` may be null or repeated; an input column of that name is replaced,
all others are kept up to the last stage.  Stages take nulls in any column as
their operators do, and give an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from linkloom.llm.common import held_out, stored

KEY = "_row_key"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without any n-gram of a known language.

    If no document outside the held-out fifth names its language, none is known and all documents stay.
    """
    model = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    known = docs.where(language_id.language(F.col("text"), model)["score"] > 0) if model.languages else docs
    # Ordered by doc_id, nulls last; only rows that are alike differ by nothing but their number.
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text", "source").alias("content"), F.monotonically_increasing_id().alias("row")
    )
    return known.withColumn(KEY, key)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest document, then the first by id, of each group that differs at most in white space."""
    kept = exact_dedup.exact_duplicates(docs, id_col=KEY).where("kept").select(KEY)
    # The row number may differ in a rerun, and without copies the rest of the key is enough.
    return docs.join(kept, KEY, "left_semi").select(docs.columns).withColumn(KEY, F.col(KEY).dropFields("row"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints are linked."""
    kept = simhash.near_duplicates(docs, shingle_words=3, max_bits=2, id_col=KEY).where(f"{KEY} = component_id").select(KEY)
    return docs.join(kept, KEY, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source's words meet its target."""
    plan = mixing.mix_sources(docs, id_col=KEY).where("copies > 0")
    taken = plan.select(KEY, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(KEY)
    return docs.join(taken, KEY).select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text and add a digest of what its ids decode to.

    The ids are written before they are decoded.  In one step, each task would
    keep two Python workers with their batches in memory.
    """
    ranks = byte_bpe.default_ranks()
    both = byte_bpe.decode(stored(byte_bpe.encode(docs, ranks)), ranks)
    return both.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_sources),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
