"""One job for each corpus operator, over the tables of a folder: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import byte_bpe, embedding_links, exact_dedup, language_id, licenses, mixing
from linkloom.llm import repeated_bytes, sentence_spans, simhash, streaming_bpe, token_alignment, toxicity
from linkloom.llm.common import documents, held_out, stored


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and its group."""
    return embedding_links.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded, as counts and digests of the ids and the bytes."""
    ranks = byte_bpe.default_ranks()
    both = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), ranks), ranks)
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left once passages that earlier documents hold are gone."""
    return sentence_spans.remove_repeated_passages(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out fifth."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, and a digest of its text without white space."""
    digest = F.sha2(exact_dedup.without_space(F.col("text")), 256)
    return exact_dedup.exact_duplicates(documents(spark, folder), carry={"text_sha256": digest})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fifth."""
    docs = documents(spark, folder)
    model = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    named = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that each document or a line of it states."""
    return licenses.find_licenses(documents(spark, folder), licenses.known_licenses(spark))


def byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left once byte strings that occur elsewhere are gone, as counts and a digest."""
    cleaned = repeated_bytes.remove_repeated_bytes(documents(spark, folder), length=200)
    return cleaned.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(documents(spark, folder))


def streamed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded as a stream, as counts and digests of the ids and the text."""
    tokenizer = streaming_bpe.default_tokenizer()
    both = streaming_bpe.decode(streaming_bpe.encode(documents(spark, folder), tokenizer), tokenizer)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how usual the pairs that end together are."""
    tokenizers = streaming_bpe.default_tokenizer(), token_alignment.default_pieces()
    aligned = token_alignment.align_tokens(documents(spark, folder), *tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(stored(aligned.withColumn("groups", digest)), *tokenizers)
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
