"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import components, map_batches, shape, stored

SEGMENT_BITS = 16
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """One bit for each that is set in over half the hashes of the text's word shingles."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, count = [0, *ends[:-1]], max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts[:count], last)]
    set_bits = np.zeros(64, np.int64)
    for k in range(0, count, 4096):
        part = np.array(hashes[k : k + 4096], "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; texts without words have fingerprint 0."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def prints(batch: pa.RecordBatch) -> list:
        values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
        return [batch.column("id"), pa.array(values, pa.int64())]

    return map_batches(texts, prints, shape(texts, "id", fingerprint="long"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Enough ``(a, b)`` pairs of distinct ``fingerprint`` values up to ``max_bits`` apart to connect all such pairs.

    Two fingerprints at most two bits apart have a value between them that is at
    most one bit from either, and that bit lies in one segment.  So every
    fingerprint is filed under the ball of radius one in each of its segments,
    with its other segments unchanged.  Whatever meets under a key is at most 65
    fingerprints, however many documents are alike, and linking each to the
    smallest keeps them connected.  Where one bit is the most, only the key itself
    is sure to be that near to all, so they are linked to it if it is a fingerprint.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    segments = [[1 << bit for bit in range(low, low + SEGMENT_BITS)] for low in range(0, 64, SEGMENT_BITS)]
    ball = [0, *(flip - (1 << 64) if flip >> 63 else flip for segment in segments for flip in segment)]
    spark = prints.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Fingerprints are small, so few tasks would get them all, and each becomes many rows.
    filed = prints.repartition(tasks).select("fingerprint", F.explode(F.array(*map(F.lit, ball if max_bits else [0]))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key")
    )
    met = filed.groupBy("key").agg(F.collect_set("fingerprint").alias("found")).where("size(found) > 1")
    if max_bits == 1:
        pairs = met.where(F.array_contains("found", F.col("key"))).select(F.col("key").alias("a"), F.explode("found").alias("b"))
    else:
        pairs = met.select(F.array_min("found").alias("a"), F.explode("found").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits (two at most).

    Returns ``(id, fingerprint, component_id)`` for every row, the component
    being the smallest id reachable by links.  Only distinct fingerprints are
    compared, so copies cost nothing more.

    Null, empty and blank texts all have fingerprint 0 and are linked like any
    other.  Rows without an id keep a null component unless others share their
    group.  Rows that repeat an id get a result each.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
