"""Exact duplicates that differ at most in white space, by composable polynomial fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import WHITE_SPACE, chunks_of, map_batches, row_bytes, shape, stored

# Two primes below 2**31, so that products fit a long, with a base for each.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 754_974_721)
CHUNK_CHARS = 1 << 16
BLOCK_BYTES = 1 << 12


def powers(base: int, modulus: int, n: int) -> np.ndarray:
    """base**(n-1), ..., base, 1 modulo ``modulus``."""
    out = np.ones(n, np.int64)
    for i in range(n - 2, -1, -1):
        out[i] = out[i + 1] * base % modulus
    return out


def polynomial(data: np.ndarray, table: np.ndarray, base: int, modulus: int) -> int:
    """Hash of bytes as digits of a number: blocks in parallel, joined by shifting each past the next."""
    value, rest = 0, len(data) % len(table)
    if rest:
        value = int(data[:rest] @ table[-rest:]) % modulus
    shift = int(table[0]) * base % modulus
    for block in data[rest:].reshape(-1, len(table)) @ table:
        value = (value * shift + int(block)) % modulus
    return value


def chunk_prints(texts: DataFrame, text_col: str, moduli: tuple[int, int]) -> DataFrame:
    """Replace ``text_col`` by ``h1, h2`` (hashes), ``s1, s2`` (what text this long multiplies hashes before it by) and ``size``."""
    others = [c for c in texts.columns if c != text_col]
    plain = texts.withColumn(text_col, without_space(F.col(text_col)).cast("binary"))
    tables = [powers(b, m, BLOCK_BYTES) for b, m in zip(BASES, moduli)]

    def hashes(batch: pa.RecordBatch) -> list:
        rows = []
        for data in row_bytes(batch.column(text_col)):
            digits = data.astype(np.int64) + 1
            h = [polynomial(digits, t, b, m) for t, b, m in zip(tables, BASES, moduli)]
            rows.append((*h, *(pow(b, len(data), m) for b, m in zip(BASES, moduli)), len(data)))
        return [*(batch.column(c) for c in others), *(pa.array(x, pa.int64()) for x in zip(*rows))]

    return map_batches(plain, hashes, shape(texts, *others, h1="long", h2="long", s1="long", s2="long", size="long"))


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def fingerprints(texts: DataFrame, moduli: tuple[int, int], chunk_chars: int) -> DataFrame:
    """``(..., h1, h2, size)`` of each row's ``text``; texts of several chunks are hashed by several tasks."""
    keys = [c for c in texts.columns if c != "text"]
    is_long = F.length("text") > chunk_chars
    short = chunk_prints(texts.where(~F.coalesce(is_long, F.lit(False))), "text", moduli).select(*keys, "h1", "h2", "size")
    spread = chunks_of(texts.where(is_long), "text", chunk_chars).repartition("id", "chunk_no")
    joined = F.expr(
        "aggregate(array_sort(collect_set(struct(chunk_no, h1, h2, s1, s2, size))), "
        "named_struct('h1', 0L, 'h2', 0L, 'size', 0L), (whole, next) -> named_struct("
        f"'h1', (whole.h1 * next.s1 + next.h1) % {moduli[0]}, 'h2', (whole.h2 * next.s2 + next.h2) % {moduli[1]}, "
        "'size', whole.size + next.size))"
    )
    copies = F.count_if(F.col("chunk_no") == 0).cast("int")  # of a row that is repeated
    long = chunk_prints(spread, "chunk", moduli).groupBy(*keys).agg(joined.alias("p"), copies.alias("copies"))
    return short.union(
        long.select(*keys, "p", F.explode(F.sequence(F.lit(1), "copies"))).select(*keys, "p.h1", "p.h2", "p.size")
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: dict[str, Column] | None = None,
    moduli: tuple[int, int] = MODULI,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Group texts that are identical once white space is deleted.

    Returns ``(id, keep_id, group_size, kept)`` for every row: the row that
    stays, how many rows are equal to this one, itself included, and whether it
    is the one that stays.  Of equal texts the longest original stays, then the
    smallest id.  ``carry`` names further expressions over ``docs`` to return.

    Texts with equal fingerprints are compared with the longest of them, chunk
    by chunk; those that differ after all are grouped again among themselves,
    so a collision never merges two texts.

    A null text counts as empty.  Rows without an id stay, each by itself.  Rows
    that repeat an id must repeat its text; they count towards the group's size
    and share its fate.
    """
    carry = carry or {}
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        *(expression.alias(name) for name, expression in carry.items()),
    )
    named = rows.where("id is not null")
    prints = stored(fingerprints(named, moduli, chunk_chars).withColumn("level", F.lit(0)))
    key = ["h1", "h2", "size", "level"]
    while True:
        keeper = F.min(F.struct((-F.col("chars")).alias("less"), "id"))
        groups = prints.groupBy(*key).agg(keeper.alias("keeper"), F.count("*").alias("group_size")).select(*key, F.col("keeper.id").alias("keep_id"), "group_size")
        repeated = prints.join(groups.where("group_size > 1"), key).select("id", "keep_id", *key)
        different = stored(mismatches(named.select("id", "text"), repeated, chunk_chars))
        if different.isEmpty():
            break
        prints = stored(
            prints.join(different.withColumn("moved", F.lit(1)), "id", "left")
            .withColumn("level", F.col("level") + F.coalesce("moved", F.lit(0)))
            .drop("moved")
        )
    grouped = prints.join(groups, key).select("id", "keep_id", "group_size", *carry)
    lone = rows.where("id is null").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carry)
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept")
    return grouped.union(lone).select(F.col("id").alias(id_col), "keep_id", "group_size", kept, *carry)


def mismatches(texts: DataFrame, repeated: DataFrame, chunk_chars: int) -> DataFrame:
    """Ids of ``repeated`` rows whose text is not that of their ``keep_id``, white space aside."""
    members = repeated.select("id", "keep_id").distinct()
    plain = texts.join(members, "id").withColumn("text", without_space(F.col("text"))).dropDuplicates(["id"])
    parts = chunks_of(plain, "text", chunk_chars)
    first = parts.where("id = keep_id").select("keep_id", "chunk_no", F.col("chunk").alias("expected"))
    return (
        parts.where("id <> keep_id")
        .join(first, ["keep_id", "chunk_no"], "left")
        .where("not (chunk <=> expected)")
        .select("id")
        .distinct()
    )
