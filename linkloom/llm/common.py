"""Helpers the corpus operators share: stored tables, raw text bytes, chunks and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.session import cut_lineage, state_root

ROWS_AT_ONCE = 256
# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For tables that several later steps read: the work behind them runs once,
    and a lost executor costs a read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{(spark.sparkContext.getCheckpointDir() or state_root(spark)).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model may learn from, by the checksum of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows by the order of a hash of ``key``; all of them if there are fewer."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / n))


def row_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """Each value of a binary Arrow column as unsigned bytes, without copies."""
    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield flat[a:b]


def list_array(each: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list for each array of 64-bit integers."""
    ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each) if each else np.zeros(0, np.int64)))


def shape(df: DataFrame, *kept: str, **added: str) -> T.StructType:
    """The schema of ``df``'s ``kept`` columns followed by the ``added`` ones, given as name=type."""
    more = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return T.StructType([*(df.schema[name] for name in kept), *more])


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], list], schema: T.StructType) -> DataFrame:
    """Apply ``each`` to small Arrow batches; it returns the arrays of ``schema``'s columns in order.

    Spark's batches hold thousands of whole texts.  Taking a few at a time keeps
    what Python holds beside them small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield pa.RecordBatch.from_arrays(each(batch.slice(first, ROWS_AT_ONCE)), schema.names)
        # The worker may stay idle beside later stages, so it gives back what its batches took.
        batch = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def chunks_of(texts: DataFrame, text_col: str, size: int, overlap: int = 0) -> DataFrame:
    """Cut each text into rows ``(..., chunk_no, chunk)`` of ``size`` characters plus ``overlap`` from the next."""
    keys = [c for c in texts.columns if c != text_col]
    fields = [texts.schema[c] for c in keys]
    schema = T.StructType([*fields, T.StructField("chunk_no", T.LongType()), T.StructField("chunk", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(text_col)[row].as_py() or ""
                one = batch.slice(row, 1)
                for first in range(0, max(1, -(-len(text) // size)), 64):  # a few chunks at a time
                    numbers = range(first, min(first + 64, max(1, -(-len(text) // size))))
                    repeated = [one.column(c).take(pa.array([0] * len(numbers))) for c in keys]
                    parts = [text[k * size : (k + 1) * size + overlap] for k in numbers]
                    yield pa.RecordBatch.from_arrays(
                        [*repeated, pa.array(numbers, pa.int64()), pa.array(parts, pa.string())],
                        [*keys, "chunk_no", "chunk"],
                    )

    return texts.mapInArrow(cut, schema)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``(a, b)`` edges to ``(node, component)`` rows.

    A component's smallest node has no row of its own.

    Alternates two rewirings until nothing changes: larger neighbours move to
    a node's smallest neighbour, then smaller ones do.  Each keeps the
    components, never adds links, and turns every component into a star in a
    logarithmic number of steps.  Minima are aggregated before the joins, so a
    node with very many links is only a skewed join side, which Spark splits.
    """
    stars = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select(F.col("up").alias("node"), F.col("node").alias("up")))
        low = both.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("up > node").join(low, "node").select(F.col("up").alias("node"), F.col("low").alias("up")).distinct()
        least = large.groupBy("node").agg(F.min("up").alias("low"))
        moved = large.join(least, "node").where("up <> low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        stars = cut_lineage(moved.union(least.select("node", F.col("low").alias("up"))).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first()
        if now == state:
            return stars.select("node", F.col("up").alias("component"))
        state = now
