"""Byte-level BPE: texts to token ids and back, with long texts encoded chunk by chunk."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.common import chunks_of, map_batches, shape

# Every match of this pattern is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 10
# The pattern backtracks over white space, for which very long runs leave no room.  The last
# character of a run may belong to the word after it; the others are one match.
LONG_SPACE = regex.compile(r"\s{100000,}(?=\s|$)")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def encoding(ranks_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where, from ``start`` up to ``end``, pre-tokens begin with white space after other text.

    Only these are used to cut: no pre-token spans such a place, and no
    look-ahead at the end of the piece before it can change that piece.
    """
    begins = (m.start() for m in regex.finditer(SPLIT_PATTERN, text))
    return [p for p in begins if start < p < end and text[p] in " \n" and not text[p - 1].isspace()]


def text_ids(text: str, ranks_file: str) -> bytes:
    """Packed ids of one text."""
    parts, start = [], 0
    for run in LONG_SPACE.finditer(text):
        parts += (SPLIT_PATTERN, text[start : run.start()]), (r"\s+", run[0])
        start = run.end()
    parts.append((SPLIT_PATTERN, text[start:]))
    return b"".join(encoding(ranks_file, pattern).encode_to_numpy(part).astype("<u4").tobytes() for pattern, part in parts)


def encode_texts(texts: DataFrame, text_col: str, ranks_file: str) -> DataFrame:
    """Replace ``text_col`` by ``ids``: token ids as little-endian unsigned 32-bit integers."""
    others = [c for c in texts.columns if c != text_col]

    def encode(batch: pa.RecordBatch) -> list:
        ids = [text_ids(t or "", ranks_file) for t in batch.column(text_col).to_pylist()]
        return [*(batch.column(c) for c in others), pa.array(ids, pa.binary())]

    return map_batches(texts, encode, shape(texts, *others, ids="binary"))


def encode_long(texts: DataFrame, ranks_file: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Encode ``(id, text)`` rows in overlapping chunks that separate tasks take.

    Each chunk is split into pre-tokens from its own start, which may lie within
    one.  Where it and its predecessor agree on a boundary in the text they
    share, both splits go on alike, so the text is cut there.  Chunks without
    such a place (one very long word, say) stay joined to the one before.
    """
    once = texts.groupBy("id", "text").agg(F.count("*").alias("copies"))  # rows may repeat
    keyed = once.withColumn("print", F.sha2("text", 256))
    chunks = chunks_of(keyed, "text", chunk_chars, overlap_chars).repartition("id", "print", "chunk_no")
    others = chunks.columns

    def pretokenise(batch: pa.RecordBatch) -> list:
        found = [(boundaries(t, 0, overlap_chars), boundaries(t, chunk_chars, len(t))) for t in batch.column("chunk").to_pylist()]
        head = pa.array([h for h, _ in found], pa.list_(pa.int32()))
        tail = pa.array([[p - chunk_chars for p in t] for _, t in found], pa.list_(pa.int32()))
        return [*(batch.column(c) for c in others), head, tail]

    split = map_batches(chunks, pretokenise, shape(chunks, *others, head="array<int>", tail="array<int>"))
    of_text = Window.partitionBy("id", "print").orderBy("chunk_no")
    stitched = (
        split.withColumn("start", F.array_min(F.array_intersect("head", F.lag("tail").over(of_text))))
        .withColumn("next_start", F.lead("start").over(of_text))
        .withColumn("piece_no", F.count("start").over(of_text))
        .withColumn("begin", F.coalesce("start", F.lit(0)))
        .withColumn("until", F.lit(chunk_chars) + F.coalesce("next_start", F.lit(0)))
        .withColumn("part", F.expr("substring(chunk, begin + 1, until - begin)"))
    )
    pieces = stitched.groupBy("id", "print", "copies", "piece_no").agg(F.expr("listagg(part) within group (order by chunk_no)").alias("piece"))
    encoded = encode_texts(pieces, "piece", ranks_file)
    whole = encoded.groupBy("id", "print", "copies").agg(F.expr("listagg(ids) within group (order by piece_no)").alias("ids"))
    return whole.select("id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))), "ids").select("id", "ids")


def encode(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every whole text: ``(id, n_tokens, ids)``, one row per input row.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have no tokens.  Special tokens are never produced; their spellings are
    ordinary text.  Null or repeated ids and repeated rows keep their own
    rows.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars + overlap_chars
    ids = encode_texts(texts.where(~is_long), "text", ranks_file).union(
        encode_long(texts.where(is_long), ranks_file, chunk_chars, overlap_chars)
    )
    return ids.select(F.col("id").alias(id_col), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of a row stand for; null ids stand for none."""
    others = encoded.columns

    def join(batch: pa.RecordBatch) -> list:
        one = encoding(ranks_file)
        texts = [one.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch.column("ids").to_pylist()]
        return [*(batch.column(c) for c in others), pa.array(texts, pa.binary())]

    return map_batches(encoded, join, shape(encoded, *others, decoded="binary"))
