"""Align the tokens that two tokenizers make of one text, where tokens of both end at the same byte."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, row_bytes, shape
from linkloom.llm.streaming_bpe import transducer

BLOCK = 1024


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def gallop(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both ascending lists of the values that they share.

    The shorter list leads.  For each block of it, steps that double run ahead in
    the longer one until they pass the block's last value; a binary search
    in the stretch between then places every value of the block.
    """
    if len(short) > len(long):
        return gallop(long, short)[::-1]
    places, low = np.zeros(len(short), np.int64), 0
    for first in range(0, len(short), BLOCK):
        block = short[first : first + BLOCK]
        step = high = len(block)
        while low + high < len(long) and long[low + high] < block[-1]:
            step *= 2
            high += step
        places[first : first + len(block)] = low + np.searchsorted(long[low : low + high + 1], block)
        low = int(places[first + len(block) - 1])
    shared = np.flatnonzero(long[np.minimum(places, len(long) - 1)] == short) if len(long) else places
    return shared, places[shared]


class Aligner:
    """A byte-level tokenizer (A) and a sentence-piece model (B), which puts a space before each text."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = transducer(byte_level, match_special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.n_a = max(self.a.token_bytes) + 1
        self.a_sizes = np.array([len(self.a.token_bytes.get(i, b"")) for i in range(self.n_a)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # How each id is written within a group and at its end.
        written = [f"{i}{mark}" for i in range(self.n_a) for mark in ",|"] + [f"{i}{mark}" for i in range(len(names)) for mark in ",;"]
        self.written = np.array(written, "S")
        self.pair_type = np.dtype(np.uint32 if self.n_a * len(names) < 1 << 32 else np.uint64)

    def align(self, text: str, b_ids: list[int]) -> tuple[int, int, int, str, bytes]:
        """Tokens of A and B, groups, the groups in writing and the number of each linked pair of ids."""
        data = b" " + text.encode()
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return 0, 0, 0, "", b""
        a = np.frombuffer(b"".join(self.a.encode(f" {text}")), "<u4").astype(np.int64)
        b = np.array(b_ids, np.int64)
        a_last, b_last = gallop(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum())
        # Differences of ranks are the sizes of groups.  A group is written as its A ids, then its B ids.
        a_before, b_before = np.append(0, a_last[:-1] + 1), np.append(0, b_last[:-1] + 1)
        order = np.zeros(len(a) + len(b), np.int64)
        a_words, b_words = 2 * a, 2 * (b + self.n_a)
        a_words[a_last] += 1
        b_words[b_last] += 1
        order[np.arange(len(a)) + np.repeat(b_before, a_last + 1 - a_before)] = a_words
        order[np.arange(len(b)) + np.repeat(a_last + 1, b_last + 1 - b_before)] = b_words
        groups = self.written[order].tobytes().translate(None, b"\0")[:-1].decode()
        pairs = (a[a_last] * len(self.b_bytes) + b[b_last]).astype(self.pair_type)
        return len(a), len(b), len(pairs), groups, pairs.tobytes()


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the tokens of both tokenizers into the smallest groups that cover the same bytes.

    Returns ``(id, n_a, n_b, n_groups, groups, links)`` for every row: tokens of
    each, the groups written as ``a1,a2|b1;a3|b2,b3``, and ``links``, the two last
    tokens of each group, as packed numbers ``a * (ids of B) + b``.

    Null and empty texts have no tokens, nor have texts that the pieces don't
    spell byte by byte, such as those with U+2581.  Special tokens are ordinary
    text.  Null or repeated ids and repeated rows keep their own rows, an empty
    table gives an empty one, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def each(batch: pa.RecordBatch) -> list:
        both, found = aligner(byte_level, pieces), batch.column("text").to_pylist()
        rows = [both.align(t, ids) if t else (0, 0, 0, "", b"") for t, ids in zip(found, both.b.encode(found, num_threads=1))]
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        return [batch.column("id"), *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))]

    aligned = map_batches(texts, each, shape(texts, "id", n_a="long", n_b="long", n_groups="long", groups="string", links="binary"))
    return aligned.withColumnRenamed("id", id_col)


def count_pairs(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``(pair, n)``: how many links of the whole table hold each pair of ids."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(byte_level, pieces).pair_type
        for batch in batches:
            pair, n = np.unique(np.concatenate([np.zeros(0, np.uint8), *row_bytes(batch.column("links"))]).view(kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

    return aligned.select("links").mapInArrow(each, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Add ``n_best``, the links whose pair is the most frequent one of its B id, ties included, and ``count_sum`` over all links.

    ``aligned`` is read twice and should be a stored table.  The counts go through
    the driver to every task.  Their number is bounded by the vocabularies,
    whatever the size of the corpus: of two tokens that end together one ends
    in the other, so there are at most as many pairs as bytes in all tokens,
    twice over for bytes that have a second id.
    """
    counts = count_pairs(aligned, byte_level, pieces).toPandas().sort_values("pair", ignore_index=True)
    n_b = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    known, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    best = (counts["n"] == counts.groupby(counts["pair"] % n_b)["n"].transform("max")).to_numpy(np.int64)
    others = aligned.columns

    def each(batch: pa.RecordBatch) -> list:
        kind = aligner(byte_level, pieces).pair_type
        places = [np.searchsorted(known, links.view(kind).astype(np.int64)) for links in row_bytes(batch.column("links"))]
        sums = [pa.array([int(values[p].sum()) for p in places], pa.int64()) for values in (best, n)]
        return [*(batch.column(c) for c in others), *sums]

    return map_batches(aligned, each, shape(aligned, *others, n_best="long", count_sum="long"))
