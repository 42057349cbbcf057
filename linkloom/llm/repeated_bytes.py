"""Long byte strings that occur more than once, found by sorting sampled suffixes, and their removal."""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import list_array, map_batches, row_bytes, shape, stored
from linkloom.llm.deep_shallow import deep_shallow_sort

# Windows are looked at in blocks of this many; a position within a block takes the low bits of a key.
BLOCK, PLACE_BITS = 1 << 22, 23
BASE, MIX = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15
# Suffixes sorted together in one task.
SORTED_AT_ONCE = 4096


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes (a power of two) from every place."""
    hashes, length = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(MIX), 1
    while length < gram:
        hashes = hashes[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + hashes[length:]
        length *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(MIX)
    return hashes ^ hashes >> np.uint64(29)


@cache
def digit_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for ``n`` places."""
    powers = (np.full(n, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    up, down = (np.multiply.accumulate(p) for p in powers)
    return up, down


def span_hashes(data: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash of each ``data[first:after]``, all from one running sum."""
    up, down = digit_values(1 << max(12, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[: len(data)])])
    hashes = (sums[after] - sums[first]) * up[first] + (after - first).astype(np.uint64)
    hashes ^= hashes >> np.uint64(32)
    return (hashes * np.uint64(MIX)).view(np.int64)


class Anchors(NamedTuple):
    """Places in a text, each with the windows that choose it: arrays with one element for each."""

    at: np.ndarray
    first: np.ndarray  # start of the first window
    after: np.ndarray  # end of the last window
    gram: np.ndarray  # hash of the gram at the place
    context: np.ndarray  # hash of all text from ``first`` to ``after``


def anchors(data: np.ndarray, length: int, gram: int) -> Anchors:
    """The places that the windows of ``length`` bytes choose.

    A window chooses the gram in it with the smallest hash, so equal windows
    choose the same place in them, wherever they stand.
    """
    parts = [np.zeros((5, 0), np.int64)]
    for begin in range(0, len(data) - length + 1, BLOCK):
        block = data[begin : begin + BLOCK + length - 1]
        hashes = gram_hashes(block, gram)
        low = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span, wanted = 1, length - gram + 1
        while span * 2 <= wanted:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < wanted:
            low = np.minimum(low[: span - wanted], low[wanted - span :])
        place = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        change = np.flatnonzero(place[1:] != place[:-1]) + 1
        first, after = np.concatenate([[0], change]), np.concatenate([change, [len(place)]]) + length - 1
        at = place[first]
        context = span_hashes(block, first, after)
        parts.append(np.stack([at + begin, first + begin, after + begin, hashes[at].view(np.int64), context]))
    return Anchors(*np.concatenate(parts, axis=1))


def repeated_windows(contexts: pd.DataFrame, length: int, gram: int) -> list[list[int]]:
    """For each distinct context, the places in it where a window starts that occurs elsewhere too.

    The text from each anchor on is sorted as a suffix, the text before it
    backwards.  Windows that start ``offset`` bytes before their anchors are
    equal if both orders have them next to each other with enough in common.
    """
    text, left, copies = contexts["text"].tolist(), contexts["before"].to_numpy(), contexts["copies"].to_numpy()
    size = np.fromiter(map(len, text), np.int64, len(text))
    found: list[list[int]] = [[] for _ in text]
    orders = []
    for strings in ([t[b:] for t, b in zip(text, left)], [t[:b][::-1] for t, b in zip(text, left)]):
        order, common = deep_shallow_sort(strings)
        orders.append((np.asarray(order), np.asarray(common)))
    for offset in range(length - gram + 1):
        rows = np.flatnonzero((offset <= left) & (left - offset <= size - length))
        if not len(rows):
            continue
        group = np.zeros(len(text), np.int64)
        for (order, common), enough in zip(orders, (length - offset, offset)):
            number = np.empty(len(text), np.int64)
            number[order] = np.cumsum(common < enough)
            group = group * (len(text) + 1) + number
        _, which = np.unique(group[rows], return_inverse=True)
        again = np.bincount(which, weights=copies[rows])[which] > 1
        for row in rows[again].tolist():
            found[row].append(int(left[row]) - offset)
    return found


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    gram: int = 64,
    crowd: int = SORTED_AT_ONCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each UTF-8 byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``(id, n_bytes, n_removed, n_spans, kept)`` for every row, ``kept``
    being the bytes that remain.  Strings never cross documents, overlaps count,
    and all is judged on the input.

    Only sampled suffixes are sorted.  Every string of ``length`` bytes holds an
    anchor, chosen by its content, so equal strings have equal anchors at equal
    offsets.  Anchors whose hash occurs once rule out the strings around them.  If
    all anchors of a hash have the same text around them, all of that repeats.
    What remains is sorted by deep-shallow sorting, a bounded number of contexts in
    each task.  An anchor with more than ``crowd`` occurrences (the edge of a
    passage that very many documents share) has its strings grouped by their
    hash instead, which spreads over all tasks.

    A null text has no bytes.  Rows without an id are returned whole and not
    compared.  Ids must be unique: rows that repeat an id share what repeats in
    any of them.  Other columns are ignored.
    """
    every = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    texts = every.where("id is not null")

    def uses(batch: pa.RecordBatch) -> list:
        found = [anchors(data, length, gram) for data in row_bytes(batch.column("text"))]
        return [batch.column("id"), list_array([a.gram for a in found]), list_array([a.context for a in found])]

    anchored = (
        map_batches(texts, uses, shape(texts, "id", gram="array<long>", context="array<long>"))
        .select("id", F.explode(F.arrays_zip("gram", "context")).alias("a"))
        .select("id", "a.gram", "a.context")
    )
    shared = stored(
        anchored.groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1")
        .select("gram", F.expr(f"case when low = high then 'whole' when n <= {crowd} then 'sort' else 'crowd' end").alias("kind"))
    )
    hits = stored(anchored.join(shared, "gram"))
    to_sort = hits.where("kind = 'sort'").count()

    def contexts_of(batch: pa.RecordBatch) -> list:
        rows = []
        for data, sort, crowd_ in zip(row_bytes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("sort", "crowd"))):
            found, raw, crowded = anchors(data, length, gram), data.tobytes(), set(crowd_)
            chosen = np.flatnonzero(np.isin(found.gram, np.array(sort + crowd_, np.int64)))
            rows.append(
                [
                    {"gram": h, "crowded": h in crowded, "id": c, "before": at - first, "text": raw[first:after]}
                    for at, first, after, h, c in zip(*(column[chosen].tolist() for column in found))
                ]
            )
        item = pa.struct([("gram", pa.int64()), ("crowded", pa.bool_()), ("id", pa.int64()), ("before", pa.int32()), ("text", pa.binary())])
        return [pa.array(rows, pa.list_(item))]

    of_kind = [F.collect_set(F.when(F.col("kind") == kind, F.col("gram"))).alias(kind) for kind in ("sort", "crowd")]
    partial = hits.where("kind <> 'whole'").groupBy("id").agg(*of_kind)
    around = map_batches(
        texts.join(partial, "id"), contexts_of, shape(texts, found="array<struct<gram: long, crowded: boolean, id: long, before: int, text: binary>>")
    )
    contexts = (
        around.select(F.inline("found"))
        .groupBy("gram", "crowded", F.col("id").alias("context"), "before", "text")
        .agg(F.count("*").alias("copies"))
    )

    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        starts = repeated_windows(bucket, length, gram)
        return bucket[["gram", "context"]].assign(starts=starts)

    buckets = F.pmod(F.xxhash64("gram"), F.lit(math.ceil(to_sort / SORTED_AT_ONCE) + 1))
    by_sorting = (
        contexts.where("not crowded").groupBy(buckets).applyInPandas(sort, "gram long, context long, starts array<int>").where("size(starts) > 0")
    )

    def windows(batch: pa.RecordBatch) -> list:
        each = []
        for data in row_bytes(batch.column("text")):
            first = np.arange(len(data) - length + 1)
            each.append(span_hashes(data, first, first + length))
        return [*(batch.column(c) for c in ("gram", "context", "copies")), list_array(each)]

    crowded = contexts.where("crowded")
    spread = map_batches(crowded, windows, shape(crowded, "gram", "context", "copies", windows="array<long>")).select(
        "gram", "context", "copies", F.posexplode("windows").alias("start", "window")
    )
    again = spread.groupBy("gram", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("gram", "window")
    by_hash = spread.join(again, ["gram", "window"]).groupBy("gram", "context").agg(F.collect_list("start").alias("starts"))

    edges = hits.where("kind <> 'whole'").select("id", "gram", "context").distinct()
    parts = edges.join(by_sorting.union(by_hash), ["gram", "context"]).select("id", "gram", F.struct("gram", "context", "starts").alias("part"))
    whole = hits.where("kind = 'whole'").select("id", "gram", F.lit(None).cast(parts.schema["part"].dataType).alias("part"))
    by_id = (
        whole.union(parts)
        .groupBy("id")
        .agg(F.collect_set(F.when(F.col("part").isNull(), F.col("gram"))).alias("whole"), F.collect_list("part").alias("parts"))
    )

    def remove(batch: pa.RecordBatch) -> list:
        rows = []
        for data, grams, some in zip(row_bytes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("whole", "parts"))):
            gone = np.zeros(len(data), bool)
            if grams or some:
                found, change = anchors(data, length, gram), np.zeros(len(data) + 1, np.int64)
                all_ = np.isin(found.gram, np.array(grams, np.int64))
                np.add.at(change, found.first[all_], 1)
                np.add.at(change, found.after[all_], -1)
                starts = {(k["gram"], k["context"]): k["starts"] for k in some}
                for row in np.flatnonzero(np.isin(found.gram, np.array([g for g, _ in starts], np.int64))):
                    at = found.first[row] + np.array(starts.get((int(found.gram[row]), int(found.context[row])), []), np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return [batch.column("id"), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))]

    schema = shape(texts, "id", n_bytes="long", n_removed="long", n_spans="long", kept="binary")
    cleaned = map_batches(texts.join(by_id, "id", "left"), remove, schema)
    size, none = F.length("text").cast("long"), F.lit(0).cast("long")
    unnamed = every.where("id is null").select("id", size, none, none, "text")
    return cleaned.union(unnamed).withColumnRenamed("id", id_col)
