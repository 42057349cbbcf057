"""Similarity join between record names and pool-entity labels.

Names become token-sort keys; only distinct keys are compared, so a title
shared by many records is scored once.  Candidate pairs come from an
equi-join on signatures, never from a cross join:

* ``exact`` mode joins on pieces (``piece_hasher``): strings of six characters
  or more that two keys reaching the threshold must share once each has
  skipped a few characters.  Keys that need more than 48 characters in common,
  and thresholds from 3/4 to 4/5, use the pigeonhole principle on the indel
  distance instead: each entity key is cut into ``Dmax + 1`` segments, one of
  which any qualifying record key contains unchanged.  Below 3/4 candidates
  come from prefix filtering on character multisets (rarest characters first).
  All three are lossless.  Cheap bounds and a bounded native ``levenshtein``
  run before the LCS scorer sees a pair.
* ``minhash`` mode bands MinHash signatures of character trigrams for keys
  of 10 code points or more, and uses the exact mode for shorter keys.  It
  may miss a pair but never returns one below the threshold.

Where only a record's best entity counts, ``best_candidate`` keeps one entity
for each label, compares blocks of keys and never lists all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from linkloom.functions.similarity import (
    close_pairs,
    closest_labels,
    compatible_lengths,
    indel_budget,
    lcs_score,
    lcs_udf,
    nearest_labels,
    passes,
    piece_hasher,
    required_overlap,
    threshold_fraction,
    token_sort_key,
)
from linkloom.functions.text import clean_cell, is_blank
from linkloom.operators.components import components
from linkloom.session import broadcast_if_small, cut_lineage

RECORD_SLOTS = ("title", "title_english", "title_japanese")
ENTITY_SLOTS = ("label_en", "label_ja")
SHORT_KEY = 10
# Pieces serve pairs that need at most this many characters in common; their number grows fast with length.
PIECE_OVERLAP = 48
KEYS_AT_ONCE = 1024
# Distinct character tokens (alphabet times repeats) are broadcast up to this many rows.
TOKEN_BROADCAST_ROWS = 1_000_000
# The best-candidate search looks for scores from this level first, then for lower ones where none was found.
CLOSE_LEVEL = 0.85
# Keys and labels that one task compares at most: without a threshold, and with one.
BLOCK_KEYS = 4096
CLOSE_BLOCK_KEYS = 32768
MINHASH_BANDS = 32
MINHASH_ROWS = 3


def _counted(name: Column) -> Column:
    return name.isNotNull() & ~is_blank(name)


def record_names(records: DataFrame, slots=RECORD_SLOTS) -> DataFrame:
    """(record_id, slot, name) for every non-blank name of a record."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("name")) for i, c in enumerate(slots)])
    return (
        records.select("record_id", F.inline(F.filter(entries, lambda e: _counted(e["name"]))))
        .select("record_id", F.col("slot").cast("int").alias("slot"), "name")
    )


def entity_names(pool: DataFrame, slots=ENTITY_SLOTS) -> DataFrame:
    """(entity_id, slot, name) for every non-blank label of a pool entity."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("name")) for i, c in enumerate(slots)])
    return (
        pool.select("entity_id", F.inline(F.filter(entries, lambda e: _counted(e["name"]))))
        .select("entity_id", F.col("slot").cast("int").alias("slot"), "name")
    )


def name_variants(records: DataFrame, pool: DataFrame) -> DataFrame:
    """Both sides' counted names in one table: side, id, slot, name."""
    r = record_names(records).select(
        F.lit("record").alias("side"), F.col("record_id").cast("string").alias("id"), "slot", "name"
    )
    e = entity_names(pool).select(F.lit("entity").alias("side"), F.col("entity_id").alias("id"), "slot", "name")
    return r.unionByName(e)


def token_sort_keys(names: DataFrame) -> DataFrame:
    """One row per distinct name: its sort key and key length in code points."""
    return (
        names.select("name").distinct()
        .withColumn("sort_key", token_sort_key(F.col("name")))
        .withColumn("key_length", F.length("sort_key").cast("int"))
    )


def _keys(names: DataFrame) -> DataFrame:
    return names.withColumn("key", token_sort_key(F.col("name"))).withColumn("len", F.length("key").cast("int"))


def _segments(ekeys: DataFrame, num: int, den: int, block: tuple[str, ...] = ()) -> DataFrame:
    """Cut each entity key into Dmax(lb) + 1 disjoint segments: (ekey, lb, *block, seg, p)."""
    lb = F.col("lb")
    la_max = F.floor(lb * F.lit(2 * den - num) / F.lit(num))
    k = (F.floor(F.lit(den - num) * (lb + la_max) / F.lit(den)) + 1).cast("int")
    base = F.floor(lb / F.col("k")).cast("int")
    extra = (lb % F.col("k")).cast("int")

    def seg_len(i: Column) -> Column:
        return base + F.when(i >= F.col("k") - extra, 1).otherwise(0)

    def seg_start(i: Column) -> Column:
        return i * base + F.greatest(F.lit(0), i - (F.col("k") - extra))

    parts = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1),
        lambda i: F.struct(F.substring(F.col("ekey"), seg_start(i) + 1, seg_len(i)).alias("seg"), seg_start(i).alias("p")),
    )
    return ekeys.withColumn("k", k).select("ekey", "lb", *block, F.inline(parts))


def _record_substrings(rkeys: DataFrame, num: int, den: int, block: tuple[str, ...] = ()) -> DataFrame:
    """Every substring of each record key with a length some compatible segment can have."""
    la = F.col("la")
    lo = F.ceil(la * F.lit(num) / F.lit(2 * den - num)).cast("int")
    hi = F.floor(la * F.lit(2 * den - num) / F.lit(num)).cast("int")

    def seg_bounds(lb: Column) -> Column:
        k = F.floor(F.lit(den - num) * (lb + F.floor(lb * F.lit(2 * den - num) / F.lit(num))) / F.lit(den)) + 1
        return F.array(F.floor(lb / k).cast("int"), F.ceil(lb / k).cast("int"))

    lens = F.array_distinct(F.flatten(F.transform(F.sequence(F.greatest(lo, F.lit(1)), hi), seg_bounds)))
    with_lens = rkeys.select("rkey", "la", *block, F.explode(lens).alias("l")).where((F.col("l") >= 1) & (F.col("l") <= la))
    return with_lens.select(
        "rkey", "la", *block,
        F.inline(F.transform(
            F.sequence(F.lit(0), la - F.col("l")),
            lambda q: F.struct(F.substring(F.col("rkey"), q + 1, F.col("l")).alias("seg"), q.alias("q")),
        )),
    )


def _native_filters(pairs: DataFrame, num: int, den: int) -> DataFrame:
    """Length bound and bounded Levenshtein (lev <= indel distance), both lossless and JVM-side."""
    budget = indel_budget(F.col("la"), F.col("lb"), num, den)
    return (
        pairs.where(compatible_lengths(F.col("la"), F.col("lb"), num, den))
        .withColumn("_d", budget)
        .where(F.expr("levenshtein(rkey, ekey, _d)") >= 0)
        .drop("_d")
    )


def _score(pairs: DataFrame, num: int, den: int) -> DataFrame:
    """The LCS scorer on distinct surviving pairs; keeps pairs reaching the threshold."""
    scored = pairs.withColumn("lcs", lcs_udf.asNondeterministic()("rkey", "ekey"))
    return scored.where(passes(F.col("lcs"), F.col("la"), F.col("lb"), num, den))


def _verify(pairs: DataFrame, num: int, den: int, dedupe_first: bool = False) -> DataFrame:
    """Filters on the raw pairs, then deduplicate the few survivors and score them.

    With ``dedupe_first`` the pairs are made distinct before the filters, for
    candidate sets that repeat a pair many times (one row per shared token).
    """
    if dedupe_first:
        return _score(_native_filters(pairs.distinct(), num, den), num, den)
    return _score(_native_filters(pairs, num, den).distinct(), num, den)


def _segments_pay(num: int, den: int) -> bool:
    """Segments are the cheaper signature from t = 3/4 up.

    Below it the indel budget cuts keys into segments of one or two
    characters, which pair nearly every key; prefix filtering is then cheaper
    (measured on the sf0.1 tables: equal at about 0.75, four times cheaper at 0.7).
    Both are lossless, so the choice changes only the cost.
    """
    return 4 * num >= 3 * den


def _dealt(df: DataFrame, *by: str) -> DataFrame:
    """Deal rows over all cores: keys are few bytes but much work, and by their size alone Spark would merge them into a task or two."""
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *by)


def _pieces(keys: DataFrame, num: int, den: int) -> DataFrame:
    """Every key with its pieces: the columns of ``keys``, then piece, budget and skipped."""
    key, names = keys.columns[0], keys.columns
    hasher = piece_hasher(num, den, PIECE_OVERLAP)
    at_once = KEYS_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                some = batch.slice(first, at_once)
                yield pa.RecordBatch.from_arrays([*some.columns, hasher(some.column(key))], [*names, "pieces"])

    schema = T.StructType([*keys.schema, T.StructField("pieces", T.ArrayType(T.LongType()))])
    return _dealt(keys, key).mapInArrow(run, schema).select(*names, F.explode(F.array_distinct("pieces")).alias("_p")).select(
        *names, F.shiftright("_p", 8).alias("piece"),
        F.shiftright("_p", 4).bitwiseAND(15).alias("budget"), F.col("_p").bitwiseAND(15).alias("skipped"),
    )


def _piece_candidates(rkeys: DataFrame, ekeys: DataFrame, num: int, den: int, block: tuple[str, ...]) -> DataFrame:
    """Pairs that share a piece within its budget."""
    left = _pieces(rkeys.select("rkey", "la", *block), num, den)
    right = _pieces(ekeys.select("ekey", "lb", *block), num, den).drop("budget").withColumnRenamed("skipped", "other")
    return left.join(right, ["piece", *block]).where("skipped + other <= budget").select("rkey", "ekey", "la", "lb", *block)


def _segment_candidates(rkeys: DataFrame, ekeys: DataFrame, num: int, den: int, block: tuple[str, ...]) -> DataFrame:
    """Pairs whose record key holds a segment of the entity key near its place."""
    d = indel_budget(F.col("la"), F.col("lb"), num, den)
    # A segment found at shift s = q - p needs at least |s| indels before it
    # and |(la - lb) - s| after it, so both together must fit the budget.
    shift = F.col("q") - F.col("p")
    return (
        _record_substrings(rkeys, num, den, block).join(_segments(ekeys, num, den, block), ["seg", *block])
        .where(F.abs(shift) + F.abs(F.col("la") - F.col("lb") - shift) <= d)
        .select("rkey", "ekey", "la", "lb", *block)
    )


def key_pairs_exact(rkeys: DataFrame, ekeys: DataFrame, threshold: float, block: tuple[str, ...] = ()) -> DataFrame:
    """All distinct (rkey, ekey) pairs with score >= threshold, found losslessly.

    With ``block``, columns of both sides, only keys that agree on them are
    compared, and each unordered pair is returned once, smaller key first.

    Every filter is a function of the pair and runs on the raw join output,
    map-side; only the survivors are deduplicated and scored.
    """
    num, den = threshold_fraction(threshold)
    once = F.col("rkey") <= F.col("ekey") if block else F.lit(True)
    if not _segments_pay(num, den):
        if not block:
            return key_pairs_prefix(rkeys, ekeys, threshold)
        pairs = key_pairs_prefix(rkeys.select("rkey", "la").distinct(), ekeys.select("ekey", "lb").distinct(), threshold)
        return pairs.where(once).join(rkeys.drop("la"), "rkey").join(ekeys.drop("lb"), ["ekey", *block])
    if 5 * num < 4 * den or num > den:
        return _verify(_segment_candidates(rkeys, ekeys, num, den, block).where(once), num, den)
    long = _segment_candidates(rkeys.where(F.col("la") > PIECE_OVERLAP), ekeys.where(F.col("lb") > PIECE_OVERLAP), num, den, block)
    long = _native_filters(long.where(required_overlap(F.col("la"), F.col("lb"), num, den) > PIECE_OVERLAP), num, den)
    # Keys that share a piece share many and mostly qualify, so they go to the scorer once each, without the slower levenshtein.
    cands = _piece_candidates(rkeys, ekeys, num, den, block).unionByName(long)
    return _score(cands.where(once).distinct(), num, den)


def _minhash_bands(keys: DataFrame, key: str, length: str, bands: int, rows: int) -> DataFrame:
    """(key, length, letters, band, bh): band hashes of the MinHash signature of each key's character trigrams.

    ``letters`` is a set of 64 bits that holds the key's characters.
    Trigrams are exploded to rows and hashed by plain column expressions, so
    the bands·rows hash functions run in generated code; the per-key minima
    are an aggregation on (key, length), the columns ``keys`` is already
    distinct on, so it needs no further shuffle.
    """
    pad = "\u0001\u0001"
    padded = F.concat(F.lit(pad), F.col(key), F.lit(pad))
    grams = keys.select(
        key, length, F.explode(F.sequence(F.lit(1), F.length(padded) - 2)).alias("_i"), padded.alias("_p")
    ).select(key, length, F.substring(F.col("_p"), F.col("_i"), 3).alias("_g"))
    n = bands * rows
    mins = grams.groupBy(key, length).agg(
        F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(substring(_g, 1, 1)), 64) as int)))").alias("letters"),
        *[F.min(F.xxhash64(F.lit(h), F.col("_g"))).alias(f"_m{h}") for h in range(n)],
    )
    band_hashes = F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"_m{h}") for h in range(b * rows, (b + 1) * rows)]) for b in range(bands)
    ])
    return mins.select(key, length, "letters", F.posexplode(band_hashes).alias("band", "bh"))


def _minhash_candidates(rkeys: DataFrame, ekeys: DataFrame, num: int, den: int, bands: int, rows: int) -> DataFrame:
    """Pairs that share a band and whose letters allow the threshold: (rkey, ekey, la, lb), once for each shared band.

    Titles with a common beginning share bands by the million.  A letter that
    the other key lacks is outside any common subsequence, which rules most of
    these pairs out where they meet, before anything is shuffled.
    """
    left = _minhash_bands(rkeys, "rkey", "la", bands, rows)
    right = _minhash_bands(ekeys, "ekey", "lb", bands, rows).withColumnRenamed("letters", "others")
    need = required_overlap(F.col("la"), F.col("lb"), num, den)
    return (
        left.join(right, ["band", "bh"])
        .where(F.expr("bit_count(letters & ~others)") <= F.col("la") - need)
        .where(F.expr("bit_count(others & ~letters)") <= F.col("lb") - need)
        .select("rkey", "ekey", "la", "lb")
    )


def key_pairs_minhash(
    rkeys: DataFrame, ekeys: DataFrame, threshold: float, bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS
) -> DataFrame:
    """Pairs with score >= threshold: exact for short keys, MinHash-banded for long ones."""
    num, den = threshold_fraction(threshold)
    # Keys shorter than SHORT_KEY pair only with keys up to this length.
    reach = (SHORT_KEY * (2 * den - num)) // num + 1
    short = key_pairs_exact(
        rkeys.where(F.col("la") <= reach), ekeys.where(F.col("lb") <= reach), threshold
    ).where(F.least("la", "lb") < SHORT_KEY)
    cands = _minhash_candidates(rkeys.where(F.col("la") >= SHORT_KEY), ekeys.where(F.col("lb") >= SHORT_KEY), num, den, bands, rows)
    return short.unionByName(_verify(cands, num, den))


def similarity_join(
    records: DataFrame, pool: DataFrame, threshold: float = 0.85, mode: str = "exact"
) -> DataFrame:
    """Every (record_id, record_slot, entity_id, entity_slot) whose names score >= threshold."""
    rn = _keys(record_names(records)).withColumnRenamed("key", "rkey").withColumnRenamed("len", "la")
    en = _keys(entity_names(pool)).withColumnRenamed("key", "ekey").withColumnRenamed("len", "lb")
    rkeys = rn.select("rkey", "la").distinct()
    ekeys = en.select("ekey", "lb").distinct()
    if mode == "exact":
        pairs = key_pairs_exact(rkeys, ekeys, threshold)
    elif mode == "minhash":
        pairs = key_pairs_minhash(rkeys, ekeys, threshold)
    else:
        raise ValueError(f"unknown similarity mode {mode!r}")
    return (
        pairs.join(rn.select("record_id", F.col("slot").alias("record_slot"), "rkey"), "rkey")
        .join(en.select("entity_id", F.col("slot").alias("entity_slot"), "ekey"), "ekey")
        .select(
            "record_id", "record_slot", "entity_id", "entity_slot",
            lcs_score(F.col("lcs"), F.col("la"), F.col("lb")).alias("score"),
            "lcs", "la", "lb",
        )
    )


WORK_BLOCK = ("type", "year")
# Title keys of one type and year that make a part; a task compares two parts.
WORK_PART_KEYS = 8192


def _work_keys(records: DataFrame) -> DataFrame:
    """(record_id, type, year, key, len) of every record; the key is NULL where the title or its type or year is missing."""
    named = F.col("type").isNotNull() & F.col("year").isNotNull() & clean_cell(F.col("title")).isNotNull()
    return _keys(records.select("record_id", *WORK_BLOCK, F.when(named, F.col("title")).alias("name"))).drop("name")


def _similar_works(keys: DataFrame, threshold: float) -> DataFrame:
    """Pairs of title keys of one type and year that score >= threshold, smaller key first, each key with itself too.

    Large years are dealt into parts, and each task compares two parts, so no
    task grows with the table.  Pairs leave the task in batches.
    """
    num, den = threshold_fraction(threshold)
    close = close_pairs
    parts = keys.groupBy(*WORK_BLOCK).agg(F.ceil(F.count(F.lit(1)) / F.lit(WORK_PART_KEYS)).cast("int").alias("parts"))
    dealt = keys.join(parts, [*WORK_BLOCK]).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    met = dealt.select(*WORK_BLOCK, "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        *WORK_BLOCK, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "key", "part"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        i, j = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
        left, right = (rows["key"][rows["part"] == part].to_numpy() for part in (i, j))
        for a, b, common in close(left.tolist(), right.tolist(), num, den):
            one, two = left[a], right[b]
            once = one <= two if i == j else np.ones(len(a), bool)
            one, two = np.where(one <= two, one, two)[once], np.where(one <= two, two, one)[once]
            yield pd.DataFrame({
                "type": rows["type"].iloc[0], "year": rows["year"].iloc[0], "rkey": one, "ekey": two, "lcs": common[once],
            })

    block = ", ".join(f"{c} {keys.schema[c].dataType.simpleString()}" for c in WORK_BLOCK)
    pairs = _dealt(met, *WORK_BLOCK, "i", "j").groupBy(*WORK_BLOCK, "i", "j").applyInPandas(compare, f"{block}, rkey string, ekey string, lcs int")
    return pairs.withColumns({"la": F.length("rkey"), "lb": F.length("ekey")})


def duplicate_records(records: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Pairs of records of one type and year whose titles score >= threshold: (record_id, other_id, score).

    Titles are compared within (type, year) only, and each distinct title once.
    Missing titles, and missing types and years, match nothing.
    """
    named = _work_keys(records).where("key is not null")
    one = named.select("record_id", *WORK_BLOCK, F.col("key").alias("rkey"))
    other = named.select(F.col("record_id").alias("other_id"), *WORK_BLOCK, F.col("key").alias("ekey"))
    return (
        _similar_works(named.drop("record_id").distinct(), threshold)
        .join(one, ["rkey", *WORK_BLOCK])
        .join(other, ["ekey", *WORK_BLOCK])
        .where("rkey < ekey or record_id < other_id")
        .select(
            F.least("record_id", "other_id").alias("record_id"), F.greatest("record_id", "other_id").alias("other_id"),
            lcs_score(F.col("lcs"), F.col("la"), F.col("lb")).alias("score"),
        )
    )


def work_groups(records: DataFrame, links: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Every record with its work: (record_id, work_id, n_records, entity_ids).

    A chain of duplicates makes one work, named by its smallest record_id.
    ``entity_ids`` are the entities that any record of the work is matched to.
    Records with equal titles share one node, so a title stored thousands of
    times adds one node to the chains, not a link for each pair.
    """
    named = _work_keys(records)
    nodes = named.where("key is not null").groupBy(*WORK_BLOCK, "key", "len").agg(F.min("record_id").alias("node"))
    edges = (
        _similar_works(nodes.drop("node"), threshold)
        .where("rkey < ekey")
        .join(nodes.select(*WORK_BLOCK, F.col("key").alias("rkey"), F.col("node").alias("a")), ["rkey", *WORK_BLOCK])
        .join(nodes.select(*WORK_BLOCK, F.col("key").alias("ekey"), F.col("node").alias("b")), ["ekey", *WORK_BLOCK])
    )
    titled = nodes.join(components(edges.select("a", "b")), "node", "left").select(
        *WORK_BLOCK, "key", F.coalesce("component", "node").alias("work_id")
    )
    works = named.join(titled, [*WORK_BLOCK, "key"], "left").select("record_id", F.coalesce("work_id", "record_id").alias("work_id"))
    matched = links.where("status = 'matched' and entity_id is not null").select("record_id", "entity_id").distinct()
    entities = works.join(matched, "record_id").groupBy("work_id").agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
    sizes = works.groupBy("work_id").agg(F.count(F.lit(1)).alias("n_records"))
    return works.join(sizes, "work_id").join(entities, "work_id", "left").select(
        "record_id", "work_id", "n_records", F.coalesce("entity_ids", F.array().cast("array<string>")).alias("entity_ids")
    )


def _distinct_keys(records: DataFrame, pool: DataFrame) -> tuple[DataFrame, DataFrame]:
    rkeys = _keys(record_names(records)).select(F.col("key").alias("rkey"), F.col("len").alias("la")).distinct()
    ekeys = _keys(entity_names(pool)).select(F.col("key").alias("ekey"), F.col("len").alias("lb")).distinct()
    return rkeys, ekeys


def _count_pairs(rkeys: DataFrame, ekeys: DataFrame, threshold: float) -> DataFrame:
    """Number of key pairs that score >= threshold, by the binary logarithm of the shorter key's length: (band, exact_pairs).

    Blocks of keys are compared and counted on the spot, so no pair is stored.
    """
    num, den = threshold_fraction(threshold)
    close = close_pairs

    def compare(keys: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        texts = keys["rkey"].tolist(), block["ekey"].tolist()
        la, lb = (np.fromiter(map(len, side), np.int64, len(side)) for side in texts)
        counts = np.zeros(64, np.int64)
        for i, j, _ in close(*texts, num, den):
            counts += np.bincount(np.frexp(np.minimum(la[i], lb[j]))[1] - 1, minlength=64)
        bands = np.flatnonzero(counts)
        return pd.DataFrame({"band": bands, "pairs": counts[bands]})

    found = _in_blocks(rkeys, ekeys.select("ekey"), CLOSE_BLOCK_KEYS).applyInPandas(compare, "band int, pairs bigint")
    return found.groupBy("band").agg(F.sum("pairs").alias("exact_pairs"))


def minhash_recall(records: DataFrame, pool: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Recall of the MinHash join against comparing every pair, per band of the shorter key's length.

    Both run over the distinct key pairs of the whole tables.  Bands
    are powers of two of the shorter key length (1, 2-3, 4-7, ...), so short
    keys, which MinHash leaves to the exact path, stand apart from long ones.
    One row per band that has a qualifying pair: band bounds, pairs found
    losslessly, pairs MinHash found, and their ratio.
    """
    rkeys, ekeys = map(cut_lineage, _distinct_keys(records, pool))
    band = F.floor(F.log2(F.least("la", "lb"))).cast("int")
    # The MinHash join returns only pairs that qualify, so counts by band suffice.
    approx = key_pairs_minhash(rkeys, ekeys, threshold).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("minhash_pairs"))
    counted = _count_pairs(rkeys, ekeys, threshold).join(approx, "band", "left").select(
        "band", "exact_pairs", F.coalesce("minhash_pairs", F.lit(0)).alias("minhash_pairs")
    )
    return counted.select(
        F.expr("shiftleft(1, band)").alias("min_length"),
        F.expr("shiftleft(1, band + 1) - 1").alias("max_length"),
        F.col("exact_pairs").cast("bigint").alias("exact_pairs"),
        F.col("minhash_pairs").cast("bigint").alias("minhash_pairs"),
        (F.col("minhash_pairs") / F.col("exact_pairs")).alias("recall"),
    )


def best_per_record(matches: DataFrame) -> DataFrame:
    """Top 1 per record: highest score, ties to the smallest entity_id (partial aggregation)."""
    best = matches.groupBy("record_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("entity_id"), F.col("lcs"), (F.col("la") + F.col("lb")).alias("n"))).alias("b")
    )
    return best.select(
        "record_id", F.col("b.entity_id").alias("entity_id"), (-F.col("b.neg")).alias("score"),
        F.col("b.lcs").alias("lcs"), F.col("b.n").alias("n"),
    )


def _char_tokens(keys: DataFrame, key: str, length: str) -> DataFrame:
    """(key, length, ch, occ): every code point of a key, the i-th repeat of a character numbered i.

    Tokens make the character multiset a set, so the multiset overlap of two
    keys, an upper bound of their LCS, is the size of a set intersection.
    Computed within each row; nothing is shuffled.
    """
    chars = F.regexp_extract_all(F.col(key), F.lit("(?s)."), 0)
    ordered = F.array_sort(chars)
    toks = F.transform(
        ordered, lambda c, i: F.struct(c.alias("ch"), (i + 2 - F.array_position(ordered, c)).cast("int").alias("occ"))
    )
    return keys.select(key, length, F.inline(toks))


def ranked_tokens(rkeys: DataFrame, ekeys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tokens of both sides ranked within each key, rarest first (ties by character, then repeat).

    Frequencies count keys of both sides; the token table is bounded by the
    alphabet times the largest repeat count, so it is broadcast when small.
    """
    rt = _char_tokens(rkeys, "rkey", "la")
    et = _char_tokens(ekeys, "ekey", "lb")
    freq = (
        rt.select("ch", "occ").unionByName(et.select("ch", "occ"))
        .groupBy("ch", "occ").agg(F.count(F.lit(1)).alias("f"))
    )
    freq = broadcast_if_small(freq, TOKEN_BROADCAST_ROWS)

    def rank(t: DataFrame, key: str) -> DataFrame:
        w = Window.partitionBy(key).orderBy("f", "ch", "occ")
        return t.join(freq, ["ch", "occ"]).withColumn("r", F.row_number().over(w)).drop("f")

    return rank(rt, "rkey"), rank(et, "ekey")


def _prefix(tokens: DataFrame, length: str, num: int, den: int) -> DataFrame:
    """The first |x| - ceil(|x| * t / (2 - t)) + 1 tokens of each key.

    A pair scoring t or more has multiset overlap of at least t * |x| / (2 - t)
    on either side (the length bound gives |y| >= t * |x| / (2 - t)), so in one
    global token order the two prefixes share a token.
    """
    n = F.col(length)
    g = 2 * den - num
    alpha = F.floor((n * F.lit(num) + F.lit(g - 1)) / F.lit(g))
    return tokens.where(F.col("r") <= n - alpha + 1)


def _prefix_candidates(rtok: DataFrame, etok: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs whose prefixes share a token and whose lengths are compatible: (rkey, ekey, la, lb)."""
    rp = _prefix(rtok, "la", num, den).select("rkey", "la", "ch", "occ")
    ep = _prefix(etok, "lb", num, den).select("ekey", "lb", "ch", "occ")
    return (
        rp.join(ep, ["ch", "occ"])
        .where(compatible_lengths(F.col("la"), F.col("lb"), num, den))
        .select("rkey", "ekey", "la", "lb")
    )


def key_pairs_prefix(rkeys: DataFrame, ekeys: DataFrame, threshold: float) -> DataFrame:
    """All distinct (rkey, ekey) pairs with score >= threshold, by prefix filtering; lossless for any threshold."""
    num, den = threshold_fraction(threshold)
    rtok, etok = ranked_tokens(rkeys, ekeys)
    return _verify(_prefix_candidates(rtok, etok, num, den), num, den, dedupe_first=True)


def _in_blocks(rkeys: DataFrame, labels: DataFrame, most: int) -> PandasCogroupedOps:
    """Keys and labels dealt into blocks of about ``most``, each block of keys grouped with each one of labels."""
    cores = rkeys.sparkSession.sparkContext.defaultParallelism
    n_keys, n_labels = rkeys.count(), labels.count()
    key_blocks = max(1, -(-n_keys // most), min(cores, n_keys // BLOCK_KEYS))
    label_blocks = max(1, -(-n_labels // most))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rkeys.select("rkey", F.pmod(F.xxhash64("rkey"), F.lit(key_blocks)).cast("int").alias("i"), numbers(label_blocks).alias("j"))
    right = labels.select("*", F.pmod(F.xxhash64("ekey"), F.lit(label_blocks)).cast("int").alias("j"), numbers(key_blocks).alias("i"))
    left, right = _dealt(left, "i", "j"), _dealt(right, "i", "j")
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))


def _nearest(rkeys: DataFrame, labels: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Each key's best label, if it reaches ``threshold``: (rkey, entity_id, lcs, n), one row for each block of labels.

    Keys and labels are dealt into blocks, and each task compares one block of
    keys with one of labels, so memory stays bounded at any size.  Every pair
    is looked at, but with a threshold most pairs cost about a nanosecond.
    """
    num, den = threshold_fraction(threshold)
    nearest, closest = nearest_labels, closest_labels

    def compare(keys: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("entity_id")
        texts = keys["rkey"].tolist(), block["ekey"].tolist()
        at, common, total = closest(*texts, num, den) if num else nearest(*texts)
        hit = at >= 0
        return pd.DataFrame({
            "rkey": keys["rkey"].to_numpy()[hit], "entity_id": block["entity_id"].to_numpy()[at[hit]], "lcs": common[hit], "n": total[hit],
        })

    blocks = _in_blocks(rkeys, labels.select("ekey", "entity_id"), CLOSE_BLOCK_KEYS if num else BLOCK_KEYS)
    return blocks.applyInPandas(compare, "rkey string, entity_id string, lcs int, n int")


def _best_of(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Top 1 per record over the matches (rkey, entity_id, lcs, n) of its names."""
    return best_per_record(
        names.join(matches, "rkey").select("record_id", "entity_id", "lcs", F.col("n").alias("la"), F.lit(0).alias("lb"))
        .withColumn("score", lcs_score(F.col("lcs"), F.col("la"), F.col("lb")))
    )


def best_candidate(records: DataFrame, pool: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Each record's best pool entity over all name pairs, if its score is above 0 and at least ``threshold``.

    Returns (record_id, entity_id, score, lcs, n).  Of entities with one label
    only the smallest can win, so each label is compared once.  A record with a
    name equal to a label has its best there and leaves the search.  The others
    are compared with all labels, first for scores from ``CLOSE_LEVEL``, which
    is fast, and only those without one for lower scores.
    """
    names = _keys(record_names(records)).select("record_id", F.col("key").alias("rkey")).distinct()
    labels = _keys(entity_names(pool)).groupBy(F.col("key").alias("ekey"), F.col("len").alias("lb")).agg(F.min("entity_id").alias("entity_id"))
    names, labels = cut_lineage(names), cut_lineage(labels)
    same = labels.select(F.col("ekey").alias("rkey"), "entity_id", F.col("lb").alias("lcs"), (2 * F.col("lb")).alias("n"))
    best = _best_of(names, same)
    rest = cut_lineage(names.join(best.select("record_id"), "record_id", "left_anti"))
    if threshold < CLOSE_LEVEL:
        similar = cut_lineage(_best_of(rest, _nearest(rest.select("rkey").distinct(), labels, CLOSE_LEVEL)))
        best = best.unionByName(similar)
        rest = cut_lineage(rest.join(similar.select("record_id"), "record_id", "left_anti"))
    found = _best_of(rest, _nearest(rest.select("rkey").distinct(), labels, threshold))
    return best.unionByName(found)
