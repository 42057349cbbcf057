"""Spelling variants: words one edit apart, found by signatures of their letters, and the usual form of each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, shape, stored

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 7


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, A-Z in lower case, that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))  # of bytes: A-Z only
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(each, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@cache
def letter_hash(letter: str, nth: int) -> int:
    return xxhash.xxh64_intdigest(f"{letter}{nth}") >> 1


def signatures(word: str) -> list[int]:
    """Hashes of a word's letters without two of ``PARTS`` parts, for every two parts.

    The letters are a binary vector: one place for the first ``a``, one for the
    second and so on.  An edit changes at most two places, so two words that
    are one edit apart agree on all parts but two.
    """
    parts, seen = [0] * PARTS, Counter()
    for letter in word:
        seen[letter] += 1
        parts[(ord(letter) + seen[letter]) % PARTS] ^= letter_hash(letter, seen[letter])
    whole = 0
    for part in parts:
        whole ^= part
    return [whole ^ a ^ b for a, b in combinations(parts, 2)]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words that differ by one inserted, deleted or replaced letter, both ways round."""

    def each(batch: pa.RecordBatch) -> list:
        return [*batch.columns, pa.array(list(map(signatures, batch.column("word").to_pylist())), pa.list_(pa.int64()))]

    signed = map_batches(words, each, shape(words, "word", "n", signs="array<long>"))
    filed = stored(signed.select("word", "n", F.posexplode("signs").alias("parts", "sign")))
    other = filed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "parts", "sign")
    near = filed.join(other, ["parts", "sign"]).where("word < other and levenshtein(word, other, 1) = 1")
    pairs = near.select("word", "n", "other", "other_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("*"), F.expr("struct(other as word, other_n as n, word as other, n as other_n)"))).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of every word with a form, following forms to the last; each step doubles the way."""
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = stored(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root").select("word", "next"))
        if further.isEmpty():
            return roots
        roots = stored(roots.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")))


def usual_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual spelling of each of the distinct ``words``, given with their counts ``n``.

    A word's form is the most frequent word one edit away, of equal ones the first
    by code points, if it is at least ``ratio`` times (two or more) as frequent.
    Returns ``(word, form, root, n, n_near, form_n)``: the root is the last form of
    forms, or the word itself; ``n_near`` counts the words one edit away.  An empty
    table gives an empty one.
    """
    words = stored(words.select("word", "n"))
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
        .select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n"))
    )
    usual = F.col("other_n") >= ratio * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("other_n")).alias("form_n"),
        )
    )
    return forms.join(last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all whole texts with their usual spellings, as ``usual_forms`` gives them.

    Null and empty texts have no words, repeated rows count as often as they
    occur, and other columns are ignored.
    """
    return usual_forms(count_words(docs, text_col, least_length, least_count), ratio)
