"""Language identification by a Bloom filter whose slots hold one bit for each language."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, shape

UNDETERMINED = "und"
GRAM = 3
PROBES = 3
# A language holds an n-gram if it uses it at least so often, compared with the language that uses it most.
LEAST_SHARE = 0.2
LEAST_COUNT = 3


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str) -> np.ndarray:
    """The n-grams of the lower-case words of ``text``, as numbers; a word's ends count as a space each."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = letters()[codes]
    codes[~letter] = 32
    keys = np.zeros(max(0, len(codes) - GRAM + 1), np.int64)
    for i in range(GRAM):
        keys = keys << 21 | codes[i : i + len(keys)]
    return keys[letter[1 : len(keys) + 1]]  # each letter is the middle of one


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: one lookup tells all languages that hold an n-gram."""

    languages: tuple[str, ...]
    slots: np.ndarray  # a row for every 64 languages; bit i % 64 of a slot in row i // 64 belongs to language i
    false_hits: np.ndarray  # by language, the share of foreign n-grams that it seems to hold

    @staticmethod
    def places(keys: np.ndarray, size: int) -> list[np.ndarray]:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        step = (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32) | np.uint64(1)
        return [((mixed >> np.uint64(20)) + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES)]

    @classmethod
    def build(cls, languages: tuple[str, ...], held: list[np.ndarray]) -> LanguageFilter:
        """``held``: the n-grams of each language; the filter gets 16 slots for each of the largest."""
        size = 1 << max(10, int(16 * max(map(len, held), default=1)).bit_length())
        slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
        for i, keys in enumerate(held):
            for place in cls.places(keys, size):
                slots[i // 64, place] |= np.uint64(1 << i % 64)
        filled = [np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, slots, np.asarray(filled) ** PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        keys = grams(text or "")
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        first, *others = (self.slots[:, place] for place in self.places(keys, self.slots.shape[1]))
        for other in others:
            first &= other
        found = np.array([np.count_nonzero(first[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])
        share = np.clip((found / len(keys) - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", most_documents: int = 8000
) -> LanguageFilter:
    """Learn which n-grams each language uses from about ``most_documents`` of its distinct texts, or all if there are fewer.

    A text that was copied often counts once, as the document with the smallest
    id; rows without an id are not learned from.  The n-grams are counted by Spark; the driver gets
    one row for each language and frequent n-gram of this bounded sample.
    Without labelled texts, an empty table among them, no language is known.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    distinct = rows.groupBy("lang", F.xxhash64("text", F.lit("sample")).alias("draw")).agg(F.min("id").alias("id"))
    sizes = distinct.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * most_documents / F.col("size")
    ids = distinct.join(F.broadcast(sizes), "lang").where(drawn).select("id")
    sample = rows.join(F.broadcast(ids), "id", "left_semi").select("text", "lang")

    def count(batch: pa.RecordBatch) -> list:
        each = [np.unique(grams(t), return_counts=True) for t in batch.column("text").to_pylist()]
        return [
            batch.column("lang"),
            pa.array([k for k, _ in each], pa.list_(pa.int64())),
            pa.array([n for _, n in each], pa.list_(pa.int64())),
        ]

    counted = map_batches(sample, count, shape(sample, "lang", keys="array<long>", counts="array<long>"))
    pairs = counted.select("lang", F.explode(F.arrays_zip("keys", "counts")).alias("g")).groupBy("lang", "g.keys").agg(F.sum("g.counts").alias("n"))
    table = pairs.where(F.col("n") >= LEAST_COUNT).toPandas()
    totals = table.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable")
    table["rate"] = table["n"] / table["lang"].map(totals)
    table = table[table["rate"] >= LEAST_SHARE * table.groupby("keys")["rate"].transform("max")]
    held = [table.loc[table["lang"] == lang, "keys"].to_numpy(np.int64) for lang in totals.index]
    return LanguageFilter.build(tuple(totals.index), held)


def language(text: Column, model: LanguageFilter) -> Column:
    """``struct<lang, score>`` of a text.

    The score is the share of the text's n-grams that the language holds, false
    hits of the filter taken off.  A null text or one without letters is
    ``und`` with score 0, and so is every text if no language was learned.  Else a
    text with letters always gets a learned language, the one with most training
    text if no n-gram is known.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return identify(text)
