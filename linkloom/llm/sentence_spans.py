"""Passages repeated across documents, found and removed as runs of consecutive sentences."""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, shape, stored

SENTENCE = re.compile(r"[^.!?。！？\n]*(?:[.!?。！？\n]+\s*|$)")
# Ideographs and kana, which stand without spaces; each counts as a word, with the marks beside it.
UNSPACED = "\u3005\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
UNSPACED_WORD = re.compile(f"[{UNSPACED}]")
SPACED_WORD = re.compile(r"\s*\S+\s*")
ANY_WORD = re.compile(rf"\s*(?:[^\w\s]*[{UNSPACED}][^\w\s]*|[^\s{UNSPACED}]+)\s*")
LONG = 16
# One in so many different words ends a part of a long sentence; a power of two.
CUT_SHARE = 8


def cuts(words: list[str]) -> list[int]:
    """After how many words each part of a long sentence ends.

    Each word tells by itself whether a part ends with it, so equal passages are
    cut alike wherever they stand.  In a part of more than ``LONG`` words twice as
    many different words count, and so on until every word does.
    """
    digest = xxhash.xxh3_64_intdigest
    marks = [0 if word[-1] in ",;:、，；：" else digest(word) for word in words]

    def between(cut: int, end: int, share: int) -> list[int]:
        found = []
        for after in [*[i for i, mark in enumerate(marks[cut : end - 1], cut + 1) if not mark % share], end]:
            found += between(cut, after, share // 2) if after - cut > LONG and share > 1 else [after]
            cut = after
        return found

    return between(0, len(words), CUT_SHARE)


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each sentence; together they cover the text.

    Sentences of more than ``LONG`` words count as several.
    """
    found, spaced = [], not UNSPACED_WORD.search(text)
    word = SPACED_WORD if spaced else ANY_WORD
    for match in SENTENCE.finditer(text):
        start, end = match.span()
        lower = match.group().lower()
        words = lower.split() if spaced else [w.strip() for w in word.findall(lower)]
        if len(words) > LONG:
            ends, cut = list(accumulate(map(len, word.findall(match.group())), initial=start)), 0
            for after in cuts(words):
                found.append((ends[cut], ends[after], words[cut:after]))
                cut = after
        elif end > start:
            found.append((start, end, words))
    return found


def runs(parts: list[tuple[int, int, list[str]]], least_sentences: int, least_words: int) -> list[tuple[int, int, int]]:
    """``(first, after, hash)`` of the shortest runs from and up to each sentence that have enough sentences and words.

    Any passage with enough of both is covered by those of its runs that lie
    within it, whatever stands around it.  Runs are in order of their places.
    """
    filled = [i for i, part in enumerate(parts) if part[2]]
    lines = [" ".join(parts[i][2]) for i in filled]
    found, begin, words = [], 0, 0

    def add(begin: int, end: int) -> None:
        line = " ".join(lines[begin:end])
        found.append((filled[begin], filled[end - 1] + 1, xxhash.xxh3_64_intdigest(line) - (1 << 63)))

    for end, last in enumerate(filled, 1):
        words += len(parts[last][2])
        before = begin
        while begin < end and end - begin >= least_sentences and words >= least_words:
            add(begin, end)
            words -= len(parts[filled[begin]][2])
            begin += 1
        if begin and begin == before:
            add(begin - 1, end)
    return found


def remove_repeated_passages(
    docs: DataFrame,
    least_sentences: int = 2,
    least_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence that lies in a repeated run of sentences, except where the run comes first.

    From each sentence on, and back from each, a run takes as many as give
    ``least_sentences`` and ``least_words``; case and spacing do not count.  The
    first document by id, and the first place in it, keeps the run.  Returns ``(id, n_sentences,
    n_removed, n_chars_removed, kept_text)`` for every row.

    Only ``(hash, id)`` pairs are shuffled to find repeats; a passage that very
    many documents share is folded by partial aggregation first.

    A null text gives an empty one.  Rows without an id keep all that does not
    repeat within them.  Rows that repeat an id count as one document.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def hashes(batch: pa.RecordBatch) -> list:
        each = [list({h for _, _, h in runs(sentences(t), least_sentences, least_words)}) for t in batch.column("text").to_pylist()]
        return [batch.column("id"), pa.array(each, pa.list_(pa.int64()))]

    hashed = map_batches(texts.where("id is not null"), hashes, shape(texts, "id", runs="array<long>"))
    used = stored(hashed.select("id", F.explode("runs").alias("run")))
    shared = stored(used.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id"))
    later = used.join(shared.select("run", "first_id"), "run").where("id > first_id").groupBy("id").agg(F.collect_set("run").alias("runs"))

    def remove(batch: pa.RecordBatch) -> list:
        rows = []
        for text, known in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            parts, seen = sentences(text), set(known or ())
            gone = set()
            for first, after, run in runs(parts, least_sentences, least_words):
                if run in seen:
                    gone.update(range(first, after))
                seen.add(run)
            kept = "".join(text[a:b] for i, (a, b, _) in enumerate(parts) if i not in gone)
            rows.append((len(parts), len(gone), len(text) - len(kept), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return [batch.column("id"), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))]

    schema = shape(texts, "id", n_sentences="long", n_removed="long", n_chars_removed="long", kept_text="string")
    return map_batches(texts.join(later, "id", "left"), remove, schema).withColumnRenamed("id", id_col)
