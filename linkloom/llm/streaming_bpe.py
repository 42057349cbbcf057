"""Byte-level BPE as a transducer: token ids leave as soon as no later text can change them.

Later text changes tokens before it only through a chain of merges, each further
down the merge list and each taking in one more token to the left.  The longest
chain that the list allows, in bytes, is the lookahead: tokens that end so far
before the end of what was read are final.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, shape

# Merges never cross the borders of these words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Places that are such borders whatever stands around them.
BORDER = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\p{N})|(?<=[^\s\p{L}'])(?=\p{L})")
PIECE_CHARS = 1 << 14
WORDS_KEPT = 1 << 19
NO_MERGE = 1 << 40


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer's file: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a text may still change when more text follows.

    A merge that takes in the token ``left`` leaves two readings of what begins
    there.  Only a later merge whose right part begins with ``left`` can tell
    them apart and carry the difference further.
    """
    reach: dict[bytes, int] = {}  # longest chain of the merges seen so far whose first right part begins with the key
    for left, right in reversed(merges):
        far = len(left) + reach.get(left, 0)
        for n in range(1, len(right) + 1):
            if reach.get(right[:n], 0) < far:
                reach[right[:n]] = far
    return max(reach.values(), default=0)


class Words(dict):
    """Packed ids of the words met so far, as many as ``WORDS_KEPT``."""

    def __init__(self, word_ids: Callable[[bytes], Iterator[int]]):
        super().__init__()
        self.word_ids = word_ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self[word] = array("I", self.word_ids(word.encode())).tobytes()
        return ids


class Transducer:
    """One tokenizer: texts to packed token ids, and ids to text."""

    def __init__(self, path: str, match_special: bool = True):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        spelled = {token: bytes(letters[c] for c in token) for token in ids}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes = defaultdict(bytes, {ids[t]: b for t, b in spelled.items()} | {i: t.encode() for t, i in special.items()})
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.rank = {ids[a] << 32 | ids[b]: i for i, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.lookahead = lookahead([(spelled[a], spelled[b]) for a, b in merges])
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()} if match_special else {}
        self.special_split = re.compile("|".join(map(re.escape, self.special)).join("()")) if self.special else None
        self.words = Words(self.word_ids)

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to a word: always the first in the list, leftmost where it fits."""
        tokens = [self.byte_ids[b] for b in data]
        rank = self.rank.get
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in zip(tokens, tokens[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            i = ranks.index(lowest)
            token = tokens[i] = self.merged[lowest]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(tokens[i - 1] << 32 | token, NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(token << 32 | tokens[i + 1], NO_MERGE)
        return tokens

    def word_ids(self, word: bytes) -> Iterator[int]:
        """Token ids of one word.  Of a long one, a window is read at a time and its final tokens leave."""
        start, window = 0, 4 * self.lookahead
        while start + window < len(word):
            end = start + window - self.lookahead
            for token in self.merge(word[start : start + window]):
                if start + len(self.token_bytes[token]) > end:
                    break
                yield token
                start += len(self.token_bytes[token])
        yield from self.merge(word[start:])

    def encode(self, text: str) -> Iterator[bytes]:
        """Packed ids of each piece of a text, in order.  Words met before come from a bounded memory."""
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            start = 0
            while start < len(part):
                border = BORDER.search(part, start + PIECE_CHARS)
                end = border.start() if border else len(part)
                yield b"".join(map(self.words.__getitem__, WORD.findall(part, start, end)))
                start = end

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of a sequence of ids, piece by piece.

        A character may be spread over tokens, so up to three bytes wait for the
        next piece.  Bytes that form no character give U+FFFD; unknown ids give nothing.
        """
        waiting = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), PIECE_CHARS):
            yield waiting.decode(b"".join(map(self.token_bytes.__getitem__, ids[start : start + PIECE_CHARS].tolist())))
        yield waiting.decode(b"", final=True)


@cache
def transducer(path: str, match_special: bool = True) -> Transducer:
    return Transducer(path, match_special)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", match_special: bool = True) -> DataFrame:
    """Token ids of every whole text: ``(id, n_tokens, ids)``, one row per input row.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer`` is the
    path of a tokenizer file, which every executor must be able to read.  The
    spelling of a special token in a text gives that token unless
    ``match_special`` is off.

    Null and empty texts have no tokens.  Null or repeated ids and repeated rows
    keep their own rows, an empty table gives an empty one, and other columns are
    ignored.  Letters newer than the Unicode tables of the library that made the
    file may be split otherwise than there.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def each(batch: pa.RecordBatch) -> list:
        one = transducer(tokenizer, match_special)
        ids = [b"".join(one.encode(t or "")) for t in batch.column("text").to_pylist()]
        return [batch.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

    encoded = map_batches(texts, each, shape(texts, "id", n_tokens="long", ids="binary"))
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that the ``ids`` of a row stand for; null ids stand for an empty text."""
    others = encoded.columns

    def each(batch: pa.RecordBatch) -> list:
        one = transducer(tokenizer)
        texts = ["".join(one.decode(np.frombuffer(ids or b"", "<u4"))) for ids in batch.column("ids").to_pylist()]
        return [*(batch.column(c) for c in others), pa.array(texts, pa.string())]

    return map_batches(encoded, each, shape(encoded, *others, decoded="string"))
