"""Token ids and alignments against the tokenizers' own libraries, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkloom.llm import streaming_bpe, token_alignment
from linkloom.llm.common import stored

RANDOM = random.Random(7)
BITS = ["a", "aa", "e", "th", "ing", "er", " ", "  ", "\n", "\t", "1", "23", "'s", "'re", "'", "é", "今", "=", "==", "😀", "ſ", "\x00", "<|endoftext|>", "<|end"]
TEXTS = [None, "", " ", "word", "It's  here \n\n now ", "a<|endoftext|>b", "<|endoftext|>", "ab▁c", "x" * 5000, " " * 5000 + "y", "今日" * 900]
TEXTS += ["".join(RANDOM.choices(BITS, k=RANDOM.randint(1, 80))) for _ in range(150)]
TEXTS += ["".join(RANDOM.choices("aethr", k=4000)), TEXTS[-1]]


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(streaming_bpe.default_tokenizer())


@pytest.fixture()
def texts(docs):
    return docs([(i, text, None) for i, text in enumerate(TEXTS)])


def test_streamed_ids_equal_the_librarys_and_decode_alike(byte_level, texts):
    path = streaming_bpe.default_tokenizer()
    for row in streaming_bpe.decode(streaming_bpe.encode(texts, path), path).collect():
        ids = byte_level.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids), row.doc_id
        assert row.decoded == byte_level.decode(ids, skip_special_tokens=False)


def test_characters_cut_between_ids_decode_as_in_the_library(byte_level):
    one = streaming_bpe.transducer(streaming_bpe.default_tokenizer())
    for size in [0, 1, 5, 40_000]:
        ids = np.array(RANDOM.choices(range(50_257), k=size), "<u4")
        assert "".join(one.decode(ids)) == byte_level.decode(ids.tolist(), skip_special_tokens=False)


def test_lookahead_is_the_longest_chain_of_merges():
    # "bc" may be taken apart by "ab", which needs one byte; then "x"+"ab" takes in one more.
    assert streaming_bpe.lookahead([]) == 0
    assert streaming_bpe.lookahead([(b"b", b"c")]) == 1
    assert streaming_bpe.lookahead([(b"b", b"c"), (b"a", b"b"), (b"xy", b"ab")]) == 4


def test_final_tokens_stay_whatever_follows():
    one = streaming_bpe.transducer(streaming_bpe.default_tokenizer())
    for letters in ["aethr", "=-", "a", "abcdefghinorst"]:
        for _ in range(20):
            known, more = (bytes("".join(RANDOM.choices(letters, k=k)), "ascii") for k in (700, 50))
            final, size = [], 0
            for token in one.merge(known):
                size += len(one.token_bytes[token])
                if size <= len(known) - one.lookahead:
                    final.append(token)
            assert final and one.merge(known + more)[: len(final)] == final


def test_gallop_finds_all_shared_values():
    for n, m in [(0, 0), (0, 5), (3, 5000), (4000, 4100), (5000, 1)]:
        x, y = (np.unique(RANDOM.choices(range(1, 9000), k=k) if k else np.zeros(0, np.int64)) for k in (n, m))
        i, j = token_alignment.gallop(x, y)
        assert x[i].tolist() == y[j].tolist() == sorted({*x.tolist()} & {*y.tolist()})


def test_alignment_equals_a_plain_walk_over_both_tokenizations(byte_level, texts):
    paths = streaming_bpe.default_tokenizer(), token_alignment.default_pieces()
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = streaming_bpe.byte_letters()
    byte_level.encode_special_tokens = True

    def piece_bytes(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    expected, counts = {}, Counter()
    for doc_id, text in enumerate(TEXTS):
        a = [(i, len([letters[c] for c in byte_level.id_to_token(i)])) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, len(piece_bytes(i))) for i in pieces.encode(text or "")]
        groups, links, x, y = [], [], [], []
        if text and "▁" not in text:
            n_a, n_b, left, right = len(a), len(b), 0, 0
            while a or b:
                if left <= right:
                    x.append(a[0][0])
                    left += a.pop(0)[1]
                else:
                    y.append(b[0][0])
                    right += b.pop(0)[1]
                if left == right:
                    groups.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
                    links.append((x[-1], y[-1]))
                    x, y = [], []
            expected[doc_id] = n_a, n_b, ";".join(groups), links
        else:
            expected[doc_id] = 0, 0, "", []
        counts.update(links)
    byte_level.encode_special_tokens = False
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in token_alignment.rate_links(stored(token_alignment.align_tokens(texts, *paths)), *paths).collect():
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, len(links)), row.doc_id
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_empty_tables_repeated_and_missing_ids(spark, docs):
    path, pieces = streaming_bpe.default_tokenizer(), token_alignment.default_pieces()
    none = docs([(1, "a", None)]).where("doc_id > 1")
    assert streaming_bpe.decode(streaming_bpe.encode(none, path), path).count() == 0
    assert token_alignment.rate_links(token_alignment.align_tokens(none, path, pieces), path, pieces).count() == 0
    rows = docs([(None, "two words", None), (3, "one", None), (3, "one", None), (3, "two words", None)])
    for found in (streaming_bpe.encode(rows, path).select("doc_id", "n_tokens"), token_alignment.align_tokens(rows, path, pieces).select("doc_id", "n_a")):
        assert sorted(map(tuple, found.collect()), key=repr) == [(3, 1), (3, 1), (3, 2), (None, 2)]
