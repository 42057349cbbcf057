"""Corpus operators against brute-force versions, on small rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from linkloom.llm import byte_bpe, embedding_links, exact_dedup, language_id, licenses, mixing
from linkloom.llm import repeated_bytes, sentence_spans, simhash, toxicity
from linkloom.llm.common import components, stored
from linkloom.llm.deep_shallow import deep_shallow_sort, shared_prefix

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(1, 9))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


SHARED, LONG = prose(60), prose(9000)
ODD = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, "One", "b"),
    (5, f"{prose(30)}. {SHARED}. {prose(20)}", "a"),
    (6, f"{prose(10)}. {SHARED}. {prose(40)}", None),
    (7, LONG, "b"),
    (8, LONG.replace(" ", "\n", 5) + " ", "a"),
    (9, "ab " * 400, "b"),
    (10, prose(80), "c"),
]


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def linked(items, near):
    """Smallest item reachable from each by links."""
    low = {i: i for i in items}
    for _ in items:
        for a in items:
            for b in items:
                if near(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_vectors_link_as_when_all_are_compared(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    vectors = [base[i % 12] + rng.normal(scale=0.09, size=16) for i in range(70)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(70, vectors[3].tolist(), 1), (71, None, 1), (72, [0.0] * 16, 1)]
    rows += [(73, [float("nan")] * 16, 1), (74, [None] * 16, 1), (75, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    found = by_id(embedding_links.near_duplicate_vectors(table, tile_rows=20), "vec_id")
    usable = {i: np.array(v) for i, v, _ in rows[:71]}
    near = lambda a, b: a != b and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.95
    low = linked(list(usable), near) | {i: i for i in range(71, 76)}
    assert {i: r.component_id for i, r in found.items()} == low
    assert {i: found[i].n_links for i in usable} == {a: sum(near(a, b) for b in usable) for a in usable}


def test_ids_equal_those_of_whole_texts_and_decode_to_them(docs):
    ranks = byte_bpe.default_ranks()
    texts = [*ODD, (11, "x" * 3000 + " y  \n z 's 12 " * 90, None)]
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs(texts), ranks, chunk_chars=500, overlap_chars=60), ranks))
    for doc_id, text, _ in texts:
        expected = np.array(byte_bpe.encoding(ranks).encode_ordinary(text or ""), "<u4")
        assert bytes(found[doc_id].ids) == expected.tobytes(), doc_id
        assert bytes(found[doc_id].decoded) == (text or "").encode()


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (3, 2)])
def test_copies_are_grouped_even_if_fingerprints_collide(docs, moduli):
    texts = [*ODD, *((20 + i, f"{i % 4}{i % 2}", "a") for i in range(9))]
    found = by_id(exact_dedup.exact_duplicates(docs(texts), moduli=moduli, chunk_chars=700))
    groups = defaultdict(list)
    for doc_id, text, _ in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    for group in groups.values():
        for _, doc_id in group:
            assert (found[doc_id].keep_id, found[doc_id].group_size) == (min(group)[1], len(group))


def test_fingerprints_and_their_links(docs):
    found = by_id(simhash.near_duplicates(docs(ODD)))
    prints = {}
    for doc_id, text, _ in ODD:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    low = linked(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == low


def test_fingerprints_one_bit_apart_stay_linked(spark):
    prints = spark.createDataFrame([(2,), (5,), (6,), (7,)], "fingerprint long")
    assert {r.node: r.component for r in components(simhash.close_pairs(prints, 1)).collect()} == {5: 2, 6: 2, 7: 2}


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_bytes_go_as_when_every_window_is_looked_up(docs, crowd):
    found = by_id(repeated_bytes.remove_repeated_bytes(docs(ODD), length=50, gram=16, crowd=crowd))
    texts, starts = {i: (t or "").encode() for i, t, _ in ODD}, defaultdict(int)
    for data in texts.values():
        for i in range(len(data) - 49):
            starts[data[i : i + 50]] += 1
    for doc_id, data in texts.items():
        gone = {k for i in range(len(data) - 49) if starts[data[i : i + 50]] > 1 for k in range(i, i + 50)}
        assert bytes(found[doc_id].kept) == bytes(b for k, b in enumerate(data) if k not in gone), doc_id


def test_deep_shallow_order():
    strings = [(prose(2) * 9)[: RANDOM.randint(0, 90)].encode() for _ in range(200)] * 2
    order, common = deep_shallow_sort(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert common[1:] == [shared_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]


def test_later_documents_lose_shared_passages(docs):
    found = by_id(sentence_spans.remove_repeated_passages(docs(ODD)))
    assert SHARED in found[5].kept_text and SHARED not in found[6].kept_text
    assert found[10].n_removed == found[1].n_removed == 0 and found[10].kept_text == ODD[9][1]


def test_short_last_sentence_of_a_passage_goes_too(docs):
    passage = f"{prose(10)}. {prose(10)}. {prose(3)}."
    rows = [(1, f"{passage} {prose(25)}.", None), (2, f"{prose(12)}. {passage} {prose(9)}.", None), (3, passage, None)]
    found = by_id(sentence_spans.remove_repeated_passages(docs(rows)))
    assert found[1].kept_text == rows[0][1] and found[3].kept_text == ""
    assert found[2].kept_text == rows[1][1].replace(f"{passage} ", "")


def test_passages_without_punctuation_are_found_at_any_offset():
    def hashes(text):
        parts = sentence_spans.sentences(text)
        assert "".join(text[a:b] for a, b, _ in parts) == text
        return {run for _, _, run in sentence_spans.runs(parts, 2, 20)}

    for passage in [prose(70) for _ in range(200)] + [f"{word} " * 70 for word in WORDS[:20]]:
        one, other = (f"{prose(RANDOM.randint(0, 40))} {passage} {prose(RANDOM.randint(0, 40))}" for _ in range(2))
        assert hashes(one) & hashes(other), passage


def test_chinese_and_japanese_passages_go(docs):
    chinese, japanese = "今天早上我們去了市場，買了很多水果。晚上大家一起做飯。", "昨日は友達と海へ行きました。とても「楽しい」一日でした。"
    rows = [(1, f"天氣很好。{chinese}", None), (2, f"他說了一句話。{chinese}我們回家了。", None)]
    rows += [(3, japanese, None), (4, f"こんにちは。{japanese}", None)]
    found = by_id(sentence_spans.remove_repeated_passages(docs(rows)))
    assert [found[i].kept_text for i in range(1, 5)] == [rows[0][1], "他說了一句話。我們回家了。", japanese, "こんにちは。"]


def test_mix_meets_its_targets(docs):
    rows = [(i, prose(RANDOM.randint(0, 40)), RANDOM.choice(["s1", "s2", "t", None])) for i in range(300)]
    found = by_id(mixing.mix_sources(docs(rows)))
    taken, targets = defaultdict(int), {}
    for doc_id, text, source in rows:
        row = found[doc_id]
        assert row.size == len(text.split()) and row.taken <= 2 * row.size
        taken[source] += row.taken
        targets[source] = row.target
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in found.values()))


def test_languages_and_insults_are_learned(spark, docs):
    english, german = "the thing that they thought there", "ich möchte nicht über straßen gehen"
    rows = [(i, " ".join(RANDOM.choices((english if i % 2 else german).split(), k=20)), "en" if i % 2 else "de") for i in range(80)]
    model = language_id.learn_languages(docs(rows), lang_col="source")
    assert [model.predict(t)[0] for t in (english, german, "12 !", "", None)] == ["en", "de", "und", "und", "und"]
    # Made-up insult.
    labelled = [(i, f"{prose(15)} {'blorp' if i % 4 == 0 else 'table'} {prose(15)}", None) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    grammar = toxicity.learn_toxicity(docs(labelled), labels)
    assert grammar.score("You are a blorp") > 0.5 > max(map(grammar.score, ("You are not a blorp", "A table", "", None)))


def test_rare_languages_are_learned_from_large_tables(docs):
    rows = [(i, " ".join(RANDOM.choices("the thing that they thought there".split(), k=20)), "en") for i in range(3000)]
    rows += [(3000 + i, " ".join(RANDOM.choices("ми йдемо додому через великий ліс".split(), k=20)), "uk") for i in range(5)]
    model = language_id.learn_languages(docs(rows), lang_col="source", most_documents=40)
    assert [model.predict(t)[0] for t in ("they thought", "великий ліс")] == ["en", "uk"]


def test_languages_of_copied_texts_are_learned(docs):
    texts = {"en": ["the thing that they thought there", "they thought that"], "de": ["ich möchte nicht über straßen gehen"]}
    rows = [(i, RANDOM.choice(texts[lang]) + " " + lang * 3, lang) for i, lang in enumerate(["en", "de"] * 300)]
    model = language_id.learn_languages(docs([*rows, *((1000 + i, f"{texts['en'][0]} {i}", "en") for i in range(3))]), lang_col="source", most_documents=40)
    assert "en" in model.languages and model.predict("the thought that they")[0] == "en"


def test_without_labels_no_language_is_known(docs):
    model = language_id.learn_languages(docs([(1, "some text", None), (2, None, "en")]), lang_col="source")
    assert model.languages == () and model.predict("some text") == ("und", 0.0)


def test_a_filter_holds_more_than_64_languages():
    words = [chr(0x4E00 + i) * 3 for i in range(130)]
    model = language_id.LanguageFilter.build(tuple(map(str, range(130))), [language_id.grams(w) for w in words])
    assert [model.predict(w)[0] for w in words] == list(map(str, range(130)))


def test_pipeline_keeps_rows_without_an_id_and_one_of_repeated_rows(spark):
    texts = [prose(60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[3]), (8, texts[4]), (None, texts[5]), (9, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""))
        seen[name] = Counter(r.doc_id for r in docs.collect())
    assert seen["exact deduplication"] == seen["near deduplication"] == {None: 2, 7: 1, 8: 2, 9: 1}
    assert seen["source mixing"] == seen["token ids"] and seen["source mixing"].total() == 9


def test_pipeline_takes_clashing_columns_and_empty_tables(spark):
    rows = [(i, f"{prose(50)} number {i}", "en", "s", "k", 3, "x") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, copies int, id string")
    for table in (docs, docs.where("doc_id < 0")):
        seen = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            seen = stored(stage(spark, seen, ""))
            assert set(docs.columns) <= set(seen.columns) and seen.where("key <> 'k' or copies <> 3").isEmpty()
        encoded = corpus_pipeline.STAGES[-1][1](spark, seen, "")
        assert encoded.count() == seen.count() and seen.isEmpty() == table.isEmpty()


def test_very_long_white_space_is_encoded(docs):
    ranks = byte_bpe.default_ranks()
    run = " " * 1_000_000
    rows = [(1, f"one{run}two\n", None), (2, f"{run}\n", None), (3, f"a{run}\n", None)]
    for row in byte_bpe.decode(byte_bpe.encode(docs(rows), ranks), ranks).collect():
        assert bytes(row.decoded).decode() == rows[row.doc_id - 1][1]
    short = f"one{run[:150_000]} two{run[:150_000]}"
    assert byte_bpe.text_ids(short, ranks) == np.array(byte_bpe.encoding(ranks).encode_ordinary(short), "<u4").tobytes()


def test_license_texts_and_lines(spark, docs):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").first().text.replace("<year> <copyright holders>", "1999 Somebody").upper()
    rows = [(1, mit, None), (2, "Some text.\nreleased under the MIT licence\nMore.", None), (3, "Plain", None), (4, None, None)]
    rows += [(5, "Last words.\nThis work is licensed under CC BY 4.0. ", None), (None, "All rights reserved.", None)]
    found = by_id(licenses.find_licenses(docs(rows), known))
    assert [(found[i].whole_text, found[i].licenses) for i in range(1, 5)] == [(True, ["MIT"]), (False, ["MIT"]), (False, []), (False, [])]
    assert found[5].licenses == ["CC-BY-4.0"] and found[None].licenses == []
    assert licenses.find_licenses(docs(rows).where("doc_id > 9"), known).count() == 0


def test_empty_tables_give_empty_results(spark, docs):
    none = docs(ODD).where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        embedding_links.near_duplicate_vectors(vectors),
        byte_bpe.encode(none, byte_bpe.default_ranks()),
        exact_dedup.exact_duplicates(none),
        simhash.near_duplicates(none),
        repeated_bytes.remove_repeated_bytes(none),
        sentence_spans.remove_repeated_passages(none),
        mixing.mix_sources(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
