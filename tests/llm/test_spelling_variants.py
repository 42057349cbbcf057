"""Spelling variants against a comparison of every two words, on words made up for the test."""

import random

from linkloom.llm.spelling_variants import count_words, spelling_variants, usual_forms

RANDOM = random.Random(3)


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1 :] or a[start + 1 :] == b[start + 1 :])


def edited(word):
    i = RANDOM.randrange(len(word))
    return word[:i] + RANDOM.choice(["", "é", "a", word[i] * 2, "ab"]) + word[i + 1 :]


def test_forms_equal_those_of_comparing_every_two_words(spark):
    counts = {"".join(RANDOM.choices("abeé÷", k=RANDOM.randint(1, 9))): 5 ** RANDOM.randint(0, 6) for _ in range(150)}
    for word in list(counts):
        for _ in range(3):
            word = edited(word) or "a"
            counts.setdefault(word, RANDOM.choice([1, 5, 24, 25, 26, 125, 3000]))
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    found = {r.word: r for r in usual_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found.keys() == counts.keys() and len(form) > 50
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        assert tuple(found[word]) == (word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))), word


def test_words_are_counted_over_whole_texts(docs):
    long = "Straßen, " * 40_000
    rows = [(1, None, None), (2, "", None), (3, long, None), (3, "STRAßEN strasse5Strasse ÉCOLES écoles", "a"), (None, "école×s", None)]
    found = {r.word: r.n for r in count_words(docs(rows), least_count=1).collect()}
    assert found == {"straßen": 40_001, "strasse": 2, "Écoles": 1, "écoles": 1, "école×s": 1}


def test_few_or_no_words(docs):
    assert spelling_variants(docs([(1, None, None)])).count() == 0
    assert spelling_variants(docs([(1, "a", None)]).where("doc_id > 1")).count() == 0
    lone = spelling_variants(docs([(1, "harbour " * 5, None)])).collect()
    assert [tuple(r) for r in lone] == [("harbour", None, "harbour", 5, 0, None)]
