"""Similarity join: lossless against comparing every pair; MinHash returns a subset."""

import random

from pyspark.sql import functions as F

from linkloom.functions.similarity import close_pairs, closest_labels, lcs_length
from linkloom.operators import similarity as S


def made_up_names(seed, n, words):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        base = " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 4)))
        if rnd.random() < 0.4:
            pos = rnd.randrange(len(base))
            base = base[:pos] + rnd.choice("aex青 ") + base[pos + 1:]
        out.append(base)
    return out


WORDS = ["silver", "harbor", "paper", "lantern", "echo", "zero", "青い", "灯台", "物語", "ii", "movie", "a"]


def brute(records, pool, t_num=17, t_den=20):
    out = set()
    for rid, *names in records:
        for eid, *labels in pool:
            for i, n in enumerate(names):
                for j, lab in enumerate(labels):
                    if not n or not n.strip() or not lab or not lab.strip():
                        continue
                    a = " ".join(sorted(n.lower().split()))
                    b = " ".join(sorted(lab.lower().split()))
                    L = lcs_length(a, b)
                    if 2 * L * t_den >= t_num * (len(a) + len(b)):
                        out.add((rid, i + 1, eid, j + 1))
    return out


def test_exact_equals_brute_force_and_minhash_is_subset(spark):
    rn = made_up_names(1, 120, WORDS)
    en = made_up_names(2, 60, WORDS)
    records = [(i, rn[i], rn[(i * 7) % 120] if i % 3 else None, "  " if i % 5 == 0 else rn[(i * 11) % 120]) for i in range(120)]
    pool = [(f"Q{i}", en[i], en[(i * 3) % 60] if i % 2 else "") for i in range(60)]
    rdf = spark.createDataFrame(records, "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame(pool, "entity_id string, label_en string, label_ja string")
    truth = brute(records, pool)
    got = {tuple(r) for r in S.similarity_join(rdf, pdf).select("record_id", "record_slot", "entity_id", "entity_slot").collect()}
    assert got == truth
    mh = S.similarity_join(rdf, pdf, mode="minhash")
    got_mh = {tuple(r) for r in mh.select("record_id", "record_slot", "entity_id", "entity_slot").collect()}
    assert got_mh <= truth
    assert mh.where(F.col("score") < 0.85).count() == 0


def test_lower_threshold_still_lossless(spark):
    rn = made_up_names(3, 60, WORDS)
    en = made_up_names(4, 40, WORDS)
    records = [(i, rn[i], None, None) for i in range(60)]
    pool = [(f"Q{i}", en[i], "") for i in range(40)]
    rdf = spark.createDataFrame(records, "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame(pool, "entity_id string, label_en string, label_ja string")
    got = {tuple(r) for r in S.similarity_join(rdf, pdf, 0.7).select("record_id", "record_slot", "entity_id", "entity_slot").collect()}
    assert got == brute(records, pool, 7, 10)


def test_best_candidate_tie_goes_to_smallest_entity(spark):
    rdf = spark.createDataFrame([(1, "Paper Lantern", None, None), (2, "zzz", None, None)],
                                "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame([("Q9", "paper lantern", ""), ("Q10", "Lantern Paper", ""), ("Q5", "qqq", "")],
                                "entity_id string, label_en string, label_ja string")
    best = {r.record_id: (r.entity_id, r.score) for r in S.best_candidate(rdf, pdf).collect()}
    assert best == {1: ("Q10", 1.0)}


def test_low_thresholds_lossless_by_prefix_filtering(spark):
    rn = made_up_names(5, 50, WORDS)
    en = made_up_names(6, 30, WORDS)
    records = [(i, rn[i], None, None) for i in range(50)]
    pool = [(f"Q{i}", en[i], "") for i in range(30)]
    rdf = spark.createDataFrame(records, "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame(pool, "entity_id string, label_en string, label_ja string")
    for t, num, den in ((0.5, 1, 2), (0.3, 3, 10)):
        got = {tuple(r) for r in S.similarity_join(rdf, pdf, t).select("record_id", "record_slot", "entity_id", "entity_slot").collect()}
        assert got == brute(records, pool, num, den)


def test_character_tokens_number_repeats_by_code_point(spark):
    # Made-up keys: a repeated letter and a character outside the basic plane.
    keys = spark.createDataFrame([("abaa", 4), ("x\U0001F600x", 3)], "rkey string, la int")
    got = sorted(tuple(r) for r in S._char_tokens(keys, "rkey", "la").select("rkey", "ch", "occ").collect())
    assert got == [("abaa", "a", 1), ("abaa", "a", 2), ("abaa", "a", 3), ("abaa", "b", 1),
                   ("x\U0001F600x", "x", 1), ("x\U0001F600x", "x", 2), ("x\U0001F600x", "\U0001F600", 1)]


def brute_best(records, pool):
    out = {}
    for rid, *names in records:
        best = None
        for eid, *labels in sorted(pool):
            for n in names:
                for lab in labels:
                    if not n or not n.strip() or not lab or not lab.strip():
                        continue
                    a = " ".join(sorted(n.lower().split()))
                    b = " ".join(sorted(lab.lower().split()))
                    s = 2.0 * lcs_length(a, b) / (len(a) + len(b))
                    if s > 0 and (best is None or s > best[1] or (s == best[1] and eid < best[0])):
                        best = (eid, s)
        if best:
            out[rid] = best
    return out


def test_best_candidate_equals_brute_force_over_all_levels(spark):
    rn = made_up_names(7, 80, WORDS)
    en = made_up_names(8, 40, WORDS)
    # Odd rows: names sharing no character with any label, blank names, an emoji.
    rn[3], rn[4], rn[5] = "qqq", "   ", "zero \U0001F600"
    records = [(i, rn[i], rn[(i * 5) % 80] if i % 4 == 0 else None, None) for i in range(80)]
    pool = [(f"Q{i:02d}", en[i], en[(i * 3) % 40] if i % 2 else "") for i in range(40)]
    rdf = spark.createDataFrame(records, "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame(pool, "entity_id string, label_en string, label_ja string")
    got = {r.record_id: (r.entity_id, r.score) for r in S.best_candidate(rdf, pdf).collect()}
    assert got == brute_best(records, pool)


def test_minhash_recall_counts_the_lossless_pairs(spark):
    rn = made_up_names(9, 100, WORDS)
    en = made_up_names(10, 50, WORDS)
    records = [(i, rn[i], None, None) for i in range(100)]
    pool = [(f"Q{i}", en[i], "") for i in range(50)]
    rdf = spark.createDataFrame(records, "record_id bigint, title string, title_english string, title_japanese string")
    pdf = spark.createDataFrame(pool, "entity_id string, label_en string, label_ja string")
    truth = set()
    for _, n, *_ in records:
        for _, lab, _ in pool:
            a = " ".join(sorted(n.lower().split()))
            b = " ".join(sorted(lab.lower().split()))
            if a and b and 2 * lcs_length(a, b) * 20 >= 17 * (len(a) + len(b)):
                truth.add((a, b))
    rows = S.minhash_recall(rdf, pdf).collect()
    assert sum(r.exact_pairs for r in rows) == len(truth)
    for r in rows:
        assert 0 <= r.minhash_pairs <= r.exact_pairs
        assert r.recall == r.minhash_pairs / r.exact_pairs
        assert r.max_length == 2 * r.min_length - 1
        # Keys under ten code points take the exact path inside the MinHash join.
        if r.max_length < 10:
            assert r.minhash_pairs == r.exact_pairs


def test_pieces_find_long_and_short_pairs_and_few_others(spark):
    # Made-up keys of 4 to 90 letters, each with an altered copy.
    rnd = random.Random(11)
    left = ["".join(rnd.choice("abcdefghijkl ") for _ in range(rnd.choice([4, 9, 12, 19, 26, 44, 52, 60, 90]))).strip("  ") + "x" for _ in range(250)]
    right = []
    for key in left:
        chars = list(key)
        for _ in range(rnd.randint(0, len(chars) // 6)):
            at = rnd.randrange(len(chars))
            chars[at:at + 1] = rnd.choice([[], [chars[at], "y"], ["z"]])
        right.append("".join(chars) or "x")
    truth = {(a, b) for a in left for b in right if 2 * lcs_length(a, b) * 20 >= 17 * (len(a) + len(b))}
    r = spark.createDataFrame([(a, len(a)) for a in set(left)], "rkey string, la int")
    e = spark.createDataFrame([(b, len(b)) for b in set(right)], "ekey string, lb int")
    assert {(p.rkey, p.ekey) for p in S.key_pairs_exact(r, e, 0.85).collect()} == truth
    # Candidates cost time: unlike keys must hardly ever meet.
    assert S._piece_candidates(r, e, 17, 20, ()).distinct().count() < 2 * len(truth)


def test_best_candidate_looks_at_each_label_once(spark):
    # Made-up titles: one label that 3,000 entities and 3,000 records share, and one a little different.
    rdf = spark.range(3000).selectExpr("id as record_id", "if(id % 2 = 0, 'Paper Lantern', 'Paper Lanterns') as title",
                                       "cast(null as string) as title_english", "cast(null as string) as title_japanese")
    pdf = spark.range(3000).selectExpr("concat('Q', id + 1000) as entity_id", "'paper lantern' as label_en", "'' as label_ja")
    best = S.best_candidate(rdf, pdf, 0.85).groupBy("entity_id", "lcs", "n").count().collect()
    assert sorted(tuple(b) for b in best) == [("Q1000", 13, 26, 1500), ("Q1000", 13, 27, 1500)]
    far = S.best_candidate(rdf, pdf.selectExpr("entity_id", "'pan' as label_en", "label_ja")).groupBy("entity_id", "lcs", "n").count().collect()
    assert sorted(tuple(b) for b in far) == [("Q1000", 2, 16, 1500), ("Q1000", 2, 17, 1500)]


def test_blocks_of_keys_give_the_pairs_and_the_best_of_comparing_all():
    # Made-up titles that share a long beginning, some very long, some of characters that no other title has.
    rnd = random.Random(12)
    texts = [f"2 clockwork: {''.join(rnd.choice('aeiou' if k % 2 else 'kmrst') for k in range(6))}" for _ in range(120)]
    texts += ["".join(rnd.choice("abc ") for _ in range(rnd.choice([1, 5, 63, 64, 65, 90]))) + "x" for _ in range(80)]
    rare = ["".join(chr(0x4E00 + 8 * i + k) for k in range(8)) for i in range(60)]
    keys, labels = [*texts[::2], *rare, ""], [*texts[1::2], *[t[:3] + "y" + t[4:] for t in rare], "", *texts[:20:2]]
    for num, den in ((17, 20), (7, 10), (1, 1)):
        truth = {
            (i, j): c for i, a in enumerate(keys) for j, b in enumerate(labels)
            if a and b and 2 * (c := lcs_length(a, b)) * den >= num * (len(a) + len(b))
        }
        found = [(int(i), int(j), int(c)) for batch in close_pairs(keys, labels, num, den) for i, j, c in zip(*batch)]
        assert len(found) == len(truth) and {(i, j): c for i, j, c in found} == truth
        at, common, total = closest_labels(keys, labels, num, den)
        for i, key in enumerate(keys):
            mine = [(-2 * c / (len(key) + len(labels[j])), j, c) for (k, j), c in truth.items() if k == i]
            assert (at[i] == -1) if not mine else ((at[i], common[i]) == min(mine)[1:] and total[i] == len(key) + len(labels[at[i]]))


def test_titles_with_only_a_common_beginning_are_no_minhash_candidates(spark):
    # Made-up titles: the first two differ by one letter, the third has another ending.
    first, near, other = (f"restless clockwork kingdom {end}" for end in ("abhjpquv", "abhjpquy", "火水山川空海星月"))
    rkeys = spark.createDataFrame([(first, len(first))], "rkey string, la int")
    ekeys = spark.createDataFrame([(k, len(k)) for k in (near, other)], "ekey string, lb int")
    found = S._minhash_candidates(rkeys, ekeys, 17, 20, S.MINHASH_BANDS, S.MINHASH_ROWS)
    assert {r.ekey for r in found.collect()} == {near}
    bands = [S._minhash_bands(k, *k.columns, S.MINHASH_BANDS, S.MINHASH_ROWS) for k in (rkeys, ekeys)]
    assert {r.ekey for r in bands[0].join(bands[1], ["band", "bh"]).collect()} == {near, other}


def test_pairs_are_counted_over_all_blocks_of_keys(spark, monkeypatch):
    monkeypatch.setattr(S, "CLOSE_BLOCK_KEYS", 9)
    keys, labels = ({" ".join(sorted(n.split())) for n in made_up_names(seed, 40, WORDS)} - {""} for seed in (11, 12))
    expected = {}
    for a in keys:
        for b in labels:
            if 40 * lcs_length(a, b) >= 17 * (len(a) + len(b)):
                band = min(len(a), len(b)).bit_length() - 1
                expected[band] = expected.get(band, 0) + 1
    found = S._count_pairs(
        spark.createDataFrame([(k, len(k)) for k in keys], "rkey string, la int"),
        spark.createDataFrame([(k, len(k)) for k in labels], "ekey string, lb int"), 0.85,
    )
    assert {r.band: r.exact_pairs for r in found.collect()} == expected and len(expected) > 2
