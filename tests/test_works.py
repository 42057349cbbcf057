"""Works behind duplicate records, the accuracy of links by title, and links that no longer hold."""

import datetime as dt
import uuid

from linkloom import jobs
from linkloom.functions.similarity import lcs_length
from linkloom.operators import similarity
from linkloom.operators.linking import link_accuracy, recheck_links
from linkloom.operators.similarity import duplicate_records, work_groups
from linkloom.sources.tables import read_table

TS = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
LINKS = "record_id long, entity_id string, match_method string, confidence double, status string, matched_at timestamp"
TRIPLES = "subject string, predicate string, object string, lang string"


def test_chains_of_duplicates_make_one_work(spark):
    # Made-up titles: each of 1 to 6 differs from the next by one more letter; only the chain joins its ends.
    title = "abcdefghij"
    chain = [(i, "TV", 2000, title[i:] + "qrstuvwxyz"[:i]) for i in range(1, 7)]
    odd = [(10, "TV", 2001, title[1:] + "q"), (11, None, 2000, title), (12, "TV", 2000, None), (13, "TV", 2000, "Unknown"),
           (14, "TV", 2000, "ONE two"), (15, "TV", 2000, "two one"), (16, "TV", 2000, "Two  One")]
    records = spark.createDataFrame([*chain, *odd], "record_id long, type string, year long, title string")
    links = [(1, "Q9"), (6, "Q10"), (6, "Q10"), (6, None), (15, "Q1")]
    links = [(i, e, "exact_id", 1.0, "matched", TS) for i, e in links] + [(2, "Q2", "fuzzy_title", 0.8, "review", TS)]
    found = {r.record_id: tuple(r)[1:] for r in work_groups(records, spark.createDataFrame(links, LINKS)).collect()}
    assert found == {
        **{i: (1, 6, ["Q10", "Q9"]) for i in range(1, 7)}, **{i: (i, 1, []) for i in (10, 11, 12, 13)},
        **{i: (14, 3, ["Q1"]) for i in (14, 15, 16)},
    }
    assert work_groups(records.limit(0), spark.createDataFrame([], LINKS)).count() == 0


def test_works_follow_the_pairs_of_duplicates(spark, small):
    titles = read_table(spark, small, "titles").select("record_id", "type", "year", "title")
    work = {r.record_id: r.record_id for r in titles.collect()}
    pairs = [(r.record_id, r.other_id) for r in duplicate_records(titles, 0.4).collect()]
    for _ in work:
        for a, b in pairs:
            work[a] = work[b] = min(work[a], work[b])
    found = work_groups(titles, read_table(spark, small, "link_decisions"), 0.4)
    assert {r.record_id: r.work_id for r in found.collect()} == work and len(pairs) > 3


def test_accuracy_equals_that_of_comparing_all_names(spark, small):
    titles, triples = read_table(spark, small, "titles"), read_table(spark, small, "kb_triples")
    labels, series, claimed = {}, set(), {}
    for t in triples.collect():
        entity = t.subject.split("/")[-1]
        if t.predicate == "rdfs:label" and t.lang in ("en", "ja"):
            slot = labels.setdefault(entity, {})
            slot[t.lang] = min(slot.get(t.lang, t.object), t.object)
        elif t.predicate == "P4086":
            claimed.setdefault(entity, set()).add(t.object)
        elif t.predicate == "P31" and t.object.split("/")[-1] == "Q63952888":
            series.add(entity)

    def keys(names):
        return [" ".join(sorted(n.lower().split())) for n in names if n and n.strip()]

    candidates = [(e, keys(labels.get(e, {}).values())) for e in sorted(series & set(claimed))]
    best, known = {}, set()
    for r in titles.collect():
        if any(str(r.record_id) in c for c in claimed.values()):
            known.add(r.record_id)
        names = keys((r.title, r.title_english, r.title_japanese))
        scores = [(2 * lcs_length(a, b) / (len(a) + len(b)), e) for e, others in candidates for a in names for b in others]
        if scores:
            top = max(s for s, _ in scores)
            best[r.record_id] = top, min(e for s, e in scores if s == top)
    expected = []
    for p in (70, 75, 80, 85, 90, 95, 100):
        linked = [i for i, (score, _) in best.items() if score >= p / 100]
        correct = sum(str(i) in claimed[best[i][1]] for i in linked)
        expected.append((p, len(known), len(linked), correct, correct / len(linked) if linked else None, correct / len(known)))
    assert sorted(map(tuple, link_accuracy(titles, triples).collect())) == expected and expected[0][3] > 5
    assert [tuple(r)[1:] for r in link_accuracy(titles.limit(0), triples).collect()] == [(0, 0, 0, None, None)] * 7


def test_links_that_no_longer_hold(spark):
    # Made-up graph: Q1 claims record 1, and record 3 has the title of the unclaimed series Q3.
    triples = spark.createDataFrame([
        ("x/Q1", "P4086", "1", None), ("x/Q3", "P31", "x/Q63952888", None), ("x/Q3", "rdfs:label", "a title", "en"),
    ], TRIPLES)
    names = [(1, "one"), (2, "zzz"), (3, "a title"), (4, "one"), (5, "a title")]
    records = spark.createDataFrame([(i, n, None, None) for i, n in names], "record_id long, title string, title_english string, title_japanese string")
    stored = [(1, "Q1", "matched"), (1, "Q1", "matched"), (2, "Q2", "matched"), (3, "Q3", "matched"), (3, "Q2", "matched"),
              (4, "Q4", "review"), (5, "Q9", "matched")]
    links = spark.createDataFrame([(i, e, "exact_id", 1.0, s, TS) for i, e, s in stored], LINKS)
    found = {r.record_id: (r.stored_entities, r.entity_id, r.change) for r in recheck_links(records, links, triples).collect()}
    assert found == {1: (["Q1"], "Q1", "same"), 2: (["Q2"], None, "lost"), 3: (["Q2", "Q3"], "Q3", "changed"), 5: (["Q9"], "Q3", "changed")}


def test_applying_a_recheck_leaves_only_links_that_hold(spark, small):
    catalog = f"recheck-{uuid.uuid4().hex}"
    stored = read_table(spark, small, "link_decisions")
    before = jobs.recheck_links(spark, small, catalog=catalog).collect()
    applied = jobs.recheck_links(spark, small, TS, apply=True, catalog=catalog).collect()
    assert sorted(before, key=repr) == sorted(applied, key=repr)
    replaced = {r.record_id for r in applied if r.change != "same"}
    now = jobs.open_catalog(spark, small, catalog).read("link_decisions").collect()

    def kept(decisions):
        return sorted((repr(r) for r in decisions if not (r.record_id in replaced and r.matched_at != TS.replace(tzinfo=None) and r.status == "matched")))

    new = [r for r in now if r.matched_at == TS.replace(tzinfo=None)]
    assert {r.record_id for r in new} == replaced and len(new) == len(replaced) > 0
    assert kept(r for r in now if r not in new) == kept(stored.collect())
    later = jobs.recheck_links(spark, small, TS + dt.timedelta(days=1), apply=True, catalog=catalog).collect()
    assert {r.change for r in later} <= {"same"}


def test_large_years_are_compared_in_parts(spark, monkeypatch):
    # Made-up titles of one year, more than a part holds.
    monkeypatch.setattr(similarity, "WORK_PART_KEYS", 7)
    titles = [f"clockwork {a}{b}{c}" for a in "kr" for b in "aeiou" for c in ("na", "no", "shi", "Na")]
    rows = [(i, t, "TV" if i % 9 else "Movie", 1999) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "record_id bigint, title string, type string, year bigint")
    truth = {
        (i, j) for i, a, kind, _ in rows for j, b, other, _ in rows
        if i < j and kind == other and 40 * lcs_length(a.lower(), b.lower()) >= 17 * (len(a) + len(b))
    }
    found = [(r.record_id, r.other_id) for r in duplicate_records(df, 0.85).collect()]
    assert len(found) == len(truth) and set(found) == truth
