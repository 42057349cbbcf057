"""Linking and page items against plain-Python computations over the same tables."""

import json
import os
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import duckdb
import pytest

from linkloom import jobs
from linkloom.functions.similarity import lcs_length
from linkloom.operators.similarity import best_candidate

WS = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())


def key(s):
    return " ".join(sorted(t for t in s.lower().split(None) if t))


def counted(s):
    return s is not None and s.strip(WS) != ""


def load(folder):
    con = duckdb.connect()

    def q(cols, table):
        return con.execute(f"SELECT {cols} FROM read_parquet('{folder}/{table}.parquet')").fetchall()

    titles = q("record_id, title, title_english, title_japanese", "titles")
    issues = {r[0] for r in q("record_id", "title_issues")}
    decided = {r[0] for r in q("record_id", "link_decisions")}
    triples = q("subject, predicate, object, lang", "kb_triples")
    return titles, issues, decided, triples


def eid(subject):
    return subject.rsplit("/", 1)[-1]


def graph(triples):
    claims, series, claimed_any, labels = {}, set(), set(), {}
    for s, p, o, lang in triples:
        e = eid(s)
        if p == "P4086":
            claims.setdefault(o, set()).add(e)
            claimed_any.add(e)
        elif p == "P31" and eid(o) == "Q63952888":
            series.add(e)
        elif p == "rdfs:label" and lang in ("en", "ja"):
            cur = labels.setdefault(e, {})
            cur[lang] = min(cur.get(lang, o), o)
    pool = {e: (labels.get(e, {}).get("en", ""), labels.get(e, {}).get("ja", "")) for e in series - claimed_any}
    return {c: max(es) for c, es in claims.items()}, pool


def best(names, pool):
    top = None
    for e in sorted(pool):
        for lab in pool[e]:
            if not counted(lab):
                continue
            b = key(lab)
            for n in names:
                a = key(n)
                L = lcs_length(a, b)
                if L == 0:
                    continue
                score = Fraction(2 * L, len(a) + len(b))
                if top is None or score > top[1]:
                    top = (e, score)
    return top


def test_cascade_matches_python(spark, medium):
    titles, issues, decided, triples = load(medium)
    claimant, pool = graph(triples)
    expected = {}
    for rid, *names in titles:
        if rid in issues or rid in decided:
            continue
        if str(rid) in claimant:
            expected[rid] = (claimant[str(rid)], "exact_id", 1.0, "matched")
            continue
        got = best([n for n in names if counted(n)], pool)
        if got and got[1] >= Fraction(17, 20):
            exact = Decimal(got[1].numerator) / Decimal(got[1].denominator)
            conf = float(exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))
            expected[rid] = (got[0], "fuzzy_title", conf, "matched" if conf >= 0.85 else "review")
        else:
            expected[rid] = (None, "none", 0.0, "unmatched")
    got = {r.record_id: (r.entity_id, r.match_method, r.confidence, r.status) for r in jobs.link_cascade(spark, medium).collect()}
    assert got == expected


def test_best_candidate_matches_python(spark, small):
    titles, _, _, triples = load(small)
    _, pool = graph(triples)
    expected = {}
    for rid, *names in titles:
        got = best([n for n in names if counted(n)], pool)
        if got:
            expected[rid] = (got[0], float(got[1]))
    out = best_candidate(spark.read.parquet(os.path.join(small, "titles.parquet")), jobs._pool(spark, small))
    assert {r.record_id: (r.entity_id, r.score) for r in out.collect()} == expected


def test_page_items_match_python(spark, medium):
    con = duckdb.connect()
    rows = con.execute(f"SELECT page, status_code, body FROM read_parquet('{medium}/feed_pages.parquet')").fetchall()
    expected = []
    for page, status, body in rows:
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for pos, item in enumerate(doc["data"]):
            k = item.get("mal_id") if isinstance(item, dict) else None
            if isinstance(k, int) and not isinstance(k, bool):
                t = item.get("title")
                expected.append((page, pos, k, t if isinstance(t, str) else None))
    got = [(r.page, r.position, r.record_id, r.title) for r in jobs.harmonise_api_items(spark, medium).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
