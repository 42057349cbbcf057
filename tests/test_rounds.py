"""Linking, rounds and recovery over the small tables; pages and export on rows built here."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkloom import jobs
from linkloom.plans import rounds
from linkloom.sources import pages as P

UTC = dt.timezone.utc
TS = dt.datetime(2026, 7, 1, tzinfo=UTC)


def test_cascade_one_decision_per_pending(spark, small):
    pending = jobs.pending_records(spark, small)
    cascade = jobs.link_cascade(spark, small)
    assert cascade.count() == pending.count() == cascade.select("record_id").distinct().count()
    exact = {r.record_id for r in jobs.link_exact(spark, small).collect()}
    methods = {r.record_id: r.match_method for r in cascade.collect()}
    assert all(methods[k] == "exact_id" for k in exact)
    fuzzy = cascade.where(F.col("match_method") == "fuzzy_title")
    assert fuzzy.where(F.col("confidence") < 0.85).count() == 0


def test_review_band_adds_only_review_rows(spark, small):
    review = jobs.fuzzy_review_band(spark, small)
    assert review.where(F.col("confidence") >= 0.85).count() == 0
    assert review.where(F.col("confidence") < 0.70).count() == 0


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page bigint, status_code int, fetched_at timestamp, body string")


def _body(items, has_next=True):
    return json.dumps({"pagination": {"has_next_page": has_next}, "data": items})


def test_resume_pages_stops(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    it = [{"mal_id": 1, "title": "a"}]
    rows = [
        (1, 200, t, _body(it)), (2, 200, t, _body(it)), (3, 500, t, None), (3, 200, t, _body([])),
        (4, 200, t, _body(it)),
    ]
    got = [r.page for r in P.resume_pages(_pages(spark, rows), 0, None).orderBy("page").collect()]
    assert got == [1, 2]
    rows2 = [(1, 200, t, _body(it)), (2, 200, t, _body(it, has_next=False)), (3, 200, t, _body(it))]
    assert [r.page for r in P.resume_pages(_pages(spark, rows2), 0, None).orderBy("page").collect()] == [1, 2]
    assert [r.page for r in P.resume_pages(_pages(spark, rows2), 0, 1).collect()] == [1]
    assert P.resume_pages(_pages(spark, rows2), 0, 0).count() == 0


def test_api_items_keep_json_types(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    items = [
        {"mal_id": 5, "title": " Unknown ", "score": "8.1", "episodes": 12.7, "studios": [{"name": "S"}, {}]},
        {"mal_id": "6", "title": "no key"},
        {"mal_id": 7, "title": 3, "score": "?", "rank": "12"},
    ]
    rows = {r.record_id: r for r in P.harmonise_api_items(_pages(spark, [(1, 200, t, _body(items))])).collect()}
    assert set(rows) == {5, 7}
    assert rows[5].title == " Unknown " and rows[5].score == 8.1 and rows[5].episodes == 12
    assert rows[5].studios == ["S", ""] and rows[5].genres == []
    assert rows[7].title is None and rows[7].score is None and rows[7].rank == 12


def test_jsonl_export_keeps_nulls_and_order(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="export-", dir="/tmp"), "x")
    lines = [r.line for r in jobs.jsonl_export(spark, small, output=out).collect()]
    parsed = [json.loads(x) for x in lines]
    assert all(set(p) == {"record", "entity", "match"} for p in parsed)
    assert any(p["entity"] is None for p in parsed)
    keys = [p["record"]["record_id"] for p in parsed]
    assert keys == sorted(keys)
    assert len(parsed) == jobs.enrich_links(spark, small).count()


def test_report_on_empty_tables(spark):
    from linkloom.operators.report import linkage_report

    t = spark.createDataFrame([], "record_id bigint")
    i = spark.createDataFrame([], "record_id bigint")
    d = spark.createDataFrame([], "record_id bigint, status string, confidence double")
    row = linkage_report(t, i, d).first()
    assert row.total_records == 0 and row.match_rate is None and row.band_none == 0
