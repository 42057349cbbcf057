"""The lasting catalog: rounds that go on from earlier ones, exports, streams, relinking, changes and lineage."""

import datetime as dt
import json
import os
import shutil
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkloom import jobs
from linkloom.functions.similarity import lcs_length
from linkloom.operators.keyed import RECORD_FIELDS, record_changes
from linkloom.operators.similarity import duplicate_records
from linkloom.plans import rounds
from linkloom.sources.tables import read_table, table_path

TS = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
TABLES = ("titles", "title_issues", "link_decisions", "kb_entities", "stage_marks")


def rows(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


@pytest.fixture()
def folder(small):
    """A copy of the small tables in a new folder, so that its catalogs start afresh."""
    new = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    return shutil.copytree(small, os.path.join(new, "tables"))


def replace_table(spark, folder, name, new_rows, schema):
    """Put made-up rows in place of a table of the test's own copy."""
    other = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    for file in os.listdir(folder):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(folder, file), os.path.join(other, file))
    spark.createDataFrame(new_rows, schema).write.parquet(table_path(other, name))
    return other


def test_loading_and_linking_apart(spark, folder):
    runs = jobs.load_then_link(spark, folder).orderBy("run").collect()
    first, second, third, fourth, fifth = runs
    assert first.fetched > 0 and third.fetched > 0 and fourth.fetched == second.fetched == fifth.fetched == 0
    decided = [r.total_matched + r.total_unmatched + r.total_review for r in runs]
    assert decided[0] == read_table(spark, folder, "link_decisions").count()
    assert decided[2] == decided[1] > decided[0] and decided[4] >= decided[3] == decided[2]
    assert decided[1] - decided[0] == second.exact_matched + second.fuzzy_matched + second.unmatched
    # Another session finds the same catalog, with nothing left to link.
    later = spark.newSession()
    store = jobs.open_catalog(later, folder, "load_then_link")
    assert rows(jobs.load_then_link(later, folder)) == rows(spark.createDataFrame(runs)) and store.last_round() == 5
    assert rounds.incremental_linkage(store, run_ts=TS + dt.timedelta(days=1)) == rounds.ZERO


def test_capped_rounds_move_the_cursor_on(spark, folder):
    loaded = []
    for k in range(2):
        jobs.csv_ingest_round(spark, folder, TS + dt.timedelta(seconds=k), max_items=50, catalog="shared")
        loaded += jobs.open_catalog(spark, folder, "shared").read("round_csv_taken").select("source_file", "line_no").collect()
    expected = jobs.resume_files(spark, folder).orderBy("source_file", "line_no").select("source_file", "line_no").limit(100).collect()
    assert sorted(loaded) == expected
    before = rows(jobs.csv_ingest_round(spark, folder, TS, max_items=50, catalog="shared"), "record_id", "fetched_at")
    assert max(r[1] for r in before).second == TS.second and jobs.open_catalog(spark, folder, "shared").last_round() == 2


def test_export_shows_the_round_also_on_replay(spark, folder):
    output = os.path.join(tempfile.mkdtemp(prefix="export-", dir="/tmp"), "links")
    first = rows(jobs.run_and_export(spark, folder, output=output))
    store = jobs.open_catalog(spark, folder, "run_and_export")
    keys = {r.record_id for r in store.read("titles").select("record_id").collect()}
    assert len(first) == sum(r.record_id in keys for r in store.read("link_decisions").select("record_id").collect())
    rounds.incremental_linkage(store, "pages", TS + dt.timedelta(days=3), max_pages=None)
    assert rows(jobs.run_and_export(spark, folder, output=output)) == first
    lines = [json.loads(r.value) for r in spark.read.text(output).collect()]
    assert [x["record"]["record_id"] for x in lines] == sorted(x["record"]["record_id"] for x in lines)
    assert {r.match.status for r in jobs.run_and_export(spark, folder, status="review").collect()} <= {"review"}


def test_quality_round_keeps_ids_and_respects_its_scope(spark, folder):
    titles = read_table(spark, folder, "titles")
    scope = titles.where("record_id % 2 = 0")
    every, some = jobs.checked_records(spark, folder), jobs.checked_records(spark, folder, scope=scope)
    assert rows(every) == rows(jobs.quality_split(spark, folder))
    assert rows(some) == rows(jobs.quality_split(spark, folder).where("record_id % 2 = 0"))
    issues = jobs.quality_round(spark, folder, scope=scope, catalog="apart")
    stored = read_table(spark, folder, "title_issues")
    assert rows(issues.where("record_id % 2 <> 0")) == rows(stored.join(scope, "record_id", "left_anti").select(issues.columns))


def test_page_cursor_passes_pages_without_usable_keys(spark, folder):
    pages = [(p, 200, TS, json.dumps({"data": [{"mal_id": key, "title": "made up"}]})) for p, key in [(1, 5), (2, "x"), (3, "y"), (4, 6)]]
    folder = replace_table(spark, folder, "feed_pages", pages, "page long, status_code int, fetched_at timestamp, body string")
    folder = replace_table(spark, folder, "stage_marks", [("other", "1", TS)], "stage string, last_value string, updated_at timestamp")
    for k, last in enumerate(["2", "4", "4"]):
        jobs.page_ingest_round(spark, folder, TS + dt.timedelta(seconds=k))
        marks = {r.stage: r.last_value for r in jobs.open_catalog(spark, folder, "page_ingest_round").read("stage_marks").collect()}
        assert marks == {"other": "1", "fetch": last}


def test_linking_from_landed_responses(spark, folder):
    titles = {r.record_id: r for r in read_table(spark, folder, "titles").collect()}
    by_key, by_title, other = [r.record_id for r in jobs.pending_records(spark, folder).orderBy("record_id").collect() if titles[r.record_id].title][:3]

    def body(*bindings):
        return json.dumps({"results": {"bindings": [{k: {"value": v} for k, v in b.items()} for b in bindings]}})

    # Made-up answers: two claimants of one key, a title among the pool, and one that claims a key elsewhere.
    answers = [
        (1, "claims", body({"item": "kb/Q1", "malId": str(by_key)}, {"item": "kb/Q3", "malId": str(by_key)}, {"item": "kb/Q8", "malId": "none"})),
        (2, "pool", body({"item": "kb/Q5", "itemLabel": titles[by_title].title.upper()}, {"item": "kb/Q8", "itemLabel": titles[other].title})),
        (3, "pool", body()),
    ]
    bad = [(4, "pool", "<html>busy</html>"), (5, "claims", answers[0][2] + " x"), (6, "claims", "")]
    schema = "response_id long, query_kind string, requested_at timestamp, body string"
    folder = replace_table(spark, folder, "kb_bindings", [(i, k, TS, b) for i, k, b in answers + bad], schema)
    with pytest.raises(rounds.UnreadableResponses, match=r"\[4, 5, 6\]"):
        jobs.link_from_responses(spark, folder, unreadable="fail")
    store = jobs.open_catalog(spark, folder, "link_from_responses")
    assert store.last_round() == 0 and not os.path.exists(store.root)
    found = {r.record_id: (r.entity_id, r.match_method) for r in jobs.link_from_responses(spark, folder).collect()}
    assert found[by_key] == ("Q3", "exact_id") and found[by_title] == ("Q5", "fuzzy_title") and other not in found
    store = jobs.open_catalog(spark, folder, "link_from_responses")
    assert {r.response_id for r in store.read("unreadable_responses").collect()} == {4, 5, 6}
    assert store.read("link_decisions").count() == read_table(spark, folder, "link_decisions").count() + len(found)


def test_relinking_replaces_only_closed_decisions(spark, folder):
    stored = read_table(spark, folder, "link_decisions")
    titles, exact = read_table(spark, folder, "titles"), jobs.link_exact(spark, folder).select("record_id").limit(2)
    # Records that have a claimant are closed here as unmatched, one of them twice.
    again = [r.record_id for r in exact.collect()]
    closed = [(i, None, "none", 0.0, "unmatched", TS) for i in [*again, again[0]]]
    changed = replace_table(spark, folder, "link_decisions", [*map(tuple, stored.collect()), *closed], stored.schema)
    found = jobs.relink_unmatched(spark, changed, TS)
    new = {r.record_id: r for r in found.collect()}
    assert set(again) <= set(new) and all(r.entity_id for r in new.values())
    now = jobs.open_catalog(spark, changed, "relink_unmatched").read("link_decisions")
    assert now.where(F.col("record_id").isin(list(new))).count() == len(new)
    assert rows(now.where(~F.col("record_id").isin(list(new)))) == rows(stored.where(~F.col("record_id").isin(list(new))))
    assert jobs.relink_unmatched(spark, changed, TS + dt.timedelta(days=1)).count() == 0 and titles.count() > 0


def test_duplicates_equal_those_of_comparing_all_pairs(spark, small):
    titles = read_table(spark, small, "titles").select("record_id", "type", "year", "title")
    some = titles.where("record_id % 3 = 0").selectExpr("record_id + 1000000", "type", "year", "concat(upper(title), 's')")
    odd = spark.createDataFrame([(-1, "TV", 2000, "Unknown "), (-2, "TV", 2000, "unknown"), (-3, "TV", 2000, "UNKNOWN"), (-4, None, 2000, "unknown"),
                                 (-5, "TV", 2000, "b A"), (-6, "TV", 2000, "a  B"), (-7, "TV", None, "a b")], titles.schema)
    records = titles.union(some).union(odd)
    keyed = []
    for r in records.collect():
        if r.type and r.year and r.title and r.title.strip() not in ("", "Unknown", "UNKNOWN"):
            keyed.append((r.record_id, r.type, r.year, " ".join(sorted(r.title.lower().split()))))
    for threshold in (0.85, 0.6):
        expected = {}
        for i, (a, kind, year, x) in enumerate(keyed):
            for b, other_kind, other_year, y in keyed[:i]:
                if (kind, year) == (other_kind, other_year) and (score := 2 * lcs_length(x, y) / (len(x) + len(y))) >= threshold:
                    expected[min(a, b), max(a, b)] = score
        found = duplicate_records(records, threshold).collect()
        assert {(r.record_id, r.other_id): r.score for r in found} == expected and len(found) == len(expected) > 20


def test_each_kind_of_change(spark):
    empty = dict.fromkeys(RECORD_FIELDS)
    schema = "record_id long, n int, " + ", ".join(
        f"{f} {'array<string>' if f in ('studios', 'genres') else 'double' if f == 'score' else 'string'}" for f in RECORD_FIELDS
    )

    def table(*records):
        return spark.createDataFrame([(i, n, *(empty | fields).values()) for i, n, fields in records], schema)

    old = table((1, 0, {"title": "a", "genres": ["x", "y"]}), (2, 0, {"title": "a", "score": 1.0}), (3, 0, {"title": "é"}), (9, 0, {}))
    new = table(
        (1, 1, {"title": "b"}), (1, 2, {"title": "a", "genres": ["x", "y"]}),  # the last arrival changes nothing
        (2, 1, {"title": "A ", "genres": []}),
        (3, 1, {"title": "é"}),
        (4, 1, {}),
    )
    found = {r.record_id: (r.change, r.changed_fields) for r in record_changes(old, new, ["n"]).collect()}
    assert found == {1: ("same", []), 2: ("changed", ["title", "score", "genres"]), 3: ("changed", ["title"]), 4: ("new", [])}


def test_changes_are_those_of_the_next_round(spark, folder):
    before = {r.record_id: r for r in read_table(spark, folder, "titles").collect()}
    after = {r.record_id: r for r in jobs.csv_ingest_round(spark, folder, TS).where(F.col("fetched_at") == F.lit(TS)).collect()}
    found = {r.record_id: (r.change, r.changed_fields) for r in jobs.catalog_changes(spark, folder).collect()}
    assert found.keys() == after.keys()
    for key, row in after.items():
        differing = [f for f in RECORD_FIELDS if key in before and row[f] != before[key][f]]
        assert found[key] == ("new" if key not in before else "changed" if differing else "same", differing)


def test_lineage_equals_a_walk_over_all_arrivals(spark, small):
    landed = {(r.source_file, r.line_no): r.landed_at for r in read_table(spark, small, "feed_lines").collect()}
    arrivals = defaultdict(list)
    for r in sorted(jobs.harmonise_csv_rows(spark, small).collect(), key=lambda r: (r.source_file, r.line_no)):
        arrivals[r.record_id].append(("csv", r.source_file, r.line_no, None, None, landed[r.source_file, r.line_no]))
    for r in sorted(jobs.harmonise_api_items(spark, small).collect(), key=lambda r: (r.fetched_at, r.page, r.position)):
        arrivals[r.record_id].append(("api", None, None, r.page, r.position, r.fetched_at))
    rules, linked = defaultdict(set), defaultdict(list)
    for r in read_table(spark, small, "title_issues").collect():
        rules[r.record_id].add(r.rule_name)
    for r in read_table(spark, small, "link_decisions").collect():
        linked[r.record_id].append(r.matched_at)
    found = {r.record_id: tuple(r)[1:] for r in jobs.record_lineage(spark, small).collect()}
    assert len(found) == read_table(spark, small, "titles").count()
    for key, row in found.items():
        came = arrivals[key]
        counts = tuple(sum(a[0] == source for a in came) for source in ("csv", "api"))
        assert row == (*(came[-1] if came else (None,) * 6), *counts, sorted(rules[key]), max(linked[key], default=None)), key


def test_rejected_lines_are_written(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="quarantine-", dir="/tmp"), "lines")
    rejected = jobs.reject_bad_keys(spark, small, path).where("not accepted")
    kept = spark.read.parquet(path)
    assert rows(kept.where("reason <> 'blank'"), "source_file", "line_no", "reason") == rows(rejected, "source_file", "line_no", "reason")
    assert rows(kept) == rows(jobs.rejected_rows_quarantine(spark, small))


def test_all_records_without_a_scope(spark, small):
    assert jobs.records_in_scope(spark, small).count() == read_table(spark, small, "titles").count()
