"""CSV landing area: layouts, cell splitting and harmonising on lines built here."""

import datetime as dt

from pyspark.sql import functions as F

from linkloom.operators import harmonise as H
from linkloom.sources import csv_lines as C

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, files):
    rows = [(f, i, line, T) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, landed_at timestamp")


def test_layout_and_cells(spark):
    lines = feed(spark, {
        "a.csv": ["﻿mal_id;title;genres", '1;"x;""y""";"A, B,,A"', "", "2;plain"],
        "b.CSV": ["uid|Name", "3|q"],
        "c.txt": ["mal_id,title", "9,z"],
    })
    prof = {r.source_file: r for r in C.layout_profile(lines).collect()}
    assert set(prof) == {"a.csv", "b.CSV"}
    assert prof["a.csv"].delimiter == ";" and prof["a.csv"].has_bom and prof["a.csv"].header == ["mal_id", "title", "genres"]
    assert prof["a.csv"].data_lines == 2 and prof["b.CSV"].key_alias == "uid"
    scanned = {r.line_no: r for r in C.csv_scan(lines, "a.csv").collect()}
    assert scanned[1].cells == ["1", 'x;"y"', "A, B,,A"] and scanned[1].row_no == 1
    assert scanned[3].cells == ["2", "plain"] and scanned[3].row_no == 2


def test_harmonise_edge_cases(spark):
    lines = feed(spark, {
        "f.csv": [
            "anime_id,Name,name,Score,rating,Episodes,Premiered,Genres,title",
            '7.9, Blue ,Red,n/a,8,12.7,Spring 2006,"A, B,,A",',
            'x,Z,,,,,,,',
            '12.0,Unknown,,UNKNOWN,8,1e3,2001,"[{""name"":""A""},{}]",Unknown',
            ',NoKey,,,,,,,',
            '5,,,,,inf,,"[\'A\']",',
        ]
    })
    checked = {r.line_no: r for r in H.harmonise_lines(lines).collect()}
    assert checked[2].reason == "bad key" and checked[4].reason == "missing key"
    rows = {r.line_no: r for r in H.harmonise_csv_rows(lines).collect()}
    assert set(rows) == {1, 3, 5}
    assert rows[1].record_id == 7 and rows[1].title == "Blue" and rows[1].score is None
    assert rows[1].episodes == 12 and rows[1].year is None and rows[1].genres == ["A", "B", "A"]
    assert rows[3].record_id == 12 and rows[3].title == "Unknown" and rows[3].score == 8.0
    assert rows[3].episodes == 1000 and rows[3].year == 2001 and rows[3].genres == ["A", ""]
    assert rows[5].episodes is None and rows[5].genres == [] and rows[5].studios == []
    with_year = {r.line_no: r for r in H.harmonise_csv_rows(lines, extract_year=True).collect()}
    assert with_year[1].year == 2006


def test_quarantine_and_counts(spark):
    lines = feed(spark, {"g.csv": ["mal_id,title", "1,a", "  ", "x,b", ",c"], "h.csv": ["title", "only"]})
    q = {(r.source_file, r.line_no): r.reason for r in H.quarantine(lines).collect()}
    assert q == {("g.csv", 2): "blank", ("g.csv", 3): "bad key", ("g.csv", 4): "missing key", ("h.csv", 1): "missing key"}
    counts = {r.source_file: (r.loaded, r.skipped) for r in H.ingest_counts(lines).collect()}
    assert counts == {"g.csv": (1, 2), "h.csv": (0, 1)}


def test_result_ignores_column_order(spark):
    a = feed(spark, {"a.csv": ["mal_id,title,score", "1,x,5"]})
    b = feed(spark, {"a.csv": ["score|title|extra|mal_id", "5|x|zz|1"]})
    cols = ["record_id", "title", "score"]
    assert H.harmonise_csv_rows(a).select(cols).collect() == H.harmonise_csv_rows(b).select(cols).collect()


def test_job_parses_once_and_equals_the_operator(spark, data_dir, tmp_path):
    import os

    from linkloom import jobs

    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
        qpath = str(tmp_path / f"quarantine-{name}")
        got = jobs.harmonise_csv_rows(spark, folder, quarantine=qpath)
        want = H.harmonise_csv_rows(lines)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
        written = spark.read.parquet(qpath)
        assert sorted(written.collect(), key=repr) == sorted(H.quarantine(lines).collect(), key=repr)


def test_an_unclosed_quote_takes_the_rest_of_the_line(spark):
    from linkloom.sources.csv_lines import DELIMITERS, split_cells

    cases = {'1,"a,': ["1", "a,"], "a,": ["a", ""], "": [""], '"x""y",2': ['x"y', "2"], '"a"b,"c': ["ab", "c"], ",": ["", ""], '"a,b",c': ["a,b", "c"]}
    for d in DELIMITERS:
        lines = spark.createDataFrame([(c.replace(",", d),) for c in cases], "line string")
        cells = [r[0] for r in lines.select(split_cells(F.col("line"), F.lit(d))).collect()]
        assert cells == [[c.replace(",", d) for c in expected] for expected in cases.values()]
