"""The CSV path against a plain-Python reading of the same landed lines."""

import csv
import json
import os
import re

import duckdb
import pytest

from linkloom.operators import harmonise as H

WS = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def strip(s):
    return s.strip(WS)


def lenient_int(s):
    if s is None:
        return None
    s = strip(s)
    if INT.match(s):
        v = int(s)
    elif DEC.match(s):
        f = float(s)
        if f != f or f in (float("inf"), float("-inf")):
            return None
        v = int(f)
    else:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def lenient_float(s):
    if s is None:
        return None
    s = strip(s)
    if DEC.match(s):
        return float(s)
    if re.match(r"(?i)^[+-]?(inf|infinity)$", s):
        return float("-inf") if s.startswith("-") else float("inf")
    return None


def names(s):
    if s is None:
        return []
    if s.startswith("["):
        try:
            v = json.loads(s)
        except ValueError:
            return []
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            return v
        if isinstance(v, list) and v and all(isinstance(x, dict) for x in v):
            return [x.get("name", "") if isinstance(x.get("name", ""), str) else "" for x in v]
        return []
    return [p for p in (strip(x) for x in s.split(",")) if p]


def delimiter(h):
    counts = [h.count(d) for d in ",;\t|"]
    return ",;\t|"[counts.index(max(counts))]


def python_rows(folder):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT source_file, line_no, line FROM read_parquet('{folder}/feed_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    out = {}
    for f, rows in files.items():
        if not f.lower().endswith(".csv"):
            continue
        head = dict(rows).get(0)
        if head is None:
            continue
        head = head.lstrip("﻿")
        d = delimiter(head)
        header = next(csv.reader([head], delimiter=d))
        for n, line in rows:
            if n == 0 or not line.strip(WS):
                continue
            cells = next(csv.reader([line], delimiter=d))
            row = dict(zip(header, cells))
            fields = {}
            for field, aliases in H.FIELD_ALIASES.items():
                val = None
                for a in aliases:
                    c = row.get(a)
                    if c is not None and strip(c) not in ("", "Unknown", "UNKNOWN"):
                        val = strip(c)
                        break
                own = H.CANONICAL_NAMES[field]
                if val is None and row.get(own):
                    val = row[own]
                fields[field] = val
            key = lenient_int(fields["record_id"])
            if key is None:
                continue
            out[(f, n)] = (
                key, fields["title"], fields["type"], lenient_int(fields["episodes"]),
                lenient_float(fields["score"]), lenient_int(fields["year"]), names(fields["genres"]),
                names(fields["studios"]), fields["synopsis"],
            )
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_harmonise_matches_python(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    expected = python_rows(folder)
    lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    got = {
        (r.source_file, r.line_no): (r.record_id, r.title, r.type, r.episodes, r.score, r.year, list(r.genres),
                                     list(r.studios), r.synopsis)
        for r in H.harmonise_csv_rows(lines).collect()
    }
    assert set(got) == set(expected)
    diff = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert diff == []
