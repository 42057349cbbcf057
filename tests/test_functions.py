"""Column functions on small rows built here, odd values included."""

import random

import pytest
from pyspark.sql import functions as F

from linkloom.functions.similarity import lcs_length, token_sort_key
from linkloom.functions.text import (
    clean_cell,
    extract_year_digits,
    lenient_bigint,
    lenient_double,
    parse_name_list,
    python_float_text,
)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_cell(spark):
    got = one(spark, clean_cell, [" Blue ", "Unknown", "UNKNOWN", "unknown", "\tTV　", "  ", "", None, "a b"])
    assert got == ["Blue", None, None, "unknown", "TV", None, None, None, "a b"]


def test_lenient_bigint(spark):
    vals = ["7.9", "12.0", "12.7", "-0.5", "1e3", "1,234", "inf", "nan", "1_000", "１２", "0x10", "Spring 2006",
            " 42 ", "9223372036854775807", "9223372036854775808", "1e30", ".5", "x", None]
    assert one(spark, lenient_bigint, vals) == [
        7, 12, 12, 0, 1000, None, None, None, None, None, None, None, 42, 9223372036854775807, None, None, 0, None, None
    ]


def test_lenient_double(spark):
    vals = ["8.1", "8,5", "NaN", "inf", "-Infinity", "abc", "1e2", "１２", "1_000", None, " 7 "]
    got = one(spark, lenient_double, vals)
    assert got == [8.1, None, None, float("inf"), float("-inf"), None, 100.0, None, None, None, 7.0]


def test_parse_name_list(spark):
    vals = ["A, B,,A", '["A"]', '[{"name":"A"},{}]', "['A']", "[1,2]", "[", None, '["A",{"name":"B"}]', "[]", "x"]
    got = one(spark, parse_name_list, vals)
    assert got == [["A", "B", "A"], ["A"], ["A", ""], [], [], [], [], [], [], ["x"]]


def test_extract_year(spark):
    assert one(spark, extract_year_digits, ["Spring 2006", "2006", "06", None]) == [2006, 2006, None, None]


def test_python_float_text(spark):
    vals = [10.5, 11.0, -0.1, 10.01, 1e7, 12345678.5, 1e16, 1.5e16, -1e-05, 0.00015, float("inf")]
    got = one(spark, python_float_text, vals, "double")
    assert got == [repr(v) for v in vals]


def test_token_sort_key(spark):
    got = one(spark, token_sort_key, ["harbor SILVER", "Silver  Harbor", "b　a\tc", "Echo:Zero", "x x"])
    assert got == ["harbor silver", "harbor silver", "a b c", "echo:zero", "x x"]


def _textbook_lcs(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
    return dp[-1][-1]


def test_lcs_matches_textbook():
    rnd = random.Random(7)
    alphabet = "ab cxyz青い灯台😀"
    for _ in range(500):
        a = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30)))
        b = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30)))
        assert lcs_length(a, b) == _textbook_lcs(a, b) == lcs_length(b, a)


@pytest.mark.parametrize(
    "a,b,score",
    [
        ("harbor silver", "harbor silver", 1.0),
        ("lantern paper", "lanterns paper", 26 / 27),
        ("青い灯台の物語", "青い灯台物語", 12 / 13),
        ("kitten", "sitting", 8 / 13),
        ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", 0.85),
    ],
)
def test_scores(a, b, score):
    assert 2 * lcs_length(a, b) / (len(a) + len(b)) == pytest.approx(score)


def test_exponents_keep_all_digits(spark):
    from linkloom.functions.text import lenient_bigint

    cases = {"9.9999999999999999999e0": 9, "1e3": 1000, "-1.5e1": -15, "1e-3": 0, "-0e5": 0, "1e19": None, "9223372036854775807e0": 2**63 - 1,
             "0.0001e4": 1, "1e99999": None, "1e-30": 0, "12.": 12, ".5e1": 5, "1e": None}
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select("t", lenient_bigint(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_json_must_be_one_whole_value(spark):
    from linkloom.functions.text import parse_name_list, strict_json

    cases = {'["A"] x': [], '["A"]': ["A"], ' ["A"]': ['["A"]'], '["A"],["B"]': [], '["A"]]': [], "[": []}
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select("t", parse_name_list(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases
    bodies = ['{"a": 1}\n', '{"a": 1} <html>', '{"a": 1},{"a": 2}', "", None]
    parsed = spark.createDataFrame([(b,) for b in bodies], "t string").select(strict_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in parsed] == [True, False, False, False, False]
