"""Column expressions for cleaning and parsing catalog text.

All functions return native Spark Columns, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() and str.split() see it: the
# Unicode White_Space property plus the information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
_LEAD_TRAIL_WS = r"(?U)^" + WS + r"+|" + WS + r"+$"
_ALL_WS = r"(?U)^" + WS + r"*$"

# Cell values that count as missing after stripping (case-sensitive).
MISSING_SENTINELS = ("", "Unknown", "UNKNOWN")

# Decimal number: optional sign, digits with optional fraction (or a fraction
# alone), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _LEAD_TRAIL_WS, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space (NULL stays NULL)."""
    return c.rlike(_ALL_WS)


def clean_cell(c: Column) -> Column:
    """Strip white space; '', 'Unknown' and 'UNKNOWN' become NULL."""
    s = strip_ws(c)
    return F.when(~s.isin(*MISSING_SENTINELS), s)


def lenient_bigint(c: Column, stripped: bool = False) -> Column:
    """Parse text as a decimal number truncated toward zero, else NULL.

    The part before the decimal point is cast exactly, so long keys keep their
    digits; numbers with an exponent go through a decimal.  Results outside
    int64 become NULL.
    Pass a column reference (``stripped=True`` when already stripped): the
    text is used several times in the expression.
    """
    s = c if stripped else strip_ws(c)
    whole = F.regexp_replace(s, r"\.[0-9]*$", "")
    without_exponent = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    # More than 18 places would be rounded, not cut.
    scaled = F.regexp_replace(s, r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint")).when(
        s.rlike(_DECIMAL), F.when(s.rlike("[eE]"), scaled.try_cast("bigint")).otherwise(without_exponent)
    )


def lenient_double(c: Column, stripped: bool = False) -> Column:
    """Parse text as a double; 'inf'/'infinity' with a sign are infinities, else NULL."""
    s = c if stripped else strip_ws(c)
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_INFINITY), F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def extract_year_digits(c: Column) -> Column:
    """First run of four ASCII digits, as a bigint, else NULL."""
    digits = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def strict_json(c: Column) -> Column:
    """The text as a VARIANT if all of it is one JSON value, else NULL.

    The parser stops after the first value, so text may follow it unnoticed.
    As the first element of a list with one more, only a lone whole value leaves two.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(pair) == 2, pair[0])


def parse_name_list(c: Column, parsed: Column | None = None) -> Column:
    """Turn list text into an array of names; never NULL.

    Text starting with '[' is strict JSON: an array of strings gives the
    strings, an array of objects gives each object's ``name`` ('' when absent),
    anything else gives [].  Other text is split on commas, parts trimmed and
    empty parts dropped, keeping order and repeats.  ``parsed`` may hold
    ``strict_json(c)`` computed in an earlier projection.
    """
    v = strict_json(c) if parsed is None else parsed
    kind = F.schema_of_variant(v)
    elements = F.try_variant_get(v, "$", "array<variant>")
    strings = F.try_variant_get(v, "$", "array<string>")
    objects = F.transform(
        F.try_variant_get(v, "$", "array<struct<name:string>>"),
        lambda o: F.coalesce(o["name"], F.lit("")),
    )
    as_json = (
        F.when((kind == "ARRAY<STRING>") & F.forall(elements, lambda e: ~F.is_variant_null(e)), strings)
        .when(kind.startswith("ARRAY<OBJECT<") & F.forall(elements, lambda e: ~F.is_variant_null(e)), objects)
    )
    split = F.filter(F.transform(F.split(c, ","), strip_ws), lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (
        F.when(c.isNull(), empty)
        .when(c.startswith("["), F.coalesce(as_json, empty))
        .otherwise(split)
    )


def entity_id_from_uri(c: Column) -> Column:
    """Text after the last '/', or the whole text when there is none."""
    return F.substring_index(c, "/", -1)


def python_float_text(c: Column) -> Column:
    """Render a double the way Python's repr() does (shortest round-trip form).

    Spark renders 1e7 as '1.0E7'; Python writes '10000000.0' below 1e16 and
    '1e+16' style above, and '1e-05' style below 1e-4.
    """
    java = c.cast("string")
    m = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(java, m, 1)
    lead = F.regexp_extract(java, m, 2)
    frac = F.regexp_extract(java, m, 3)
    exp = F.regexp_extract(java, m, 4).try_cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    # Positional form for exponents 7..15 (Java switches to E notation at 1e7).
    positional = F.when(
        n <= exp + 1,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")),
    ).otherwise(F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    mant = F.when(F.length(frac) > 0, F.when(frac == "0", lead).otherwise(F.concat(lead, F.lit("."), frac)))
    exp_txt = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    scientific = F.concat(sign, mant, F.lit("e"), exp_txt)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.isNaN(), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(~java.rlike(m), java)
        .when((exp >= 7) & (exp < 16), positional)
        .when(exp <= -4, F.when(exp == -4, F.concat(sign, F.lit("0.000"), digits)).otherwise(scientific))
        .otherwise(scientific)
    )
