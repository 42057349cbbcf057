"""Harmonising CSV lines of any layout into typed catalog records.

Steps, all native column expressions over each line's cells:
clean cells -> first usable alias per field -> canonical-name fallback ->
key check -> lenient number parsing -> name lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import (
    MISSING_SENTINELS,
    clean_cell,
    strip_ws,
    extract_year_digits,
    is_blank,
    lenient_bigint,
    lenient_double,
    parse_name_list,
    strict_json,
)
from linkloom.sources.csv_lines import is_csv, layouts, scan

# Accepted header spellings per catalog field, in priority order (case-sensitive).
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "record_id": ("mal_id", "anime_id", "MAL_ID", "uid"),
    "title": ("title", "Name", "name"),
    "title_english": ("title_english", "English name"),
    "title_japanese": ("title_japanese", "Japanese name", "Other name"),
    "type": ("type", "Type"),
    "episodes": ("episodes", "Episodes"),
    "status": ("status", "Status"),
    "score": ("score", "Score", "rating", "Rating"),
    "scored_by": ("scored_by", "Scored By", "Members"),
    "rank": ("rank", "Rank"),
    "popularity": ("popularity", "Popularity"),
    "synopsis": ("synopsis", "Synopsis", "sypnopsis"),
    "year": ("year", "Start aance", "aired_from_year", "Premiered"),
    "studios": ("studios", "Studios"),
    "genres": ("genres", "Genres", "genre", "Genre"),
}

# Each field's own name, used by the fallback to a raw cell.
CANONICAL_NAMES: dict[str, str] = {f: ("mal_id" if f == "record_id" else f) for f in FIELD_ALIASES}

FIELDS = tuple(FIELD_ALIASES)
TEXT_FIELDS = ("title", "title_english", "title_japanese", "type", "status", "synopsis")
INTEGER_FIELDS = ("episodes", "scored_by", "rank", "popularity", "year")
LIST_FIELDS = ("studios", "genres")


def _names(aliases: dict[str, tuple[str, ...]]) -> list[str]:
    seen: list[str] = []
    for f, names in aliases.items():
        for n in (*names, CANONICAL_NAMES[f]):
            if n not in seen:
                seen.append(n)
    return seen


def with_positions(layout: DataFrame, aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES) -> DataFrame:
    """Per file: the 1-based cell position of every header name we look up (0 when absent).

    When a name repeats in a header its last column counts, as a dict built
    from the header would keep it.  Computed once per file, not per line.
    """
    names = _names(aliases)
    h = F.col("header")
    pos = [
        F.when(F.array_contains(h, n), F.size(h) - F.array_position(F.reverse(h), n) + 1).otherwise(0)
        for n in names
    ]
    return layout.withColumn("positions", F.array(*[p.cast("int") for p in pos]))


def _cell(name: str, names: list[str]) -> Column:
    p = F.col("positions")[names.index(name)]
    return F.when(p > 0, F.try_element_at(F.col("cells"), p))


def coalesce_fields(scanned: DataFrame, fallback: bool = True, aliases=FIELD_ALIASES) -> DataFrame:
    """Each field as text: first alias with a usable clean cell, then optionally the raw own-name cell.

    Staged projections: cells are looked up once, stripped once, and only
    then combined, so each regular expression runs once per cell.
    """
    names = _names(aliases)
    idx = {n: i for i, n in enumerate(names)}
    cells = scanned.select(
        "source_file", "line_no", *[_cell(n, names).alias(f"_c{i}") for i, n in enumerate(names)]
    )
    stripped = cells.select(
        "*", *[strip_ws(F.col(f"_c{i}")).alias(f"_s{i}") for i in range(len(names))]
    )
    out = []
    for field, al in aliases.items():
        value = F.coalesce(*[
            F.when(~F.col(f"_s{idx[a]}").isin(*MISSING_SENTINELS), F.col(f"_s{idx[a]}")) for a in al
        ])
        if fallback:
            raw = F.col(f"_c{idx[CANONICAL_NAMES[field]]}")
            value = F.coalesce(value, F.when(raw != "", raw))
        out.append(value.alias(field))
    return stripped.select("source_file", "line_no", *out)


def scanned_lines(lines: DataFrame) -> DataFrame:
    """Non-blank CSV data lines with cells and per-file header positions."""
    return scan(lines, with_positions(layouts(lines)).select("source_file", "delimiter", "header", "positions"))


def key_check(fields: DataFrame) -> DataFrame:
    """Add record_id (bigint), accepted and reason from the key text."""
    with_key = fields.withColumnRenamed("record_id", "key_text").withColumn(
        "_key_s", strip_ws(F.col("key_text"))
    ).withColumn("record_id", lenient_bigint(F.col("_key_s"), stripped=True)).drop("_key_s")
    key = F.col("record_id")
    return with_key.withColumn("accepted", key.isNotNull()).withColumn(
        "reason",
        F.when(key.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("key_text").isNull(), F.lit("missing key"))
        .otherwise(F.lit("bad key")),
    )


def typed(fields: DataFrame, extract_year: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the text fields of accepted lines to catalog types (``keep`` columns pass through)."""
    numeric = (*INTEGER_FIELDS, "score")
    prepared = fields.select(
        "*",
        *[strip_ws(F.col(f)).alias(f"_n_{f}") for f in numeric],
        *[F.when(F.col(f).startswith("["), strict_json(F.col(f))).alias(f"_v_{f}") for f in LIST_FIELDS],
    )
    cols = {f: F.col(f) for f in TEXT_FIELDS}
    for f in INTEGER_FIELDS:
        cols[f] = lenient_bigint(F.col(f"_n_{f}"), stripped=True)
    if extract_year:
        cols["year"] = F.coalesce(cols["year"], extract_year_digits(F.col("year")))
    cols["score"] = lenient_double(F.col("_n_score"), stripped=True)
    for f in LIST_FIELDS:
        cols[f] = parse_name_list(F.col(f), F.col(f"_v_{f}"))
    return prepared.select(
        "source_file", "line_no", "record_id", *[cols[f].alias(f) for f in FIELDS if f != "record_id"], *keep
    )


def harmonise_lines(lines: DataFrame, extract_year: bool = False) -> DataFrame:
    """All non-blank CSV data lines after key check: text fields plus accepted and reason."""
    return key_check(coalesce_fields(scanned_lines(lines)))


def harmonise_csv_rows(lines: DataFrame, extract_year: bool = False) -> DataFrame:
    """One typed record per accepted line: source_file, line_no and the 15 fields."""
    # Unpacking a list of one keeps the filter below from splitting and cleaning the line once more for each use.
    fields = coalesce_fields(scanned_lines(lines)).select(F.inline(F.array(F.struct("*"))))
    return typed(key_check(fields).where(F.col("accepted")), extract_year)


def clean_sentinels(lines: DataFrame) -> DataFrame:
    """One row per cell: position, header name, raw cell and its cleaned value."""
    scanned = scan(lines)
    return scanned.select(
        "source_file", "line_no", "header", F.posexplode("cells").alias("col", "raw")
    ).select(
        "source_file", "line_no", F.col("col").cast("int").alias("col"),
        F.try_element_at(F.col("header"), F.col("col") + 1).alias("header"), "raw",
        clean_cell(F.col("raw")).alias("clean"),
    )


def quarantine(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """CSV data lines that cannot become a record, with the reason: blank, missing key or bad key.

    ``checked`` may hold the lines' key check (source_file, line_no, accepted,
    reason) when it was already computed; otherwise the lines are harmonised.
    """
    csv_data = lines.where(is_csv(F.col("source_file")) & (F.col("line_no") > 0))
    blank = csv_data.where(is_blank(F.col("line"))).select(
        "source_file", "line_no", "line", F.lit("blank").alias("reason")
    )
    checked = harmonise_lines(lines) if checked is None else checked
    rejected = checked.where(~F.col("accepted")).select("source_file", "line_no", "reason")
    keyed = rejected.join(csv_data.select("source_file", "line_no", "line"), ["source_file", "line_no"])
    return blank.unionByName(keyed.select("source_file", "line_no", "line", "reason"))


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per CSV file: loaded (valid key) and skipped (no valid key) non-blank data lines."""
    checked = harmonise_lines(lines)
    counts = checked.groupBy("source_file").agg(
        F.count(F.when(F.col("accepted"), 1)).cast("bigint").alias("loaded"),
        F.count(F.when(~F.col("accepted"), 1)).cast("bigint").alias("skipped"),
    )
    files = lines.where(is_csv(F.col("source_file"))).select("source_file").distinct()
    return files.join(counts, "source_file", "left").select(
        "source_file", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
    )


def csv_payload(records: DataFrame) -> Column:
    """The normalised row as JSON: non-null fields only, key named mal_id, lists as arrays."""
    return F.to_json(F.struct(F.col("record_id").alias("mal_id"), *[F.col(f) for f in FIELDS if f != "record_id"]))
