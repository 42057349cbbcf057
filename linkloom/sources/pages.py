"""Landed responses of a paged JSON catalog API.

Bodies are parsed once into Spark's VARIANT type, so each item keeps its JSON
types: an integer key, a string title or a number sent as text can be told
apart natively, without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import lenient_bigint, lenient_double, strict_json

ITEM_KEY = "mal_id"
TEXT_FIELDS = ("title", "title_english", "title_japanese", "type", "status", "synopsis")
INTEGER_FIELDS = ("episodes", "scored_by", "rank", "popularity", "year")
LIST_FIELDS = ("studios", "genres")
FIELDS = (
    "title", "title_english", "title_japanese", "type", "episodes", "status", "score",
    "scored_by", "rank", "popularity", "synopsis", "year", "studios", "genres",
)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(item: Column, name: str) -> Column:
    return F.try_variant_get(item, f"$.{name}", "variant")


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every status-200 row whose body is an object with a data array."""
    parsed = pages.where(F.col("status_code") == 200).select(
        "page", "fetched_at", F.try_variant_get(strict_json(F.col("body")), "$.data", "array<variant>").alias("data")
    )
    return parsed.select("page", "fetched_at", F.posexplode("data").alias("position", "item")).select(
        "page", "fetched_at", F.col("position").cast("int").alias("position"), "item"
    )


def _json_integer(v: Column) -> Column:
    return F.when(_kind(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _json_string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _numeric(v: Column, integer: bool) -> Column:
    kind = _kind(v)
    is_number = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    text = _json_string(v)
    if integer:
        exact = F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
        # The number's own text keeps digits that a double would round.
        written = F.try_variant_get(v, "$", "string")
        return F.when(kind == "BIGINT", exact).when(is_number, lenient_bigint(written)).when(text.isNotNull(), lenient_bigint(text))
    number = F.try_variant_get(v, "$", "double")
    return F.when(is_number, number).when(text.isNotNull(), lenient_double(text))


def pluck(v: Column) -> Column:
    """Names of a list of objects: '' for an element without a string name, [] for no list."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    names = F.transform(arr, lambda e: F.coalesce(_json_string(F.try_variant_get(e, "$.name", "variant")), F.lit("")))
    return F.coalesce(names, F.array().cast("array<string>"))


def item_record(items: DataFrame) -> DataFrame:
    """Typed record fields of each item, without text cleaning; record_id only for an integer key."""
    it = F.col("item")
    cols = {f: _json_string(_field(it, f)) for f in TEXT_FIELDS}
    for f in INTEGER_FIELDS:
        cols[f] = _numeric(_field(it, f), integer=True)
    cols["score"] = _numeric(_field(it, "score"), integer=False)
    for f in LIST_FIELDS:
        cols[f] = pluck(_field(it, f))
    return items.select(
        "*", _json_integer(_field(it, ITEM_KEY)).alias("record_id"), *[cols[f].alias(f) for f in FIELDS]
    )


def paged_json_ingest(pages: DataFrame) -> DataFrame:
    """Items of landed pages: page, fetched_at, position, integer key, string title and item JSON."""
    items = page_items(pages)
    it = F.col("item")
    return items.select(
        "page", "fetched_at", "position",
        _json_integer(_field(it, ITEM_KEY)).alias("record_id"),
        _json_string(_field(it, "title")).alias("title"),
        F.to_json(it).alias("item"),
    )


def pluck_names(pages: DataFrame) -> DataFrame:
    items = page_items(pages)
    return items.select(
        "page", "fetched_at", "position",
        pluck(_field(F.col("item"), "studios")).alias("studios"),
        pluck(_field(F.col("item"), "genres")).alias("genres"),
    )


def harmonise_api_items(pages: DataFrame) -> DataFrame:
    """Every item with an integer key as one typed record."""
    rec = item_record(page_items(pages)).where(F.col("record_id").isNotNull())
    return rec.select("page", "fetched_at", "position", "record_id", *FIELDS)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Per page, its latest status-200 row with a non-empty data array: fetched_at, items, has_next."""
    parsed = pages.where(F.col("status_code") == 200).select(
        "page", "fetched_at", strict_json(F.col("body")).alias("v")
    ).select(
        "page", "fetched_at",
        F.size(F.try_variant_get("v", "$.data", "array<variant>")).alias("n_items"),
        F.try_variant_get("v", "$.pagination.has_next_page", "boolean").alias("has_next"),
    ).where(F.col("n_items") > 0)
    return parsed.groupBy("page").agg(
        F.max_by(F.struct("fetched_at", "n_items", "has_next"), F.struct("fetched_at", "n_items")).alias("r")
    ).select("page", "r.fetched_at", F.col("r.n_items").cast("int").alias("n_items"), "r.has_next")


def resume_pages(pages: DataFrame, after: Column | int, max_pages: int | None = 2) -> DataFrame:
    """The run of consecutive usable pages after page ``after``.

    Stops before the first missing or unusable page, after a page whose
    has_next_page is false, and after ``max_pages`` pages (None: no cap).
    The end page is found with aggregates, not a global ordering.
    """
    start = (F.lit(after) if not isinstance(after, Column) else after) + 1
    usable = usable_pages(pages).where(F.col("page") >= start)
    nxt = usable.select((F.col("page") - 1).alias("page"), F.lit(True).alias("_has_succ"))
    ends = usable.join(nxt, "page", "left").agg(
        F.min(F.when(F.col("_has_succ").isNull(), F.col("page"))).alias("gap_end"),
        F.min(F.when(F.col("has_next") == F.lit(False), F.col("page"))).alias("last_end"),
        F.min("page").alias("first"),
    )
    cap = F.lit(None).cast("bigint") if max_pages is None else start + F.lit(max_pages) - 1
    bounds = ends.select(
        F.when(F.col("first") == start, F.least("gap_end", "last_end", cap)).alias("end")
    )
    if max_pages == 0:
        return usable.limit(0).select("page", "fetched_at", "n_items")
    return usable.join(bounds, F.col("page") <= F.col("end")).select("page", "fetched_at", "n_items")
