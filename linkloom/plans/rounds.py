"""Incremental rounds: ingest, validate, link and export, replay-safe.

Each function takes an open ``Round`` and writes that round's versions of the
tables it changes.  ``incremental_linkage`` chains them in one round and
commits the round's counters last, so a replay of a committed round changes
nothing and a stopped round leaves nothing visible.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.sequence import ordinal_within
from linkloom.operators import harmonise as H
from linkloom.operators.export import enrich_links, filter_by_status, nest_export
from linkloom.operators.keyed import RECORD_FIELDS, append_links, replace_links, upsert_entities, upsert_records
from linkloom.operators.linking import (
    DECISION_COLUMNS,
    DEFAULT_CONFIRM,
    DEFAULT_THRESHOLD,
    link_cascade,
    link_to_claimants,
    link_to_pool,
    recheck_links,
    relinked,
)
from linkloom.operators.quality import quality_split, replace_issues
from linkloom.operators.scope import pending_records
from linkloom.plans.store import Round, Store
from linkloom.sources import pages as P
from linkloom.sources.export import write_jsonl
from linkloom.sources.graph import claimants_and_pool, entity_facts, invalid_responses, response_bindings
from linkloom.sources.tables import read_table

TITLE_COLUMNS = ("record_id", *RECORD_FIELDS, "raw_json", "fetched_at")


class RoundStopped(RuntimeError):
    """Raised by ``fail_after`` to stop a round after a given write (recovery tests)."""


def _stop(fail_after: str | None, step: str) -> None:
    if fail_after == step:
        raise RoundStopped(step)


def read_mark(rnd: Round, stage: str) -> str | None:
    """Value of one progress marker (the marker table has one row per stage)."""
    row = rnd.read("stage_marks").where(F.col("stage") == stage).select("last_value").first()
    return None if row is None else row["last_value"]


def write_marks(rnd: Round, values: dict[str, str], run_ts) -> DataFrame:
    """Replace the given stages' markers, keeping the others."""
    stored = rnd.read("stage_marks")
    new = rnd.store.spark.createDataFrame(
        [(k, v) for k, v in values.items()], "stage string, last_value string"
    ).withColumn("updated_at", F.lit(run_ts).cast("timestamp"))
    kept = stored.where(~F.col("stage").isin(*values.keys()))
    return rnd.write("stage_marks", kept.select("stage", "last_value", "updated_at").unionByName(new))


def split_cursor(value: str | None) -> tuple[str, int] | None:
    """'FILE:N' split at the last ':'."""
    if not value or ":" not in value:
        return None
    f, n = value.rsplit(":", 1)
    try:
        return f, int(n)
    except ValueError:
        return f, 0


def after_cursor(checked: DataFrame, cursor: tuple[str, int] | None) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (accepted, rejected) lines beyond a 'FILE:N' cursor.

    Accepted lines carry acc_no, their accepted ordinal within the file.  The
    cursor's boundary is the line of FILE's N-th accepted record; lines of
    FILE up to it and lines of files named before FILE are already loaded.
    ``checked`` should be a stored table or cheap to recompute: the ordinal
    reads it twice.
    """
    acc = ordinal_within(checked.where(F.col("accepted")), ["source_file"], ["line_no"], "acc_no")
    rej = checked.where(~F.col("accepted"))
    if cursor is None:
        return acc, rej
    f, n = cursor
    boundary = 0
    if n > 0:
        row = acc.where((F.col("source_file") == F.lit(f)) & (F.col("acc_no") == F.lit(n))).select("line_no").first()
        boundary = row["line_no"] if row is not None else (1 << 62)
    beyond = (F.col("source_file") > F.lit(f)) | (
        (F.col("source_file") == F.lit(f)) & (F.col("line_no") > F.lit(boundary))
    )
    return acc.where(beyond), rej.where(beyond)


def take_first(accepted: DataFrame, max_items: int | None) -> DataFrame:
    """The first ``max_items`` accepted lines in (source_file, line_no) order; all when 0 or None."""
    if not max_items:
        return accepted
    ranked = ordinal_within(accepted, [], ["source_file", "line_no"], "_take_rank")
    return ranked.where(F.col("_take_rank") <= max_items).drop("_take_rank")


def csv_ingest(rnd: Round, lines: DataFrame, run_ts, max_items: int | None = None, keep_cursor: bool = True) -> dict:
    """Read landed CSV lines after the cursor, upsert the catalog and advance the cursor.

    The lines of files at or after the cursor are parsed once into a round
    table; the cap, the quarantine and the per-file counts all read it.
    Without ``keep_cursor`` all lines are read and the cursor stays: a stream
    hands over each line once and keeps its own place.
    """
    cursor = split_cursor(read_mark(rnd, "fetch_csv")) if keep_cursor else None
    if cursor is not None:
        lines = lines.where(F.col("source_file") >= F.lit(cursor[0]))
    checked = rnd.write(
        "round_csv_lines", H.typed(H.harmonise_lines(lines), keep=("accepted", "reason"))
    )
    accepted, rejected = after_cursor(checked, cursor)
    staged = rnd.write("round_csv_taken", take_first(accepted, max_items))
    summary = staged.agg(
        F.max(F.struct("source_file", "line_no", "acc_no")).alias("m"), F.count(F.lit(1)).alias("n")
    ).first()
    last = summary["m"]
    if last is not None and max_items:
        f, n = last["source_file"], last["line_no"]
        rejected = rejected.where(
            (F.col("source_file") < F.lit(f)) | ((F.col("source_file") == F.lit(f)) & (F.col("line_no") <= F.lit(n)))
        )
    rnd.write("quarantine", rejected.select(
        "source_file", "line_no", "reason", F.lit(run_ts).cast("timestamp").alias("quarantined_at")
    ))
    loaded = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"))
    skipped = rejected.groupBy("source_file").agg(F.count(F.lit(1)).alias("skipped"))
    rnd.write("ingest_counts", loaded.join(skipped, "source_file", "full").select(
        "source_file",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
    ))
    incoming = staged.withColumn("raw_json", H.csv_payload(staged))
    titles = upsert_records(rnd.read("titles"), incoming, ["source_file", "line_no"], run_ts, extra=("raw_json",))
    rnd.write("titles", titles.select(*TITLE_COLUMNS))
    if last is not None and keep_cursor:
        write_marks(rnd, {"fetch_csv": f"{last['source_file']}:{last['acc_no']}"}, run_ts)
    return {"fetched": summary["n"], "ingested": staged.select("record_id").distinct()}


def page_ingest(rnd: Round, pages: DataFrame, run_ts, max_pages: int | None = 2) -> dict:
    """Read the next run of landed pages after the page cursor and upsert the catalog."""
    mark = read_mark(rnd, "fetch")
    after = int(mark) if mark and mark.strip().lstrip("-").isdigit() else 0
    run = rnd.write("round_pages", P.resume_pages(pages, after, max_pages))
    chosen = run.select("page", "fetched_at")
    items = P.page_items(pages.join(chosen, ["page", "fetched_at"], "left_semi")).dropDuplicates(
        ["page", "position"]
    )
    records = P.item_record(items).where(F.col("record_id").isNotNull()).withColumn("raw_json", F.to_json("item"))
    staged = rnd.write("round_page_items", records.drop("item"))
    titles = upsert_records(rnd.read("titles"), staged, ["page", "position"], run_ts, extra=("raw_json",))
    rnd.write("titles", titles.select(*TITLE_COLUMNS))
    # Pages count as read even if none of their items has a usable key.
    last = run.agg(F.max("page").alias("m")).first()["m"]
    if last is not None:
        write_marks(rnd, {"fetch": str(last)}, run_ts)
    return {"fetched": staged.count(), "ingested": staged.select("record_id").distinct()}


def quality_check(rnd: Round, run_ts, scope: DataFrame | None = None) -> dict:
    """Check records in scope, replace their stored issues, count passed and failed.

    The round's table ``round_checked`` keeps each checked id, whether it passed, and its issues in rule order.
    """
    titles = rnd.read("titles")
    ids = titles.select("record_id") if scope is None else scope.select("record_id")
    stored = rnd.read("title_issues")
    checked = titles.join(ids.distinct(), "record_id", "left_semi")
    rnd.write("title_issues", replace_issues(stored, titles, ids, run_ts))
    split = rnd.write("round_checked", quality_split(checked)).agg(
        F.count(F.when(F.col("passed"), 1)).alias("p"), F.count(F.when(~F.col("passed"), 1)).alias("f")
    ).first()
    return {"quality_passed": int(split["p"]), "quality_failed": int(split["f"])}


def cache_entities(rnd: Round, decisions: DataFrame, triples: DataFrame, run_ts) -> None:
    """Store the labels and descriptions of the entities that ``decisions`` link to."""
    linked = decisions.where(F.col("entity_id").isNotNull()).select("entity_id").distinct()
    facts = entity_facts(
        triples.withColumn("_e", F.substring_index("subject", "/", -1)).join(
            linked.withColumnRenamed("entity_id", "_e"), "_e", "left_semi"
        ).drop("_e")
    )
    rnd.write("kb_entities", upsert_entities(rnd.read("kb_entities"), decisions, facts, run_ts))


def link_pending(
    rnd: Round, triples: DataFrame, run_ts, threshold: float = DEFAULT_THRESHOLD,
    confirm: float = DEFAULT_CONFIRM, fail_after: str | None = None,
) -> dict:
    """Decide every pending record once, append decisions, cache linked entities, advance the match cursor."""
    titles = rnd.read("titles")
    links = rnd.read("link_decisions")
    pending = pending_records(titles, rnd.read("title_issues"), links)
    rows = titles.join(pending, "record_id", "left_semi")
    decisions = rnd.write("round_decisions", link_cascade(rows, triples, threshold, confirm).withColumn(
        "matched_at", F.lit(run_ts).cast("timestamp")
    ))
    _stop(fail_after, "round_decisions")
    rnd.write("link_decisions", append_links(links, decisions))
    _stop(fail_after, "link_decisions")
    cache_entities(rnd, decisions, triples, run_ts)
    _stop(fail_after, "kb_entities")
    counts = decisions.agg(
        F.count(F.when(F.col("match_method") == "exact_id", 1)).alias("e"),
        F.count(F.when(F.col("match_method") == "fuzzy_title", 1)).alias("z"),
        F.count(F.when(F.col("match_method") == "none", 1)).alias("u"),
        F.max("record_id").alias("m"),
    ).first()
    if counts["m"] is not None:
        write_marks(rnd, {"match": str(counts["m"])}, run_ts)
    return {"exact_matched": int(counts["e"]), "fuzzy_matched": int(counts["z"]), "unmatched": int(counts["u"])}


def relink_unmatched(rnd: Round, triples: DataFrame, run_ts, threshold: float = DEFAULT_THRESHOLD, confirm: float = DEFAULT_CONFIRM) -> dict:
    """Link records once closed as unmatched to today's graph and replace the decisions of those that link."""
    links = rnd.read("link_decisions")
    found = relinked(rnd.read("titles"), rnd.read("title_issues"), links, triples, threshold, confirm)
    decisions = rnd.write("round_decisions", found.withColumn("matched_at", F.lit(run_ts).cast("timestamp")))
    rnd.write("link_decisions", replace_links(links, decisions))
    cache_entities(rnd, decisions, triples, run_ts)
    return {"relinked": decisions.count()}


def recheck_matched(rnd: Round, triples: DataFrame, run_ts, threshold: float = DEFAULT_THRESHOLD, confirm: float = DEFAULT_CONFIRM) -> dict:
    """Replace matched decisions that today's titles and graph no longer support by today's."""
    links = rnd.read("link_decisions")
    found = rnd.write("round_rechecked", recheck_links(rnd.read("titles"), links, triples, threshold, confirm))
    decisions = found.where("change <> 'same'").select(*DECISION_COLUMNS, F.lit(run_ts).cast("timestamp").alias("matched_at"))
    replaced = decisions.select("record_id", F.lit("matched").alias("status"))
    kept = links.join(replaced, ["record_id", "status"], "left_anti").select(*links.columns)
    rnd.write("link_decisions", kept.unionByName(decisions))
    cache_entities(rnd, decisions, triples, run_ts)
    return {"replaced": decisions.count()}


class UnreadableResponses(ValueError):
    """Landed graph responses that are no valid answers, so nothing can be said about their entities."""


def link_from_responses(
    rnd: Round, responses: DataFrame, run_ts, unreadable: str = "fail", threshold: float = DEFAULT_THRESHOLD, confirm: float = DEFAULT_CONFIRM
) -> dict:
    """Link pending records to the entities of landed graph responses; records without a link stay pending.

    Unreadable responses end the job before anything is written, or with
    ``unreadable='skip'`` are left out and listed in ``unreadable_responses``.
    """
    if unreadable not in ("fail", "skip"):
        raise ValueError(f"unreadable must be 'fail' or 'skip', not {unreadable!r}")
    invalid = invalid_responses(responses)
    if unreadable == "fail" and (some := invalid.select("response_id").limit(20).collect()):
        raise UnreadableResponses(f"unreadable graph responses, among them {sorted(r.response_id for r in some)}")
    rnd.write("unreadable_responses", invalid)
    claimants, pool = claimants_and_pool(rnd.write("round_bindings", response_bindings(responses)))
    titles, links = rnd.read("titles"), rnd.read("link_decisions")
    rows = titles.join(pending_records(titles, rnd.read("title_issues"), links), "record_id", "left_semi")
    exact = link_to_claimants(rows, claimants)
    fuzzy = link_to_pool(rows.join(exact, "record_id", "left_anti"), pool, threshold, confirm)
    decisions = rnd.write("round_decisions", exact.unionByName(fuzzy).withColumn("matched_at", F.lit(run_ts).cast("timestamp")))
    rnd.write("link_decisions", append_links(links, decisions))
    return {"linked": decisions.count()}


ZERO = {"fetched": 0, "quality_passed": 0, "quality_failed": 0, "exact_matched": 0, "fuzzy_matched": 0, "unmatched": 0}


def incremental_linkage(
    store: Store,
    source: str = "csv",
    run_ts=None,
    max_items: int | None = None,
    max_pages: int | None = 2,
    threshold: float = DEFAULT_THRESHOLD,
    skip_fetch: bool = False,
    skip_match: bool = False,
    export_path: str | None = None,
    fail_after: str | None = None,
    run_key: str | None = None,
    arrived: DataFrame | None = None,
    status: str | None = None,
) -> dict:
    """One full round: ingest, validate the scope, link pending records, commit counters last.

    A committed run (same ``run_key``, by default made of the parameters and run_ts) is
    not run again: its counters are returned as committed.  The export shows
    the catalog as the round left it, also when the round ran before.
    ``arrived`` may hold the CSV lines to load instead of those after the cursor.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    key = run_key or f"round|{source}|{run_ts.isoformat()}|{max_items}|{max_pages}|{threshold}|{skip_fetch}|{skip_match}"
    if store.find(key) is None:
        _run_round(store.begin(key), source, run_ts, max_items, max_pages, threshold, skip_fetch, skip_match, fail_after, arrived)
    if export_path:
        read = store.after(key)
        links = filter_by_status(read("link_decisions"), status)
        write_jsonl(nest_export(enrich_links(links, read("titles"), read("kb_entities"))), export_path)
    counters = store.find(key)["counters"]
    return {k: counters[k] for k in ZERO}


def _run_round(
    rnd: Round, source: str, run_ts, max_items: int | None, max_pages: int | None, threshold: float,
    skip_fetch: bool, skip_match: bool, fail_after: str | None, arrived: DataFrame | None,
) -> None:
    store = rnd.store
    counters = dict(ZERO)
    spark = store.spark
    pending_before = pending_records(rnd.read("titles"), rnd.read("title_issues"), rnd.read("link_decisions"))
    pending_before = rnd.write("round_pending_before", pending_before)
    ingested = spark.createDataFrame([], "record_id bigint")
    if not skip_fetch:
        if arrived is not None:
            got = csv_ingest(rnd, arrived, run_ts, keep_cursor=False)
        elif source == "csv":
            lines = read_table(spark, store.base, "feed_lines")
            if lines.where(H.is_csv(F.col("source_file"))).limit(1).count() == 0:
                raise FileNotFoundError("no CSV file to read in the landing area")
            got = csv_ingest(rnd, lines, run_ts, max_items)
        elif source == "pages":
            got = page_ingest(rnd, read_table(spark, store.base, "feed_pages"), run_ts, max_pages)
        else:
            raise ValueError(f"unknown source {source!r}")
        counters["fetched"] = int(got["fetched"])
        ingested = got["ingested"]
    _stop(fail_after, "fetch")
    scope = ingested.unionByName(pending_before.select("record_id")).distinct()
    counters.update(quality_check(rnd, run_ts, scope))
    _stop(fail_after, "quality")
    if not skip_match:
        triples = read_table(spark, store.base, "kb_triples")
        counters.update(link_pending(rnd, triples, run_ts, threshold, fail_after=fail_after))
    rnd.commit(counters)


def multi_round_replay(
    store: Store, start, max_items: int = 500, threshold: float = DEFAULT_THRESHOLD
) -> list[dict]:
    """Run CSV rounds from the saved cursors until one fetches nothing; counters per round."""
    out = []
    for k in count(1):
        c = incremental_linkage(store, "csv", start + dt.timedelta(seconds=k), max_items=max_items, threshold=threshold)
        out.append({"round": k, **c})
        if c["fetched"] == 0:
            return out
