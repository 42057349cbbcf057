"""Jobs: each reads the tables of one catalog folder and returns a DataFrame.

Every job has the signature ``job(spark, folder, **params)``; ``folder`` holds
the landed inputs (feed_lines, feed_pages, kb_triples, kb_bindings) and the
stored state (titles, title_issues, link_decisions, kb_entities, stage_marks)
as Parquet.  Jobs that change state write versions of the tables under the
session's shared state folder (``spark.checkpoint.dir``) and return the table
they produced, read back from storage.

Rounds work on a lasting catalog, which starts as the tables of ``folder``.
Each round goes on from what earlier ones saved, in this session or another.
A run with the same ``run_ts`` and parameters as a committed one changes
nothing and returns what that one did.  Every job has a catalog of its own
unless ``catalog`` names one that several share.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.sequence import ordinal_within
from linkloom.functions.text import extract_year_digits, lenient_bigint
from linkloom.operators import export as X
from linkloom.operators import harmonise as H
from linkloom.operators import keyed as K
from linkloom.operators import linking as L
from linkloom.operators import quality as Q
from linkloom.operators import report as R
from linkloom.operators import scope as S
from linkloom.operators import similarity as SIM
from linkloom.operators.lineage import record_lineage as record_lineage_of
from linkloom.plans import rounds
from linkloom.plans.store import Round, Store
from linkloom.session import job_folder
from linkloom.sources import csv_lines as C
from linkloom.sources import graph as G
from linkloom.sources import pages as P
from linkloom.sources.export import write_jsonl
from linkloom.sources.tables import read_table

UTC = dt.timezone.utc
# Default timestamps of the jobs, so that reruns give the same rows.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, tzinfo=UTC)
DEFAULT_SINCE = dt.datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_UNTIL = dt.datetime(2026, 7, 1, tzinfo=UTC)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _name(folder: str) -> str:
    """The folder as given, be it local or not, without a slash at its end."""
    return str(folder).rstrip("/")


def _new_run(spark: SparkSession, folder: str, job: str) -> str:
    """A folder under the state folder that only this run writes to."""
    return os.path.join(job_folder(spark, job, _name(folder)), f"run-{uuid.uuid4().hex}")


def _set_aside(rows: DataFrame, path: str) -> DataFrame:
    """Write rows that a job can't use to their own new folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pending_rows(spark, folder) -> DataFrame:
    titles = _t(spark, folder, "titles")
    pending = S.pending_records(titles, _t(spark, folder, "title_issues"), _t(spark, folder, "link_decisions"))
    return titles.join(pending, "record_id", "left_semi")


# --- scope -----------------------------------------------------------------

def pending_records(spark, folder):
    return S.pending_records(_t(spark, folder, "titles"), _t(spark, folder, "title_issues"), _t(spark, folder, "link_decisions"))


def records_without_link(spark, folder):
    return S.records_without_link(_t(spark, folder, "titles"), _t(spark, folder, "link_decisions"))


def records_passing(spark, folder):
    return S.records_passing(_t(spark, folder, "titles"), _t(spark, folder, "title_issues"))


def records_in_scope(spark, folder, ids: DataFrame | None = None):
    """The records of an id set, or all of them."""
    return S.records_in_scope(_t(spark, folder, "titles"), ids).select("record_id", "title", "title_english", "title_japanese")


def records_with_issues(spark, folder):
    """The records that hold a stored issue."""
    return records_in_scope(spark, folder, _t(spark, folder, "title_issues").select("record_id"))


def recheck_scope(spark, folder, since=DEFAULT_SINCE):
    return S.recheck_scope(
        _t(spark, folder, "titles"), _t(spark, folder, "title_issues"), _t(spark, folder, "link_decisions"), since
    )


# --- linking ---------------------------------------------------------------

def link_exact(spark, folder):
    return L.link_exact(_pending_rows(spark, folder), _t(spark, folder, "kb_triples"))


def _fuzzy_candidates(spark, folder) -> DataFrame:
    rows = _pending_rows(spark, folder)
    exact = L.link_exact(rows, _t(spark, folder, "kb_triples"))
    return rows.join(exact.select("record_id"), "record_id", "left_anti")


def link_fuzzy(spark, folder, threshold=L.DEFAULT_THRESHOLD, confirm=L.DEFAULT_CONFIRM, mode="exact"):
    return L.link_fuzzy(_fuzzy_candidates(spark, folder), _t(spark, folder, "kb_triples"), threshold, confirm, mode)


def link_cascade(spark, folder, threshold=L.DEFAULT_THRESHOLD, confirm=L.DEFAULT_CONFIRM):
    return L.link_cascade(_pending_rows(spark, folder), _t(spark, folder, "kb_triples"), threshold, confirm)


def mark_unmatched(spark, folder, threshold=L.DEFAULT_THRESHOLD):
    return L.mark_unmatched(_pending_rows(spark, folder), _t(spark, folder, "kb_triples"), threshold)


def classify_links(spark, folder, confirm=L.DEFAULT_CONFIRM):
    return L.classify_links(_t(spark, folder, "link_decisions"), confirm)


def fuzzy_review_band(spark, folder, threshold=0.70, confirm=L.DEFAULT_CONFIRM):
    fuzzy = link_fuzzy(spark, folder, threshold, confirm)
    return fuzzy.where(F.col("status") == "review").select("record_id", "entity_id", "confidence")


# --- keyed writes ----------------------------------------------------------

def _incoming_csv(spark, folder) -> DataFrame:
    return H.harmonise_csv_rows(_t(spark, folder, "feed_lines"))


def upsert_records(spark, folder, run_ts=DEFAULT_RUN_TS):
    out = K.upsert_records(_t(spark, folder, "titles"), _incoming_csv(spark, folder), ["source_file", "line_no"], run_ts)
    return out.select("record_id", *K.RECORD_FIELDS, "fetched_at")


def _new_decisions(spark, folder, run_ts) -> DataFrame:
    return link_cascade(spark, folder).withColumn("matched_at", F.lit(run_ts).cast("timestamp"))


def append_links(spark, folder, run_ts=DEFAULT_RUN_TS):
    return K.append_links(_t(spark, folder, "link_decisions"), _new_decisions(spark, folder, run_ts))


def upsert_entities(spark, folder, run_ts=DEFAULT_RUN_TS):
    triples = _t(spark, folder, "kb_triples")
    decisions = link_cascade(spark, folder)
    return K.upsert_entities(_t(spark, folder, "kb_entities"), decisions, G.entity_facts(triples), run_ts)


# --- export ----------------------------------------------------------------

def _enriched(spark, folder) -> DataFrame:
    return X.enrich_links(_t(spark, folder, "link_decisions"), _t(spark, folder, "titles"), _t(spark, folder, "kb_entities"))


def enrich_links(spark, folder):
    return _enriched(spark, folder)


def nest_export(spark, folder):
    return X.nest_export(_enriched(spark, folder))


def filter_by_status(spark, folder, status="review"):
    return X.filter_by_status(_t(spark, folder, "link_decisions"), status)


def ordered_export(spark, folder):
    return X.ordered_export(_enriched(spark, folder))


def export_only(spark, folder, status=None, output: str | None = None):
    """Write the nested export as JSON Lines (default: under the state folder) and return its rows."""
    links = X.filter_by_status(_t(spark, folder, "link_decisions"), status)
    nested = X.nest_export(X.enrich_links(links, _t(spark, folder, "titles"), _t(spark, folder, "kb_entities")))
    output = output or os.path.join(job_folder(spark, "export", _name(folder), status), "export")
    write_jsonl(nested, output)
    return spark.read.schema(nested.schema).json(output)


def jsonl_export(spark, folder, output: str | None = None):
    """Write the full export and return the written lines as text."""
    nested = nest_export(spark, folder)
    output = output or os.path.join(job_folder(spark, "jsonl", _name(folder)), "export")
    write_jsonl(nested, output)
    return spark.read.text(output).withColumnRenamed("value", "line")


# --- graph -----------------------------------------------------------------

def entity_id_from_uri(spark, folder):
    return G.entity_ids(_t(spark, folder, "kb_triples"))


def entities_by_claim(spark, folder):
    return G.entities_by_claim(_t(spark, folder, "kb_triples"), _t(spark, folder, "titles"))


def unclaimed_entities(spark, folder):
    return G.unclaimed_entities(_t(spark, folder, "kb_triples"))


def resolve_claims(spark, folder):
    return G.resolve_claims(_t(spark, folder, "kb_triples")).select("claim", "entity_id", "n_claimants")


def claim_conflicts(spark, folder):
    return G.claim_conflicts(_t(spark, folder, "kb_triples"), _t(spark, folder, "titles"))


def bounded_pool(spark, folder, offset=0, limit=1000):
    return G.bounded_pool(_t(spark, folder, "kb_triples"), offset, limit)


def bindings_flatten(spark, folder, unreadable: str | None = None):
    """Bindings of all readable responses; the others are listed in the new folder ``unreadable`` (default: in the run's)."""
    responses = _t(spark, folder, "kb_bindings")
    _set_aside(G.invalid_responses(responses), unreadable or os.path.join(_new_run(spark, folder, "bindings"), "unreadable"))
    return G.response_bindings(responses).drop("query_kind")


# --- similarity ------------------------------------------------------------

def _pool(spark, folder) -> DataFrame:
    return G.unclaimed_entities(_t(spark, folder, "kb_triples"))


def name_variants(spark, folder):
    return SIM.name_variants(_t(spark, folder, "titles"), _pool(spark, folder))


def token_sort_keys(spark, folder):
    return SIM.token_sort_keys(name_variants(spark, folder))


def similarity_join(spark, folder, threshold=0.85):
    return SIM.similarity_join(_t(spark, folder, "titles"), _pool(spark, folder), threshold).select(
        "record_id", "record_slot", "entity_id", "entity_slot", "score"
    )


def minhash_similarity_join(spark, folder, threshold=0.85):
    return SIM.similarity_join(_t(spark, folder, "titles"), _pool(spark, folder), threshold, mode="minhash").select(
        "record_id", "record_slot", "entity_id", "entity_slot", "score"
    )


def duplicate_records(spark, folder, threshold=0.85):
    """Records that are probably the same work under two keys."""
    return SIM.duplicate_records(_t(spark, folder, "titles"), threshold)


def work_groups(spark, folder, threshold=L.DEFAULT_THRESHOLD):
    """Every record with the work it belongs to, by chains of duplicates, and the entities of that work."""
    return SIM.work_groups(_t(spark, folder, "titles"), _t(spark, folder, "link_decisions"), threshold)


def link_accuracy(spark, folder):
    """Precision and recall of linking by title, for several thresholds."""
    return L.link_accuracy(_t(spark, folder, "titles"), _t(spark, folder, "kb_triples"))


def best_candidate(spark, folder):
    return SIM.best_candidate(_t(spark, folder, "titles"), _pool(spark, folder)).select("record_id", "entity_id", "score")


def minhash_recall_report(spark, folder, threshold=0.85):
    """How many qualifying name pairs the fast MinHash join keeps, per key-length band."""
    return SIM.minhash_recall(_t(spark, folder, "titles"), _pool(spark, folder), threshold)


# --- quality ---------------------------------------------------------------

def rule_required_fields(spark, folder):
    t = _t(spark, folder, "titles")
    return Q.single_rule(t, Q.rule_required_fields())


def rule_score_range(spark, folder):
    t = _t(spark, folder, "titles")
    return Q.single_rule(t, Q.rule_score_range())


def rule_year_validity(spark, folder):
    t = _t(spark, folder, "titles")
    return Q.single_rule(t, Q.rule_year_validity())


def rule_episodes_non_negative(spark, folder):
    t = _t(spark, folder, "titles")
    return Q.single_rule(t, Q.rule_episodes_non_negative())


def quality_issues(spark, folder):
    return Q.quality_issues(_t(spark, folder, "titles"))


def quality_split(spark, folder):
    return Q.quality_split(_t(spark, folder, "titles"))


def synopsis_present(df: DataFrame):
    """Example extra rule: a record needs a synopsis."""
    return F.when(F.col("synopsis").isNull(), F.lit("synopsis is missing"))


def custom_rules(spark, folder, rules=None):
    rules = rules if rules is not None else [*Q.default_rules(), ("synopsis_present", synopsis_present)]
    return Q.quality_split(_t(spark, folder, "titles"), rules)


def replace_issues(spark, folder, run_ts=DEFAULT_RUN_TS, since=DEFAULT_SINCE):
    titles = _t(spark, folder, "titles")
    checked = titles.where(F.col("fetched_at") >= F.lit(since).cast("timestamp")).select("record_id")
    return Q.replace_issues(_t(spark, folder, "title_issues"), titles, checked, run_ts)


# --- reports ---------------------------------------------------------------

def record_count(spark, folder):
    return R.record_count(_t(spark, folder, "titles"))


def flagged_record_count(spark, folder):
    return R.flagged_record_count(_t(spark, folder, "title_issues"))


def status_counts(spark, folder):
    return R.status_counts(_t(spark, folder, "link_decisions"))


def match_rate(spark, folder):
    return R.match_rate(_t(spark, folder, "link_decisions"))


def confidence_bands(spark, folder):
    return R.confidence_bands(_t(spark, folder, "link_decisions"))


def report_only(spark, folder):
    return R.linkage_report(_t(spark, folder, "titles"), _t(spark, folder, "title_issues"), _t(spark, folder, "link_decisions"))


def table_census(spark, folder):
    return R.table_census({n: _t(spark, folder, n) for n in ("titles", "title_issues", "kb_entities", "link_decisions", "stage_marks")})


def duplicate_decisions(spark, folder):
    return R.duplicate_decisions(_t(spark, folder, "link_decisions"))


def round_stats(spark, folder, since=DEFAULT_SINCE, until=DEFAULT_UNTIL):
    lines = _t(spark, folder, "feed_lines")
    accepted = H.harmonise_lines(lines).where(F.col("accepted")).join(
        lines.select("source_file", "line_no", "landed_at"), ["source_file", "line_no"]
    )
    return R.round_stats(accepted, _t(spark, folder, "titles"), _t(spark, folder, "title_issues"),
                         _t(spark, folder, "link_decisions"), since, until)


def progress_marks(spark, folder):
    lines = _t(spark, folder, "feed_lines")
    per_file = H.harmonise_lines(lines).where(F.col("accepted")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    last = per_file.agg(F.max_by(F.struct("source_file", "n"), "source_file").alias("m")).select(
        F.col("m.source_file").alias("last_file"), F.col("m.n").cast("bigint").alias("last_row")
    )
    last_page = P.usable_pages(_t(spark, folder, "feed_pages")).agg(F.max("page").alias("last_page"))
    max_id = pending_records(spark, folder).agg(F.max("record_id").alias("max_record_id"))
    k = F.lit(1).alias("_k")
    return (
        last.select(k, "*").join(last_page.select(k, "*"), "_k").join(max_id.select(k, "*"), "_k")
        .select(
            "last_file", "last_row",
            F.when(F.col("last_file").isNotNull(), F.concat_ws(":", "last_file", F.col("last_row").cast("string"))).alias("fetch_csv"),
            F.col("last_page").cast("bigint").alias("last_page"), "max_record_id",
        )
    )


# --- CSV landing area ------------------------------------------------------

def _first_csv(spark, folder) -> str | None:
    row = _t(spark, folder, "feed_lines").where(C.is_csv(F.col("source_file"))).agg(F.min("source_file")).first()
    return row[0]


def csv_scan(spark, folder, file: str | None = None):
    """One file's cells; without ``file`` the first CSV file by name."""
    file = file or _first_csv(spark, folder) or ""
    return C.csv_scan(_t(spark, folder, "feed_lines"), file)


def csv_directory_scan(spark, folder):
    return C.csv_directory_scan(_t(spark, folder, "feed_lines"))


def csv_layout_profile(spark, folder):
    return C.layout_profile(_t(spark, folder, "feed_lines"))


def layout_groups(spark, folder):
    return C.layout_groups(_t(spark, folder, "feed_lines"))


def clean_sentinels(spark, folder):
    return H.clean_sentinels(_t(spark, folder, "feed_lines"))


def coalesce_aliases(spark, folder):
    return H.coalesce_fields(H.scanned_lines(_t(spark, folder, "feed_lines")), fallback=False)


def canonical_fallback(spark, folder):
    return H.coalesce_fields(H.scanned_lines(_t(spark, folder, "feed_lines")), fallback=True)


def _checked_lines(spark, folder, run: str, extract_year: bool = False) -> DataFrame:
    """Typed fields of all non-blank CSV lines with their key check, parsed once into the run's folder."""
    checked = H.typed(H.harmonise_lines(_t(spark, folder, "feed_lines")), extract_year, keep=("accepted", "reason"))
    return _set_aside(checked, os.path.join(run, "checked"))


def reject_bad_keys(spark, folder, quarantine: str | None = None):
    """Every CSV line with its key or the reason it has none; rejected lines are also written to a new quarantine folder."""
    run = _new_run(spark, folder, "keys")
    checked = _checked_lines(spark, folder, run)
    _set_aside(H.quarantine(_t(spark, folder, "feed_lines"), checked), quarantine or os.path.join(run, "quarantine"))
    return checked.select("source_file", "line_no", "record_id", "accepted", "reason")


def rejected_rows_quarantine(spark, folder, quarantine: str | None = None):
    """The lines that cannot become records, as written to a new quarantine folder."""
    return _set_aside(H.quarantine(_t(spark, folder, "feed_lines")), quarantine or os.path.join(_new_run(spark, folder, "quarantine"), "lines"))


def _accepted_text(spark, folder) -> DataFrame:
    return H.harmonise_lines(_t(spark, folder, "feed_lines")).where(F.col("accepted"))


def lenient_integers(spark, folder):
    return _accepted_text(spark, folder).select(
        "source_file", "line_no", *[lenient_bigint(F.col(f)).alias(f) for f in H.INTEGER_FIELDS]
    )


def lenient_doubles(spark, folder):
    return H.typed(_accepted_text(spark, folder)).select("source_file", "line_no", "score")


def parse_name_lists(spark, folder):
    return H.typed(_accepted_text(spark, folder)).select("source_file", "line_no", "studios", "genres")


def extract_year(spark, folder):
    acc = _accepted_text(spark, folder)
    return acc.select(
        "source_file", "line_no", F.col("year").alias("year_text"),
        F.coalesce(lenient_bigint(F.col("year")), extract_year_digits(F.col("year"))).alias("year"),
    )


def harmonise_csv_rows(spark, folder, extract_year: bool = False, quarantine: str | None = None):
    """Typed records of accepted lines; rejected lines are written to a quarantine folder first.

    Lines are parsed once into a table under a fresh run folder; the
    quarantine and the records both read that table.  ``quarantine`` names a
    new folder for the set-aside lines (by default one inside the run folder).
    """
    run = _new_run(spark, folder, "harmonise")
    checked = _checked_lines(spark, folder, run, extract_year)
    _set_aside(H.quarantine(_t(spark, folder, "feed_lines"), checked), quarantine or os.path.join(run, "quarantine"))
    return checked.where(F.col("accepted")).drop("accepted", "reason")


def ingest_counts(spark, folder):
    return H.ingest_counts(_t(spark, folder, "feed_lines"))


def bounded_ingest(spark, folder, max_items: int | None = 1000):
    acc = H.harmonise_lines(_t(spark, folder, "feed_lines")).where(F.col("accepted"))
    ranked = ordinal_within(acc.select("source_file", "line_no", "record_id"), [], ["source_file", "line_no"], "rank")
    return ranked.where(F.col("rank") <= max_items) if max_items else ranked


def _lines_after_cursor(spark, folder, fields: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Accepted lines that the saved CSV cursor has not reached."""
    marks = _t(spark, folder, "stage_marks").where(F.col("stage") == "fetch_csv").select("last_value").first()
    cursor = rounds.split_cursor(marks["last_value"] if marks else None)
    lines = _t(spark, folder, "feed_lines")
    if cursor is not None:
        lines = lines.where(F.col("source_file") >= F.lit(cursor[0]))
    return rounds.after_cursor(fields(H.harmonise_lines(lines)), cursor)[0]


def resume_files(spark, folder):
    keys = _lines_after_cursor(spark, folder, lambda checked: checked.select("source_file", "line_no", "record_id", "accepted"))
    return keys.select("source_file", "line_no", "record_id")


def catalog_changes(spark, folder):
    """What loading the new CSV lines would change in the catalog, which is left as it is."""
    path = os.path.join(_new_run(spark, folder, "changes"), "checked")
    new = _lines_after_cursor(spark, folder, lambda checked: _set_aside(H.typed(checked, keep=("accepted",)), path))
    return K.record_changes(_t(spark, folder, "titles"), new, ["source_file", "line_no"])


# --- API pages -------------------------------------------------------------

def paged_json_ingest(spark, folder):
    return P.paged_json_ingest(_t(spark, folder, "feed_pages"))


def pluck_names(spark, folder):
    return P.pluck_names(_t(spark, folder, "feed_pages"))


def harmonise_api_items(spark, folder):
    return P.harmonise_api_items(_t(spark, folder, "feed_pages"))


def resume_pages(spark, folder, max_pages: int | None = 2):
    mark = _t(spark, folder, "stage_marks").where(F.col("stage") == "fetch").select("last_value").first()
    after = int(mark["last_value"]) if mark and mark["last_value"].strip().lstrip("-").isdigit() else 0
    return P.resume_pages(_t(spark, folder, "feed_pages"), after, max_pages)


def retain_payload(spark, folder):
    csv = H.harmonise_csv_rows(_t(spark, folder, "feed_lines"))
    csv_rows = csv.select(
        F.lit("csv").alias("source"), "source_file", "line_no",
        F.lit(None).cast("bigint").alias("page"), F.lit(None).cast("int").alias("position"),
        "record_id", H.csv_payload(csv).alias("raw_json"),
    )
    items = P.paged_json_ingest(_t(spark, folder, "feed_pages")).where(F.col("record_id").isNotNull())
    api_rows = items.select(
        F.lit("api").alias("source"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"), "page", "position", "record_id", F.col("item").alias("raw_json"),
    )
    return csv_rows.unionByName(api_rows)


def multi_source_ingest(spark, folder):
    """Latest arrival per key over all CSV lines, then all API items; NULLs overwrite."""
    lines = _t(spark, folder, "feed_lines")
    if lines.where(C.is_csv(F.col("source_file"))).limit(1).count() == 0:
        raise FileNotFoundError("no CSV file to read in the landing area")
    csv = H.harmonise_csv_rows(lines).select(
        F.lit("csv").alias("source"), F.lit(0).alias("_src"), "source_file", "line_no",
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("page"),
        F.lit(None).cast("int").alias("position"), "record_id", *K.RECORD_FIELDS,
    )
    api = P.harmonise_api_items(_t(spark, folder, "feed_pages")).select(
        F.lit("api").alias("source"), F.lit(1).alias("_src"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"), "fetched_at", "page", "position", "record_id", *K.RECORD_FIELDS,
    )
    both = csv.unionByName(api)
    return K.latest_per_key(
        both, "record_id", ["_src", "source_file", "line_no", "fetched_at", "page", "position"],
        ["source", *K.RECORD_FIELDS],
    )


def record_lineage(spark, folder):
    """For every record the line or item that delivered it last, its arrivals, failed rules and link time."""
    lines = _t(spark, folder, "feed_lines")
    landed = lines.select("source_file", "line_no", F.col("landed_at").alias("arrived_at")).dropDuplicates(["source_file", "line_no"])
    accepted = H.harmonise_lines(lines).where("accepted").select("record_id", "source_file", "line_no")
    items = P.paged_json_ingest(_t(spark, folder, "feed_pages")).where("record_id is not null")
    return record_lineage_of(
        _t(spark, folder, "titles"), accepted.join(landed, ["source_file", "line_no"]), items.withColumnRenamed("fetched_at", "arrived_at"),
        _t(spark, folder, "title_issues"), _t(spark, folder, "link_decisions"),
    )


# --- rounds ----------------------------------------------------------------

def open_catalog(spark: SparkSession, folder: str, catalog: str) -> Store:
    """The lasting catalog of that name over the tables of ``folder``, as the last committed round left it."""
    return Store(spark, job_folder(spark, "catalog", _name(folder), catalog), folder)


def _commit_once(store: Store, key: str, work: Callable[[Round], dict]) -> Callable[[str], DataFrame]:
    """Run ``work`` in a round unless ``key`` was committed; either way, a reader of the tables as that round left them."""
    if store.find(key) is None:
        rnd = store.begin(key)
        rnd.commit(work(rnd))
    return store.after(key)


def csv_ingest_round(spark, folder, run_ts=DEFAULT_RUN_TS, max_items: int | None = None, catalog="csv_ingest_round"):
    def ingest(rnd: Round) -> dict:
        return {"fetched": rounds.csv_ingest(rnd, _t(spark, folder, "feed_lines"), run_ts, max_items)["fetched"]}

    read = _commit_once(open_catalog(spark, folder, catalog), f"csv_ingest|{run_ts.isoformat()}|{max_items}", ingest)
    return read("titles").select(*rounds.TITLE_COLUMNS)


def page_ingest_round(spark, folder, run_ts=DEFAULT_RUN_TS, max_pages: int | None = 2, catalog="page_ingest_round"):
    def ingest(rnd: Round) -> dict:
        return {"fetched": rounds.page_ingest(rnd, _t(spark, folder, "feed_pages"), run_ts, max_pages)["fetched"]}

    read = _commit_once(open_catalog(spark, folder, catalog), f"page_ingest|{run_ts.isoformat()}|{max_pages}", ingest)
    return read("titles").select(*rounds.TITLE_COLUMNS)


def _quality_run(spark, folder, run_ts, scope: DataFrame | None, catalog: str) -> Callable[[str], DataFrame]:
    ids = None if scope is None else tuple(scope.select("record_id").distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("record_id"))).first())
    key = f"quality|{run_ts.isoformat()}|{ids}"
    return _commit_once(open_catalog(spark, folder, catalog), key, lambda rnd: rounds.quality_check(rnd, run_ts, scope))


def quality_round(spark, folder, run_ts=DEFAULT_RUN_TS, scope: DataFrame | None = None, catalog="quality_round"):
    """Check the records of ``scope`` (default: all) and return the new table of issues; ``checked_records`` has the ids."""
    return _quality_run(spark, folder, run_ts, scope, catalog)("title_issues").select("record_id", "rule_name", "detail", "created_at")


def checked_records(spark, folder, run_ts=DEFAULT_RUN_TS, scope: DataFrame | None = None, catalog="quality_round"):
    """The records that a quality round checked: (record_id, passed, issues), issues in rule order."""
    return _quality_run(spark, folder, run_ts, scope, catalog)("round_checked")


def _linking_run(spark, folder, run_ts, threshold, fail_after, catalog) -> Callable[[str], DataFrame]:
    def link(rnd: Round) -> dict:
        return rounds.link_pending(rnd, _t(spark, folder, "kb_triples"), run_ts, threshold, fail_after=fail_after)

    return _commit_once(open_catalog(spark, folder, catalog), f"linking|{run_ts.isoformat()}|{threshold}", link)


def linking_round(spark, folder, run_ts=DEFAULT_RUN_TS, threshold=L.DEFAULT_THRESHOLD, fail_after: str | None = None, catalog="linking_round"):
    return _linking_run(spark, folder, run_ts, threshold, fail_after, catalog)("link_decisions")


def resume_linking(spark, folder, run_ts=DEFAULT_RUN_TS, threshold=L.DEFAULT_THRESHOLD, catalog="linking_round"):
    """Finish (or run) the linking round for ``run_ts``; return the decisions that round made.

    A stopped attempt left nothing committed, so the resumed round decides
    every record still pending, with the whole cascade, exactly once.
    """
    return _linking_run(spark, folder, run_ts, threshold, None, catalog)("round_decisions").select(*L.DECISION_COLUMNS)


def relink_unmatched(spark, folder, run_ts=DEFAULT_RUN_TS, catalog="relink_unmatched"):
    """Link records once closed as unmatched to today's graph, in place of their old decisions; return the new links."""
    key = f"relink|{run_ts.isoformat()}"
    read = _commit_once(open_catalog(spark, folder, catalog), key, lambda rnd: rounds.relink_unmatched(rnd, _t(spark, folder, "kb_triples"), run_ts))
    return read("round_decisions").select(*L.DECISION_COLUMNS)


def recheck_links(spark, folder, run_ts=DEFAULT_RUN_TS, apply=False, catalog="recheck_links"):
    """Compare confirmed links with what today's titles and graph give; ``apply`` replaces those that no longer hold."""
    store, triples = open_catalog(spark, folder, catalog), _t(spark, folder, "kb_triples")
    if apply:
        found = _commit_once(store, f"recheck|{run_ts.isoformat()}", lambda rnd: rounds.recheck_matched(rnd, triples, run_ts))("round_rechecked")
    else:
        found = L.recheck_links(store.read("titles"), store.read("link_decisions"), triples)
    return found.select("record_id", "stored_entities", "entity_id", "match_method", "confidence", "change")


def link_from_responses(spark, folder, run_ts=DEFAULT_RUN_TS, unreadable="skip", catalog="link_from_responses"):
    """Link pending records to the entities of landed graph responses; return the new links.

    Unreadable responses are left out and listed in the catalog's table
    ``unreadable_responses``; with ``unreadable='fail'`` any of them ends the job first.
    """
    key = f"responses|{run_ts.isoformat()}|{unreadable}"
    read = _commit_once(
        open_catalog(spark, folder, catalog), key, lambda rnd: rounds.link_from_responses(rnd, _t(spark, folder, "kb_bindings"), run_ts, unreadable)
    )
    return read("round_decisions").select(*L.DECISION_COLUMNS)


def _counter_rows(spark, rows: list[dict], lead: str = "") -> DataFrame:
    """Counters of a few rounds as a table."""
    columns = [*lead.split(), *rounds.ZERO]
    return spark.createDataFrame([tuple(int(r[c]) for c in columns) for r in rows], ", ".join(f"{c} bigint" for c in columns))


def incremental_linkage(
    spark, folder, source="csv", run_ts=DEFAULT_RUN_TS, max_items: int | None = None, max_pages: int | None = 2,
    threshold=L.DEFAULT_THRESHOLD, skip_fetch=False, skip_match=False, export: str | None = None, catalog="incremental_linkage",
):
    """One whole round and its counters; ``export`` names a folder for the links as JSON Lines."""
    store = open_catalog(spark, folder, catalog)
    return _counter_rows(
        spark, [rounds.incremental_linkage(store, source, run_ts, max_items, max_pages, threshold, skip_fetch, skip_match, export)]
    )


def multi_round_replay(spark, folder, start=DEFAULT_RUN_TS, max_items: int = 500, catalog="multi_round_replay"):
    return _counter_rows(spark, rounds.multi_round_replay(open_catalog(spark, folder, catalog), start, max_items), "round")


# Loading and linking as separate runs: CSV, link, pages, CSV again, link again.
LOAD_THEN_LINK = (
    {"source": "csv", "skip_match": True},
    {"skip_fetch": True},
    {"source": "pages", "max_pages": None, "skip_match": True},
    {"source": "csv", "skip_match": True},
    {"skip_fetch": True},
)


def load_then_link(spark, folder, start=DEFAULT_RUN_TS + dt.timedelta(days=1), catalog="load_then_link"):
    """Load and link in separate runs over one catalog, with the counters of each run and the report after it."""
    out = None
    for k, settings in enumerate(LOAD_THEN_LINK, 1):
        store = open_catalog(spark, folder, catalog)  # opened anew: a run knows only what earlier ones saved
        key = f"load_then_link|{start.isoformat()}|{k}"
        counters = rounds.incremental_linkage(store, run_ts=start + dt.timedelta(seconds=k), run_key=key, **settings)
        read = store.after(key)
        report = R.linkage_report(read("titles"), read("title_issues"), read("link_decisions"))
        row = report.select(
            F.lit(k).alias("run"), *[F.lit(n).cast("bigint").alias(name) for name, n in counters.items()], "total_records", "flagged_records",
            *[F.col(status).alias(f"total_{status}") for status in R.STATUSES], "match_rate",
        )
        out = row if out is None else out.unionByName(row)
    return out


def run_and_export(spark, folder, run_ts=DEFAULT_RUN_TS + dt.timedelta(days=1), status: str | None = None, output: str | None = None,
                   catalog="run_and_export"):
    """One whole CSV round, then the links that the catalog holds, written as JSON Lines and read back."""
    store = open_catalog(spark, folder, catalog)
    output = output or os.path.join(store.root, f"export-{status or 'all'}")
    rounds.incremental_linkage(store, "csv", run_ts, export_path=output, status=status)
    shape = X.nest_export(_enriched(spark, folder)).schema
    return spark.read.schema(shape).json(output)
