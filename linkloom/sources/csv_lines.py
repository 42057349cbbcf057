"""Landed CSV extracts, one row per physical line: layouts, cells and numbering.

Lines arrive as ``feed_lines(source_file, line_no, line, landed_at)``.  Line 0
of each file is its header.  A file's layout (delimiter and header) is read
from its header alone, so each file keeps its own columns: nothing is matched
by position across files.  Every data line is split on its own with native
regular expressions, so a file is not a unit of work and one huge file spreads
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.sequence import ordinal_within
from linkloom.functions.text import is_blank
from linkloom.session import broadcast_if_small, spread

# Candidate delimiters, in tie-break order (comma wins a tie).
DELIMITERS = (",", ";", "\t", "|")
BOM = "\ufeff"
# Files whose layouts may be broadcast to the line scan (about 1 KB each).
MAX_BROADCAST_FILES = 50_000


def _split_pattern(d: str) -> str:
    e = {"\t": "\\t", "|": "\\|"}.get(d, d)
    # A cell is either quoted (runs to the next lone quote, doubled quotes
    # inside, then any text up to the delimiter) or plain text.  A line feed
    # put after the line ends its last cell, so an unclosed quote takes the rest.
    return r'("(?:[^"\n]++|"")*+(?:"[^' + e + r'\n]*+)?|[^' + e + r'\n]*+)[' + e + r'\n]'


def _unquote(cell: Column) -> Column:
    m = r'^"((?:[^"]++|"")*+)"?(.*)$'
    inner = F.replace(F.regexp_extract(cell, m, 1), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), F.concat(inner, F.regexp_extract(cell, m, 2))).otherwise(cell)


def split_cells(text: Column, delimiter: Column) -> Column:
    """Split a line into cells with the file's delimiter and double-quote rules."""
    raw = F.lit(None).cast("array<string>")
    for d in DELIMITERS:
        raw = F.when(delimiter == d, F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(_split_pattern(d)), 1)).otherwise(raw)
    return F.transform(raw, _unquote)


def is_csv(source_file: Column) -> Column:
    return F.lower(source_file).endswith(".csv")


def pick_delimiter(header: Column) -> Column:
    """The candidate delimiter occurring most often in the header; comma on a tie or when none occurs."""
    counts = [F.length(header) - F.length(F.replace(header, F.lit(d), F.lit(""))) for d in DELIMITERS]
    best = F.greatest(*counts)
    out = F.lit(DELIMITERS[-1])
    for d, c in reversed(list(zip(DELIMITERS, counts))):
        out = F.when(c == best, F.lit(d)).otherwise(out)
    ties = sum((c == best).cast("int") for c in counts)
    return F.when(ties > 1, F.lit(",")).otherwise(out)


def layouts(lines: DataFrame) -> DataFrame:
    """One row per CSV file: delimiter, header cells, column count and byte-order-mark flag."""
    heads = lines.where(is_csv(F.col("source_file")) & (F.col("line_no") == 0))
    text = F.regexp_replace(F.col("line"), "^" + BOM, "")
    return heads.select(
        "source_file",
        F.col("line").startswith(BOM).alias("has_bom"),
        text.alias("_h"),
    ).withColumn("delimiter", pick_delimiter(F.col("_h"))).withColumn(
        "header", split_cells(F.col("_h"), F.col("delimiter"))
    ).select(
        "source_file", "delimiter", "header", F.size("header").cast("int").alias("n_columns"), "has_bom"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines (line_no > 0) of CSV files."""
    return lines.where(is_csv(F.col("source_file")) & (F.col("line_no") > 0) & ~is_blank(F.col("line")))


def scan(lines: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Non-blank data lines of every CSV file with the file's header and the line's cells."""
    layout = layouts(lines) if layout is None else layout
    keep = [c for c in layout.columns if c not in ("n_columns", "has_bom")]
    # One small row per file: broadcast it when the file count allows, so the
    # lines are parsed where they are read, without a shuffle.
    per_file = broadcast_if_small(layout.select(*keep), MAX_BROADCAST_FILES)
    return spread(data_lines(lines)).join(per_file, "source_file").withColumn(
        "cells", split_cells(F.col("line"), F.col("delimiter"))
    )


def number_rows(scanned: DataFrame) -> DataFrame:
    """Add row_no: 1-based position of each data line within its file."""
    return ordinal_within(scanned, ["source_file"], ["line_no"], "row_no")


def csv_scan(lines: DataFrame, file: str) -> DataFrame:
    """One file's data lines as cells, numbered from 1."""
    one = lines.where(F.col("source_file") == F.lit(file))
    return number_rows(scan(one)).select("source_file", "line_no", "row_no", "header", "cells")


def file_ranks(layout: DataFrame) -> DataFrame:
    """Rank of each CSV file by name (one row per file, a small table)."""
    return layout.select("source_file").withColumn(
        "file_rank", F.row_number().over(Window.orderBy("source_file")).cast("bigint")
    )


def csv_directory_scan(lines: DataFrame) -> DataFrame:
    """Every CSV file's data lines with its own header, numbered per file, files ranked by name."""
    layout = layouts(lines)
    scanned = number_rows(scan(lines, layout))
    return scanned.join(file_ranks(layout), "source_file").select(
        "source_file", "file_rank", "line_no", "row_no", "header", "cells"
    )


KEY_ALIASES = ("mal_id", "anime_id", "MAL_ID", "uid")


def layout_profile(lines: DataFrame) -> DataFrame:
    """Per CSV file: delimiter, header, column count, BOM flag, key alias and data-line count."""
    layout = layouts(lines)
    key_alias = F.lit(None).cast("string")
    for a in reversed(KEY_ALIASES):
        key_alias = F.when(F.array_contains(F.col("header"), a), F.lit(a)).otherwise(key_alias)
    counts = data_lines(lines).groupBy("source_file").agg(F.count(F.lit(1)).alias("data_lines"))
    return layout.join(counts, "source_file", "left").select(
        "source_file", "delimiter", "header", "n_columns", "has_bom",
        key_alias.alias("key_alias"), F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )


def layout_groups(lines: DataFrame) -> DataFrame:
    """Distinct (delimiter, header) layouts with their files and lines, to plan one scan per layout."""
    return layout_profile(lines).groupBy("delimiter", "header").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("data_lines").cast("bigint").alias("n_lines"),
        F.min("source_file").alias("first_file"),
    )
