"""Licence scan: whole texts and whole lines looked up among known licences by the digest of a canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.common import stored

# Notices that stand for a licence, on a line or as a text of their own.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}

# Spellings that count as the same, as licence matching guidelines list them.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "utilis": "utiliz",
    "recognis": "recogniz",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "judgement": "judgment",
    "labelling": "labeling",
    "programme": "program",
    "whilst": "while",
    "copyright owner": "copyright holder",
    "http://": "https://",
}


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, punctuation or spacing, with one spelling for each word; line breaks stay."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*(?:copyright|\(c\)|©)[^\n]*$", "")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def whole(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license_id, text)`` of the licence texts and notices that come with the library."""
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in files(__package__).joinpath("known_licenses").iterdir()]
    return spark.createDataFrame(
        sorted(texts) + [(name, notice) for name, notices in NOTICES.items() for notice in notices], "license_id string, text string"
    )


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licences that a text, or a line of it, consists of.

    Returns ``(id, whole_text, licenses)`` for every row: whether the entire text
    is a licence, and the ids of all that were found, sorted.  ``known`` holds
    ``(license_id, text)`` rows.

    Null and empty texts have no licence, nor have known texts that normalise to
    nothing.  Rows that repeat an id each get all licences of that id; rows
    without one get none.  Other columns are ignored.
    """
    digests = (
        known.select("license_id", whole(canonical(F.col("text"))).alias("plain"))
        .where("plain <> ''")
        .select("license_id", F.sha2("plain", 256).alias("digest"))
        .distinct()
    )
    texts = docs.select(F.col(id_col).alias("id"), canonical(F.coalesce(text_col, F.lit(""))).alias("lines"))
    pieces = texts.select(
        "id",
        F.posexplode(F.concat(F.array(whole(F.col("lines"))), F.transform(F.split("lines", "\n"), lambda line: F.trim(line)))).alias("line_no", "piece"),
    ).where("piece <> '' and id is not null")
    found = pieces.select("id", "line_no", F.sha2("piece", 256).alias("digest")).join(stored(digests), "digest")
    by_id = found.groupBy("id").agg(
        F.max(F.col("line_no") == 0).alias("whole_text"), F.array_sort(F.collect_set("license_id")).alias("licenses")
    )
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(by_id, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        )
    )
