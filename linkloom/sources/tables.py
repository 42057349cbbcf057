"""Reading the stored and landed tables of a catalog folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Landed inputs and stored state of one catalog.
LANDED_TABLES = ("feed_lines", "feed_pages", "kb_triples", "kb_bindings")
STORED_TABLES = ("titles", "title_issues", "link_decisions", "kb_entities", "stage_marks")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (a single Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a catalog folder."""
    return spark.read.parquet(table_path(folder, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs may have written; empty if the path does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
