"""Reading the corpus tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``:

* ``corpus_files``   the folder listing: (file_id, collection, file_name, size_bytes, modified_at)
* ``file_lines``     the lines a scan reads: (file_id, byte_offset, line)
* ``file_changes``   the change feed: (change_id, collection, file_name, change, file_id,
                     changed_at, arrived_at)
* ``stage_lines``    stored stage output of earlier runs: (run_id, stage, part_file, line_no, line)
* ``scoring_runs``   one row per earlier run: (run_id, input_folder, n_docs, completed_stage, ...)
* ``doc_labels``     topic labels: (file_id, topic, labeled_at)
* ``search_queries`` free-text searches: (query_id, collection, query_text, asked_at)

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "corpus_files",
    "file_lines",
    "file_changes",
    "stage_lines",
    "scoring_runs",
    "doc_labels",
    "search_queries",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


class TableFolder:
    """Lazy access to the tables of one table folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
