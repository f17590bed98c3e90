from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexiweight.operators import stats
from lexiweight.plans import change_queries

QUERIES = [
    "apply_file_changes",
    "tfidf_after_changes",
    "tfidf_as_of",
    "term_counts_upsert",
    "changed_document_term_diff",
    "collection_term_drift",
    "corpus_size_history",
    "late_change_audit",
    "corpus_integrity_check",
    "document_frequency_history",
]


def test_count_upsert_is_idempotent(spark, sf001):
    from lexiweight.sources.tables import TableFolder

    tables = TableFolder(spark, sf001)
    once = change_queries.term_counts_upsert(spark, sf001)
    twice = change_queries.upsert_counts(once, tables.corpus_files, tables.file_changes, tables.file_lines)
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_count_update_leaves_other_partitions_alone(spark, scratch):
    path = f"{scratch}/counts"
    names = [f"{n}.txt" for n in range(12)]
    listing = spark.createDataFrame(
        [(n, "notes", name, None) for n, name in enumerate(names)],
        "file_id long, collection string, file_name string, modified_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(n, 0, f"word{n} shared") for n in range(13)], "file_id long, byte_offset long, line string"
    )
    # One document is replaced by another version, one is deleted.
    changes = spark.createDataFrame(
        [(1, "notes", "3.txt", "put", 12, "2026-08-01"), (2, "notes", "5.txt", "delete", None, "2026-08-02")],
        "change_id long, collection string, file_name string, change string, file_id long, changed_at string",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))

    def stored_files():
        return {(p.parent.name, p.name) for p in Path(path).glob("part=*/*.parquet")}

    change_queries.store_counts(stats.document_term_counts(listing, lines), path, partitions=64)
    before = stored_files()
    for _ in range(2):
        change_queries.update_stored_counts(spark, path, listing, changes, lines, partitions=64)
        got = {(r.file_name, r.term, r.term_count) for r in change_queries.stored_counts(spark, path).collect()}
        expected = {(name, term, 1) for n, name in enumerate(names) if n not in (3, 5) for term in (f"word{n}", "shared")}
        assert got == expected | {("3.txt", "word12", 1), ("3.txt", "shared", 1)}
    touched = {part for part, _ in stored_files() - before}
    assert 1 <= len(touched) <= 2
    assert {f for f in before if f[0] not in touched} == {f for f in stored_files() if f[0] not in touched}
