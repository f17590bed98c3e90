import os

import pytest

from lexiweight.plans import stage_jobs
from lexiweight.session import fresh_folder

QUERIES = [
    "parse_count_lines",
    "parse_frequency_lines",
    "stage_line_validation",
    "term_frequencies_stage",
    "tfidf_from_counts_stage",
    "tfidf_from_frequencies_stage",
    "resume_stopped_runs",
]


def test_resume_twice_does_not_redo(spark, sf001):
    from lexiweight.sources.tables import TableFolder

    tables = TableFolder(spark, sf001)
    state, reports = fresh_folder(spark, "t-state"), fresh_folder(spark, "t-rep")
    files = lambda: sorted((os.path.join(d, f), os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(reports) for f in names)
    first = stage_jobs.resume_runs(spark, tables.stage_lines, tables.scoring_runs, state, reports)
    assert first["scores"].count() > 0
    written = files()
    second = stage_jobs.resume_runs(spark, tables.stage_lines, tables.scoring_runs, state, reports)
    assert second["scores"].count() == 0 and written and files() == written
    statuses = spark.read.parquet(state).groupBy("status").count().collect()
    assert {r["status"] for r in statuses} <= {"finished", "refused"}


def test_report_lines_are_numbered_and_written_in_order(spark, sf001):
    out = fresh_folder(spark, "t-report")
    numbered = stage_jobs.score_listing_report(spark, sf001, out).toPandas()
    for collection, group in numbered.groupby("collection"):
        group = group.sort_values("line_no")
        assert list(group["line_no"]) == list(range(1, len(group) + 1))
        keys = [(t.encode(), f.encode()) for t, f in zip(group["term"], group["file_name"])]
        assert keys == sorted(keys)
        folder = os.path.join(out, f"collection={collection}")
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        written = []
        for part in parts:
            with open(os.path.join(folder, part), encoding="utf-8", newline="\n") as fh:
                written += fh.read().split("\n")[:-1]
        assert written == list(group["line"])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        stage_jobs.score_listing_report(spark, sf001, out)


def test_stored_count_lines_are_compressed(spark, sf001):
    out = fresh_folder(spark, "t-counts")
    stage_jobs.store_term_counts(spark, sf001, out)
    files = spark.read.text(out).inputFiles()
    assert files and all(name.endswith(".txt.gz") for name in files)
