"""Stage jobs: store, read and resume the three steps of a scoring run.

A run counts terms per document (``counts``), attaches document lengths
(``frequencies``) and scores (``report``). Each step can be stored as line
text and a later job can pick up from it without the raw text; it then needs
the run's corpus size, because empty documents leave no trace in a stage.

The second and third step also run as programs over text folders of earlier runs, which
hold one subfolder ``run_id=<id>`` per run, or the files of a single run::

    python -m lexiweight.plans.stage_jobs frequencies <counts folder> <output folder>
    python -m lexiweight.plans.stage_jobs report <frequencies folder> <output folder> --documents N
"""

from __future__ import annotations

import argparse
import sys
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.functions import formats
from lexiweight.operators import ordering, scoring, stats
from lexiweight.plans.corpus_queries import shared_counts, tfidf_by_collection
from lexiweight.session import build_session, fresh_folder, materialize
from lexiweight.sources import stages
from lexiweight.sources.tables import TableFolder

RUN = ("run_id",)
RUN_DOC = ("run_id", "doc")


def run_sizes(scoring_runs: DataFrame) -> DataFrame:
    """``run_id, n_docs`` of runs with a usable (positive) corpus size."""
    return scoring_runs.select("run_id", F.col("n_docs").cast("long").alias("n_docs")).filter(F.col("n_docs") > 0)


def score_counts(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Scores per run from ``run_id, doc, term, term_count``."""
    return scoring.tfidf(counts, sizes, RUN_DOC, RUN)


def score_frequencies(freqs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Scores per run from ``run_id, doc, term, term_count, doc_len`` as stored."""
    return scoring.tfidf_of_lengths(freqs, sizes, RUN_DOC, RUN)


# -- writers ---------------------------------------------------------------------------


def write_count_lines(counts: DataFrame, folder_col: str, doc_col: str, path: str) -> None:
    """``term#doc<TAB>n`` per ``folder_col``, ordered by term, then document, as gzip files that the next stage reads."""
    line = formats.count_line("term", doc_col, "term_count").alias("line")
    ordering.write_ordered_text(counts, line, folder_col, ["term", doc_col], path, compression="gzip")


def write_frequency_lines(freqs: DataFrame, folder_col: str, doc_col: str, path: str) -> None:
    """``term#doc<TAB>n/N`` per ``folder_col``, ordered by document, then term."""
    line = formats.frequency_line("term", doc_col, "term_count", "doc_len").alias("line")
    ordering.write_ordered_text(freqs, line, folder_col, [doc_col, "term"], path)


def write_report_lines(scores: DataFrame, folder_col: str, doc_col: str, path: str, weights: Sequence[Column | str] = scoring.SCORE_COLUMNS, compression: str = "none") -> None:
    """``term#doc<TAB>TF-IDF = x, TF=y, IDF=z`` per ``folder_col``, ordered by term, then document."""
    line = formats.report_line("term", doc_col, *weights).alias("line")
    ordering.write_ordered_text(scores, line, folder_col, ["term", doc_col], path, compression=compression)


# -- jobs over a table folder ----------------------------------------------------------


def store_term_counts(spark: SparkSession, table_folder: str, output: str) -> DataFrame:
    """First stage: count terms per document and store count lines per collection."""
    counts = shared_counts(TableFolder(spark, table_folder)).drop("doc_len")
    write_count_lines(counts, "collection", "file_name", output)
    return counts


def term_counts_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Counts each term in each document and stores them as count lines."""
    return store_term_counts(spark, folder, fresh_folder(spark, "term-counts"))


def store_term_frequencies(spark: SparkSession, stage_lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Second stage over stored count lines: attach document lengths, store per run.

    Malformed count lines are skipped and written to ``quarantine``.
    """
    counts_lines = stage_lines.filter(F.col("stage") == "counts")
    stages.invalid_lines(counts_lines).write.mode("errorifexists").parquet(quarantine)
    freqs = materialize(stats.term_frequencies(stages.run_counts(counts_lines), RUN_DOC), "frequencies")
    write_frequency_lines(freqs, "run_id", "doc", output)
    return freqs.select("run_id", "doc", "term", "term_count", "doc_len")


def term_frequencies_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Reads stored count lines of stopped runs and attaches each document's length."""
    tables = TableFolder(spark, folder)
    return store_term_frequencies(
        spark, tables.stage_lines, fresh_folder(spark, "term-frequencies"), fresh_folder(spark, "quarantine")
    )


def tfidf_from_counts_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Scores runs from stored count lines and each run's recorded corpus size."""
    tables = TableFolder(spark, folder)
    counts_lines = tables.stage_lines.filter(F.col("stage") == "counts")
    return score_counts(stages.run_counts(counts_lines), run_sizes(tables.scoring_runs))


def store_scores_from_frequencies(spark: SparkSession, table_folder: str, output: str) -> DataFrame:
    """Third stage: score stored frequency lines and write report lines per run."""
    tables = TableFolder(spark, table_folder)
    freq_lines = tables.stage_lines.filter(F.col("stage") == "frequencies")
    scores = materialize(score_frequencies(stages.run_frequencies(freq_lines), run_sizes(tables.scoring_runs)), "scores")
    write_report_lines(scores, "run_id", "doc", output)
    return scores


def tfidf_from_frequencies_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Scores stored frequency lines with each run's corpus size and writes the reports."""
    return store_scores_from_frequencies(spark, folder, fresh_folder(spark, "reports"))


# -- jobs over text folders of earlier runs --------------------------------------------


def store_folder_frequencies(spark: SparkSession, counts_folder: str, output: str) -> DataFrame:
    """Second stage from a folder of count lines: attach document lengths and store frequency lines per run.

    Lines that are no count lines are skipped, as are documents of length 0. Fails when ``output`` exists.
    """
    counts = stages.run_counts(stages.read_stage_text(spark, counts_folder, "counts"))
    freqs = materialize(stats.term_frequencies(counts, RUN_DOC).filter("doc_len > 0"), "frequencies")
    write_frequency_lines(freqs, "run_id", "doc", output)
    return freqs.select("run_id", "doc", "term", "term_count", "doc_len")


def store_folder_report(spark: SparkSession, frequencies_folder: str, output: str, n_docs: int | DataFrame) -> DataFrame:
    """Third stage from a folder of frequency lines: score them and write an ordered report per run.

    ``n_docs`` is the corpus size of all runs, which must be positive, or a table ``run_id, n_docs``;
    a run without a positive size there has no scores. Fails when ``output`` exists.
    """
    freqs = stages.run_frequencies(stages.read_stage_text(spark, frequencies_folder, "frequencies"))
    if isinstance(n_docs, DataFrame):
        sizes = n_docs.select(F.col("run_id").cast("string").alias("run_id"), "n_docs")
    else:
        size = F.lit(scoring.check_corpus_size(n_docs)).cast("long").alias("n_docs")
        sizes = freqs.select("run_id").distinct().select("run_id", size)
    scores = materialize(score_frequencies(freqs, sizes), "scores")
    write_report_lines(scores, "run_id", "doc", output)
    return scores


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Continue scoring runs from the text that an earlier stage stored.")
    parser.add_argument("stage", choices=["frequencies", "report"], help="the stage to run")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--documents", type=int, help="corpus size, needed for the report")
    args = parser.parse_args(argv)
    if (args.stage == "report") != (args.documents is not None):
        parser.error("--documents belongs to the report stage, which needs it")
    spark = build_session()
    if args.stage == "report":
        store_folder_report(spark, args.input, args.output, args.documents)
    else:
        store_folder_frequencies(spark, args.input, args.output)
    return 0


# -- stored lines of a table folder ----------------------------------------------------


def parse_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count lines as typed rows; malformed lines give no row."""
    return stages.count_records(TableFolder(spark, folder).stage_lines)


def parse_frequency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored frequency lines as typed rows; malformed lines give no row."""
    return stages.frequency_records(TableFolder(spark, folder).stage_lines)


def quarantine_stage_lines(stage_lines: DataFrame, quarantine: str) -> DataFrame:
    """Writes every malformed stage line to ``quarantine`` and returns them."""
    stages.invalid_lines(stage_lines).write.mode("errorifexists").parquet(quarantine)
    return stage_lines.sparkSession.read.parquet(quarantine)


def stage_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed stored stage lines with their location, kept in their own table."""
    tables = TableFolder(spark, folder)
    return quarantine_stage_lines(tables.stage_lines, fresh_folder(spark, "quarantine"))


# -- resuming stopped runs -------------------------------------------------------------

RESUMABLE = ("counts", "frequencies")


def resume_runs(
    spark: SparkSession,
    stage_lines: DataFrame,
    scoring_runs: DataFrame,
    state: str,
    reports: str,
) -> dict[str, DataFrame]:
    """Finishes every run stopped after ``counts`` or ``frequencies``.

    ``state`` is a folder of run records (``run_id, status``) that this job
    appends to: runs it finishes are recorded as ``finished``, runs it cannot
    score (no positive corpus size) as ``refused``. A run already recorded as
    finished is never redone, so the job can be started again with the same
    folders. Every start that finds work writes to its own new folder,
    ``reports/start-<random name>/run_id=<id>/``, which the run's record names in
    ``report``; what a broken start left behind is named nowhere and its runs are done anew.

    Returns the scores of the runs resumed now and the runs refused now.
    """
    runs = scoring_runs.filter(F.col("completed_stage").isin(*RESUMABLE)).select(
        "run_id", "completed_stage", "n_docs"
    )
    try:
        done = spark.read.parquet(state).filter(F.col("status") == "finished").select("run_id")
        runs = runs.join(done, "run_id", "left_anti")
    except Exception as missing:  # no state yet: nothing finished
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
    runs = materialize(runs, "resumable-runs")
    refused = runs.filter(F.col("n_docs").isNull() | (F.col("n_docs") <= 0)).select(
        "run_id", F.lit("refused").alias("status"), F.lit("corpus size missing or not positive").alias("reason")
    )
    sizes = run_sizes(runs)
    lines = stage_lines.join(runs.select("run_id", F.col("completed_stage").alias("stage")), ["run_id", "stage"])
    from_counts = score_counts(stages.run_counts(lines), sizes)
    from_freqs = score_frequencies(stages.run_frequencies(lines), sizes)
    scores = materialize(from_counts.unionByName(from_freqs), "resumed-scores")
    if not runs.isEmpty():
        report = f"{reports.rstrip('/')}/start-{uuid.uuid4().hex}"
        write_report_lines(scores, "run_id", "doc", report)
        nothing = F.lit(None).cast("string")
        finished = sizes.select("run_id", F.lit("finished").alias("status"), nothing.alias("reason"), F.lit(report).alias("report"))
        finished.unionByName(refused.withColumn("report", nothing)).write.mode("append").parquet(state)
    return {"scores": scores, "refused": refused}


def resume_stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Restarts every unfinished run from its last completed stage and finishes its report.

    The job is started twice on the same folders, as after a lost connection; the
    second start finds the runs finished and adds nothing.
    """
    tables = TableFolder(spark, folder)
    state, reports = fresh_folder(spark, "run-state"), fresh_folder(spark, "resumed-reports")
    starts = [resume_runs(spark, tables.stage_lines, tables.scoring_runs, state, reports) for _ in range(2)]
    return starts[0]["scores"].unionByName(starts[1]["scores"])


# -- whole scoring job over a table folder ---------------------------------------------


def score_listing_report(spark: SparkSession, table_folder: str, output: str) -> DataFrame:
    """Scores each collection as one folder and writes its ordered report lines.

    Writes ``output/collection=<name>/part-*`` and fails when ``output``
    exists. Returns ``collection, line_no, term, file_name, line``, where
    ``line_no`` numbers a collection's lines from 1 by term, then file name.
    """
    scores = tfidf_by_collection(spark, table_folder)
    # The sorted scores are stored; lines are longer and are only made where they are written or returned.
    numbered = ordering.number_rows(scores, ["collection"], ["term", "file_name"])
    write_report_lines(numbered, "collection", "file_name", output)
    line = formats.report_line("term", "file_name", "tf", "idf", "tf_idf").alias("line")
    return numbered.select("collection", "line_no", "term", "file_name", line)


def score_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole scoring job: each collection scored as one folder, ordered report lines written."""
    return score_listing_report(spark, folder, fresh_folder(spark, "report"))


def scoring_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per earlier run, what would spoil a resumption: damaged lines, documents with lost terms, an unusable corpus size.

    A document has lost terms when its stored lengths disagree or its counts do not add up to them.
    """
    tables = TableFolder(spark, folder)
    lines = stages.parsed_lines(tables.stage_lines)
    lengths = F.col("parsed.doc_len")
    # Lines without a record have no document; they are counted under a null one.
    docs = lines.groupBy("run_id", F.col("parsed.doc").alias("doc")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(lengths).alias("shortest"),
        F.max(lengths).alias("longest"),
        F.sum(F.when(lengths.isNotNull(), F.col("parsed.term_count").cast("decimal(38,0)"))).alias("counted"),
    )
    incomplete = (F.col("shortest") != F.col("longest")) | (F.col("counted") != F.col("longest"))
    found = docs.groupBy("run_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.col("doc").isNull(), F.col("n_lines"))).alias("n_malformed"),
        F.count("doc").alias("n_docs_found"),
        F.count_if(incomplete).alias("n_incomplete_docs"),
    )
    numbers = ["n_lines", "n_malformed", "n_docs_found", "n_incomplete_docs"]
    runs = tables.scoring_runs.select("run_id", "n_docs").join(found, "run_id", "left").fillna(0, numbers)
    usable = (F.col("n_docs") > 0) & (F.col("n_docs") >= F.col("n_docs_found"))
    return runs.select("run_id", *numbers, F.coalesce(usable, F.lit(False)).alias("size_ok"))


if __name__ == "__main__":
    sys.exit(main())
