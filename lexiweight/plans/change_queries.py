"""Queries that bring the change feed into scoring.

Term counts are taken once per stored file version (``file_id``) and then
attached to whichever paths hold that version, so comparing the listing with
a later snapshot tokenizes every version once, not once per side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiweight.operators import changes as feed
from lexiweight.operators import scoring, stats
from lexiweight.session import fresh_folder, materialize
from lexiweight.sources.corpus import distinct_lines, is_hidden, visible_documents
from lexiweight.sources.tables import TableFolder

DOC = ("collection", "file_name")
COLLECTION = ("collection",)
# Point in time of the as-of snapshot, and the days the history covers.
AS_OF = "2026-08-15 00:00:00"
HISTORY_START = dt.date(2026, 7, 1)
HISTORY_END = dt.date(2026, 9, 30)
# Partitions of a stored count table; an update writes those with changed paths again.
COUNT_PARTITIONS = 64


def version_counts(file_lines: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """``file_id, term, term_count`` per stored version; only ``versions`` when given."""
    lines = distinct_lines(file_lines)
    if versions is not None:
        # Written first, so that Spark knows the list's size: a short one filters lines as they are read.
        wanted = materialize(versions.select("file_id").distinct(), "wanted-versions")
        lines = lines.join(wanted, "file_id", "left_semi")
    return stats.term_counts(lines, ["file_id"])


def path_counts(per_version: DataFrame, listing: DataFrame) -> DataFrame:
    """``collection, file_name, term, term_count`` for the visible paths of ``listing``."""
    return stats.counts_of_paths(per_version, listing.filter(~is_hidden("file_name")))


def scores_of(listing: DataFrame, file_lines: DataFrame) -> DataFrame:
    counts = materialize(stats.sized_term_counts(listing, file_lines), "counts")
    sizes = stats.corpus_sizes(visible_documents(listing), COLLECTION)
    return scoring.tfidf(counts, sizes, DOC, COLLECTION)


def merged_listing(spark: SparkSession, table_folder: str, output: str, before: str | None = None) -> DataFrame:
    """Writes the listing with the feed applied as a Parquet table and returns it."""
    tables = TableFolder(spark, table_folder)
    feed.snapshot(tables.corpus_files, tables.file_changes, before).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def apply_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The folder listing with every change of the feed applied, stored as a table."""
    return merged_listing(spark, folder, fresh_folder(spark, "listing"))


def tfidf_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF per collection over the listing after all feed changes, stored as a table."""
    tables = TableFolder(spark, folder)
    listing = feed.snapshot(tables.corpus_files, tables.file_changes)
    return materialize(scores_of(listing, tables.file_lines), "scores-after-changes")


def tfidf_as_of(spark: SparkSession, folder: str, when: str = AS_OF) -> DataFrame:
    """TF-IDF per collection as the folders stood at ``when`` (UTC)."""
    tables = TableFolder(spark, folder)
    listing = feed.snapshot(tables.corpus_files, tables.file_changes, before=when)
    return scores_of(listing, tables.file_lines)


def term_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored term counts of the listing, brought current by recounting changed paths only."""
    tables = TableFolder(spark, folder)
    path = fresh_folder(spark, "stored-counts")
    store_counts(stats.sized_term_counts(tables.corpus_files, tables.file_lines).drop("doc_len"), path)
    update_stored_counts(spark, path, tables.corpus_files, tables.file_changes, tables.file_lines)
    return stored_counts(spark, path)


def _count_partition(partitions: int) -> Column:
    return F.pmod(F.xxhash64(*DOC), F.lit(partitions)).cast("int")


def store_counts(counts: DataFrame, path: str, partitions: int = COUNT_PARTITIONS) -> None:
    """Writes ``collection, file_name, term, term_count`` in partitions by a hash of the document's path."""
    placed = counts.withColumn("part", _count_partition(partitions)).hint("rebalance", "part")
    placed.write.partitionBy("part").mode("errorifexists").parquet(path)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by :func:`store_counts`."""
    return spark.read.parquet(path).filter(F.col("term").isNotNull()).drop("part")


def update_stored_counts(
    spark: SparkSession,
    path: str,
    listing: DataFrame,
    changes: DataFrame,
    file_lines: DataFrame,
    partitions: int = COUNT_PARTITIONS,
) -> None:
    """Merges the feed into the table at ``path``, which was stored with the same ``partitions``.

    Only partitions that hold a changed path are written again; the files of all others stay.
    The result depends only on the stored counts and the feed, so replaying the merge changes
    nothing. New rows are written apart before they replace a partition. Parquet folders have no
    transactions: if a run stops while it replaces partitions, store the counts anew.
    """
    parts = feed.changed_paths(changes).select(_count_partition(partitions).alias("part")).distinct()
    # At most ``partitions`` numbers; as a plain list they prune the folders that are read.
    touched = [row.part for row in parts.collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).filter(F.col("part").isin(touched) & F.col("term").isNotNull()).drop("part")
    merged = upsert_counts(stored, listing, changes, file_lines).withColumn("part", _count_partition(partitions))
    # A partition is replaced only when rows are written to it, so one row without a term
    # stands in each, also where every document was deleted.
    merged = materialize(merged.unionByName(parts, allowMissingColumns=True), "merged-counts")
    replacing = merged.hint("rebalance", "part").write.partitionBy("part").mode("overwrite")
    replacing.option("partitionOverwriteMode", "dynamic").parquet(path)


def upsert_counts(stored: DataFrame, listing: DataFrame, changes: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Merges the feed into stored ``collection, file_name, term, term_count``."""
    touched = feed.changed_paths(changes)
    final = feed.snapshot(listing, changes).join(touched, list(DOC), "left_semi")
    fresh = path_counts(version_counts(file_lines, visible_documents(final)), final)
    kept = stored.join(touched, list(DOC), "left_anti")
    return kept.unionByName(fresh)


def changed_document_term_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per changed path, the terms whose counts differ between the listing and the final version."""
    tables = TableFolder(spark, folder)
    touched = feed.changed_paths(tables.file_changes).filter(~is_hidden("file_name"))
    before_paths = tables.corpus_files.join(touched, list(DOC), "left_semi")
    after_paths = feed.snapshot(tables.corpus_files, tables.file_changes).join(touched, list(DOC), "left_semi")
    versions = before_paths.select("file_id").unionByName(after_paths.select("file_id"))
    per_version = materialize(version_counts(tables.file_lines, versions), "changed-versions")
    before = path_counts(per_version, before_paths).withColumnRenamed("term_count", "count_before")
    after = path_counts(per_version, after_paths).withColumnRenamed("term_count", "count_after")
    both = before.join(after, [*DOC, "term"], "full_outer").select(
        *DOC,
        "term",
        F.coalesce("count_before", F.lit(0)).cast("long").alias("count_before"),
        F.coalesce("count_after", F.lit(0)).cast("long").alias("count_after"),
    )
    return both.filter(F.col("count_before") != F.col("count_after"))


def collection_term_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency per collection and term before and after the feed, where it changed."""
    tables = TableFolder(spark, folder)
    per_version = materialize(version_counts(tables.file_lines), "version-counts")
    listing = tables.corpus_files
    final = feed.snapshot(listing, tables.file_changes)

    def side(paths: DataFrame, suffix: str) -> tuple[DataFrame, DataFrame]:
        freqs = stats.document_frequencies(path_counts(per_version, paths), COLLECTION)
        sizes = stats.corpus_sizes(visible_documents(paths), COLLECTION)
        return (
            freqs.withColumnRenamed("doc_freq", f"doc_freq_{suffix}"),
            sizes.withColumnRenamed("n_docs", f"n_docs_{suffix}"),
        )

    df_before, n_before = side(listing, "before")
    df_after, n_after = side(final, "after")
    drift = df_before.join(df_after, ["collection", "term"], "full_outer").filter(
        ~F.col("doc_freq_before").eqNullSafe(F.col("doc_freq_after"))
    )
    drift = drift.join(n_before, "collection", "left").join(n_after, "collection", "left")
    return drift.select(
        "collection",
        "term",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("doc_freq_before", "doc_freq_after", "n_docs_before", "n_docs_after")
        ],
    )


def corpus_size_history(
    spark: SparkSession, folder: str, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Documents per collection at the end of each UTC day from ``start`` to ``end``."""
    tables = TableFolder(spark, folder)
    listing = tables.corpus_files
    initial = stats.corpus_sizes(visible_documents(listing), COLLECTION).withColumnRenamed("n_docs", "initial")
    deltas = (
        feed.presence_changes(listing, tables.file_changes)
        .filter(~is_hidden("file_name"))
        .withColumn("day", F.greatest(F.to_date("changed_at"), F.lit(start)))
        .groupBy("collection", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    collections = listing.select("collection").unionByName(tables.file_changes.select("collection")).distinct()
    days = collections.select(
        "collection", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    grid = days.join(deltas, ["collection", "day"], "left").join(initial, "collection", "left")
    running = Window.partitionBy("collection").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "collection",
        "day",
        (F.coalesce("initial", F.lit(0)) + F.sum(F.coalesce("delta", F.lit(0))).over(running))
        .cast("long")
        .alias("n_docs"),
    )


def late_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Late and re-delivered feed rows per collection and UTC day of change."""
    changes = TableFolder(spark, folder).file_changes
    # Feed times are UTC wall-clock values; the session runs in UTC.
    delay_us = F.unix_micros(F.col("arrived_at").cast("timestamp")) - F.unix_micros(F.col("changed_at").cast("timestamp"))
    late = delay_us > F.lit(24 * 3600 * 1_000_000)
    return (
        changes.withColumn("day", F.to_date("changed_at"))
        .groupBy("collection", "day")
        .agg(
            F.count_distinct("change_id").alias("n_changes"),
            (F.count(F.lit(1)) - F.count_distinct("change_id")).alias("n_redelivered"),
            F.count_distinct(F.when(late, F.col("change_id"))).alias("n_late"),
            F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_s"),
        )
    )


def integrity_findings(listing: DataFrame, file_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``check, file_id, n_rows`` for orphan lines, repeated chunks and listed files without lines."""
    known = listing.select("file_id").unionByName(changes.filter(F.col("file_id").isNotNull()).select("file_id"))
    rows_per_file = file_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = rows_per_file.join(known, "file_id", "left_anti").select(
        F.lit("orphan_lines").alias("check"), "file_id", "n_rows"
    )
    repeated = (
        file_lines.groupBy("file_id", "byte_offset")
        .agg((F.count(F.lit(1)) - 1).alias("surplus"))
        .filter(F.col("surplus") > 0)
        .groupBy("file_id")
        .agg(F.sum("surplus").cast("long").alias("n_rows"))
        .select(F.lit("repeated_chunk").alias("check"), "file_id", "n_rows")
    )
    missing = (
        listing.filter(F.col("size_bytes") > 0)
        .select("file_id")
        .join(file_lines.select("file_id"), "file_id", "left_anti")
        .distinct()
        .select(F.lit("missing_lines").alias("check"), "file_id", F.lit(0).cast("long").alias("n_rows"))
    )
    return orphans.unionByName(repeated).unionByName(missing)


def corpus_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the raw scan against the listing and feed, written to a quarantine table."""
    tables = TableFolder(spark, folder)
    path = fresh_folder(spark, "integrity")
    integrity_findings(tables.corpus_files, tables.file_lines, tables.file_changes).write.parquet(path)
    return spark.read.parquet(path)


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each path ever held, with the time it was current, written as a table.

    A filter on ``valid_from`` and ``valid_to`` gives the folders as they stood at any time.
    """
    tables = TableFolder(spark, folder)
    return materialize(version_periods(tables.corpus_files, tables.file_changes), "version-history")


def version_periods(listing: DataFrame, file_changes: DataFrame) -> DataFrame:
    """``collection, file_name, version, file_id, valid_from, valid_to`` of every version a path held."""
    path = ["collection", "file_name"]
    columns = [*path, "file_id", "change", "changed_at", "change_id"]
    changes = file_changes.dropDuplicates(["change_id"]).select(*columns)
    listed = listing.select(*path, "file_id", F.lit("put").alias("change"))
    events = changes.unionByName(listed, allowMissingColumns=True)
    # The listed version has no time and comes first; any later change of the path ends a version.
    order = Window.partitionBy(*path).orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    held = events.select(
        *path,
        F.count_if(F.col("change") == "put").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        "file_id",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"),
        "change",
    )
    return held.filter(F.col("change") == "put").drop("change")


def document_frequency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each term's document frequency ever had, with the time it held, written as a table.

    A version adds its terms when it becomes current and takes them away when it ends; what
    cancels at one moment leaves no trace. The window over a term holds one row per moment at
    which its frequency changed, and spills to disk.
    """
    tables = TableFolder(spark, folder)
    versions = version_periods(tables.corpus_files, tables.file_changes).filter(~is_hidden("file_name"))
    begun = versions.select("collection", "file_id", F.col("valid_from").alias("at"), F.lit(1).alias("delta"))
    ended = versions.filter(F.col("valid_to").isNotNull()).select(
        "collection", "file_id", F.col("valid_to").alias("at"), F.lit(-1).alias("delta")
    )
    steps = begun.unionByName(ended).groupBy("collection", "file_id", "at").agg(F.sum("delta").alias("delta"))
    steps = materialize(steps.filter(F.col("delta") != 0), "version-steps")
    terms = version_counts(tables.file_lines, steps).select("file_id", "term")
    changes = terms.join(steps, "file_id").groupBy("collection", "term", "at").agg(F.sum("delta").alias("delta"))
    in_time = Window.partitionBy("collection", "term").orderBy(F.col("at").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    values = changes.filter(F.col("delta") != 0).select(
        "collection",
        "term",
        F.sum("delta").over(so_far).alias("doc_freq"),
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
    )
    held = values.filter(F.col("doc_freq") > 0)
    numbered = Window.partitionBy("collection", "term").orderBy(F.col("valid_from").asc_nulls_first())
    history = held.withColumn("period", F.row_number().over(numbered).cast("int"))
    return materialize(
        history.select("collection", "term", "period", "doc_freq", "valid_from", "valid_to"), "frequency-history"
    )
