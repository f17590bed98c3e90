"""Structured Streaming jobs over the change feed and the search log.

Every job reads its feed as a stream of Parquet files (one micro-batch per
file, in file order), keeps its progress in a checkpoint folder, and writes
per-batch results through :class:`~lexiweight.streaming.logs.BatchLog`, so a
job stopped at any point and started again with the same checkpoint neither
loses nor repeats work. What a job must remember of earlier batches is in
Spark's state store, so a batch reads no earlier log; results are read back by
merging the logs.

* Listing upsert: a streaming aggregate keeps each path's latest change
  (by ``changed_at``, then ``change_id``), so late or re-delivered changes
  never overwrite newer ones; every batch logs the paths it updated, and the
  current listing is the base listing merged with them.
* Document frequencies: the state holds each path's version, so a batch knows
  which version a change replaces, and turns both into +1/-1 contributions per
  (collection, term) and per collection size.
* Daily term counts: each new put (each ``change_id`` once) adds its
  version's terms to the day it was made.
* Incoming scores: each new put is scored against stored statistics.
* Search answers: each new search is ranked against the scored collections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexiweight.operators import changes as feed
from lexiweight.operators import scoring, search, stats
from lexiweight.plans.change_queries import path_counts, version_counts
from lexiweight.session import materialize
from lexiweight.sources.corpus import is_hidden, visible_documents
from lexiweight.streaming.logs import BatchLog

PATH = ("collection", "file_name")
COLLECTION = ("collection",)

CHANGE_SCHEMA = (
    "change_id bigint, collection string, file_name string, change string, file_id bigint, "
    "changed_at timestamp_ntz, arrived_at timestamp_ntz"
)
SEARCH_SCHEMA = "query_id bigint, collection string, query_text string, asked_at timestamp_ntz"
PATH_STATE = "collection string, file_name string, change string, file_id bigint, changed_at timestamp_ntz, change_id bigint"
# The latest change of a path in feed order; file ids are text, since pandas has no nullable long by default.
PATH_VERSION = "at bigint, change_id bigint, present boolean, file_id string"
# A path's version before and after a batch; ``listed`` if the base listing tells what it was before.
VERSION_CHANGE = (
    "collection string, file_name string, listed boolean, was_present boolean, old_file_id string, "
    "present boolean, file_id string"
)
TERM_DELTA = "collection string, term string, delta bigint"
SIZE_DELTA = "collection string, delta bigint"
DAY_TERMS = "day date, term string, n_versions bigint, n_occurrences bigint"
INCOMING_SCORES = (
    "change_id bigint, collection string, file_name string, term string, tf double, idf double, tf_idf double"
)
ANSWERS = "query_id bigint, rank int, collection string, file_name string, score double"


def read_feed(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files of ``folder``, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Runs ``handle`` on every micro-batch until the feed's current files are done."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- listing upsert --------------------------------------------------------------------


def _latest_changes(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: each path's latest change so far, kept in the state store."""
    last = changes.groupBy(*PATH).agg(F.max(F.struct("changed_at", "change_id", "change", "file_id")).alias("last"))
    return last.select(*PATH, "last.change", "last.file_id", "last.changed_at", "last.change_id")


def listing_from_states(base: DataFrame, states: DataFrame) -> DataFrame:
    """The base listing with the logged path states applied (latest state per path wins)."""
    return feed.snapshot(base, states)


def upsert_listing(spark: SparkSession, changes: DataFrame, base: DataFrame, log_root: str, checkpoint: str) -> DataFrame:
    """Maintains the folder listing from a change stream; returns the current listing."""
    states = BatchLog(spark, f"{log_root}/path_states", PATH_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        states.write(batch_id, batch)

    _run(_latest_changes(changes), handle, checkpoint, mode="update")
    return listing_from_states(base, states.read())


# -- document frequencies --------------------------------------------------------------


def _replace_version(path: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps a path's latest change in ``state`` and reports the version that it replaces."""
    held = state.get if state.exists else None
    latest = held
    for rows in batches:
        for change in rows[["at", "change_id", "present", "file_id"]].itertuples(index=False, name=None):
            if latest is None or change[:2] > tuple(latest[:2]):
                latest = change
    if latest is held:
        return
    at, change_id, present, file_id = latest
    state.update((int(at), int(change_id), bool(present), file_id))
    before = (True, None, None) if held is None else (False, held[2], held[3])
    columns = ["collection", "file_name", "listed", "was_present", "old_file_id", "present", "file_id"]
    yield pd.DataFrame([(*path, *before, bool(present), file_id)], columns=columns)


def _version_changes(changes: DataFrame) -> DataFrame:
    """Stream of the versions that each batch replaces, one row per path whose latest change is new."""
    keyed = changes.select(
        *PATH,
        F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), "changed_at").alias("at"),
        "change_id",
        (F.col("change") == "put").alias("present"),
        F.col("file_id").cast("string").alias("file_id"),
    )
    return keyed.groupBy(*PATH).applyInPandasWithState(
        _replace_version, VERSION_CHANGE, PATH_VERSION, "update", GroupStateTimeout.NoTimeout
    )


def maintain_document_frequencies(
    spark: SparkSession,
    changes: DataFrame,
    base: DataFrame,
    file_lines: DataFrame,
    log_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keeps ``collection, term, doc_freq, n_docs`` current as changes stream in."""
    replaced = BatchLog(spark, f"{log_root}/version_changes", VERSION_CHANGE)
    term_deltas = BatchLog(spark, f"{log_root}/term_deltas", TERM_DELTA)
    size_deltas = BatchLog(spark, f"{log_root}/size_deltas", SIZE_DELTA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Store the batch first and work from the stored copy, so the stateful step runs once per batch.
        batch = replaced.write(batch_id, batch)
        listed = base.select(*PATH, "file_id").join(batch.filter("listed").select(*PATH), list(PATH), "left_semi")
        known = batch.filter("was_present").select(*PATH, F.col("old_file_id").cast("long").alias("file_id"))
        before = listed.unionByName(known)
        after = batch.filter("present").select(*PATH, F.col("file_id").cast("long").alias("file_id"))
        versions = visible_documents(before).unionByName(visible_documents(after))
        per_version = version_counts(file_lines, versions)
        minus = path_counts(per_version, before).select("collection", "term", F.lit(-1).alias("delta"))
        plus = path_counts(per_version, after).select("collection", "term", F.lit(1).alias("delta"))
        term_deltas.write(
            batch_id, minus.unionByName(plus).groupBy("collection", "term").agg(F.sum("delta").cast("long").alias("delta"))
        )
        sizes = visible_documents(before).select("collection", F.lit(-1).alias("delta")).unionByName(
            visible_documents(after).select("collection", F.lit(1).alias("delta"))
        )
        size_deltas.write(batch_id, sizes.groupBy("collection").agg(F.sum("delta").cast("long").alias("delta")))

    _run(_version_changes(changes), handle, checkpoint, mode="update")
    base_freqs = stats.document_frequencies(path_counts(version_counts(file_lines), base), COLLECTION)
    base_sizes = stats.corpus_sizes(visible_documents(base), COLLECTION)
    freqs = (
        base_freqs.select("collection", "term", F.col("doc_freq").alias("delta"))
        .unionByName(term_deltas.read())
        .groupBy("collection", "term")
        .agg(F.sum("delta").cast("long").alias("doc_freq"))
        .filter(F.col("doc_freq") > 0)
    )
    sizes = (
        base_sizes.select("collection", F.col("n_docs").alias("delta"))
        .unionByName(size_deltas.read())
        .groupBy("collection")
        .agg(F.sum("delta").cast("long").alias("n_docs"))
    )
    return freqs.join(sizes, "collection").select("collection", "term", "doc_freq", "n_docs")


# -- daily term counts of new versions -------------------------------------------------


def _visible_puts(changes: DataFrame) -> DataFrame:
    return changes.filter((F.col("change") == "put") & ~is_hidden("file_name"))


def count_daily_terms(
    spark: SparkSession, changes: DataFrame, file_lines: DataFrame, log_root: str, checkpoint: str
) -> DataFrame:
    """Per UTC day of change and term: new versions holding it and its occurrences in them."""
    arrived = BatchLog(spark, f"{log_root}/new_changes", CHANGE_SCHEMA)
    contributions = BatchLog(spark, f"{log_root}/day_terms", DAY_TERMS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        puts = _visible_puts(arrived.write(batch_id, batch))
        versions = puts.select("change_id", "file_id", F.to_date("changed_at").alias("day"))
        per_version = version_counts(file_lines, versions)
        rows = versions.join(per_version, "file_id").groupBy("day", "term").agg(
            F.count(F.lit(1)).alias("n_versions"), F.sum("term_count").cast("long").alias("n_occurrences")
        )
        contributions.write(batch_id, rows)

    _run(changes.dropDuplicates(["change_id"]), handle, checkpoint)
    return contributions.read().groupBy("day", "term").agg(
        F.sum("n_versions").cast("long").alias("n_versions"),
        F.sum("n_occurrences").cast("long").alias("n_occurrences"),
    )


# -- scores of incoming files ----------------------------------------------------------


def score_incoming(
    spark: SparkSession,
    changes: DataFrame,
    freqs: DataFrame,
    sizes: DataFrame,
    file_lines: DataFrame,
    log_root: str,
    checkpoint: str,
) -> DataFrame:
    """TF-IDF of every newly put file as if it were one more document of its collection.

    ``freqs`` (``collection, term, doc_freq``) and ``sizes`` (``collection, n_docs``) are stored
    tables with the statistics of the listed documents; pass the same ones after a restart.
    Returns the scores of all files so far, each ``change_id`` scored once.
    """
    arrived = BatchLog(spark, f"{log_root}/new_changes", CHANGE_SCHEMA)
    scores = BatchLog(spark, f"{log_root}/scores", INCOMING_SCORES)
    version = ["change_id", *PATH]

    def handle(batch: DataFrame, batch_id: int) -> None:
        puts = _visible_puts(arrived.write(batch_id, batch)).select(*version, "file_id")
        counts = materialize(version_counts(file_lines, puts).join(puts, "file_id").drop("file_id"), "incoming-counts")
        found = stats.term_frequencies(counts, version).join(freqs, ["collection", "term"], "left")
        found = found.join(sizes, "collection", "left")
        n_docs, doc_freq = (F.coalesce(c, F.lit(0)) + 1 for c in ("n_docs", "doc_freq"))
        weighted = found.select(
            *version, "term", "tf", (n_docs / doc_freq).alias("idf"), scoring.tf_idf_of(F.col("tf"), n_docs, doc_freq).alias("tf_idf")
        )
        scores.write(batch_id, weighted)

    _run(changes.dropDuplicates(["change_id"]), handle, checkpoint)
    return scores.read()


# -- search answers --------------------------------------------------------------------


def answer_searches(
    spark: SparkSession, searches: DataFrame, scores: DataFrame, log_root: str, checkpoint: str, k: int = 10
) -> DataFrame:
    """Answers each streamed search once with its top ``k`` documents; returns all answers.

    The scores are written once at the start, since every batch reads them.
    """
    scores = materialize(scores.select(*PATH, "term", "tf_idf"), "searched-scores")
    answers = BatchLog(spark, f"{log_root}/answers", ANSWERS)
    asked = BatchLog(spark, f"{log_root}/asked", SEARCH_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers.write(batch_id, search.rank_documents(asked.write(batch_id, batch), scores, k))

    _run(searches.dropDuplicates(["query_id"]), handle, checkpoint)
    return answers.read()
