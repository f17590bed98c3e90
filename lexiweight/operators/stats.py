"""Corpus statistics: tokens, terms, counts, lengths, frequencies and sizes.

Every function takes and returns a DataFrame and only adds built-in column
expressions, aggregates and joins, so the whole chain stays one logical plan
that Catalyst optimizes and whole-stage code generation runs.

Columns used throughout:

* ``term_count``  occurrences of a term in a document (64-bit)
* ``doc_len``     tokens of a document, empty terms included
* ``doc_freq``    documents of a corpus that contain the term
* ``n_docs``      documents of a corpus, empty ones included

A *corpus* is the set of documents sharing the values of ``group_cols``
(``["collection"]`` scores each collection on its own, ``[]`` pools all).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiweight.functions.text import term_of, token_array
from lexiweight.session import materialize
from lexiweight.sources.corpus import DOC_KEY, distinct_lines, is_hidden


def tokens(lines: DataFrame, key_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """One row per token: ``key_cols, byte_offset, position, token``.

    ``position`` is the 1-based index of the token in its line.
    """
    return lines.select(
        *key_cols,
        "byte_offset",
        F.posexplode(token_array("line")).alias("position", "token"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def terms(token_rows: DataFrame) -> DataFrame:
    """Adds ``term`` to token rows; no row is dropped, the empty term included."""
    return token_rows.withColumn("term", term_of("token"))


def term_occurrences(lines: DataFrame, key_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """``key_cols, term``: one row per token of lines carrying ``key_cols`` and ``line``."""
    return (
        lines.select(*key_cols, F.explode(token_array("line")).alias("token"))
        .filter(F.col("token").isNotNull())
        .select(*key_cols, term_of("token").alias("term"))
    )


def term_counts(lines: DataFrame, key_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """``key_cols, term, term_count`` from lines carrying ``key_cols`` and ``line``.

    Splitting a document into lines does not change its counts, since a line
    break separates tokens. The aggregate runs partially before its shuffle,
    so each task ships one row per distinct term it saw, not one per token.
    """
    return term_occurrences(lines, key_cols).groupBy(*key_cols, "term").agg(F.count(F.lit(1)).alias("term_count"))


def document_term_counts(listing: DataFrame, file_lines: DataFrame) -> DataFrame:
    """``collection, file_name, term, term_count`` for the documents of a listing.

    Counts are taken per ``file_id`` first and only then attached to paths,
    so the join moves one row per (file, term) instead of one per line.
    """
    per_file = term_counts(distinct_lines(file_lines), ["file_id"])
    documents = listing.filter(~is_hidden("file_name"))
    return counts_of_paths(per_file, documents)


# Files whose lines start at or beyond this position are counted by many tasks, all others by one each.
LARGE_FILE_BYTES = 16 * 1024 * 1024


def sized_term_counts(listing: DataFrame, file_lines: DataFrame, large_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """``collection, file_name, term, term_count, doc_len`` for the documents of a listing.

    The lines of a file meet in one task, which drops repeated chunks, counts terms and adds
    them up, so text is the only thing that is shuffled. Files of ``large_bytes`` and more
    are spread over tasks instead; their counts are written once, since lengths read them again.
    """
    large = file_lines.filter(F.col("byte_offset") >= large_bytes).select("file_id").distinct()
    # At most one id per ``large_bytes`` of text.
    large = F.broadcast(materialize(large, "large-files"))
    whole = file_lines.join(large, "file_id", "left_anti").repartition("file_id")
    counts = _counts_in_place(distinct_lines(whole), ["file_id"])
    paths = listing.filter(~is_hidden("file_name")).select(*DOC_KEY, "file_id")
    counts = counts.join(paths, "file_id").select(*DOC_KEY, "term", "term_count", "doc_len")
    spread = file_lines.join(large, "file_id", "left_semi")
    return counts.unionByName(_spread_counts(document_term_counts(listing, spread)))


def sized_file_counts(lines: DataFrame, large_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """As :func:`sized_term_counts`, from ``collection, file_name, file_size, line`` of files that were read as text."""
    is_large = F.col("file_size") >= large_bytes
    whole = lines.filter(~is_large).select(*DOC_KEY, "line").repartition(*DOC_KEY)
    return _counts_in_place(whole, DOC_KEY).unionByName(_spread_counts(term_counts(lines.filter(is_large), DOC_KEY)))


def _counts_in_place(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Term counts and ``doc_len`` of lines that are partitioned by ``key_cols``, without moving them again."""
    length = F.sum("term_count").over(Window.partitionBy(*key_cols)).cast("long")
    return term_counts(lines, key_cols).withColumn("doc_len", length)


def _spread_counts(counts: DataFrame) -> DataFrame:
    """Counts of large files with ``doc_len``; they are written once, since lengths read them again."""
    counts = materialize(counts, "large-file-counts")
    return attach(counts, document_sizes(counts), DOC_KEY, "_terms").drop("_terms")


def counts_of_paths(per_file: DataFrame, documents: DataFrame) -> DataFrame:
    """Attaches ``file_id, term, term_count`` rows to the paths holding each file.

    A giant file has one row per distinct term; files the listing reports as
    larger than :data:`HOT_BYTES` are salted like any hot key (see
    :func:`attach`). The listed size only steers the work, so a missing or
    stale size changes how rows are spread, never the result.
    """
    size = F.coalesce(F.col("size_bytes"), F.lit(0)) if "size_bytes" in documents.columns else F.lit(0)
    paths = documents.select("collection", "file_name", "file_id", size.cast("long").alias("_bytes"))
    return attach(per_file, paths, ["file_id"], "_bytes", hot_rows=HOT_BYTES).select(
        "collection", "file_name", "term", "term_count"
    )


def document_lengths(counts: DataFrame, doc_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """``doc_cols, doc_len``: the sum of a document's term counts."""
    return counts.groupBy(*doc_cols).agg(F.sum("term_count").cast("long").alias("doc_len"))


def document_frequencies(counts: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """``group_cols, term, doc_freq``.

    Counts hold one row per (document, term), so a plain count is an exact
    distinct count of documents.
    """
    # Counting term_count (never NULL) rather than rows keeps the count rows
    # needed upstream identical to the other consumers of ``counts``, so the
    # plan can reuse one tokenizing exchange for counts, lengths and frequencies.
    return counts.groupBy(*group_cols, "term").agg(F.count("term_count").alias("doc_freq"))


def corpus_sizes(documents: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """``group_cols, n_docs`` from a table of documents (empty ones included)."""
    return documents.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_docs"))


# A key with more rows than this on the large side of a join counts as hot,
# and its rows are spread over this many salted tasks.
HOT_ROWS = 2_000_000
SALTS = 64
# A listed file larger than this is treated as hot when its counts join its paths.
HOT_BYTES = 256 * 1024 * 1024


def attach(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    rows_per_key: str,
    hot_rows: int = HOT_ROWS,
    salts: int = SALTS,
) -> DataFrame:
    """Joins one-row-per-key values (``per_key``) onto ``rows``, spreading hot keys.

    ``rows_per_key`` is the column of ``per_key`` that says how many rows of
    ``rows`` share the key (a document's distinct terms, a term's documents).
    Keys above ``hot_rows`` are hot: their rows get a salt from a hash of the
    whole row and their value is repeated once per salt, so one document or
    term holding a third of all rows is joined by ``salts`` tasks instead of
    one. The hot keys themselves are broadcast; there are at most
    ``rows / hot_rows`` of them, a bound fixed by the data size and the
    threshold, not by the number of keys.
    """
    keys = list(keys)
    hot = per_key.filter(F.col(rows_per_key) > hot_rows).select(*keys).distinct().withColumn("_hot", F.lit(True))
    salted_rows = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot")
    spread = per_key.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_rows.join(spread, [*keys, "_salt"]).drop("_salt")


# So many of the most frequent terms make up most postings of a corpus of any size, and fit in every task.
FREQUENT_TERMS = 100_000


def attach_frequencies(stored: DataFrame, freqs: DataFrame, keys: Sequence[str], frequent_terms: int = FREQUENT_TERMS) -> DataFrame:
    """Joins ``keys, doc_freq`` and what else ``freqs`` holds onto stored postings, and moves few of them.

    The most frequent terms are broadcast and joined where their postings are, so none of them
    lands in one task. Only postings of the other terms are shuffled. Postings are read twice.
    """
    keys, freqs = list(keys), materialize(freqs, "document-frequencies")
    n_terms = freqs.count()
    if n_terms <= frequent_terms:
        return stored.join(F.broadcast(freqs), keys)
    limit = freqs.agg(F.percentile_approx("doc_freq", 1 - frequent_terms / n_terms, 10_000)).first()[0]
    frequent = F.broadcast(freqs.filter(F.col("doc_freq") > limit))
    others = stored.join(frequent.select(*keys), keys, "left_anti").join(freqs.filter(F.col("doc_freq") <= limit), keys)
    return stored.join(frequent, keys).unionByName(others)


def document_sizes(counts: DataFrame, doc_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """``doc_cols, doc_len, _terms``: the document length and its number of count rows."""
    return counts.groupBy(*doc_cols).agg(
        F.sum("term_count").cast("long").alias("doc_len"), F.count(F.lit(1)).alias("_terms")
    )


def term_frequencies(counts: DataFrame, doc_cols: Sequence[str] = DOC_KEY, strategy: str = "join") -> DataFrame:
    """Adds ``doc_len`` and ``tf = term_count / doc_len`` to each count row."""
    if "doc_len" in counts.columns:
        with_len = counts
    elif strategy == "window":
        with_len = counts.withColumn(
            "doc_len", F.sum("term_count").over(Window.partitionBy(*doc_cols)).cast("long")
        )
    elif strategy == "join":
        with_len = attach(counts, document_sizes(counts, doc_cols), doc_cols, "_terms").drop("_terms")
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use 'join' or 'window'")
    # Stored counts may all be zero; such a document has no frequencies.
    return with_len.withColumn("tf", F.try_divide("term_count", "doc_len"))


def postings(
    counts: DataFrame,
    doc_cols: Sequence[str] = DOC_KEY,
    group_cols: Sequence[str] = ("collection",),
    strategy: str = "join",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Each (document, term) count with ``doc_len`` and ``doc_freq`` attached.

    With ``sizes`` (``group_cols, n_docs``) the corpus size comes along with the document
    frequency, so that postings are never shuffled by corpus alone; postings of a corpus
    without a size are left out. Counts that carry ``doc_len`` keep it; they are taken to be
    stored, and frequencies reach them by :func:`attach_frequencies`.

    ``strategy="join"`` aggregates lengths and frequencies separately and joins
    them back with :func:`attach`. Both aggregates combine partially before
    their shuffle, adaptive execution can broadcast a side that turns out
    small, and hot keys are salted, so a giant document or a term found in
    every document does not land in one task. ``strategy="window"`` uses two unordered windows instead;
    it avoids the joins but sends each whole document and each whole term's
    postings to a single task.
    """
    if strategy == "window":
        attached = term_frequencies(counts, doc_cols, strategy).drop("tf").withColumn("doc_freq", F.count(F.lit(1)).over(Window.partitionBy(*group_cols, "term")))
        return attached if sizes is None else attached.join(sizes, list(group_cols))
    if strategy != "join":
        raise ValueError(f"unknown strategy {strategy!r}; use 'join' or 'window'")
    with_len = term_frequencies(counts, doc_cols).drop("tf")
    freqs = document_frequencies(counts, group_cols)
    if sizes is not None:
        # One row per corpus.
        freqs = freqs.join(F.broadcast(sizes), list(group_cols))
    if "doc_len" in counts.columns:
        return attach_frequencies(with_len, freqs, [*group_cols, "term"])
    return attach(with_len, freqs, [*group_cols, "term"], "doc_freq")


def inverse_document_frequencies(freqs: DataFrame, sizes: DataFrame, group_cols: Sequence[str] = ("collection",)) -> DataFrame:
    """``group_cols, term, doc_freq, n_docs, idf`` with ``idf = n_docs / doc_freq``.

    The ratio is reported as is: no logarithm and no smoothing.
    """
    return freqs.join(sizes, list(group_cols)).withColumn("idf", F.col("n_docs") / F.col("doc_freq"))
