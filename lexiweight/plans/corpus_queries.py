"""Queries over a table folder's listing and scanned lines.

Each function takes a session and a table folder (see
:mod:`lexiweight.sources.tables`) and returns a lazy DataFrame. Documents are
the visible paths of ``corpus_files``; their text is ``file_lines`` with each
``(file_id, byte_offset)`` once. Per-collection results score every
collection as its own corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.operators import scoring, stats
from lexiweight.sources import corpus
from lexiweight.session import materialize
from lexiweight.sources.tables import TableFolder

COLLECTION = ("collection",)
DOC = ("collection", "file_name")


def collection_counts(tables: TableFolder) -> DataFrame:
    """``collection, file_name, term, term_count`` for every document."""
    return stats.document_term_counts(tables.corpus_files, tables.file_lines)


def shared_counts(tables: TableFolder) -> DataFrame:
    """Term counts with document lengths, written once to the shared work folder, for plans that read them several times.

    Frequencies and the scored rows each read the counts; reading a
    written table keeps tokenizing to a single pass (Spark does not merge the
    differently pruned branches of one plan) and cuts the lineage there.
    """
    return materialize(stats.sized_term_counts(tables.corpus_files, tables.file_lines), "counts")


def collection_sizes(tables: TableFolder) -> DataFrame:
    """``collection, n_docs`` counting every visible path, empty files included."""
    return stats.corpus_sizes(corpus.visible_documents(tables.corpus_files), COLLECTION)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's non-empty lines, labelled with its collection and file name."""
    tables = TableFolder(spark, folder)
    return corpus.document_lines(tables.corpus_files, tables.file_lines)


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    tables = TableFolder(spark, folder)
    lines = corpus.document_lines(tables.corpus_files, tables.file_lines)
    return stats.tokens(lines, DOC)


def terms(spark: SparkSession, folder: str) -> DataFrame:
    """Token rows with the term each token normalizes to."""
    return stats.terms(tokens(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term in each document."""
    return collection_counts(TableFolder(spark, folder))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document that has tokens."""
    return stats.document_lengths(collection_counts(TableFolder(spark, folder)), DOC)


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of each collection containing each term."""
    return stats.document_frequencies(collection_counts(TableFolder(spark, folder)), COLLECTION)


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per collection, empty ones included."""
    return collection_sizes(TableFolder(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Each term's share of its document's tokens, with the document length."""
    counts = shared_counts(TableFolder(spark, folder))
    return stats.term_frequencies(counts, DOC).select(
        "collection", "file_name", "term", "term_count", "doc_len", "tf"
    )


def inverse_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``n_docs / doc_freq`` for each term of each collection."""
    tables = TableFolder(spark, folder)
    freqs = stats.document_frequencies(collection_counts(tables), COLLECTION)
    return stats.inverse_document_frequencies(freqs, collection_sizes(tables), COLLECTION).select(
        "collection", "term", "doc_freq", "n_docs", "idf"
    )


def postings(spark: SparkSession, folder: str, strategy: str = "join") -> DataFrame:
    """Every (document, term) count with its document length and document frequency."""
    counts = shared_counts(TableFolder(spark, folder))
    return stats.postings(counts, DOC, COLLECTION, strategy).select(
        "collection", "file_name", "term", "term_count", "doc_len", "doc_freq"
    )


def tfidf_by_collection(spark: SparkSession, folder: str, strategy: str = "join") -> DataFrame:
    """TF-IDF of every term in every document, each collection its own corpus."""
    tables = TableFolder(spark, folder)
    return scoring.tfidf(shared_counts(tables), collection_sizes(tables), DOC, COLLECTION, strategy)


def tfidf_whole_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF with all collections pooled into one corpus."""
    tables = TableFolder(spark, folder)
    sizes = corpus.visible_documents(tables.corpus_files).agg(F.count(F.lit(1)).alias("n_docs"))
    return scoring.tfidf(shared_counts(tables), sizes, DOC, ())


def tfidf_given_corpus_size(spark: SparkSession, folder: str, n_docs: int = 1_000_000) -> DataFrame:
    """TF-IDF per collection with a caller-supplied corpus size for every collection."""
    tables = TableFolder(spark, folder)
    return scoring.tfidf(shared_counts(tables), n_docs, DOC, COLLECTION)
