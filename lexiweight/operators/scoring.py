"""TF-IDF scores.

    tf     = term_count / doc_len
    idf    = n_docs / doc_freq            (reported without a logarithm)
    tf_idf = tf                           when doc_freq == n_docs
             tf * log10(n_docs / doc_freq) otherwise

Unlike textbook TF-IDF, a term found in every document keeps its ``tf`` as its
score instead of scoring 0, so such a term can outrank rare ones. A corpus size
given by the caller is not checked against the data: a positive size below a
term's document frequency yields a negative score, which is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiweight.operators.stats import attach, document_frequencies
from lexiweight.operators.stats import postings as attach_postings

SCORE_COLUMNS = ("tf", "idf", "tf_idf")


def tf_idf_of(tf: Column, n_docs: Column, doc_freq: Column) -> Column:
    """The two-branch weight, chosen by integer equality of the sizes."""
    return F.when(n_docs == doc_freq, tf).otherwise(tf * F.log10(n_docs / doc_freq))


def check_corpus_size(n_docs: int) -> int:
    if isinstance(n_docs, bool) or not isinstance(n_docs, int):
        raise TypeError(f"a corpus size must be an integer, not {n_docs!r}")
    if n_docs <= 0:
        raise ValueError(f"a corpus size must be positive, not {n_docs}")
    return n_docs


def score(
    postings: DataFrame,
    n_docs: int | DataFrame,
    group_cols: Sequence[str] = ("collection",),
) -> DataFrame:
    """Adds ``tf, idf, tf_idf`` to postings carrying ``term_count, doc_len, doc_freq``.

    ``n_docs`` is either one positive integer for every corpus, or a table of
    ``group_cols, n_docs``; corpora whose size there is NULL or not positive
    are left out, since their scores are undefined.
    """
    if isinstance(n_docs, DataFrame):
        sizes = _positive_sizes(n_docs, group_cols)
        if group_cols:
            with_size = postings.join(sizes, list(group_cols))
        else:
            # One pooled corpus: its size is a scalar subquery, not a join.
            with_size = postings.withColumn("n_docs", sizes.select("n_docs").scalar())
    else:
        with_size = postings.withColumn("n_docs", F.lit(check_corpus_size(n_docs)).cast("long"))
    return _weighted(with_size)


def _positive_sizes(sizes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return sizes.select(*group_cols, F.col("n_docs").cast("long").alias("n_docs")).filter(F.col("n_docs") > 0)


def _weighted(postings: DataFrame) -> DataFrame:
    """Adds ``tf, idf, tf_idf`` to postings that carry ``n_docs`` too."""
    return postings.withColumns(dict(zip(SCORE_COLUMNS, weights())))


def weights() -> tuple[Column, Column, Column]:
    """``tf, idf, tf_idf`` of postings that carry ``term_count, doc_len, doc_freq, n_docs``."""
    tf, n_docs, doc_freq = F.col("term_count") / F.col("doc_len"), F.col("n_docs"), F.col("doc_freq")
    return tf, n_docs / doc_freq, tf_idf_of(tf, n_docs, doc_freq)


def sized_postings(counts: DataFrame, sizes: DataFrame, doc_cols: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Postings with ``n_docs``: whole numbers that all scores follow from, and that take less room than scores."""
    return attach_postings(counts, doc_cols, group_cols, sizes=_positive_sizes(sizes, group_cols))


def tfidf(
    counts: DataFrame,
    n_docs: int | DataFrame,
    doc_cols: Sequence[str] = ("collection", "file_name"),
    group_cols: Sequence[str] = ("collection",),
    strategy: str = "join",
) -> DataFrame:
    """``doc_cols, term, tf, idf, tf_idf`` from term counts and corpus sizes."""
    if isinstance(n_docs, DataFrame) and group_cols:
        scored = _weighted(attach_postings(counts, doc_cols, group_cols, strategy, _positive_sizes(n_docs, group_cols)))
    else:
        scored = score(attach_postings(counts, doc_cols, group_cols, strategy), n_docs, group_cols)
    return scored.select(*doc_cols, "term", *SCORE_COLUMNS)


def tfidf_of_lengths(
    freqs: DataFrame, n_docs: DataFrame, doc_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """As :func:`tfidf`, from rows that carry ``doc_len`` beside ``term_count`` already.

    The corpus size travels with the document frequency, so a corpus never lands in one task.
    """
    per_term = document_frequencies(freqs, group_cols).join(_positive_sizes(n_docs, group_cols), list(group_cols))
    scored = _weighted(attach(freqs, per_term, [*group_cols, "term"], "doc_freq"))
    return scored.select(*doc_cols, "term", *SCORE_COLUMNS)
