"""Approximate corpus statistics: sketches, sampling and hashing.

Each query trades exactness for a summary whose size does not grow with the
data (a count-min sketch, HyperLogLog, a quantile summary), for a fraction of
the documents (sampled IDF), or for hashing instead of comparing document
pairs (MinHash banding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.operators import sketches, stats
from lexiweight.plans.corpus_queries import collection_counts, collection_sizes
from lexiweight.sources.corpus import visible_documents
from lexiweight.session import materialize
from lexiweight.sources.tables import TableFolder

DOC = ("collection", "file_name")
COLLECTION = ("collection",)
# Count-min error bound as a share of (document, term) pairs, and rows of counters.
SKETCH_EPSILON = 0.001
SKETCH_DEPTH = 5
# HyperLogLog registers as a power of two (16 give a relative error of about 0.4%), and rank
# error of the quantile summary.
DISTINCT_LOG_REGISTERS = 16
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Steps in which a sampled share of documents is measured.
SAMPLE_STEPS = 1_000_000
# Share of documents a term must reach to count as frequent.
FREQUENT_SHARE = 0.01
# MinHash banding: bands times rows per band hashes per document. Of pairs with a similarity
# of MIN_JACCARD, 1 - (1 - 0.5 ** 2) ** 16 = 99% share a band.
BANDS = 16
ROWS_PER_BAND = 2
MIN_JACCARD = 0.5


def approx_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency per collection and term, read from a count-min sketch."""
    counts = collection_counts(TableFolder(spark, folder))
    sketch = sketches.count_min_sketch(counts, COLLECTION, SKETCH_EPSILON, SKETCH_DEPTH)
    terms = counts.select("collection", "term").distinct()
    estimates = sketches.count_min_estimates(terms, sketch, COLLECTION, SKETCH_EPSILON, SKETCH_DEPTH)
    return estimates.select("collection", "term", F.col("estimate").alias("doc_freq_est"))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct terms per collection, estimated with HyperLogLog.

    Each file's terms go into a sketch where they are read, so only sketches are
    shuffled; a line delivered twice changes none. Terms enter as hashes, since a
    sketch skips empty strings.
    """
    tables = TableFolder(spark, folder)
    hashed = stats.term_occurrences(tables.file_lines, ["file_id"]).select("file_id", F.xxhash64("term").alias("term"))
    sketched = hashed.groupBy("file_id").agg(F.hll_sketch_agg("term", DISTINCT_LOG_REGISTERS).alias("sketch"))
    documents = visible_documents(tables.corpus_files).select("collection", "file_id")
    estimates = sketched.join(documents, "file_id").groupBy("collection").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_terms_est")
    )
    return collection_sizes(tables).join(estimates, "collection", "left").select(
        "collection", F.coalesce("n_terms_est", F.lit(0.0)).alias("n_terms_est")
    )


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length per collection."""
    tables = TableFolder(spark, folder)
    lengths = stats.document_lengths(collection_counts(tables), DOC)
    docs = visible_documents(tables.corpus_files).select(*DOC)
    all_lengths = docs.join(lengths, list(DOC), "left").select(
        "collection", F.coalesce("doc_len", F.lit(0)).cast("long").alias("doc_len")
    )
    summary = all_lengths.groupBy("collection").agg(
        F.percentile_approx("doc_len", list(QUANTILES), QUANTILE_ACCURACY).alias("values")
    )
    return summary.select(
        "collection",
        F.posexplode("values").alias("i", "doc_len"),
    ).select(
        "collection",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("doc_len").cast("long").alias("doc_len"),
    )


def approx_frequent_terms(spark: SparkSession, folder: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Terms found in at least ``share`` of a collection's documents.

    Document frequencies come from one partially aggregated pass over the
    (document, term) pairs, so the reported counts are exact.
    """
    tables = TableFolder(spark, folder)
    freqs = stats.document_frequencies(collection_counts(tables), COLLECTION)
    frequent = freqs.join(collection_sizes(tables), "collection").filter(
        F.col("doc_freq") >= F.lit(share) * F.col("n_docs")
    )
    return frequent.select("collection", "term", F.col("doc_freq").alias("doc_freq_est"))


def sampled_idf_estimate(spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """Each term's idf per collection estimated from a random sample of its documents.

    A hash of ``file_id`` decides, so lines of other files are dropped at the scan and
    the choice does not depend on how the tables are stored.
    Columns: ``collection, term, n_sampled, doc_freq_sampled, idf_est``, with
    ``idf_est = n_sampled / doc_freq_sampled`` over the sampled documents
    (empty ones included), the same ratio the full corpus would give.
    """
    tables = TableFolder(spark, folder)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "file_id"), F.lit(SAMPLE_STEPS)) < round(fraction * SAMPLE_STEPS)
    docs = visible_documents(tables.corpus_files).filter(drawn)
    sizes = stats.corpus_sizes(docs, COLLECTION).withColumnRenamed("n_docs", "n_sampled")
    counts = stats.document_term_counts(docs, tables.file_lines.filter(drawn))
    freqs = stats.document_frequencies(counts, COLLECTION).withColumnRenamed("doc_freq", "doc_freq_sampled")
    return freqs.join(sizes, "collection").select(
        "collection",
        "term",
        "n_sampled",
        "doc_freq_sampled",
        (F.col("n_sampled") / F.col("doc_freq_sampled")).alias("idf_est"),
    )


def similar_pairs_by_minhash(counts: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """``collection, file_name_a, file_name_b, jaccard_est`` for documents whose term sets overlap strongly.

    Documents with equal signatures are copies: each is linked to the first of them,
    which stands for all and has the same matches. Of the others, all that agree on a
    whole band are compared, and kept when their signatures agree on at least
    ``min_jaccard`` of the positions. The compared rows are read from a written table,
    so adaptive execution can split a large bucket over tasks.
    """
    signatures = materialize(sketches.minhash_signatures(counts.select(*DOC, "term"), DOC, bands * rows), "signatures")
    firsts = materialize(
        signatures.groupBy("collection", "signature").agg(F.min("file_name").alias("file_name_a")), "distinct-signatures"
    )
    copies = (
        signatures.join(firsts, ["collection", "signature"])
        .filter(F.col("file_name") != F.col("file_name_a"))
        .select("collection", "file_name_a", F.col("file_name").alias("file_name_b"), F.lit(1.0).alias("jaccard_est"))
    )
    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("signature", b * rows + 1, rows))
    )
    banded = firsts.select("collection", "file_name_a", "signature", F.posexplode(band_hashes).alias("band", "bucket"))
    banded = materialize(banded, "signature-bands")
    others = banded.withColumnsRenamed({"file_name_a": "file_name_b", "signature": "other"})
    agreeing = F.size(F.filter(F.zip_with("signature", "other", lambda x, y: x == y), lambda same: same))
    matches = (
        banded.join(others, ["collection", "band", "bucket"])
        .filter(F.col("file_name_a") < F.col("file_name_b"))
        .withColumn("jaccard_est", agreeing / F.lit(bands * rows))
        .filter(F.col("jaccard_est") >= min_jaccard)
        .select("collection", "file_name_a", "file_name_b", "jaccard_est")
        .distinct()
    )
    return matches.unionByName(copies)


def approx_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with strongly overlapping term sets, found by MinHash banding.

    The terms of a file are hashed where its lines are counted, so only lines and signatures are shuffled.
    """
    tables = TableFolder(spark, folder)
    return similar_pairs_by_minhash(stats.sized_term_counts(tables.corpus_files, tables.file_lines))
