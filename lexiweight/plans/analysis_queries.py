"""Corpus analysis: vocabulary, lengths, top terms, vectors, search and topics.

All per-collection weights are the TF-IDF scores of
:func:`lexiweight.plans.corpus_queries.tfidf_by_collection`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.functions.text import term_array, term_of, token_array
from lexiweight.operators import phrases, ranking, scoring, search, stats
from lexiweight.plans.corpus_queries import collection_counts, collection_sizes, shared_counts, tfidf_by_collection
from lexiweight.session import materialize
from lexiweight.sources.corpus import distinct_lines, document_lines, is_hidden, visible_documents
from lexiweight.sources.tables import TableFolder

DOC = ("collection", "file_name")
COLLECTION = ("collection",)


def normalization_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per document with tokens: tokens, tokens normalization altered, tokens it emptied."""
    tables = TableFolder(spark, folder)
    tokens = distinct_lines(tables.file_lines).select("file_id", F.explode(token_array("line")).alias("token"))
    term = term_of("token")
    per_file = tokens.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(term != F.col("token")).alias("n_changed"),
        F.count_if(term == "").alias("n_emptied"),
    )
    return per_file.join(visible_documents(tables.corpus_files), "file_id").select(
        *DOC, "n_tokens", "n_changed", "n_emptied"
    )


def case_variant_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, groups of two or more non-empty terms equal up to ASCII case."""
    counts = collection_counts(TableFolder(spark, folder)).filter(F.col("term") != "")
    folded = counts.withColumn("folded", F.lower("term"))
    variants = folded.select("collection", "folded", "term").distinct().groupBy("collection", "folded").agg(
        F.array_sort(F.collect_list("term")).alias("variants")
    )
    docs = folded.select("collection", "folded", "file_name").distinct().groupBy("collection", "folded").agg(
        F.count(F.lit(1)).alias("doc_freq")
    )
    return variants.filter(F.size("variants") >= 2).join(docs, ["collection", "folded"]).select(
        "collection", "folded", "variants", "doc_freq"
    )


def vocabulary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: documents, documents without tokens, tokens, distinct terms, empty-term tokens."""
    tables = TableFolder(spark, folder)
    counts = collection_counts(tables)
    per_doc = counts.groupBy(*DOC).agg(
        F.sum("term_count").alias("doc_len"),
        F.sum(F.when(F.col("term") == "", F.col("term_count")).otherwise(0)).alias("empty_tokens"),
    )
    per_collection = per_doc.groupBy("collection").agg(
        F.count(F.lit(1)).alias("docs_with_tokens"),
        F.sum("doc_len").cast("long").alias("n_tokens"),
        F.sum("empty_tokens").cast("long").alias("n_empty_term_tokens"),
    )
    vocab = counts.select("collection", "term").distinct().groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_terms")
    )
    return (
        collection_sizes(tables)
        .join(per_collection, "collection", "left")
        .join(vocab, "collection", "left")
        .select(
            "collection",
            "n_docs",
            (F.col("n_docs") - F.coalesce("docs_with_tokens", F.lit(0))).cast("long").alias("n_empty_docs"),
            F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
            F.coalesce("n_empty_term_tokens", F.lit(0)).cast("long").alias("n_empty_term_tokens"),
        )
    )


def top_terms_per_document(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms of every document, ties by term bytes."""
    scores = tfidf_by_collection(spark, folder)
    top = ranking.top_k(scores, DOC, [F.col("tf_idf").desc(), F.col("term")], k)
    return top.select(*DOC, F.col("rank").cast("int"), "term", "tf_idf")


def collection_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the largest summed weight in each collection."""
    weights = tfidf_by_collection(spark, folder).groupBy("collection", "term").agg(F.sum("tf_idf").alias("weight"))
    top = ranking.top_k(weights, COLLECTION, [F.col("weight").desc(), F.col("term")], k)
    return top.select("collection", F.col("rank").cast("int"), "term", "weight")


def top_terms_by_doc_freq(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` terms found in the most documents of each collection."""
    freqs = stats.document_frequencies(collection_counts(TableFolder(spark, folder)), COLLECTION)
    top = ranking.top_k(freqs, COLLECTION, [F.col("doc_freq").desc(), F.col("term")], k)
    return top.select("collection", F.col("rank").cast("int"), "term", "doc_freq")


def rare_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms occurring exactly once in a whole collection, with their document."""
    counts = collection_counts(TableFolder(spark, folder))
    totals = counts.groupBy("collection", "term").agg(
        F.sum("term_count").alias("occurrences"), F.max("file_name").alias("file_name")
    )
    return totals.filter(F.col("occurrences") == 1).select("collection", "term", "file_name")


def document_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: documents, empty ones, and min, max and mean length, zeros included."""
    tables = TableFolder(spark, folder)
    lengths = stats.document_lengths(collection_counts(tables), DOC)
    docs = visible_documents(tables.corpus_files).select(*DOC)
    all_lengths = docs.join(lengths, list(DOC), "left").withColumn("doc_len", F.coalesce("doc_len", F.lit(0)))
    return all_lengths.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("doc_len") == 0).alias("n_empty"),
        F.min("doc_len").cast("long").alias("min_len"),
        F.max("doc_len").cast("long").alias("max_len"),
        F.avg("doc_len").alias("mean_len"),
    )


def doc_freq_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many terms of each collection have each document frequency."""
    freqs = stats.document_frequencies(collection_counts(TableFolder(spark, folder)), COLLECTION)
    return freqs.groupBy("collection", "doc_freq").agg(F.count(F.lit(1)).alias("n_terms"))


def term_collection_spread(spark: SparkSession, folder: str) -> DataFrame:
    """For every term: collections using it, documents containing it, total occurrences."""
    counts = collection_counts(TableFolder(spark, folder))
    per_collection = counts.groupBy("collection", "term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("term_count").alias("occ")
    )
    return per_collection.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_collections"),
        F.sum("docs").cast("long").alias("doc_freq"),
        F.sum("occ").cast("long").alias("occurrences"),
    )


def document_vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean length and distinct terms of each document's TF-IDF vector."""
    scores = tfidf_by_collection(spark, folder)
    return scores.groupBy(*DOC).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sqrt(F.sum(F.col("tf_idf") * F.col("tf_idf"))).alias("norm")
    )


def term_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with tokens as a map from its terms to their weights."""
    scores = tfidf_by_collection(spark, folder)
    return scores.groupBy(*DOC).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tf_idf"))).alias("weights")
    )


def search_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The top ``k`` documents of every search by summed TF-IDF of its terms."""
    tables = TableFolder(spark, folder)
    return search.rank_documents(tables.search_queries, tfidf_by_collection(spark, folder), k)


def query_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each search's terms the searched collections know."""
    tables = TableFolder(spark, folder)
    vocabulary = collection_counts(tables).select("collection", "term").distinct()
    return search.term_coverage(tables.search_queries, vocabulary)


def topic_keywords(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The most characteristic terms of each labelled topic.

    A term's weight in a topic is its mean TF-IDF over the topic's labelled
    documents, counting 0 where a document lacks the term.
    """
    tables = TableFolder(spark, folder)
    labelled = visible_documents(tables.corpus_files).join(tables.doc_labels.select("file_id", "topic"), "file_id")
    sizes = labelled.groupBy("topic").agg(F.count(F.lit(1)).alias("n_labelled"))
    scores = tfidf_by_collection(spark, folder).filter(F.col("term") != "")
    sums = scores.join(labelled.select(*DOC, "topic"), list(DOC)).groupBy("topic", "term").agg(
        F.sum("tf_idf").alias("total")
    )
    weights = sums.join(sizes, "topic").withColumn("weight", F.col("total") / F.col("n_labelled"))
    top = ranking.top_k(weights, ["topic"], [F.col("weight").desc(), F.col("term")], k)
    return top.select("topic", F.col("rank").cast("int"), "term", "weight")


def _one_letter_keys(term: Column) -> Column:
    """The term and what is left of it without any one letter; terms one edit apart share a key."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))
    return F.array_distinct(F.array_append(shorter, term))


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every searched term that no document contains, the closest term that documents do contain.

    Closest is equal up to case, else one letter inserted, deleted or replaced; then the more frequent term wins.
    """
    tables = TableFolder(spark, folder)
    counts = collection_counts(tables).filter(F.col("term") != "")
    known = materialize(counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")), "known-terms")
    searched = search.search_terms(tables.search_queries).groupBy("term").agg(F.count(F.lit(1)).alias("n_queries"))
    unknown = materialize(searched.join(known, "term", "left_anti"), "unknown-terms")
    # Only terms of about the length of an unknown one are taken apart.
    near_lengths = unknown.select(F.explode(F.sequence(F.length("term") - 1, F.length("term") + 1)).alias("n")).distinct()
    words = known.withColumnRenamed("term", "suggestion").withColumn("folded", F.lower("suggestion"))
    words = words.join(near_lengths, F.length("suggestion") == F.col("n"), "left_semi")
    asked = unknown.select("term", F.lower("term").alias("asked"), F.explode(_one_letter_keys(F.lower("term"))).alias("key"))
    pairs = asked.join(words.withColumn("key", F.explode(_one_letter_keys(F.col("folded")))), "key")
    edits = F.levenshtein("asked", "folded")
    best = pairs.filter(edits <= 1).groupBy("term").agg(F.min(F.struct(edits.alias("edits"), (-F.col("doc_freq")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "term", "left").select(
        "term", "n_queries", F.col("best.suggestion").alias("suggestion"), (-F.col("best.rarity")).alias("doc_freq")
    )


def collection_phrases(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` two-word phrases of each collection whose words stand together far more often than chance."""
    tables = TableFolder(spark, folder)
    segments = phrases.ordered_terms(tables.file_lines).join(visible_documents(tables.corpus_files), "file_id")
    segments = materialize(segments.select(*DOC, "segment", "terms"), "ordered-terms")
    weights = phrases.phrase_weights(phrases.neighbouring_terms(segments, DOC), COLLECTION)
    order = [F.round("weight", 6).desc(), F.col("first_term"), F.col("second_term")]
    top = ranking.top_k(weights, COLLECTION, order, k)
    return top.select("collection", F.col("rank").cast("int"), "first_term", "second_term", "n", "weight")


def document_summaries(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every document summarized by the ``k`` of its lines whose distinct terms weigh most in sum.

    Equal lines of a document count as one, at their first place. Texts are
    fetched for the chosen lines only.
    """
    tables = TableFolder(spark, folder)
    lines = document_lines(tables.corpus_files, tables.file_lines)
    lines = materialize(lines.groupBy(*DOC, "line").agg(F.min("byte_offset").alias("byte_offset")), "distinct-lines")
    scores = scoring.score(stats.postings(shared_counts(tables), DOC, COLLECTION), collection_sizes(tables))
    terms = lines.select(*DOC, "byte_offset", F.explode(F.array_distinct(term_array("line"))).alias("term"))
    # A term stands in at most as many lines as it has occurrences.
    weighed = stats.attach(terms, scores.select(*DOC, "term", "term_count", "tf_idf"), [*DOC, "term"], "term_count")
    weights = weighed.groupBy(*DOC, "byte_offset").agg(F.sum("tf_idf").alias("weight"))
    # Sums that differ only by the order of their terms are ties.
    top = ranking.top_k(weights, DOC, [F.round(F.ln("weight"), 9).desc(), F.col("byte_offset")], k)
    return top.join(lines, [*DOC, "byte_offset"]).select(
        *DOC, F.col("rank").cast("int"), "byte_offset", "line", "weight"
    )


def unanswered_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches that no listed document answers in full, each with the first put file that does.

    A text answers a search when it holds all of its terms. ``change_id``,
    ``collection`` and ``file_name`` are null when no file of the feed answers either.
    """
    tables = TableFolder(spark, folder)
    terms = search.search_terms(tables.search_queries)
    listed = shared_counts(tables).select(*DOC, "term")
    answered = search.first_answers(terms, listed, DOC)
    open_terms = materialize(terms.join(answered, "query_id", "left_anti"), "open-searches")

    puts = tables.file_changes.filter((F.col("change") == "put") & ~is_hidden("file_name"))
    puts = puts.select("change_id", "changed_at", *DOC, "file_id").dropDuplicates(["change_id"])
    lines = distinct_lines(tables.file_lines).join(puts.select("file_id"), "file_id", "left_semi")
    versions = stats.term_occurrences(lines, ["file_id"]).distinct()
    # Only terms that are still searched for are carried to the changes.
    versions = versions.join(open_terms.select("term").distinct(), "term", "left_semi")
    arrived = materialize(versions.join(puts, "file_id").drop("file_id"), "searched-terms-of-puts")
    change = ["changed_at", "change_id", *DOC]
    first = search.first_answers(open_terms, arrived, change)
    sizes = open_terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return sizes.join(first, "query_id", "left").select(
        "query_id", "n_terms", "first.change_id", "first.collection", "first.file_name"
    )
