"""Topic classification of documents from their TF-IDF vectors.

The classifier is a nearest-centroid (Rocchio) model: each topic's centroid is
the mean of its training documents' unit TF-IDF vectors, rescaled to unit
length, and a document gets the topic whose centroid has the largest cosine
with its own vector. Training and prediction are joins and aggregates over
(document, term) rows; the model is a table of (topic, term, weight) rows,
written out so later jobs can load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.operators import vectors as vec
from lexiweight.plans.corpus_queries import tfidf_by_collection
from lexiweight.session import fresh_folder, materialize
from lexiweight.sources.corpus import visible_documents
from lexiweight.sources.tables import TableFolder

DOC = ("collection", "file_name")


def document_vectors(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """``collection, file_name, file_id, term, u``: unit TF-IDF vectors, scored per collection.

    With ``labels`` (one row per ``file_id``), vectors of labelled documents only, which carry
    the columns of their label. Others are left out before any vector is built.
    """
    documents = visible_documents(TableFolder(spark, folder).corpus_files)
    if labels is not None:
        documents = documents.join(labels, "file_id").select(*DOC, *labels.columns)
    scores = tfidf_by_collection(spark, folder).select(*DOC, "term", "tf_idf")
    return vec.unit_vectors(scores.join(documents, list(DOC)), documents.columns)


def train(units: DataFrame, labels: DataFrame) -> DataFrame:
    """``topic, term, c``: the unit-length centroid of each topic's documents."""
    members = labels.select("file_id", "topic").join(units.select("file_id").distinct(), "file_id")
    return vec.mean_centroids(units.select("file_id", "term", "u"), members, ["file_id"], ["topic"])


def predict(units: DataFrame, model: DataFrame, fallback: str | None = None) -> DataFrame:
    """``file_id, topic, score`` for every document of ``units``.

    A document sharing no term with any centroid gets ``fallback``.
    """
    scores = vec.centroid_scores(units.select("file_id", "term", "u"), model, ["file_id"], ["topic"])
    best = vec.best_centroid(scores, ["file_id"], "topic")
    docs = units.select("file_id").distinct()
    return docs.join(best, "file_id", "left").select(
        "file_id", F.coalesce("topic", F.lit(fallback)).alias("topic"), F.coalesce("score", F.lit(0.0)).alias("score")
    )


def _most_common_topic(labels: DataFrame) -> str | None:
    top = labels.groupBy("topic").count().orderBy(F.col("count").desc(), F.col("topic")).first()
    return top["topic"] if top else None


def evaluate(units: DataFrame, labels: DataFrame, is_test, model_path: str) -> DataFrame:
    """Trains on labelled documents where ``is_test`` is false and scores the rest.

    Returns one row: ``n_train, n_test, accuracy``. The model is written to
    ``model_path``; prediction sees only the training labels.
    """
    labelled = labels.join(units.select("file_id").distinct(), "file_id")
    training = labelled.filter(~is_test)
    testing = labelled.filter(is_test)
    train(units, training).write.mode("errorifexists").parquet(model_path)
    model = units.sparkSession.read.parquet(model_path)
    test_units = units.join(testing.select("file_id"), "file_id", "left_semi")
    predicted = predict(test_units, model, _most_common_topic(training))
    judged = labelled.select("file_id", F.col("topic").alias("label"), is_test.alias("held_out")).join(
        predicted, "file_id", "left"
    )
    counts = judged.agg(
        F.count_if(~F.col("held_out")).alias("n_train"),
        F.count_if(F.col("held_out")).alias("n_test"),
        F.count_if(F.col("held_out") & (F.col("topic") == F.col("label"))).alias("n_right"),
    )
    return counts.select(
        "n_train",
        "n_test",
        F.when(F.col("n_test") > 0, F.col("n_right") / F.col("n_test")).alias("accuracy"),
    )


def topic_classifier_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the topic classifier; documents with file_id % 5 = 0 are held out."""
    tables = TableFolder(spark, folder)
    units = materialize(document_vectors(spark, folder, tables.doc_labels.select("file_id")), "doc-vectors")
    return evaluate(units, tables.doc_labels, F.col("file_id") % 5 == 0, fresh_folder(spark, "topic-model"))


def topic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted topic for every unlabelled document with tokens, written as a table."""
    tables = TableFolder(spark, folder)
    units = materialize(document_vectors(spark, folder), "doc-vectors")
    labels = tables.doc_labels.join(units.select("file_id").distinct(), "file_id")
    model = materialize(train(units, labels), "topic-model")
    unlabelled = units.join(labels.select("file_id"), "file_id", "left_anti")
    predicted = predict(unlabelled, model, _most_common_topic(labels))
    names = units.select("file_id", "collection", "file_name").distinct()
    out = fresh_folder(spark, "topic-predictions")
    predicted.join(names, "file_id").select("file_id", "collection", "file_name", "topic").write.parquet(out)
    return spark.read.parquet(out)


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents whose words fit another topic better than the one on their label.

    A topic is the sum of its labelled documents' unit vectors. A document's own vector is
    taken out of its label's sum, so that it cannot vouch for its own label.
    """
    labels = TableFolder(spark, folder).doc_labels.select("file_id", F.col("topic").alias("label"))
    units = materialize(document_vectors(spark, folder, labels).select("file_id", "label", "term", "u"), "labelled-vectors")
    sums = materialize(units.groupBy(F.col("label").alias("topic"), "term").agg(F.sum("u").alias("c")), "topic-sums")
    squares = sums.groupBy("topic").agg(F.sum(F.col("c") * F.col("c")).alias("square"))
    dots = vec.centroid_scores(units, sums, ["file_id", "label"], ["topic"]).join(squares, "topic")
    is_own, dot = F.col("topic") == F.col("label"), F.col("score")
    others = F.col("square") - 2 * dot + 1
    # What rounding leaves of a document's own vector is not another document.
    own_fit = F.when(others > 1e-9, (dot - 1) / F.sqrt(others)).otherwise(0.0)
    fits = dots.withColumn("fit", F.when(is_own, own_fit).otherwise(dot / F.sqrt("square")))
    best = fits.groupBy("file_id", F.col("label").alias("topic")).agg(
        F.max(F.when(is_own, F.col("fit"))).alias("own_fit"),
        F.min(F.when(~is_own, F.struct((-F.col("fit")).alias("unfit"), F.col("topic").alias("likely_topic")))).alias("best"),
    )
    return best.filter(-F.col("best.unfit") > F.col("own_fit")).select("file_id", "topic", "best.likely_topic", (-F.col("best.unfit")).alias("fit"))
