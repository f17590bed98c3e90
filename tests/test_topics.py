from pyspark.sql import functions as F

from lexiweight.plans import topic_queries
from lexiweight.sources.tables import TableFolder

TOPICS = {"billing", "outage", "cooking", "travel", "contracts", "sports"}


def test_held_out_accuracy(spark, sf001):
    row = topic_queries.topic_classifier_eval(spark, sf001).collect()
    assert len(row) == 1
    n_train, n_test, accuracy = row[0]
    assert n_train > 0 and n_test > 0
    assert accuracy >= 0.8


def test_predictions_cover_every_unlabelled_document(spark, sf001):
    got = topic_queries.topic_predictions(spark, sf001)
    units = topic_queries.document_vectors(spark, sf001).select("file_id").distinct()
    labels = TableFolder(spark, sf001).doc_labels.select("file_id")
    expected = units.join(labels, "file_id", "left_anti")
    assert got.select("file_id").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select("file_id")).count() == 0
    assert {r.topic for r in got.select("topic").distinct().collect()} <= TOPICS
    assert got.groupBy("file_id").count().filter(F.col("count") > 1).count() == 0


def test_vectors_of_labelled_documents_are_those_of_the_whole_corpus(spark, sf001):
    # Vectors are scored against the whole collection, whichever documents are asked for.
    labels = TableFolder(spark, sf001).doc_labels.select("file_id")
    got = topic_queries.document_vectors(spark, sf001, labels).toPandas().set_index(["file_id", "term"])["u"]
    every = topic_queries.document_vectors(spark, sf001).join(labels, "file_id", "left_semi")
    want = every.toPandas().set_index(["file_id", "term"])["u"]
    assert len(want) == len(got) > 1000
    assert ((got - want).abs() < 1e-12).all()


def test_accuracy_needs_vectors_of_labelled_documents_only(spark, sf001, scratch):
    labels = TableFolder(spark, sf001).doc_labels
    every = topic_queries.document_vectors(spark, sf001)
    want = topic_queries.evaluate(every, labels, F.col("file_id") % 5 == 0, f"{scratch}/model").collect()
    assert topic_queries.topic_classifier_eval(spark, sf001).collect() == want
