"""The stages of the corpus pipeline, one after another, on a small table folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from lexiweight.session import materialize


def test_stages_keep_their_promises(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "t-stage")
        assert docs.columns == columns, name
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good, lines, distinct, mixed = ids.values()
    assert set(good) >= set(lines) >= set(distinct) >= set(mixed) and mixed
    assert len(set(distinct)) == len(distinct) < len(good)
    assert max(map(mixed.count, mixed)) <= 3
    assert docs.filter(~F.col("text").rlike(r"\S") | (F.col("n_chars") != F.length("text"))).isEmpty()
    pieces = corpus_pipeline.encode(spark, docs, folder)
    assert pieces.filter("not decoded").isEmpty()
