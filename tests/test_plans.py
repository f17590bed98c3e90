"""The physical plans keep the work in the JVM, push filters and prune columns."""

from lexiweight.plans import corpus_queries
from lexiweight.sources.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_tokenizes_once_without_python(spark, sf001):
    counts = corpus_queries.collection_counts(TableFolder(spark, sf001))
    plan = _plan(counts)
    assert plan.count("Generate explode(coalesce(regexp_extract_all") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan


def test_listing_scan_pushes_the_hidden_name_filter(spark, sf001):
    plan = _plan(corpus_queries.corpus_size(spark, sf001))
    assert "StringStartsWith(file_name,_)" in plan
    assert "ReadSchema: struct<collection:string,file_name:string>" in plan


def test_scores_read_written_counts(spark, sf001):
    df = corpus_queries.tfidf_by_collection(spark, sf001)
    plan = _plan(df)
    assert "regexp_extract_all" not in plan
    assert "counts-" in plan
