import itertools

import numpy as np
from pyspark.sql import functions as F

from lexiweight.plans import approx_queries, expected_sql

from .oracle import duckdb_result


def _exact(sf001, name):
    return duckdb_result(sf001, expected_sql(name))


def test_vocabulary_size_within_two_percent(spark, sf001):
    got = approx_queries.approx_vocabulary_size(spark, sf001).toPandas().set_index("collection")
    exact = _exact(sf001, "vocabulary_summary").set_index("collection")
    rel = (got["n_terms_est"] - exact["n_terms"]).abs() / exact["n_terms"].clip(lower=1)
    assert (rel <= 0.02).all()


def test_minhash_pairs_against_brute_force(spark):
    # Made-up term sets: a0..a3 are near copies of one another, b and c are unrelated.
    base = [f"w{i}" for i in range(40)]
    docs = {
        "a0": base, "a1": base[:-1], "a2": base[1:], "a3": base + ["extra"],
        "b": [f"v{i}" for i in range(40)], "c": base[:10] + [f"u{i}" for i in range(30)],
    }
    rows = [("k", d, t, 1) for d, terms in docs.items() for t in terms]
    counts = spark.createDataFrame(rows, "collection string, file_name string, term string, term_count long")
    got = approx_queries.similar_pairs_by_minhash(counts).toPandas()
    linked = {}

    def find(x):
        while linked.get(x, x) != x:
            x = linked[x]
        return x

    for a, b in zip(got["file_name_a"], got["file_name_b"]):
        linked[find(b)] = find(a)
    for x, y in itertools.combinations(docs, 2):
        sx, sy = set(docs[x]), set(docs[y])
        jaccard = len(sx & sy) / len(sx | sy)
        if jaccard >= 0.9:
            assert find(x) == find(y), (x, y)
        if jaccard < 0.2:
            assert not ((got["file_name_a"] == min(x, y)) & (got["file_name_b"] == max(x, y))).any()


def test_minhash_pairs_do_not_depend_on_the_smallest_member(spark):
    # Made-up term sets: every document of the pair p, q and its copy r must be linked, whatever else shares a bucket.
    base = [f"w{i}" for i in range(60)]
    docs = {"a": base[:45] + [f"x{i}" for i in range(15)], "p": base, "q": base[1:], "r": base[1:]}
    docs |= {f"b{k}": base[: 30 + k] + [f"y{k}{i}" for i in range(30 - k)] for k in range(12)}
    rows = [("k", d, t, 1) for d, terms in docs.items() for t in terms]
    counts = spark.createDataFrame(rows, "collection string, file_name string, term string, term_count long")
    got = {(r.file_name_a, r.file_name_b) for r in approx_queries.similar_pairs_by_minhash(counts).collect()}
    # With equal signatures all three are copies of the first.
    assert ("p", "q") in got and got & {("q", "r"), ("p", "r")}


def test_terms_to_hash_stay_where_their_file_was_counted(spark, sf001, monkeypatch):
    monkeypatch.setattr(approx_queries, "similar_pairs_by_minhash", lambda counts: counts)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        counts = approx_queries.approx_similar_pairs(spark, sf001)
        places = counts.select("collection", "file_name", F.spark_partition_id().alias("place")).distinct()
        assert places.select("place").distinct().count() > 1
        assert places.groupBy("collection", "file_name").count().filter("count > 1").isEmpty()
    finally:
        spark.conf.set(coalesce, before)
