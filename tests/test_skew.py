"""A document or term far larger than the rest is spread over tasks, not sent to one."""

from pyspark.sql import functions as F

from lexiweight.operators import stats


def _skewed_counts(spark):
    # Made-up counts: one document holds 20,000 distinct terms, 40 others hold 5 each,
    # and the term "hot" is in every document.
    giant = spark.range(20_000).select(
        F.lit("c").alias("collection"), F.lit("giant").alias("file_name"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("term"), F.lit(1).cast("long").alias("term_count"),
    )
    small = spark.range(200).select(
        F.lit("c").alias("collection"), F.concat(F.lit("d"), (F.col("id") % 40).cast("string")).alias("file_name"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("term"), F.lit(1).cast("long").alias("term_count"),
    )
    hot = spark.range(40).select(
        F.lit("c").alias("collection"), F.concat(F.lit("d"), F.col("id").cast("string")).alias("file_name"),
        F.lit("hot").alias("term"), F.lit(3).cast("long").alias("term_count"),
    )
    return giant.unionByName(small).unionByName(hot)


def test_salted_attach_equals_a_plain_join(spark):
    counts = _skewed_counts(spark)
    sizes = stats.document_sizes(counts)
    plain = counts.join(sizes, ["collection", "file_name"])
    salted = stats.attach(counts, sizes, ["collection", "file_name"], "_terms", hot_rows=100, salts=16)
    assert salted.count() == plain.count() == 20_240
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_hot_document_rows_spread_over_salts(spark):
    counts = _skewed_counts(spark)
    sizes = stats.document_sizes(counts)
    salted = stats.attach(counts, sizes, ["collection", "file_name"], "_terms", hot_rows=100, salts=16)
    per_task = salted.filter(F.col("file_name") == "giant").groupBy(F.spark_partition_id()).count()
    assert per_task.count() > 1


def test_postings_with_hot_keys(spark):
    counts = _skewed_counts(spark)
    default = stats.postings(counts).toPandas().sort_values(["file_name", "term"]).reset_index(drop=True)
    windowed = stats.postings(counts, strategy="window").toPandas()
    windowed = windowed[default.columns].sort_values(["file_name", "term"]).reset_index(drop=True)
    assert default.equals(windowed)
    assert (default.loc[default.term == "hot", "doc_freq"] == 40).all()


def test_giant_file_counts_reach_every_path(spark):
    # Made-up listing: one file reports a huge size, and two paths hold that same file.
    per_file = spark.range(5_000).select(
        F.lit(1).cast("long").alias("file_id"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("term"),
        F.lit(2).cast("long").alias("term_count"),
    ).unionByName(spark.createDataFrame([(2, "x", 1)], "file_id long, term string, term_count long"))
    documents = spark.createDataFrame(
        [("c", "big.txt", 1, 10**12), ("c", "copy.txt", 1, 10**12), ("c", "old.txt", 1, None), ("c", "small.txt", 2, 10)],
        "collection string, file_name string, file_id long, size_bytes long",
    )
    got = stats.counts_of_paths(per_file, documents)
    plain = per_file.join(documents, "file_id").select("collection", "file_name", "term", "term_count")
    assert got.count() == plain.count() == 15_001
    assert got.exceptAll(plain).count() == 0


def test_a_large_file_is_counted_like_small_ones(spark):
    # Made-up lines: positions from 50 up make file 2 a large one; one chunk came twice.
    rows = [(1, 0, "a b a"), (1, 0, "a b a"), (1, 6, "c!"), (2, 0, "a a"), (2, 60, "b ?"), (2, 60, "b ?"), (3, 0, "lost")]
    lines = spark.createDataFrame(rows, "file_id long, byte_offset long, line string")
    listing = spark.createDataFrame([("k", "one", 1), ("k", "two", 2), ("k", "copy", 2), ("k", ".x", 1)], "collection string, file_name string, file_id long")
    want = {("one", "a", 2, 4), ("one", "b", 1, 4), ("one", "c", 1, 4)}
    want |= {(name, *row) for name in ("two", "copy") for row in (("a", 2, 4), ("b", 1, 4), ("", 1, 4))}
    for limit in (50, 1000):
        got = stats.sized_term_counts(listing, lines, large_bytes=limit).drop("collection").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_only_postings_of_rarer_terms_are_moved(spark, scratch):
    _skewed_counts(spark).withColumn("doc_len", F.lit(9).cast("long")).write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    freqs = stats.document_frequencies(counts)
    plain = counts.join(freqs, ["collection", "term"])
    for frequent_terms in (1, 150, 10**6):
        got = stats.attach_frequencies(counts, freqs, ["collection", "term"], frequent_terms)
        assert got.count() == plain.count() and got.exceptAll(plain.select(*got.columns)).count() == 0
    # The postings of the most frequent term stay where they are.
    plan = stats.attach_frequencies(counts, freqs, ["collection", "term"], 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "strategy=broadcast" in plan
