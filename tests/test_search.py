from pyspark.sql import functions as F
from lexiweight.streaming import jobs

SCORES = "collection string, file_name string, term string, tf_idf double"
SEARCHES = "query_id long, collection string, query_text string"


def _scores(spark, shift=0.0):
    # Made-up weights: x weighs more the higher a document's number, y less.
    rows = [("k", f"d{i:03}", term, weight + shift) for i in range(300) for term, weight in (("x", 1.01**i), ("y", 1.01**-i))]
    return spark.createDataFrame(rows, SCORES)


def test_searches_of_all_batches_read_scores_that_were_written_once(spark, scratch):
    used = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(weight):
        used.add(1)
        return weight

    feed = f"{scratch}/feed"
    for query in (1, 2):
        row = spark.range(1).select(F.lit(query).cast("long").alias("query_id"), F.lit("k").alias("collection"), F.lit("x").alias("query_text"), F.lit("2026-07-01").cast("timestamp_ntz").alias("asked_at"))
        row.write.mode("append").parquet(feed)
    scores = _scores(spark).withColumn("tf_idf", counted("tf_idf"))
    answers = jobs.answer_searches(spark, jobs.read_feed(spark, feed, jobs.SEARCH_SCHEMA), scores, f"{scratch}/log", f"{scratch}/at", k=2)
    assert answers.count() == 4 and used.value == 600
