"""Quality rules: text statistics and a log-likelihood ratio against trusted text.

Every document's word pairs and word endings (the last three characters of each
word) are hashed into ``N_BUCKETS`` counters. Two multinomials are estimated from them, one from trusted documents and one
from the whole corpus, and a document scores the mean over its features of
``log(p_trusted / p_corpus)``. Dividing by the number of features makes long
and short documents comparable; a fixed threshold decides, so the same corpus
always gives the same verdicts.

Everything is a DataFrame expression. The corpus is read twice, once to count
and once to score; only partial counts of the buckets are shuffled.

Defined cases: a null or empty text has no words and fails the base rules; with
no trusted documents every ratio is 0 and only the base rules decide; repeated
rows are judged one by one; extra columns are ignored (``quality_verdicts``) or
kept (``keep_good_documents``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.texts import WORD_BREAKS, packed, text_or_empty, words
from lexiweight.sources.tables import table_path

N_BUCKETS = 10_000
MAX_TRUSTED = 20_000
MIN_RATIO = -0.3
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def trusted_ids(labels: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """``doc_id`` of documents labelled good and not toxic, ``max_trusted`` at most, chosen by hash.

    The bound keeps the list small enough to broadcast on any corpus.
    """
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)


def _with_hashes(df: DataFrame) -> DataFrame:
    """``df`` with its array ``words`` replaced by the hashes of the words and of their endings.

    Lambdas below look elements up by position, which is only cheap in plain
    columns; an expression in their place would run anew for every element.
    """
    return df.select(
        "*",
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.transform("words", lambda word: F.xxhash64(F.substring(word, -3, 3))).alias("endings"),
    ).drop("words")


def _buckets(n_buckets: int) -> Column:
    """Buckets of each word's ending, then of each word with its right neighbour (the last with none)."""
    pairs = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get(F.col("hashes"), i + 1)))
    return F.transform(F.concat("endings", pairs), lambda h: F.pmod(h, F.lit(n_buckets)).cast("int"))


def bucket_log_ratios(documents: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """``bucket, log_ratio`` for every bucket, from all of ``documents``; counts are smoothed by one."""
    marked = documents.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left"
    )
    features = _with_hashes(marked.select("trusted", words(F.col("text")).alias("words"))).select(
        "trusted", F.explode(_buckets(n_buckets)).alias("bucket")
    )
    counts = features.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("n_trusted"))
    every = documents.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").select(
        "bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_trusted")]
    )
    totals = counts.agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    # Trusted features that a bucket would have if trusted text were like the whole corpus. One is
    # added to this and to the true count, so buckets with little evidence say little.
    share = F.coalesce(totals.select(F.col("n_trusted") / F.greatest("n", F.lit(1))).scalar(), F.lit(0.0))
    ratio = F.log((F.col("n_trusted") + 1) / (F.col("n") * share + 1))
    return counts.select("bucket", ratio.alias("log_ratio"))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words at the ascending ``starts``."""
    first = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        first,
        lambda acc, at: F.struct(
            (acc["covered"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("covered"), at.alias("last")
        ),
        lambda acc: acc["covered"].cast("long"),
    )


def quality_verdicts(
    documents: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    min_ratio: float = MIN_RATIO,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document: ``keep``, its text statistics, ``log_ratio``, ``base_failed`` and ``kept``."""
    weights = bucket_log_ratios(documents, trusted, n_buckets)
    weights = weights.agg(F.array_sort(F.collect_list(F.struct("bucket", "log_ratio"))).alias("all")).select(
        F.col("all.log_ratio")
    )
    text = text_or_empty(F.col("text"))
    has_word = lambda line: F.length(F.translate(line, WORD_BREAKS, "")) > 0
    read = documents.select(
        *keep,
        F.length(F.translate(text, WORD_BREAKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        words(F.col("text")).alias("words"),
    )
    read = _with_hashes(read)
    n = F.size("hashes")
    hashes = F.col("hashes")
    window_hash = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), window_hash)
    read = read.withColumn("windows", F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    # Few documents repeat a window; only theirs are sorted to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    read = read.withColumn("ordered", F.when(repeats, ordered))
    at = lambda i: F.get(F.col("ordered"), i)["h"]
    again = F.filter(
        "ordered", lambda w, i: F.coalesce(w["h"] == at(i + 1), F.lit(False)) | ((i > 0) & (w["h"] == at(F.greatest(i - 1, F.lit(0)))))
    )
    read = read.withColumn("starts", F.array_sort(F.transform(again, lambda w: w["at"])))
    score = F.aggregate(
        _buckets(n_buckets), F.lit(0.0), lambda acc, b: acc + F.get(F.col("weights"), b)
    ) / F.greatest(2 * n, F.lit(1))
    # The condition always holds, but keeps the optimizer from moving a caller's filter below this
    # step, where it would compute all the arrays anew for every element that a lambda looks up.
    score = F.when(F.monotonically_increasing_id() >= 0, score)
    n_repeat = F.coalesce(_covered_words(F.col("starts")), F.lit(0).cast("long"))
    measured = read.withColumn("weights", weights.scalar()).select(
        *keep,
        n.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
        score.alias("log_ratio"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= min_ratio))


def keep_good_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    rows = packed(documents, documents["doc_id"], documents["text"])
    return quality_verdicts(rows, trusted, keep=("row",)).filter("kept").select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document of a table folder."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return quality_verdicts(documents, trusted_ids(spark.read.parquet(table_path(folder, "labels"))))
