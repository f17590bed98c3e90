"""Filter interaction audit: what every document filter removes at every place in every order.

Filters overlap, so what one of them removes depends on those applied before it. Each
document is reduced to a mask of the filters that it fails, and documents of one part of
the corpus with equal masks are counted in one cell. A recursive query then extends the
empty order by one unused filter at a time, carries the filters applied as bits, and tells
for each of the possible masks what the step does to it. Joined with the cells this gives
the numbers of every step of every order, and each filter's average share.

The recursion depends on the number of filters only (five give 10,400 rows), so all that
grows with the corpus is one pass over its texts and a count per cell.

Defined cases: a null text is an empty one, and a null source the part ``''``; a document
without a label is neither good nor toxic; of several labels of one document any may say so;
rows that repeat a ``doc_id`` count one by one and do not copy each other; a null ``doc_id``
copies nothing; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiweight.llm.texts import salted, text_or_empty, words
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

FILTERS = "ABCDE"
COPY_FILTER = "E"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
SALTS = 32

# One row per order of some filters and mask: `before` and `bit` tell the filters applied before the last one and that one.
ORDERS_BY_MASK = """
WITH RECURSIVE steps (filters, step, before, bit, mask) AS (
    SELECT CAST('' AS STRING), 0, 0, 0, CAST(id AS INT) FROM range({n_masks})
    UNION ALL
    SELECT concat(filters, substr('{letters}', place + 1, 1)), step + 1, before | bit, shiftleft(1, place), mask
    FROM steps LATERAL VIEW explode(sequence(0, {n_filters} - 1)) letter AS place
    WHERE step < {n_filters} AND ((before | bit) & shiftleft(1, place)) = 0
)
SELECT * FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself: too short, too repetitive, too many capitals, or holding a symbol."""
    found = words(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(found) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def _bit(letter: str, fails: Column, letters: str = FILTERS) -> Column:
    return F.when(fails, F.lit(1 << letters.index(letter))).otherwise(F.lit(0))


def failure_masks(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` per row of ``doc_id, source, text``; the last filter fails copies of a smaller id's text."""
    text = text_or_empty(F.col("text"))
    mask = reduce(Column.bitwiseOR, [_bit(letter, fails) for letter, fails in text_failures(text).items()])
    facts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), mask.alias("mask"))
    facts = materialize(facts, "filter-facts")
    copied = facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = copied.filter(F.col("first") < F.col("last")).drop("last")
    # One text may make up a large part of all rows, so its copies are dealt over several tasks.
    dealt = facts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    joined = dealt.join(salted(copied, SALTS), ["digest", "salt"], "left")
    copies = _bit(COPY_FILTER, F.col("doc_id") > F.col("first"))
    return joined.select("doc_id", "part", F.col("mask").bitwiseOR(copies).alias("mask"))


def filter_steps(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """The numbers of every step of every order of up to six filters.

    ``cells`` has ``part, mask, n, n_good, n_toxic``: how many documents of a part fail
    exactly the filters whose bits (first letter lowest) are set in ``mask``.
    """
    query = ORDERS_BY_MASK.format(letters=letters, n_filters=len(letters), n_masks=1 << len(letters))
    orders = materialize(cells.sparkSession.sql(query), "filter-orders")
    fails, failed_before = (F.col("mask").bitwiseAND(F.col(c)) != 0 for c in ("bit", "before"))

    def total(number: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(number)).otherwise(0)).cast("long")

    removed = fails & ~failed_before
    steps = cells.join(orders, "mask").groupBy("part", "filters", "step").agg(
        total("n", ~fails & ~failed_before).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", fails & failed_before).alias("redundant"),
        total("n", F.col("mask") == F.col("bit")).alias("unique_fails"),
        total("n_good", removed).alias("good_lost"),
        total("n_toxic", removed).alias("toxic_lost"),
    )
    # Orders that begin alike share their first steps.
    whole = orders.filter((F.col("step") == len(letters)) & (F.col("mask") == 0)).select(F.col("filters").alias("filter_order"))
    whole = whole.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    whole = whole.withColumn("filters", F.substring("filter_order", F.lit(1), F.col("length"))).drop("length")
    of_filter = W.partitionBy("part", F.substring("filters", -1, 1))
    found = steps.join(whole, "filters").withColumn("shapley", F.sum("removed").over(of_filter))
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return found.select("part", "filter_order", "step", *numbers)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_steps` of the filters above over ``documents``, with ``labels`` as ``doc_id, quality, toxic``."""
    labelled = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = failure_masks(documents).join(labelled, "doc_id", "left")
    cells = judged.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )
    return filter_steps(materialize(cells, "filter-cells"))


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents of a table folder, per source."""
    return audit_filters(*(spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels")))
