"""Mixing sources to target weights by a multivariate hypergeometric splitting tree.

Sources share the corpus size by weight; no source gives more than ``MAX_EPOCHS``
times its own words, and what it cannot give is shared among the others. Documents
are hashed into blocks within their source. A source gives all its blocks once per
full epoch and, for the rest, blocks in a permuted order until the target is met to
the word. The given blocks are then dealt to output shards: a node of the tree permutes its
blocks and hands one half to each child, which draws the sources' quotas of the
halves from the multivariate hypergeometric distribution. What the mix takes of a document
follows from the places that its block was dealt. Documents are shuffled within their shard only.

Blocks and shards grow in number with the words of the corpus. There are ``MAX_BLOCKS`` blocks at
most, so their table is small enough to meet every document without a shuffle of texts.

Everything is a DataFrame expression, seeded, and gives the same mix when run again.

Defined cases: a null or empty text has no words and is never taken; documents of a
null source form a source of their own, the last in order; repeated rows count one
by one; rows without a ``doc_id`` are taken alike; an empty table gives an empty mix;
``mix_documents`` keeps all columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiweight.llm.texts import WORD_BREAKS, packed, words
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 100_000
MIN_BLOCKS, MAX_BLOCKS = 64, 1 << 17
SHARD_WORDS = 2_000_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    A source gets ``min(max_epochs * size, level * weight)`` words. With the sources
    ordered by how soon they reach their limit, the level is the largest that any
    split into limited and unlimited ones gives. The windows hold one row per source.
    """
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(order, F.lit(len(weights)))))
    weighted = weighted.withColumn("limit", F.lit(max_epochs) * F.col("source_size"))
    before = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levelled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _draw(doc_id: Column) -> Column:
    """A seeded number that orders documents within a block."""
    return F.xxhash64(F.lit(SEED), doc_id)


def _block(doc_id: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED + 1), doc_id), F.lit(n_blocks)).cast("int")


def _same_block(source: str, block: str) -> Column:
    return F.col("source").eqNullSafe(F.col(source)) & (F.col("block") == F.col(block))


def _block_quotas(sizes: DataFrame) -> DataFrame:
    """Per source and block: ``epochs`` taken in full and the words ``rest`` of one more."""
    blocks = materialize(sizes.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    quotas = blocks.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    quotas = quotas.withColumn("epochs", epochs.cast("int"))
    wanted = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    permuted = W.partitionBy("source").orderBy(F.xxhash64(F.lit(SEED + 2), "block"), "block")
    before = F.sum("words").over(permuted) - F.col("words")
    rest = F.greatest(F.lit(0), F.least(F.col("words"), wanted - before)).cast("long")
    return materialize(quotas.withColumn("rest", rest), "mix-quotas")


def shards_of_blocks(given: DataFrame, levels: int) -> DataFrame:
    """``source, block, epoch, shard``: every given block dealt to one of ``2 ** levels`` shards.

    ``given`` has ``source, block, copies``. Each level splits every node's permuted
    blocks into halves, so quotas are exact and blocks are drawn once. A node holds
    one row per block and epoch.
    """
    drawn = given.select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
    drawn = drawn.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = W.partitionBy("shard")
        permuted = node.orderBy(F.xxhash64(F.lit(SEED + 3 + level), "source", "block", "epoch"), "source", "block", "epoch")
        right = F.row_number().over(permuted) * 2 > F.count(F.lit(1)).over(node) + F.pmod(F.col("shard"), F.lit(2))
        drawn = drawn.withColumn("shard", 2 * F.col("shard") + right.cast("int"))
    return drawn


def _planned(documents: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Document sizes, the dealt blocks, and the numbers of blocks per source and of shards.

    A dealt block has ``places``, its shards in order of epoch; with ``rest`` the last one is in part.
    """
    sizes = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = materialize(sizes, "mix-sizes")
    total, n_sources = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count_distinct(F.struct("source"))).first()
    n_blocks = max(MIN_BLOCKS, min(math.ceil(total / BLOCK_WORDS), MAX_BLOCKS // max(n_sources, 1)))
    levels = min(math.ceil(math.log2(max(total / SHARD_WORDS, 1))), int(math.log2(n_blocks)))
    sizes = sizes.withColumn("block", _block(F.col("doc_id"), n_blocks))
    quotas = _block_quotas(sizes)
    copies = F.col("epochs") + (F.col("rest") > 0).cast("int")
    dealt = shards_of_blocks(quotas.select("source", "block", copies.alias("copies")).filter("copies > 0"), levels)
    places = F.transform(F.array_sort(F.collect_list(F.struct("epoch", "shard"))), lambda place: place["shard"])
    dealt = dealt.groupBy("source", "block").agg(places.alias("places")).withColumnsRenamed({"source": "of", "block": "number"})
    blocks = quotas.join(dealt, _same_block("of", "number"), "left").drop("of", "number")
    return sizes, materialize(blocks, "mix-places"), n_blocks, 1 << levels


def _taken(sizes: DataFrame, blocks: DataFrame) -> DataFrame:
    joined = sizes.join(blocks.withColumnsRenamed({"source": "of", "block": "number"}), _same_block("of", "number")).drop("of", "number")
    within = W.partitionBy("source", "block").orderBy(_draw(F.col("doc_id")), "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    before = F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    times = F.coalesce(F.size("places"), F.lit(0)) - (F.col("rest") > 0).cast("int")
    return joined.withColumn("part", part).withColumn("taken", times * F.col("size") + part)


def mix(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row.

    ``taken`` counts the words that the mix takes, repeats included. The last
    document that a source gives may be taken in part.
    """
    sizes, blocks, _, _ = _planned(documents)
    return _taken(sizes, blocks).select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents``, one per time taken, shuffled within shards.

    Documents stay whole: the one that a source gives in part appears once more.
    """
    sizes, blocks, n_blocks, n_shards = _planned(documents)
    # Up to which draw a block's documents are taken once more.
    last = _taken(sizes, blocks).filter("part > 0").groupBy("source", "block").agg(F.max(_draw(F.col("doc_id"))).alias("last"))
    last = last.withColumnsRenamed({"source": "of", "block": "number"})
    dealt = blocks.filter(F.size("places") > 0).join(last, _same_block("of", "number"), "left")
    dealt = dealt.drop("of", "number").withColumnsRenamed({"source": "of", "block": "number"})
    dealt = materialize(dealt.select("of", "number", "rest", "places", "last"), "mix-dealt")
    rows = packed(documents, documents["source"].alias("source"), documents["doc_id"].alias("id"), documents["text"].alias("text"))
    rows = rows.filter(F.col("text").rlike(f"[^{WORD_BREAKS}]")).withColumn("block", _block(F.col("id"), n_blocks))
    # At most MAX_BLOCKS rows, whatever the size of the corpus.
    placed = rows.join(F.broadcast(dealt), _same_block("of", "number"))
    whole = F.size("places") - ((F.col("rest") > 0) & (_draw(F.col("id")) > F.col("last"))).cast("int")
    placed = placed.select("row", "id", F.posexplode(F.slice("places", F.lit(1), whole)).alias("epoch", "shard"))
    mixed = placed.repartitionById(n_shards, F.col("shard")).sortWithinPartitions(F.xxhash64("shard", "epoch", "id"))
    return mixed.select("row.*")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document of a table folder."""
    taken = mix(spark.read.parquet(table_path(folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
