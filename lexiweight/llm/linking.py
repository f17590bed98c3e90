"""Classes of similar items from shared keys, without comparing all items of a key.

Similar items share at least one key with high probability, or for certain, as the
caller's keys promise. Per key the item that shares most with others leads, and the
others are compared with it: of many edited copies that is the original. Verified links
join items into classes.

Items that are not in their leader's class then meet the rest of the key. Outlines, short
bitmaps of what an item consists of, rule out most of these pairs for certain before the
items themselves are fetched. First only items in one block of about ``BLOCK``, drawn by
hash, meet, which joins most classes of a crowded key. Then every item still apart from its
leader's class meets all items of its key, block by block, so no link between two classes
is missed. Only this last step grows with the square of a key's size, and it compares
outlines only; its blocks are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiweight.session import materialize

BLOCK = 256
OUTLINE_LONGS = 8


def outline(parts: np.ndarray) -> np.ndarray:
    """A bitmap of an item's ``parts`` (hashes): each bit tells whether an odd number of them fell on it.

    Two bitmaps differ in at most as many bits as the items differ in parts.
    """
    n_bits = 64 * OUTLINE_LONGS
    odd = np.bincount(parts % n_bits, minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def outline_difference(a: Column, b: Column) -> Column:
    """The number of bits in which two outlines differ."""
    return reduce(add, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(OUTLINE_LONGS)])


def components(links: DataFrame) -> DataFrame:
    """``id, label`` for every end of ``links`` (``a, b``): the smallest id reachable.

    Each round an item takes the smallest label around it, then that label's own label.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other")
    both = materialize(both, "links")
    labels = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("label"))
    labels = materialize(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("label").alias("near"))
        stepped = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        stepped = stepped.join(jump, "label", "left").select("id", "old", F.least("label", "next").alias("label"))
        stepped = materialize(stepped, "labels")
        labels = stepped.select("id", "label")
        if stepped.filter(F.col("label") < F.col("old")).isEmpty():
            return labels


def with_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """``a, b, item_a, item_b`` for pairs ``a, b`` of the ids of ``items`` (``id, item``).

    Items that no pair names are left out first. The others grow with the corpus, so they
    are joined by a shuffle at any size and never broadcast.
    """
    pairs = materialize(pairs, "pairs")
    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    items = items.toDF("id", "item").join(named.hint("merge"), "id", "left_semi")
    both = pairs.join(items.toDF("a", "item_a").hint("merge"), "a").join(items.toDF("b", "item_b").hint("merge"), "b")
    return both.select("a", "b", "item_a", "item_b")


def shared_keys(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key, id``) whose key has more than one id.

    The shared keys grow with the corpus, so they are joined by a shuffle at any size.
    """
    shared = members.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = materialize(shared.filter(F.col("first") < F.col("last")).select("key"), "shared-keys")
    return materialize(members.join(shared.hint("merge"), "key").distinct(), "members")


def _with_leaders(members: DataFrame) -> DataFrame:
    """``key, id, leader, n``, with the key's number of items: the leader is the item whose keys have the most items in all."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = members.join(materialize(sizes, "key-sizes"), "key").groupBy("id").agg(F.sum("n").alias("shared"))
    ranked = members.join(materialize(shared, "shared-by-item"), "id")
    most = F.max(F.struct("shared", (-F.col("id")).alias("id"))).alias("most")
    leaders = ranked.groupBy("key").agg(most, F.count(F.lit(1)).alias("n"))
    leaders = materialize(leaders.select("key", (-F.col("most.id")).alias("leader"), "n"), "leaders")
    return materialize(members.join(leaders, "key"), "led-members")


def _ordered_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _classed(led: DataFrame, labels: DataFrame) -> DataFrame:
    """``led`` with each item's class ``own`` and whether that is not its leader's class, ``apart``."""
    own = led.join(labels, "id", "left").withColumn("own", F.coalesce("label", "id")).drop("label")
    main = own.join(labels.withColumnRenamed("id", "leader"), "leader", "left")
    return main.withColumn("apart", F.col("own") != F.coalesce("label", "leader")).drop("label")


def _possible_pairs(crowded: DataFrame, most_apart: Callable[[Column, Column], Column], in_full: bool) -> DataFrame:
    """Pairs of different classes that outlines do not rule out: of all items of a key, or of those in one block."""
    n_blocks = F.ceil(F.col("n") / (4 * BLOCK if in_full else BLOCK))
    dealt = crowded.withColumn("block", F.pmod(F.xxhash64("key", "id"), n_blocks))
    asking = dealt.filter("apart").select("key", "n", "block", *[F.col(c).alias(f"{c}_a") for c in ("id", "own", "size", "bits")])
    asked = dealt.filter(F.col("id") != F.col("leader"))
    places = ["key", "block"]
    if in_full:
        # Every block of asking items meets every block of the key.
        all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
        asking = asking.withColumnRenamed("block", "block_a").withColumn("block", all_blocks)
        asked = asked.withColumn("block_a", all_blocks)
        places.append("block_a")
    possible = (
        (F.col("own") != F.col("own_a"))
        # Two items that both ask meet twice.
        & (~F.col("apart") | (F.col("id") > F.col("id_a")))
        & (outline_difference(F.col("bits"), F.col("bits_a")) <= most_apart(F.col("size"), F.col("size_a")))
    )
    return _ordered_pairs(asking.drop("n").join(asked, places).filter(possible), "id_a", "id")


def link_members(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    outlines: Callable[[DataFrame], DataFrame],
    most_apart: Callable[[Column, Column], Column],
) -> DataFrame:
    """``id, label`` for every linked id of ``members``, which are as :func:`shared_keys` returns them.

    ``verify`` takes distinct pairs ``a < b`` and returns those that are similar.
    ``outlines`` takes a table of ``id`` and returns ``id, size, bits`` with the outline of
    each; ``most_apart`` gives, for two sizes, in how many parts similar items differ at most.
    """
    led = _with_leaders(members)
    links = materialize(verify(_ordered_pairs(led.filter(F.col("id") != F.col("leader")), "id", "leader")), "verified")
    labels = components(links)
    # Two items of a key are covered already: the leader and the item itself.
    led = led.filter(F.col("n") > 2)
    for in_full in (False, True):
        if in_full:
            led = led.filter(F.col("n") > BLOCK)
        open_keys = materialize(_classed(led, labels).filter("apart").select("key").distinct(), "open-keys")
        if open_keys.isEmpty():
            break
        crowded = materialize(_classed(led.join(open_keys, "key", "left_semi"), labels), "crowded")
        crowded = materialize(crowded.join(outlines(crowded.select("id").distinct()), "id"), "outlined")
        found = materialize(verify(_possible_pairs(crowded, most_apart, in_full)), "verified")
        if not found.isEmpty():
            links = links.union(found).distinct()
            labels = components(links)
    return labels
