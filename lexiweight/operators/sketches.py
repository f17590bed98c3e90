"""Fixed-size summaries of term statistics.

Count-min sketch
    A table of ``depth`` rows by ``width`` counters per corpus. Each
    (document, term) pair adds 1 to one counter per row, chosen by a seeded
    hash of the term; a term's estimate is the smallest of its counters. The
    estimate never undercounts, and with ``width = ceil(e / epsilon)`` it
    overcounts by at most ``epsilon * P`` (P = pairs added) except with
    probability ``exp(-depth)``. The sketch is built by one aggregate whose
    size is ``corpora * depth * width`` rows, whatever the data volume.

MinHash
    ``n_hashes`` seeded hashes per term; a document's signature is the
    minimum of each over its terms, and two signatures agree at a position
    with probability equal to the Jaccard similarity of the term sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hashes(term: Column, count: int, seed_offset: int = 0) -> Column:
    """Array of ``count`` seeded 64-bit hashes of ``term``."""
    return F.array(*[F.xxhash64(term, F.lit(seed_offset + i)) for i in range(count)])


def count_min_width(epsilon: float) -> int:
    return math.ceil(math.e / epsilon)


def count_min_sketch(pairs: DataFrame, group_cols: Sequence[str], epsilon: float, depth: int) -> DataFrame:
    """``group_cols, row, bucket, n``: the counters, one row per non-empty counter."""
    width = count_min_width(epsilon)
    cells = pairs.select(
        *group_cols, F.posexplode(_hashes(F.col("term"), depth)).alias("row", "hash")
    ).select(*group_cols, "row", F.pmod(F.col("hash"), F.lit(width)).alias("bucket"))
    return cells.groupBy(*group_cols, "row", "bucket").agg(F.count(F.lit(1)).alias("n"))


def count_min_estimates(terms: DataFrame, sketch: DataFrame, group_cols: Sequence[str], epsilon: float, depth: int) -> DataFrame:
    """``group_cols, term, estimate``: the smallest counter of each term."""
    width = count_min_width(epsilon)
    probes = terms.select(
        *group_cols, "term", F.posexplode(_hashes(F.col("term"), depth)).alias("row", "hash")
    ).select(*group_cols, "term", "row", F.pmod(F.col("hash"), F.lit(width)).alias("bucket"))
    return (
        probes.join(sketch, [*group_cols, "row", "bucket"])
        .groupBy(*group_cols, "term")
        .agg(F.min("n").cast("long").alias("estimate"))
    )


def minhash_signatures(pairs: DataFrame, doc_cols: Sequence[str], n_hashes: int) -> DataFrame:
    """``doc_cols, signature``: per document the minimum of each seeded hash over its terms."""
    least = [F.min(F.xxhash64("term", F.lit(1000 + i))) for i in range(n_hashes)]
    return pairs.groupBy(*doc_cols).agg(F.array(*least).alias("signature"))
