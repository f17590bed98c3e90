"""Near-duplicate documents from an inverted index of MinHash signatures.

A document is the set of its runs of two words, in lower case. Every coordinate of its
MinHash signature, with the value found there, is a key under which the document is posted.
Similar documents agree in at least :func:`least_matches` coordinates, all but surely, so
two thirds of the index need no merging:

* A document that shares fewer keys than that with others is skipped.
* Of the others each leaves out its most common keys, one fewer than the matches needed.
  Two documents with enough matches still share the rarest of them, so nothing is lost,
  and the long posting lists are not merged at all.

Documents that meet in a remaining list are compared by counting the coordinates in which
their signatures agree. Pairs with enough matches are confirmed on their full sets.
Documents with equal sets are one item from the start, and a list's members are linked by
:mod:`lexiweight.llm.linking`, without comparing all pairs of a group of copies.

Defined cases: a text of one word is one run; null, empty and blank texts have none and
stay alone; repeated rows are copies of each other, and rows that repeat a ``doc_id`` with
other texts belong to one document; a null ``doc_id`` joins its copies and is never kept; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.linking import link_members, outline, shared_keys, with_items
from lexiweight.llm.texts import text_or_empty, words
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

N_WORDS = 2
SIMILAR_PERCENT = 80
COORDINATES = 32
RECALL = 0.9999
SEED = 23
PRIME = np.uint64(0x9E3779B97F4A7C15)
RUNS_AT_ONCE = 4096
# Bytes kept of a run's hash where only two documents are compared.
KEPT_BYTES = 5


def least_matches(percent: int = SIMILAR_PERCENT, coordinates: int = COORDINATES, recall: float = RECALL) -> int:
    """The most coordinates that documents of this similarity agree in with probability ``recall``."""
    share, missed = percent / 100, 0.0
    for matches in range(coordinates + 1):
        missed += math.comb(coordinates, matches) * share**matches * (1 - share) ** (coordinates - matches)
        if missed > 1 - recall:
            return matches
    return coordinates


def word_runs(hashes: np.ndarray, n: int = N_WORDS) -> np.ndarray:
    """The distinct runs of ``n`` word hashes, as ascending 64-bit hashes; a shorter text is one run."""
    n = min(n, len(hashes))
    if not n:
        return hashes[:0]
    runs = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * PRIME + hashes[k : len(hashes) - n + 1 + k]
    return np.unique((runs ^ (runs >> np.uint64(31))) * PRIME)


def signature(runs: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The least value of each of ``coordinates`` permutations over a document's runs."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 2**31, coordinates, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, coordinates, dtype=np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(coordinates, 2**32 - 1, np.uint32)
    for start in range(0, len(short), RUNS_AT_ONCE):
        part = (short[start : start + RUNS_AT_ONCE] ^ masks[:, None]) * factors[:, None]
        part ^= part >> np.uint32(15)
        least = np.minimum(least, (part * factors[::-1, None]).min(axis=1))
    return least.view(np.int32)


def _runs_of(column: pa.ListArray) -> list[np.ndarray]:
    hashes, ends = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    return [word_runs(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = _runs_of(batch.column(1))
        contents = [hashlib.md5(r.tobytes()).digest() if len(r) else None for r in runs]
        signatures = [signature(r) if len(r) else None for r in runs]
        columns = [pa.array(map(len, runs), pa.int64()), pa.array(contents, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))]
        yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_shingles", "content", "signature"])


def shortened(runs: np.ndarray) -> bytes:
    """The first ``KEPT_BYTES`` of each hash."""
    return runs.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()


def _lengthened(runs: pa.BinaryScalar) -> np.ndarray:
    found = np.frombuffer(runs.as_buffer(), np.uint8).reshape(-1, KEPT_BYTES)
    out = np.zeros((len(found), 8), np.uint8)
    out[:, 8 - KEPT_BYTES :] = found
    return out.view(">u8").ravel().astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [shortened(r) for r in _runs_of(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(runs, pa.binary())], names=["id", "runs"])


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [_lengthened(r) for r in batch.column(1)]
        bits = [outline(r) for r in runs]
        columns = [batch.column(0), pa.array(map(len, runs), pa.int64()), pa.array(bits, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["id", "size", "bits"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = _lengthened(a), _lengthened(b)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _word_hashes(text: Column) -> Column:
    small = F.translate(text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(words(small), lambda word: F.xxhash64(word))


def rare_postings(signatures: DataFrame, matches: int) -> DataFrame:
    """``key, id`` of ``id, signature``: the posting lists that have to be merged to find all pairs with ``matches``."""
    posted = signatures.select("id", F.posexplode("signature").alias("coordinate", "value"))
    posted = posted.select("id", F.xxhash64("coordinate", "value").alias("key"))
    lengths = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    shared = posted.join(materialize(lengths, "posting-lengths").hint("merge"), "key")
    keys = F.array_sort(F.collect_list(F.struct("n", "key")))
    rare = F.slice(keys, F.lit(1), F.greatest(F.size(keys) - (matches - 1), F.lit(0)))
    return shared.groupBy("id").agg(rare.alias("keys")).select(F.explode("keys.key").alias("key"), "id")


def similar_components(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``doc_id, text``.

    Documents belong to one component when a chain of similar ones joins them, that is,
    of pairs with ``percent`` of their runs in common. It is named by its smallest id, the one kept.
    """
    matches = least_matches(percent)
    hashed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _word_hashes(F.col("text")).alias("hashes"))
    signed = hashed.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, content binary, signature array<int>")
    signed = materialize(signed, "signatures")
    # Of documents with equal sets the smallest id stands for all.
    filled = signed.filter(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    items = filled.groupBy("content").agg(F.min(F.struct(F.col("doc_id").alias("id"), "signature")).alias("first"))
    items = materialize(items.select("content", "first.*"), "distinct-contents")
    members = shared_keys(rare_postings(items.select("id", "signature"), matches))
    ids = materialize(members.select("id").distinct(), "posted-ids")
    # The ids grow with the corpus, so they are joined by a shuffle at any size.
    posted = documents.select("doc_id", "text").join(ids.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left_semi")
    posted = posted.select(F.col("doc_id").cast("long"), _word_hashes(F.col("text")))
    sets = materialize(posted.mapInArrow(_sets, "id bigint, runs binary"), "word-runs")
    signatures = items.select("id", "signature").join(ids, "id", "left_semi")

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
        agree = F.filter(F.zip_with("signature_a", "signature_b", lambda a, b: a == b), lambda same: same)
        near = both.filter(F.size(agree) >= matches).select("a", "b")
        return with_items(near, sets).mapInArrow(_similar(percent), "a bigint, b bigint")

    def outlines(of: DataFrame) -> DataFrame:
        return sets.join(of, "id", "left_semi").mapInArrow(_outlined, "id bigint, size bigint, bits array<bigint>")

    # Sets of sizes m and n that differ in d parts have a similarity of (m + n - d) / (m + n + d).
    share = (100 - percent) / (100 + percent) + 1e-9
    labels = link_members(members, verify, outlines, lambda m, n: (m + n) * share)
    classes = items.select("content", "id").join(labels, "id", "left").select("content", F.coalesce("label", "id").alias("class_id"))
    found = signed.select("doc_id", "n_shingles", "content").join(materialize(classes, "components"), "content", "left")
    component = F.coalesce("class_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def corpus_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near duplicates among all documents of a table folder."""
    return similar_components(spark.read.parquet(table_path(folder, "documents")))
