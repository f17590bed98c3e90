"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

A document is the set of its runs of five words. Its MinHash signature is cut into
bands, and documents that agree in a band are candidates; the numbers of bands and
rows follow from the wanted recall at the threshold. Candidates are verified on their
full n-gram sets. Documents with equal sets are one item from the start. Similar
documents are always in one class, so each document's links are counted within its
class. There a document is known by its differences from the class's first document, which
are few, and blocks of documents are compared by one matrix product each.

Defined cases: a text of one to four words is one n-gram of all its words, so equal
short texts match; null and empty texts have none and stay alone; repeated rows are
copies of each other and keep one row each; an empty table gives no rows; other
columns are ignored, or kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.linking import link_members, outline, shared_keys, with_items
from lexiweight.llm.texts import packed, words
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

N_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
ROWS = 5
SEED = 11
# Documents in a block when links are counted, and n-grams in one step of the comparison.
BLOCK = 1024
GRAMS_AT_ONCE = 4096
PRIME = np.uint64(0x9E3779B97F4A7C15)


def n_bands(threshold: float = THRESHOLD, recall: float = RECALL, rows: int = ROWS) -> int:
    """The fewest bands of ``rows`` that find a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def n_grams(hashes: np.ndarray, n: int = N_WORDS) -> np.ndarray:
    """The distinct runs of ``n`` word hashes, as ascending 32-bit hashes; a shorter text is one run."""
    n = min(n, len(hashes))
    if not n:
        return np.empty(0, dtype=np.uint32)
    runs = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * PRIME + hashes[k : len(hashes) - n + 1 + k]
    return np.unique(((runs ^ (runs >> np.uint64(31))) * PRIME >> np.uint64(32)).astype(np.uint32))


def band_keys(grams: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band of the MinHash signature."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    # Permutations of 32-bit numbers, taken over parts of a long text at a time.
    least = np.full(bands * rows, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(grams), 4096):
        part = (grams[start : start + 4096] ^ masks[:, None]) * factors[:, None]
        part ^= part >> np.uint32(15)
        least = np.minimum(least, (part * factors[::-1, None]).min(axis=1))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = (keys ^ (keys >> np.uint64(29))) * PRIME + column
    return keys.view(np.int64)


def _signatures(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            hashes = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            ends = lists.offsets.to_numpy()
            grams = [n_grams(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            keys = [band_keys(g, bands) if len(g) else None for g in grams]
            columns = [batch.column(0), pa.array([g.tobytes() for g in grams], pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "grams", "keys"])

    return run


def _similar(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                common = 0
                if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= threshold * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [np.frombuffer(g.as_buffer(), np.uint32) for g in batch.column(1)]
        columns = [batch.column(0), pa.array(map(len, grams), pa.int64()), pa.array(map(outline, grams), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["id", "size", "bits"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of a document and its class's first one, the n-grams that only one of them has."""
    for batch in batches:
        changes, sizes = [], []
        for own, first in zip(batch.column(2), batch.column(3)):
            own, first = np.frombuffer(own.as_buffer(), np.uint32), np.frombuffer(first.as_buffer(), np.uint32)
            # An n-gram that is missing and one that is new differ in the lowest bit.
            missing = np.setdiff1d(first, own, assume_unique=True).astype(np.int64) * 2
            new = np.setdiff1d(own, first, assume_unique=True).astype(np.int64) * 2 + 1
            changes.append(np.concatenate([missing, new]))
            sizes.append((len(missing), len(first)))
        missing, first = np.array(sizes, np.int64).reshape(-1, 2).T
        columns = [pa.array(changes, pa.list_(pa.int64())), pa.array(missing), pa.array(first)]
        yield pa.record_batch([batch.column(0), *columns], names=["id", "changes", "n_missing", "n_first"])


def _count_links(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        """Links per document between two blocks, or within one."""
        changes = group["changes"].combine_chunks()
        n_changes = np.diff(changes.offsets.to_numpy())
        _, column, n = np.unique(changes.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(n_changes)), n_changes)
        # Changes of one document only are common to no pair.
        shared = n[column] > 1
        row, column = row[shared], (np.cumsum(n > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(n_changes), len(n_changes)), np.float32)
        for start in range(0, int((n > 1).sum()), GRAMS_AT_ONCE):
            part = slice(*np.searchsorted(column, [start, start + GRAMS_AT_ONCE]))
            has = np.zeros((len(n_changes), GRAMS_AT_ONCE), np.float32)
            has[row[part], column[part] - start] = 1
            common += has @ has.T
        # Two sets share what neither lacks of the first one, and what both have beyond it.
        missing, first = group["n_missing"].to_numpy(), group["n_first"].to_numpy()
        common = common.astype(np.float64) + (first - missing)[:, None] - missing
        sizes = first - 2 * missing + n_changes
        similar = common >= threshold * (sizes[:, None] + sizes - common)
        np.fill_diagonal(similar, False)
        block = group["block"].to_numpy()
        if group["low"][0] != group["high"][0]:
            similar &= block[:, None] != block
        return pa.table({"id": group["id"], "n_links": pa.array(similar @ group["copies"].to_numpy(), pa.int64())})

    return run


def link_counts(labels: DataFrame, copies: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """``id, n_links``: how many documents of other texts in its class (``id, label``) each one is similar to.

    ``copies`` (``id, copies``) tells how many documents have the text of each.
    """
    classes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sized = materialize(labels.join(copies, "id").join(classes, "label"), "class-members")
    others = sized.filter(F.col("n") == 2).select("label", F.col("id").alias("other"), F.col("copies").alias("n_links"))
    pairs = sized.filter(F.col("n") == 2).join(others, "label").filter(F.col("id") != F.col("other")).select("id", "n_links")
    many = sized.filter(F.col("n") > 2)
    changed = with_items(many.select(F.col("id").alias("a"), F.col("label").alias("b")), grams)
    changes = changed.mapInArrow(_differences, "id bigint, changes array<bigint>, n_missing bigint, n_first bigint")
    n_blocks = F.ceil(F.col("n") / BLOCK)
    dealt = many.join(materialize(changes, "changes"), "id").withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    columns = ["id", "label", "copies", "block", "changes", "n_missing", "n_first"]
    counted = dealt.select(*columns, low, high).groupBy("label", "low", "high").applyInArrow(_count_links(threshold), "id bigint, n_links bigint")
    return pairs.union(counted.groupBy("id").agg(F.sum("n_links").alias("n_links")))


def near_duplicate_classes(
    documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, count_links: bool = True
) -> DataFrame:
    """``doc_id, class_id, n_links`` per row: the smallest id of its class, and how many other documents it is similar or equal to.

    Documents are in one class when a chain of similar documents joins them. A
    document that is like no other has its own id and no links. Without
    ``count_links`` there is no ``n_links``.
    """
    hashed = documents.select("doc_id", F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"))
    signed = hashed.mapInArrow(_signatures(n_bands(threshold, recall)), "doc_id bigint, grams binary, keys array<bigint>")
    signed = materialize(signed, "signatures")
    places = signed.select("doc_id", F.when(F.octet_length("grams") > 0, F.md5("grams")).alias("content"), "keys")
    filled = places.filter(F.col("content").isNotNull())
    # Of documents with equal sets the smallest id stands for all.
    items = filled.groupBy("content").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    items = materialize(items, "distinct-contents")
    firsts = filled.join(items, (F.col("doc_id") == F.col("id")) & (filled["content"] == items["content"]))
    members = shared_keys(firsts.select(F.explode("keys").alias("key"), "id"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    grams = materialize(signed.join(wanted, "doc_id", "left_semi").select("doc_id", "grams").dropDuplicates(["doc_id"]), "grams")

    def verify(pairs: DataFrame) -> DataFrame:
        return with_items(pairs, grams).mapInArrow(_similar(threshold), "a bigint, b bigint")

    def outlines(ids: DataFrame) -> DataFrame:
        return grams.toDF("id", "grams").join(ids, "id", "left_semi").mapInArrow(_outlined, "id bigint, size bigint, bits array<bigint>")

    # Sets of sizes m and n that differ in d parts have a similarity of (m + n - d) / (m + n + d).
    share = (1 - threshold) / (1 + threshold) + 1e-9
    labels = link_members(members, verify, outlines, lambda m, n: (m + n) * share)
    classes = items.join(labels, "id", "left")
    if count_links:
        classes = classes.join(link_counts(labels, items.select("id", "copies"), grams, threshold), "id", "left")
    classes = materialize(classes, "classes")
    found = places.select("doc_id", "content").join(classes, "content", "left")
    links = [(F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links")] if count_links else []
    return found.select("doc_id", F.coalesce("label", "id", "doc_id").alias("class_id"), *links)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stand for their class: the one with the smallest id.

    One row of each ``doc_id`` stays, and none without a ``doc_id``.
    """
    classes = near_duplicate_classes(documents, count_links=False)
    kept = classes.filter(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("id")).distinct()
    rows = packed(documents, documents["doc_id"].alias("id"))
    # Both steps use one shuffle by id.
    return rows.join(kept.hint("merge"), "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of a table folder."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")))
