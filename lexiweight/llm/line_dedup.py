"""Line dedup: a segment-partition edit join over all lines of all documents.

A line of ``MIN_CHARS`` or more goes when it is within two edits of a line that stands
earlier, in order of document and line, whether or not that one goes too. Two edits leave one of three
segments of a line unharmed: its opening, its ending, or a middle one, moved by one
character at most. Lines are therefore looked up by hashes of these segments, whose
size follows from the line's length, and candidates are verified by a banded
bit-parallel edit distance. Equal lines are one item from the start. Shorter lines, in
which two edits may change the meaning, go only when they equal an earlier line.

The lines of one segment are first compared with the earliest of them. Those that do not
resemble it then meet all earlier lines of the segment, in blocks; outlines, short bitmaps
of what a line consists of, rule out most of these pairs before texts are fetched.

Defined cases: blank lines part paragraphs and are never removed; null and empty texts are returned as
they are, a null as an empty text; rows that repeat a ``doc_id`` share the fate of
their lines; an empty table gives no rows; all columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.linking import outline, outline_difference, shared_keys, with_items
from lexiweight.llm.texts import packed, text_or_empty
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

MIN_CHARS = 40
MAX_EDITS = 2
LENGTH_STEP = 16
# Lines of one segment in a block.
BLOCK = 1024


def common_start(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, limit: int = MAX_EDITS) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn ``a`` into ``b``.

    Row ``i`` of the alignment keeps, for each number of edits, one bit for each of the
    ``2 * limit + 1`` diagonals: whether ``a[:i]`` reaches the prefix of ``b`` there.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    end = common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    places: dict[str, int] = {}
    for j, letter in enumerate(b):
        places[letter] = places.get(letter, 0) | 1 << (j + limit)
    band = (1 << (2 * limit + 1)) - 1
    reached = [((1 << (edits + 1)) - 1) << limit for edits in range(limit + 1)]
    for i, letter in enumerate(a):
        same = places.get(letter, 0) >> i & band
        before, reached = reached, [reached[0] & same]
        for edits in range(1, limit + 1):
            fewer = before[edits - 1]
            reached.append((before[edits] & same | fewer | fewer >> 1 | reached[edits - 1] << 1) & band)
        if not reached[limit]:
            return False
    return bool(reached[limit] >> (len(b) - len(a) + limit) & 1)


def segment_keys(line: Column) -> Column:
    """Hashes of which two lines within two edits share at least one."""
    n = F.length(line)

    def keys(step: Column) -> Column:
        size = F.floor((step * LENGTH_STEP - MAX_EDITS) / 3).cast("int")
        opening = F.xxhash64(step, F.lit("opening"), F.substring(line, F.lit(1), size))
        ending = F.xxhash64(step, F.lit("ending"), F.substring(line, n - size + 1, size))
        middle = [F.xxhash64(step, F.lit("middle"), F.substring(line, size + 1 + moved, size)) for moved in (-1, 0, 1)]
        return F.array(opening, ending, *middle)

    own, longer = F.floor(n / LENGTH_STEP).cast("int"), F.floor((n + MAX_EDITS) / LENGTH_STEP).cast("int")
    return F.when(own == longer, keys(own)).otherwise(F.concat(keys(own), keys(longer)))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_edits(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def letter_pairs(line: str) -> np.ndarray:
    """A number for every two neighbouring characters; one edit takes away at most two and adds at most two."""
    letters = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    return letters[:-1] * np.uint32(31) + letters[1:]


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch.column(1).to_pylist()
        bits = [outline(letter_pairs(line)) for line in lines]
        columns = [batch.column(0), pa.array(map(len, lines), pa.int64()), pa.array(bits, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["id", "size", "bits"])


def _unsettled_pairs(open_lines: DataFrame, members: DataFrame, outlines: DataFrame) -> DataFrame:
    """``a, b``: open lines with the earlier lines of their keys that outlines do not rule out."""
    n_blocks = F.ceil(F.col("n") / BLOCK)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    block = F.pmod(F.xxhash64("key", "id"), n_blocks)
    outlined = members.join(open_lines.select("key").distinct(), "key", "left_semi").join(outlines, "id")
    asked = outlined.filter(F.col("id") != F.col("leader")).withColumn("block", block).withColumn("block_a", all_blocks)
    asking = open_lines.join(outlines, "id").withColumn("block_a", block).withColumn("block", all_blocks)
    asking = asking.select("key", "block", "block_a", *[F.col(c).alias(f"{c}_a") for c in ("id", "first", "size", "bits")])
    possible = (
        (F.col("first") < F.col("first_a"))
        & (F.abs(F.col("size") - F.col("size_a")) <= MAX_EDITS)
        & (outline_difference(F.col("bits"), F.col("bits_a")) <= 4 * MAX_EDITS)
    )
    pairs = asking.join(asked, ["key", "block", "block_a"]).filter(possible)
    return pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()


def near_copies(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` of every line within two edits of an earlier one.

    ``members`` has ``key, id, first``, with a line's first place, for lines that share keys;
    ``texts`` has ``id, line``.
    """
    leaders = members.groupBy("key").agg(F.min(F.struct("first", "id")).alias("least"), F.count(F.lit(1)).alias("n"))
    members = materialize(members.join(leaders.select("key", "n", F.col("least.id").alias("leader")), "key"), "led-lines")

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(with_items(pairs, texts).mapInArrow(_verified, "a bigint, b bigint").select("a").distinct(), "near-copies")

    led = members.filter(F.col("id") != F.col("leader"))
    settled = verified(led.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    # The second line of a key has met all earlier ones already.
    open_lines = led.filter(F.col("n") > 2).join(settled.withColumnRenamed("a", "id"), "id", "left_anti")
    open_lines = materialize(open_lines, "open-lines")
    ids = members.join(open_lines.select("key").distinct(), "key", "left_semi").select("id").distinct()
    outlines = texts.join(ids, "id", "left_semi").mapInArrow(_outlined, "id bigint, size bigint, bits array<bigint>")
    found = verified(_unsettled_pairs(open_lines, members, materialize(outlines, "outlines")))
    return settled.union(found).distinct().toDF("id")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, repeated``: the numbers, from 0, of lines that copy an earlier one; only documents that have some."""
    lines = documents.select("doc_id", F.posexplode(F.split(text_or_empty(F.col("text")), "\n")).alias("line_no", "line"))
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))
    # Equal lines are told from others by 128 bits.
    places = materialize(lines.select("doc_id", "line_no", "id", F.xxhash64(F.lit(1), "line").alias("check")), "lines")
    place = F.struct("doc_id", "line_no")
    firsts = materialize(places.groupBy("id", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")), "first-places")

    lines = lines.filter(F.length("line") >= MIN_CHARS)
    members = shared_keys(lines.select(F.explode(segment_keys(F.col("line"))).alias("key"), "id"))
    ids = materialize(members.select("id").distinct(), "line-ids")
    texts = materialize(lines.select("id", "line").join(ids.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "line-texts")
    first_of = firsts.join(ids, "id", "left_semi").groupBy("id").agg(F.min("first").alias("first"))
    copies = near_copies(members.join(first_of, "id"), texts).withColumn("copy", F.lit(True))

    marked = firsts.join(copies, "id", "left").filter(F.col("copy") | (F.col("first") < F.col("last")))
    marked = materialize(marked.select("id", "check", "first", "copy"), "marked-lines")
    # One line may stand in a large part of all documents; adaptive execution splits its rows.
    gone = places.join(marked, ["id", "check"]).filter(F.col("copy") | (place > F.col("first")))
    return gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``row, text, n_lines, n_removed``: each input row as a struct, with its text without the lines removed."""
    repeated = materialize(repeated_lines(documents), "repeated-lines").withColumnRenamed("doc_id", "of")
    rows = packed(documents, documents["doc_id"].alias("id"))
    lines = F.split(text_or_empty(F.col("row.text")), "\n")
    # Both sides grow with the corpus, so they are joined by a shuffle at any size.
    joined = rows.join(repeated.hint("merge"), F.col("id") == F.col("of"), "left")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(F.col("repeated"), i))
    return joined.select(
        "row",
        F.when(F.col("repeated").isNull(), text_or_empty(F.col("row.text"))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"),
    )


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` of all documents of a table folder."""
    cleaned = drop_repeated_lines(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")
