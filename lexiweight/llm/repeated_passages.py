"""Substring dedup by recompression: passages of twenty words that appear earlier go.

The words of a text are compressed in rounds: runs of equal symbols become one, then
pairs of neighbours do, where the left symbol falls into one half of all names and the
right one into the other. Names are hashes of what a symbol stands for, so all tasks
name alike, and equal passages get equal symbols in their interior. For every symbol
the words that decide it are tracked; a symbol decided by words of a window alone
looks the same wherever the window appears.

Each window of twenty words is filed under one such symbol, the one of the highest
round with the smallest hash. Spark brings the windows of a symbol together; most
symbols are unique and their windows are dropped at once. The rest are sorted, and
every window that equals an earlier one is a repeat.

Windows that repeat within one slice of a task are settled there, so a passage shared
by very many documents is sent a few times per task only.

A window is told from others by the 64 bits of its symbol and 64 bits of its words.

Defined cases: null and short texts lose nothing; rows without a ``doc_id`` come last and
count as one document; equal rows are ordered by position,
and of rows that repeat a ``doc_id`` any may count as the first; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.texts import words
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

WINDOW = 20
ROUNDS = 2
SLICE_WORDS = 500_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
WORD = re.compile("[^\x20\x09-\x0d]+")
FILED_SCHEMA = "symbol bigint, doc_id bigint, start int, windows binary"


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def compress(names, texts, low, high) -> tuple:
    """One round over the symbols of several texts, in order.

    ``texts`` tells the texts apart. ``low`` and ``high`` bound the words that decide a
    symbol; what the edge of a text decides has bounds that no window meets.
    """
    edge_low, edge_high = np.int64(-(2**40)), np.int64(2**40)

    def neighbours(texts, low, high):
        same = texts[1:] == texts[:-1]
        return np.concatenate([[edge_low], np.where(same, low[:-1], edge_low)]), np.concatenate([np.where(same, high[1:], edge_high), [edge_high]])

    # Runs of equal symbols; a run ends where a neighbour differs, so neighbours decide it too.
    first = np.concatenate([[True], (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])])
    starts = np.flatnonzero(first)
    ends = np.concatenate([starts[1:], [len(names)]])
    before, after = neighbours(texts, low, high)
    length = (ends - starts).astype(np.uint64)
    names = np.where(length > 1, _mixed(names[starts] + length * np.uint64(BASE)), names[starts])
    texts, low, high = texts[starts], before[starts], after[ends - 1]

    # Pairs: a symbol of the left half with a following one of the right half.
    right = _mixed(names * np.uint64(BASE)) >> np.uint64(63) == 1
    joins = np.concatenate([~right[:-1] & right[1:] & (texts[1:] == texts[:-1]), [False]])
    joined = np.concatenate([[False], joins[:-1]])
    before, after = neighbours(texts, low, high)
    pairs = _mixed(_mixed(names) * np.uint64(BASE) + np.concatenate([names[1:], names[:1]]))
    names = np.where(joins, pairs, names)
    new_low = np.where(right & ~joined, before, low)
    new_high = np.where(joins, np.concatenate([high[1:], high[:1]]), np.where(right, high, after))
    keep = ~joined
    return names[keep], texts[keep], new_low[keep], new_high[keep]


def file_windows(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``at, text, symbol, window`` for every window of texts that stand one after another up to ``ends``.

    ``at`` is its first word, ``symbol`` the hash of what files it and ``window`` its own hash.
    """
    n = len(hashes)
    sizes = np.diff(ends, prepend=0)
    texts = np.repeat(np.arange(len(ends)), sizes)
    at = np.flatnonzero(np.arange(n) + WINDOW <= np.repeat(ends, sizes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, n), dtype=np.uint64)])
    shift = _powers(INVERSE, n + 1)
    passage = lambda low, high: _mixed((sums[high] - sums[low]) * shift[low])
    symbol = np.zeros(len(at), np.uint64)
    open_ = np.arange(len(at))
    levels = [(hashes, texts, np.arange(n), np.arange(1, n + 1))]
    for _ in range(ROUNDS):
        levels.append(compress(*levels[-1]))
    for names, _, low, high in reversed(levels):
        if not len(open_):
            break
        # Bounds ascend but at the edges of texts, whose symbols no window may use.
        usable = (low >= 0) & (high <= n)
        names, low, high = names[usable], low[usable], high[usable]
        first = np.searchsorted(low, at[open_])
        last = np.searchsorted(high, at[open_] + WINDOW, side="right")
        found = last > first
        first, last, rows = first[found], last[found], open_[found]
        if len(rows):
            ranked = (_mixed(names * np.uint64(INVERSE)) & ~np.uint64(2**32 - 1)) | np.arange(len(names), dtype=np.uint64)
            span = last - first
            best = np.empty(len(rows), np.uint64)
            width = 1
            while True:
                mine = (span >= width) & (span < 2 * width)
                best[mine] = np.minimum(ranked[first[mine]], ranked[last[mine] - width])
                if 2 * width > span.max():
                    break
                ranked = np.minimum(ranked, np.concatenate([ranked[width:], np.full(min(width, len(ranked)), 2**64 - 1, np.uint64)])[: len(ranked)])
                width *= 2
            chosen = (best & np.uint64(2**32 - 1)).astype(np.int64)
            # Named by all the words that decide it, a common pair of words files few windows.
            symbol[rows] = passage(low[chosen], high[chosen])
        open_ = open_[~found]
    return at, texts[at], symbol, passage(at, at + WINDOW)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("doc_id")
        bounds = batch.column(1).offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_WORDS)))
            stop = min(stop, batch.num_rows)
            part = batch.column(1).slice(start, stop - start).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ids = batch.column(0).slice(start, stop - start).to_numpy()
            ends = bounds[start + 1 : stop + 1].astype(np.int64) - int(bounds[start])
            start = stop
            if len(part) < WINDOW:
                continue
            at, text, symbol, window = file_windows(part, ends)
            if not len(at):
                continue
            place = at - (ends - np.diff(ends, prepend=0))[text]
            new = np.zeros(len(at), bool)
            new[np.unique(window, return_index=True)[1]] = True
            # Neighbouring windows of one kind under one symbol travel together.
            cut = (np.diff(text) != 0) | (new[1:] != new[:-1]) | (new[1:] & (symbol[1:] != symbol[:-1]))
            firsts = np.concatenate([[0], np.flatnonzero(cut) + 1])
            stops = np.concatenate([firsts[1:], [len(at)]])
            offsets = np.concatenate([[0], np.cumsum(8 * (stops - firsts))]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(window.tobytes())])
            # Windows settled here carry their number as a negative start and spread by place.
            kind = new[firsts]
            yield pa.record_batch(
                [
                    pa.array(np.where(kind, symbol[firsts], window[firsts] + place[firsts].astype(np.uint64)).view(np.int64)),
                    pa.array(ids[text[firsts]]),
                    pa.array(np.where(kind, place[firsts], -1 - place[firsts]).astype(np.int32)),
                    packed,
                ],
                names=["symbol", "doc_id", "start", "windows"],
            )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by symbol, the windows of symbols that appear twice or more, and those settled before."""
    held: pa.RecordBatch | None = None
    seen = None  # the symbol before the held row

    def unpack(rows: pa.RecordBatch, keep: np.ndarray) -> pa.RecordBatch:
        rows = rows.filter(pa.array(keep))
        sizes = np.diff(np.frombuffer(rows.column(3).buffers()[1], np.int32)[rows.column(3).offset :][: len(rows) + 1]) // 8
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.repeat(rows.column(2).to_numpy(), sizes)
        starts = np.where(starts >= 0, starts + step, starts - step).astype(np.int32)
        windows = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.int64)
        columns = [np.repeat(rows.column(0).to_numpy(), sizes), windows, np.repeat(rows.column(1).to_numpy(), sizes), starts]
        return pa.record_batch([pa.array(c) for c in columns], names=["symbol", "window", "doc_id", "start"])

    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        symbols = batch.column(0).to_numpy()
        equal = symbols[1:] == symbols[:-1]
        keep = np.concatenate([[symbols[0] == seen], equal]) | np.concatenate([equal, [False]]) | (batch.column(2).to_numpy() < 0)
        # The last row waits for its neighbour.
        yield unpack(batch.slice(0, len(batch) - 1), keep[:-1])
        seen = symbols[-2] if len(symbols) > 1 else seen
        held = batch.slice(len(batch) - 1)
    if held is not None:
        yield unpack(held, np.array([held.column(0)[0].as_py() == seen or held.column(2)[0].as_py() < 0]))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by symbol, hash, document and start, all but the first of each."""
    last = (None, None)
    for batch in batches:
        if not len(batch):
            continue
        symbol, window, doc_id, start = (column.to_numpy() for column in batch.columns)
        again = np.concatenate([[(symbol[0], window[0]) == last], (symbol[1:] == symbol[:-1]) & (window[1:] == window[:-1])])
        last = symbol[-1], window[-1]
        again |= start < 0
        start = np.where(start < 0, -1 - start, start)
        yield pa.record_batch([pa.array(doc_id[again]), pa.array(start[again])], names=["doc_id", "start"])


def _place() -> Column:
    """Where a document stands in the order: its id, or the last place without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, starts``: first words, from 0, of all windows that appear earlier; only documents that have some."""
    hashed = documents.select(_place(), F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"))
    filed = hashed.filter(F.size("hashes") >= WINDOW).mapInArrow(_filed, FILED_SCHEMA)
    filed = filed.repartition("symbol").sortWithinPartitions("symbol")
    shared = filed.mapInArrow(_shared, "symbol bigint, window bigint, doc_id bigint, start int")
    repeats = shared.sortWithinPartitions("symbol", "window", "doc_id", "start").mapInArrow(_repeats, "doc_id bigint, start int")
    return repeats.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            found = WORD.findall(text.as_py())
            counts.append(len(found))
            if starts.is_valid:
                covered = np.zeros(len(found) + WINDOW, np.int32)
                starts = starts.values.to_numpy()
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + WINDOW, -1)
                keep = np.cumsum(covered)[: len(found)] == 0
                found = [word for word, kept in zip(found, keep.tolist()) if kept]
            removed.append(counts[-1] - len(found))
            texts.append(" ".join(found))
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.record_batch(columns, names=["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` per row: the words left, joined by one space."""
    found = materialize(repeated_windows(documents), "repeated-windows")
    joined = documents.select(_place(), F.coalesce("text", F.lit("")).alias("text")).join(found.hint("merge"), "doc_id", "left")
    cleaned = joined.mapInArrow(_cleaned, "doc_id bigint, text string, n_words bigint, n_removed bigint")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(2**63 - 1)))


def clean_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of all documents of a table folder."""
    cleaned = drop_repeated_passages(spark.read.parquet(table_path(folder, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
