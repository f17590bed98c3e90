"""Fill-in-middle transformation: documents cut in three, with the middle moved to the end.

A model trained on such texts learns to write what stands between a prefix and a
suffix. Cuts are drawn in characters or in bytes, while texts are kept as UTF-8 bytes. A
sparse index converts between the two: it records only the multibyte characters, each with
its position and the excess bytes up to it. A binary search in it turns a character's number
into its byte and back; between two entries, and in ASCII texts throughout, that is plain
addition.

Numbers drawn depend on the seed and the document's id only, so a document is cut alike in
any partition and after any retry.

Defined cases: a null or empty text stays plain and empty; a text that holds a mark stays
plain, so every other output can be rebuilt exactly; a null ``doc_id`` draws like an empty
one; equal rows give equal rows; an empty table gives none; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.texts import text_or_empty
from lexiweight.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = "<[PSM]>"
SEED = 1
# Of a hundred documents, how many are transformed, and how many of those have their suffix first.
TRANSFORMED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
FLUSH_BYTES = 16 << 20
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class CharacterIndex:
    """Where the characters of a UTF-8 text begin: only multibyte characters have entries."""

    def __init__(self, text: bytes):
        found = np.frombuffer(text, np.uint8)
        self.bytes = np.flatnonzero(found >= 0xC0)
        first = found[self.bytes]
        # A first byte from 0xC0 has one more byte to follow, from 0xE0 two, from 0xF0 three.
        self.excess = np.cumsum(1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0))
        self.characters = self.bytes - np.concatenate([[0], self.excess[:-1]]) if len(self.excess) else self.bytes
        self.n = len(found) - (int(self.excess[-1]) if len(self.excess) else 0)

    def byte_at(self, character: int) -> int:
        """The first byte of a character, or the text's length for the number after the last."""
        before = int(np.searchsorted(self.characters, character))
        return character + (int(self.excess[before - 1]) if before else 0)

    def character_at(self, byte: int) -> int:
        """The character that holds a byte."""
        before = int(np.searchsorted(self.bytes, byte, side="right"))
        if not before:
            return byte
        return max(byte - int(self.excess[before - 1]), int(self.characters[before - 1]))


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four unsigned 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12)]


def rearranged(doc_id: int | None, text: bytes, seed: int = SEED, cut_bytes: bool = False) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text.

    With ``cut_bytes`` cuts are drawn among bytes, and one within a character moves to its start.
    """
    index = CharacterIndex(text)
    one, other, plain, suffix_first = draws(doc_id, seed)
    if not text or plain % 100 >= TRANSFORMED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.n, "plain", None, None, text
    if cut_bytes:
        cuts = sorted(index.character_at(number % (len(text) + 1)) for number in (one, other))
    else:
        cuts = sorted(number % (index.n + 1) for number in (one, other))
    start, stop = map(index.byte_at, cuts)
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if suffix_first % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return index.n, form, cuts[0], cuts[1] - cuts[0], b"".join(parts)


def _rearranged(seed: int, cut_bytes: bool):
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        # The bytes are those of a valid text, moved at the borders of characters.
        columns[-1] = columns[-1].view(pa.string())
        return pa.record_batch(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                rows.append((doc_id, *rearranged(doc_id, text, seed, cut_bytes)))
                held += len(text)
                if held >= FLUSH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    return run


def fill_in_middle(documents: DataFrame, seed: int = SEED, cut_bytes: bool = False) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``doc_id, text``.

    ``n`` counts the text's characters. ``form`` is ``plain``, ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix first); the two lengths are null for plain texts.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).alias("text"))
    return texts.mapInArrow(_rearranged(seed, cut_bytes), SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made of."""
    parts = F.split(output, MARKS)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document of a table folder was cut, with digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(table_path(folder, "documents")))
    restored = restored_text(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
