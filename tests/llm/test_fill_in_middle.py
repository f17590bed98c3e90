"""Fill-in-middle outputs against plain slicing of Python strings, and rebuilt texts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lexiweight.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored_text

# Made up: scripts of one to four bytes a character, marks, and pieces of marks.
TEXTS = [None, "", "a", "é", "plain words only", "ünï 漢字 😀 mixed", "😀" * 40, "a<P>b", "ends with <", "<S", "S><", "\x00\n\t", "long é " * 30_000]


@pytest.mark.parametrize("text", [text for text in TEXTS if text is not None])
def test_index_converts_every_position(text):
    text = text[:3000]
    index = CharacterIndex(text.encode())
    starts = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert index.n == len(text)
    assert [index.byte_at(k) for k in range(len(text) + 1)] == starts
    held = [k for k, letter in enumerate(text) for _ in letter.encode()] + [len(text)]
    assert [index.character_at(k) for k in range(len(held))] == held


def expected(doc_id, text):
    """The output by slicing, as the documentation states it."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, first = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if first % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * len(TEXTS) + k, text, "x", 1) for i in range(12) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "x", 1)], "doc_id bigint, text string, form string, n int")


def test_outputs_equal_plain_slicing(documents):
    given = sorted(((r.doc_id, r.text) for r in documents.collect()), key=str)
    cut = fill_in_middle(documents)
    found = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(((r.doc_id, r.restored) for r in found), key=str) == sorted(((i, text or "") for i, text in given), key=str)
    assert sorted((tuple(r[:6]) for r in found), key=str) == sorted(((i, *expected(i, text)) for i, text in given), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_cuts_in_bytes_fall_between_characters(documents):
    cut = fill_in_middle(documents, seed=2, cut_bytes=True)
    found = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).join(documents.select("doc_id", "text"), "doc_id")
    assert found.filter(F.col("restored") != F.coalesce("text", F.lit(""))).isEmpty()
    assert not found.filter("form != 'plain' and prefix_chars > 0").isEmpty()


def test_empty_table(documents):
    assert fill_in_middle(documents.limit(0)).isEmpty()
