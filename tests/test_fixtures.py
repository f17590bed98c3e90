"""Small hand-made corpora with known answers, including odd rows."""

import datetime as dt
import os

import pandas as pd
import pytest
from lexiweight.functions.text import term_array
from lexiweight.operators import scoring
from lexiweight.plans import corpus_queries, stage_jobs
from lexiweight.session import fresh_folder

F1_REPORT = [
    "#c.txt\tTF-IDF = 0.09542425094393249, TF=0.2, IDF=3.0",
    "The#c.txt\tTF-IDF = 0.09542425094393249, TF=0.2, IDF=3.0",
    "cat#a.txt\tTF-IDF = 0.03521825181113625, TF=0.2, IDF=1.5",
    "cat#c.txt\tTF-IDF = 0.03521825181113625, TF=0.2, IDF=1.5",
    "dog#b.txt\tTF-IDF = 0.11928031367991561, TF=0.25, IDF=3.0",
    "down#b.txt\tTF-IDF = 0.11928031367991561, TF=0.25, IDF=3.0",
    "end#c.txt\tTF-IDF = 0.09542425094393249, TF=0.2, IDF=3.0",
    "mat#a.txt\tTF-IDF = 0.09542425094393249, TF=0.2, IDF=3.0",
    "sat#a.txt\tTF-IDF = 0.03521825181113625, TF=0.2, IDF=1.5",
    "sat#b.txt\tTF-IDF = 0.04402281476392031, TF=0.25, IDF=1.5",
    "the#a.txt\tTF-IDF = 0.4, TF=0.4, IDF=1.0",
    "the#b.txt\tTF-IDF = 0.25, TF=0.25, IDF=1.0",
    "the#c.txt\tTF-IDF = 0.2, TF=0.2, IDF=1.0",
]


def _table_folder(root, files, lines):
    """Writes a listing and its scanned lines as a table folder."""
    os.makedirs(root, exist_ok=True)
    stamp = dt.datetime(2026, 6, 1)
    pd.DataFrame(
        [(fid, coll, name, 10, stamp) for fid, coll, name in files],
        columns=["file_id", "collection", "file_name", "size_bytes", "modified_at"],
    ).to_parquet(os.path.join(root, "corpus_files.parquet"), coerce_timestamps="us")
    pd.DataFrame(lines, columns=["file_id", "byte_offset", "line"]).to_parquet(os.path.join(root, "file_lines.parquet"))
    return root


@pytest.fixture
def three_documents(spark):
    files = [(1, "f", "a.txt"), (2, "f", "b.txt"), (3, "f", "c.txt"), (4, "f", "_hidden.txt"), (5, "f", "d.txt")]
    lines = [
        (1, 0, "the cat sat"), (1, 12, "the mat"), (1, 12, "the mat"),  # a re-delivered chunk
        (2, 0, "the dog sat down"),
        (3, 0, "The cat, the -- end"),
        (4, 0, "hidden words"),
        (9, 0, "orphan line"),  # no listed file
    ]
    return _table_folder(fresh_folder(spark, "fixture"), files, lines)


def test_three_documents_report(spark, three_documents):
    # d.txt has no lines: it counts in n_docs, so 'the' (in 3 of 4) is no longer universal.
    scores = corpus_queries.tfidf_by_collection(spark, three_documents).toPandas()
    the_a = scores[(scores.term == "the") & (scores.file_name == "a.txt")].iloc[0]
    assert the_a.tf_idf == pytest.approx(0.04997549464331997, abs=1e-12)
    assert len(scores) == 13


def test_three_documents_report_without_the_empty_file(spark):
    files = [(1, "f", "a.txt"), (2, "f", "b.txt"), (3, "f", "c.txt")]
    lines = [(1, 0, "the cat sat"), (1, 12, "the mat"), (2, 0, "the dog sat down"), (3, 0, "The cat, the -- end")]
    folder = _table_folder(fresh_folder(spark, "fixture"), files, lines)
    out = fresh_folder(spark, "fixture-report")
    numbered = stage_jobs.score_listing_report(spark, folder, out).toPandas().sort_values("line_no")
    assert list(numbered["line"]) == F1_REPORT
    assert list(numbered["line_no"]) == list(range(1, 14))


@pytest.mark.parametrize(
    "text, terms",
    [
        (" The the, ", ["The", "the"]),
        ("don't well-known 3.14", ["dont", "wellknown", "314"]),
        ("-- 日本語", ["", ""]),
        ("café", ["caf"]),
        ("x#y=z/w", ["xyzw"]),
        ("a\x0bb c\xa0d", ["ab", "cd"]),
        ("a\tb\r\nc\x0cd", ["a", "b", "c", "d"]),
        (" \n", []),
        (None, []),
    ],
)
def test_token_edges(spark, text, terms):
    row = spark.createDataFrame([(text,)], "text string").select(term_array("text").alias("t")).first()
    assert list(row.t) == terms


def test_supplied_corpus_size(spark, three_documents):
    with pytest.raises(ValueError):
        scoring.check_corpus_size(0)
    counts = corpus_queries.term_counts(spark, three_documents)
    scores = scoring.tfidf(counts, 2).toPandas().set_index(["file_name", "term"])
    assert scores.loc[("a.txt", "cat"), "tf_idf"] == pytest.approx(0.2)
    assert scores.loc[("a.txt", "the"), "tf_idf"] == pytest.approx(-0.07043650362227251, abs=1e-12)
