"""Properties that hold for any corpus, checked on generated ones."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiweight.operators import scoring, stats

# Characters for generated text: letters, digits, separators, punctuation,
# non-ASCII letters, vertical tab, no-break space and a byte order mark.
ALPHABET = "abAB01 \t\r\f.,-#=/éЖ日\x0b\xa0﻿"
TOKEN = re.compile(r"[^ \t\n\r\f]+")
NON_TERM = re.compile(r"[^a-zA-Z0-9]")

documents = st.dictionaries(
    keys=st.sampled_from([f"d{i}" for i in range(6)]),
    values=st.lists(st.text(alphabet=ALPHABET, max_size=30), max_size=4),
    min_size=1,
    max_size=6,
)


def _expected_counts(docs):
    out = {}
    for doc, lines in docs.items():
        for term, n in Counter(NON_TERM.sub("", t) for line in lines for t in TOKEN.findall(line)).items():
            out[(doc, term)] = n
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=documents)
def test_counts_scores_and_line_splits(spark, docs):
    rows = [("c", doc, i, line) for doc, lines in docs.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "collection string, file_name string, byte_offset long, line string")
    counts = stats.term_counts(lines, ["collection", "file_name"])
    got = {(r.file_name, r.term): r.term_count for r in counts.collect()}
    assert got == _expected_counts(docs)

    # Joining a document's lines with line breaks does not change its counts.
    whole = lines.groupBy("collection", "file_name").agg(
        F.concat_ws("\n", F.sort_array(F.collect_list(F.struct("byte_offset", "line"))).line).alias("line")
    )
    assert {(r.file_name, r.term): r.term_count for r in stats.term_counts(whole).collect()} == got

    n_docs = len(docs)
    scored = scoring.score(stats.postings(counts), n_docs).toPandas()
    if len(scored):
        assert not scored.duplicated(["file_name", "term"]).any()
        assert ((scored.doc_freq >= 1) & (scored.doc_freq <= n_docs)).all()
        tf_sums = scored.groupby("file_name")["tf"].sum()
        assert ((tf_sums - 1.0).abs() < 1e-9).all()
        windowed = scoring.score(stats.postings(counts, strategy="window"), n_docs).toPandas()
        merged = scored.merge(windowed, on=["file_name", "term"])
        assert len(merged) == len(scored)
        assert ((merged.tf_idf_x - merged.tf_idf_y).abs() < 1e-12).all()
