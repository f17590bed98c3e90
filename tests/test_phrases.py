import math
from collections import Counter

import pytest

from lexiweight.operators import phrases

# Made up for the test: blank lines and emptied tokens between words, one chunk delivered twice.
LINES = [
    (1, 0, "one two"),
    (1, 8, ""),
    (1, 9, "  "),
    (1, 12, "three -- four"),
    (1, 12, "three -- four"),
    (1, 26, "one"),
    (1, 30, "two one two"),
    (2, 0, "two"),
    (3, 0, ""),
]
PAIRS = [("one", "two"), ("two", "three"), ("four", "one"), ("one", "two"), ("two", "one"), ("one", "two")]


@pytest.mark.parametrize("segment_bytes", [1, 9, 13, 1000])
def test_neighbours_do_not_depend_on_segments(spark, segment_bytes):
    lines = spark.createDataFrame(LINES, "file_id long, byte_offset long, line string")
    segments = phrases.ordered_terms(lines, segment_bytes)
    got = phrases.neighbouring_terms(segments, ["file_id"]).collect()
    assert Counter((r.first_term, r.second_term) for r in got) == Counter(PAIRS)
    assert {r.file_id for r in got} == {1}


def test_weights(spark):
    rows = [("c", *pair) for pair in PAIRS]
    pairs = spark.createDataFrame(rows, "collection string, first_term string, second_term string")
    got = {(r.first_term, r.second_term): (r.n, r.weight) for r in phrases.phrase_weights(pairs, ["collection"]).collect()}
    counts = Counter(PAIRS)
    firsts, seconds = Counter(a for a, _ in PAIRS), Counter(b for _, b in PAIRS)
    assert got.keys() == counts.keys()
    for (a, b), n in counts.items():
        expected = n * math.log(n * len(PAIRS) / (firsts[a] * seconds[b]))
        assert got[a, b] == (n, pytest.approx(expected))
