"""Operators on document texts, against brute force, on small rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lexiweight.llm import line_dedup, mixing, near_duplicates, pieces, quality, repeated_passages

SCHEMA = "doc_id bigint, text string, source string, row string, id string, label string"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ly", "mo") for b in ("ra", "sen", "tol", "vik", "zum")]


def prose(seed: int, n: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, tiny and long texts."""
    base = prose(1)
    near = base[:30] + ["changed"] + base[31:]
    shared = prose(2, 25)
    line = " ".join(prose(3, 12))
    return {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(near), 4: " ".join(prose(4) + shared), 5: " ".join(shared + prose(5)),
        6: None, 7: "", 8: " \t\n ", 9: "one two", 10: "one two", 11: line + "\n" + " ".join(prose(6)), 12: "x\n" + line[:-1] + "\ny",
        13: "same " * 50, 14: " ".join(prose(7, 6000)), 15: "ünï 漢字 😀 <&> \\ ### " + " ".join(prose(8)),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "r", "i", "l") for i, text in texts.items()]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def found_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_passages_equal_brute_force(documents, nothing, texts):
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(documents.filter("doc_id > 1")).collect()}
    seen = set()
    for doc_id, text in sorted(texts.items()):
        if doc_id == 1:
            continue
        words, covered = found_words(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in covered)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].text) == (len(words), len(covered), left)
    assert found[5].n_removed == 25 and found[13].n_removed == 49
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0


def test_near_duplicate_classes(documents, nothing):
    found = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    alone = {(i, i) for i in (4, 5, 6, 7, 8, 11, 12, 13, 14, 15)}
    assert found == alone | {(1, 1), (2, 1), (3, 1), (9, 9), (10, 9)}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, *range(4, 10), *range(11, 16)]
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_bands_reach_the_recall():
    bands = near_duplicates.n_bands(0.8, 0.999, 5)
    assert (1 - 0.8**5) ** bands <= 0.001 < (1 - 0.8**5) ** (bands - 1)


def test_lines_within_two_edits_go(documents, nothing, texts):
    found = {r["row"].doc_id: r for r in line_dedup.drop_repeated_lines(documents.filter("doc_id > 1")).collect()}
    assert found[12].text == "x\ny" and found[12].n_removed == 1
    assert found[11].text == texts[11] and found[6].text == "" and found[8].text == texts[8]
    assert found[2]["row"].label == "l"
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_short_lines_go_when_equal(spark):
    rows = [(1, "All rights reserved.\n\nfirst"), (2, "second\n\nAll rights reserved.\n \nall rights reserved."), (3, "All rights reserved.")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["row"].doc_id: (r.text, r.n_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("second\n\n \nall rights reserved.", 1), 3: ("", 1)
    }


def test_edit_distance_equals_dynamic_programming():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(9)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(9)))
        b = "".join(rng.choice("ab") for _ in range(rng.randrange(9)))
        assert line_dedup.within_edits(a, b) == (distance(a, b) <= 2), (a, b)


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; what a source cannot give in three epochs is shared again."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % 3] for i, source in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [source for source in order if source not in full]
        share = {source: left * weight[source] / sum(weight[s] for s in open_) for source in open_}
        over = {source: most * sizes[source] for source in open_ if share[source] > most * sizes[source]}
        if not over:
            return full | share
        full |= over
        left -= sum(over.values())


def test_mix_meets_targets(documents, nothing):
    rows = mixing.mix(documents).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = plain_targets(sizes)
    assert all(abs(r.target - expected[r.source]) < 1e-6 and r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[source] - expected[source]) <= 1 for source in sizes)
    assert mixing.mix(nothing).count() == 0


def test_mixed_rows_are_those_taken(documents, nothing, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    expected = {r.doc_id: -(-r.taken // r.size) for r in mixing.mix(documents).filter("taken > 0").collect()}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    found: dict = {}
    for row in mixed.collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + 1
    # Document 1 stands twice in the table.
    assert {i: n for i, n in found.items() if i != 1} == {i: n for i, n in expected.items() if i != 1}
    assert mixing.mix_documents(nothing).count() == 0


def test_quality_rules(spark, documents, nothing):
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, None), (13, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in quality.quality_verdicts(documents, quality.trusted_ids(labels)).collect()}
    assert found[13].n_repeat_words == 50 and found[13].base_failed and not found[13].kept
    assert found[1].n_words == 60 and found[1].n_repeat_words == 0 and found[1].kept
    assert found[6].n_words == 0 and found[6].base_failed
    assert (found[15].n_symbols, found[8].word_chars) == (6, 0)
    kept = quality.keep_good_documents(documents, quality.trusted_ids(labels))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.quality_verdicts(nothing, quality.trusted_ids(labels.limit(0))).count() == 0


def test_sampled_pieces(documents, nothing, texts):
    model = pieces.read_model()
    rows = pieces.encode_documents(documents.filter("doc_id > 1"), model, 3).collect()
    by_text: dict = {}
    for row in rows:
        assert row.decoded
        by_text.setdefault(row.doc_id, []).append(tuple(row.pieces))
    assert all(len(set(found)) == len(found) for found in by_text.values())
    assert len(by_text[5]) == 3 and by_text[6] == [()]
    again = pieces.encode_documents(documents.filter("doc_id = 5").repartition(3), model, 3).collect()
    assert {tuple(r.pieces) for r in again} == set(by_text[5])
    text = documents.filter("doc_id = 15").select("doc_id", "text")
    decoded = pieces.encode_documents(text, model, 1).select(pieces.decode_pieces(F.col("pieces"), model).alias("text"))
    assert decoded.first().text == texts[15]
    assert pieces.encode_documents(nothing, model).count() == 0


def test_samples_follow_the_lattice():
    lattices = pieces.Lattices(pieces.read_model())
    rows = pieces.sample_segmentations(lattices, ["abandon"] * 2000, list(range(2000)), 2)
    # Inverse inclusion probabilities weigh the samples to a total of one.
    total = sum(2.718281828459045 ** (log_prob - inclusion) for row in rows for _, log_prob, inclusion in row)
    assert abs(total / len(rows) - 1) < 0.01
