"""Components from signature postings against comparing all pairs."""

import random

import pytest

from lexiweight.llm.signature_postings import least_matches, similar_components


def texts():
    """Made up: chains of edited copies, exact copies in other case, common phrases, and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice("ba ce di fo gu ly mo na".split()) + rng.choice("ra sen tol vik zum".split()) + str(rng.randrange(40))
    out = []
    for _ in range(25):
        text = [word() for _ in range(rng.choice([12, 40, 90]))]
        for _ in range(rng.choice([1, 3, 8])):
            out.append(" ".join(text))
            for _ in range(rng.choice([0, 1, 3, 6])):
                text[rng.randrange(len(text))] = word()
    out += [out[0].upper(), "one", "ONE", "one two", "Two one", "", None, " \t\n", "\xa0", "É é", "É É", "of the " * 60, "of the " * 3]
    rng.shuffle(out)
    return out


def brute_force(texts):
    sets = []
    for text in texts:
        small = "".join(letter.lower() if "A" <= letter <= "Z" else letter for letter in text or "")
        for gap in "\t\n\x0b\f\r":
            small = small.replace(gap, " ")
        words = [word for word in small.split(" ") if word]
        sets.append({tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} if words else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        before = list(smallest)
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    return {(i, len(sets[i]), smallest[i], smallest[i] == i) for i in range(len(texts))}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id bigint, text string").selectExpr("*", "'x' as id", "1 as key", "2 as label")


def test_components_equal_all_pairs(documents):
    found = similar_components(documents).collect()
    assert {tuple(r) for r in found} == brute_force(texts())


def test_odd_rows(spark, documents):
    assert similar_components(documents.limit(0)).isEmpty()
    rows = [(1, "a b c"), (1, "a b c"), (None, "A b c"), (2, "other words"), (2, None), (None, None)]
    found = similar_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 1, 2, True), (2, 0, 2, True), (None, 0, None, False)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_fewer_matches_are_asked_of_less_similar_documents():
    assert least_matches(100) == 32
    assert 10 < least_matches(80) < 20
    assert least_matches(50) < least_matches(80) < least_matches(90)
