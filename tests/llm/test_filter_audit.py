"""Filter audit against applying the filters one after another in every order."""

from collections import Counter
from itertools import permutations

import pytest

from lexiweight.llm.filter_audit import audit_filters

DISTINCT = " ".join(f"w{k}" for k in range(60))
# Made up: texts that fail different filters, alone and together.
TEXTS = [None, "", "short", "Short AND LOUD", DISTINCT, DISTINCT + " #1", "same " * 80, DISTINCT.upper(), "A " * 60 + "$", DISTINCT]
DOCUMENTS = [(k, TEXTS[k % len(TEXTS)], [None, "", "web", "books"][k * 7 % 4]) for k in range(60)]
LABELS = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 60, 2)] + [(1, 1, 0), (1, 0, 1), (3, None, None)]


def failures():
    first = {}
    for doc_id, text, _ in DOCUMENTS:
        first.setdefault(text or "", doc_id)
    for doc_id, text, source in DOCUMENTS:
        text = text or ""
        words = text.split()
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= letter <= "Z" for letter in text) > 5 * len(text),
            "D": any(letter in text for letter in "#$%&*|"),
            "E": first[text] < doc_id,
        }
        yield doc_id, source or "", {letter for letter, fails in failed.items() if fails}


def brute_force():
    good = {i for i, quality, _ in LABELS if quality == 1}
    toxic = {i for i, _, toxic in LABELS if toxic == 1}
    found, shares = {}, Counter()
    documents = list(failures())
    for part in {part for _, part, _ in documents}:
        for order in permutations("ABCDE"):
            left = {i for i, of, _ in documents if of == part}
            for step, letter in enumerate(order, 1):
                failing = {i for i, of, failed in documents if of == part and letter in failed}
                alone = {i for i, of, failed in documents if of == part and failed == {letter}}
                gone = left & failing
                found[part, "".join(order), step] = (
                    len(left - gone), len(gone), len(failing - left), len(alone), len(gone & good), len(gone & toxic)
                )
                left -= gone
                shares[part, letter] += len(gone)
    return {key: (*numbers, shares[key[0], key[1][key[2] - 1]]) for key, numbers in found.items()}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string, source string").selectExpr("*", "1 as part", "2 as mask")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")


def test_every_order_equals_brute_force(documents, labels):
    found = audit_filters(documents, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == brute_force()
    assert len(found) == 3 * 120 * 5


def test_empty_tables(documents, labels):
    assert audit_filters(documents.limit(0), labels).isEmpty()
    numbers = audit_filters(documents, labels.limit(0)).collect()
    assert {r.good_lost for r in numbers} == {0}
