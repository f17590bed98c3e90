import random

import numpy as np

from lexiweight.llm import line_dedup, linking, near_duplicates


def test_outlines_never_differ_more_than_items():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        a = np.unique(rng.integers(0, 2**32, size, dtype=np.uint32))
        b = np.unique(np.r_[a[size // 5 :], rng.integers(0, 2**32, size // 7, dtype=np.uint32)])
        bits = np.bitwise_xor(linking.outline(a), linking.outline(b))
        assert np.unpackbits(bits.view(np.uint8)).sum() <= len(np.setxor1d(a, b))


def test_two_edits_change_few_letter_pairs():
    rng = random.Random(5)
    for _ in range(300):
        line = [rng.choice("abcdefgh ü") for _ in range(60)]
        edited = list(line)
        for _ in range(line_dedup.MAX_EDITS):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
        one, other = (linking.outline(line_dedup.letter_pairs("".join(text))) for text in (line, edited))
        assert np.unpackbits(np.bitwise_xor(one, other).view(np.uint8)).sum() <= 4 * line_dedup.MAX_EDITS


def test_classes_and_links_equal_those_of_all_pairs(spark, monkeypatch):
    """Edited copies of one text, among them pairs that resemble each other but not the original."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(7)
    original = [f"w{i}" for i in range(120)]
    texts = {0: original}
    for i in range(1, 80):
        base = list(texts[i - 1]) if i % 4 == 0 else list(original)
        for _ in range(rng.choice([1, 2, 5, 6])):
            base[rng.randrange(len(base))] = f"new{i}-{rng.random()}"
        texts[i] = base
    grams = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    expected, n_links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for a in texts:
        for b in range(a):
            if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                n_links[a] += 1
                n_links[b] += 1
                low, high = sorted((expected[a], expected[b]))
                expected = {i: low if c == high else c for i, c in expected.items()}
    assert len(set(expected.values())) > 1
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(rows).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert {r.doc_id: r.n_links for r in found} == n_links


def test_a_crowded_key_hides_no_pair(spark, monkeypatch):
    """Two lines that share only their opening, with many others that open alike."""
    monkeypatch.setattr(line_dedup, "BLOCK", 4)
    rng = random.Random(13)
    lines = ["Copyright " + "".join(rng.choice("abcdefghijklmnop") for _ in range(33)) for _ in range(120)]
    edited = lines[50][:15] + "#" + lines[50][16:40] + "#" + lines[50][41:]
    rows = list(enumerate([*lines, edited, lines[7][:17] + "#" + lines[7][18:38] + "#" + lines[7][39:]]))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found} == {120, 121}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_removed_equal_those_of_all_pairs(spark, monkeypatch):
    """Chains of edited lines in any order: a line goes only when an earlier one is within two edits of it."""
    monkeypatch.setattr(line_dedup, "BLOCK", 8)
    rng = random.Random(21)
    lines = []
    for _ in range(12):
        line = [rng.choice("abcdefgh ü") for _ in range(rng.choice([39, 40, 47, 48, 63, 90]))]
        for _ in range(rng.choice([1, 4, 14])):
            lines.append("".join(line))
            for _ in range(rng.choice([0, 1, 2, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
    rng.shuffle(lines)
    documents = [(i, "\n".join(lines[k : k + 3])) for i, k in enumerate(range(0, len(lines), 3))]
    expected = set()
    for k, line in enumerate(lines):
        if any(line == other or (min(len(line), len(other)) >= 40 and edits(line, other) <= 2) for other in lines[:k]):
            expected.add((k // 3, k % 3))
    found = line_dedup.repeated_lines(spark.createDataFrame(documents, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, k) for r in found for k in r.repeated} == expected


def test_links_count_exact_copies(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words, words, words[:-1] + ["x"], words, words[:-1] + ["x"], ["alone"] * 9, [*words[:-1], "y"]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(rows).collect()
    assert {r.doc_id: r.n_links for r in found} == {0: 5, 1: 5, 2: 5, 3: 5, 4: 5, 5: 0, 6: 5}
