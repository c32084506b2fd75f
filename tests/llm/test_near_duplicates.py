import random

import numpy as np
import pytest

from vigil.llm import near_duplicates as module
from vigil.llm.near_duplicates import estimate, merge, near_duplicates, shingles, sketch

SCHEMA = "doc_id long, text string, component_id string"


def corpus(seed=3):
    """Invented texts: families of edited copies, chains of edits, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  \t\n", "one", "ONE", "two words", "Two  words", "two word", "é É", "É É"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 9)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    rng.shuffle(texts)
    return texts


def brute_force(texts, n):
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                component[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_components_equal_comparing_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=2).collect()}
    assert got == brute_force(texts, 2)


@pytest.mark.parametrize("dropped", [False, True])
def test_large_group_of_texts_that_are_apart(spark, monkeypatch, dropped):
    """Edits of one invented text, most of them too far from each other to be linked."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base, texts = [word() for _ in range(150)], []
    for i in range(240):
        copy = texts[i // 2].split() if i and i % 8 == 0 else list(base)
        for _ in range(2 if i % 8 == 0 else rng.randint(10, 16)):
            copy[rng.randrange(len(copy))] = "" if dropped else word()
        texts.append(" ".join(copy))
    compared, promising = [], module._promising
    monkeypatch.setattr(module, "_promising", lambda pairs, *rest: compared.append(pairs.count()) or promising(pairs, *rest))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=2).collect()}
    assert got == brute_force(texts, 2)
    if not dropped:  # texts that only lose words have fewer differences of their own
        assert 3 * sum(compared) < len(texts) * (len(texts) - 1) // 2


def test_large_group_whose_smallest_ids_are_far_from_typical(spark, monkeypatch):
    """Edits of one invented text; those with the smallest ids are changed most."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base, texts = [word() for _ in range(150)], []
    for i in range(300):
        copy = list(base)
        for _ in range(12 - i // 25):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    compared, promising = [], module._promising
    monkeypatch.setattr(module, "_promising", lambda pairs, *rest: compared.append(pairs.count()) or promising(pairs, *rest))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(texts, 5)
    assert sum(compared) < 10 * len(texts)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", ""), (5, "a b c d e f", ""), (None, "x y z", ""), (None, None, "")], SCHEMA)
    rows = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert rows == [("5", 2, 5), ("5", 2, 5), ("None", 0, None), ("None", 1, None)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (np.sort(rng.integers(0, 2**63, 900).astype(np.uint64)) for _ in range(2))
    union = np.union1d(a, b)
    assert (merge(sketch([a]), sketch([b])) == sketch([union])).all()
    found = estimate(sketch([a]), sketch([union]), np.array([900]), np.array([1800]))
    assert abs(found[0] - 0.5) < 0.15


def test_long_text_is_read_whole():
    text = np.frombuffer(b"ab " * 700_000 + b"end", np.uint8)
    assert len(shingles(text, np.array([0, len(text)]), 2)[0]) == 2
