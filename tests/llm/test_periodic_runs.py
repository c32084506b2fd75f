import random

import pytest

from vigil.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_force(text, shortest):
    """Runs and kept words by trying every period at every place."""
    words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(shortest, 2 * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    runs = sorted((s, e - s, q) for (s, e), q in found.items())
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return n, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(seed):
    """Invented texts of few different words, with periods inside periods."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "long-word"])
    out = [None, "", " \n\t", "a", "a " * 12, "a " * 11, "a " * 40, "x\x0by\x0c" * 9, "a " * 700, "a b " * 300 + "a a b " * 90]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [word() for _ in range(rng.randint(0, 6))]
            unit = [word() for _ in range(rng.randint(1, 9))]
            if rng.random() < 0.4:
                unit = unit * rng.randint(2, 3) + [word() for _ in range(rng.randint(1, 9))]
            words += unit * rng.randint(1, 5) + unit[:rng.randint(0, len(unit))]
        out.append(rng.choice([" ", "  ", "\n"]).join(words))
    unit = [str(rng.randint(0, 60)) for _ in range(130)]
    return out + [" ".join(unit * 3), " ".join(unit + unit[:-1]), " ".join(unit + unit)]


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_equals_trying_every_period(spark, shortest):
    given = texts(shortest)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(given)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, shortest).collect()}
    assert got == {i: brute_force(t, shortest) for i, t in enumerate(given)}


def test_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "no " * 400_000, ""), (1, "no " * 400_000, ""), (None, "yes", "")], SCHEMA)
    rows = collapse_runs(docs).collect()
    assert sorted((r.n_words, r.collapsed, len(r.runs)) for r in rows) == [(1, "yes", 0), (400_000, "no", 1), (400_000, "no", 1)]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
