import random

import pytest

from vigil.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, start string"


def brute_force(texts, length):
    """Kept bytes and number of removed runs by looking every window up."""
    seen = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - length + 1):
            seen.setdefault(d[p:p + length], []).append((i, p))
    hit = [bytearray(len(d)) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                hit[i][p:p + length] = b"\x01" * length
    runs = [sum(h and not (k and m[k - 1]) for k, h in enumerate(m)) for m in hit]
    return [(bytes(b for b, h in zip(d, m) if not h), r) for d, m, r in zip(data, hit, runs)]


def corpus(seed):
    """Invented texts that share passages of many lengths, some across their edges."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (5, 12, 20, 40, 80)]
    texts = [None, "", "a", "ab" * 200, "x" * 150, shared[4], shared[4]]
    for _ in range(60):
        parts = [prose(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            cut = rng.randint(0, 12)
            parts += [piece[cut:len(piece) - rng.randint(0, 12)], prose(rng.randint(0, 15))]
        texts.append(" ".join(parts))
    texts += [texts[20][:i] + "Z" + texts[20][i + 1:] for i in range(5, 60, 9)]
    return texts


@pytest.mark.parametrize("length", [24, 50, 97])
def test_equals_looking_up_every_window(spark, length):
    texts = corpus(length)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.spans) // 2, r.n_bytes) for r in remove_repeats(docs, length).collect()}
    want = brute_force(texts, length)
    assert got == {i: (*w, len((texts[i] or "").encode())) for i, w in enumerate(want)}


def test_repeated_rows_and_ids_are_copies(spark):
    text = "0123456789" * 3
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (1, "other", ""), (None, "null id", "")], SCHEMA)
    kept = sorted(bytes(r.kept).decode() for r in remove_repeats(docs, 30).collect())
    assert kept == ["", "", "null id", "other"]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA), 30).count() == 0


def test_shared_passages_shorter_than_the_cut(spark):
    """Invented prose: 51 words are shared although fewer than 400 bytes and written differently."""
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(n)]
    long, short, twice = prose(51), prose(25), prose(80)
    texts = [" ".join(prose(70) + long + prose(9)), " ".join(prose(3)) + ".\n" + ",  ".join(long).replace("a", "A"),
             " ".join(prose(30) + short + prose(30)), " ".join(prose(40) + short + prose(30)),
             " ".join(twice + prose(5) + twice), " ".join(long[:50]), " ".join(prose(60)), "", None]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.shared, len(r.spans) // 2) for r in remove_repeats(docs).collect()}
    assert got == {0: (True, 0), 1: (True, 0), 4: (False, 2)} | {i: (False, 0) for i in (2, 3, 5, 6, 7, 8)}
