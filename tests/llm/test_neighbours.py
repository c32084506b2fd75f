import numpy as np

from vigil.llm.neighbours import build_index, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, queries, k):
    out = {}
    for q, v in queries:
        near = sorted((float(np.sqrt(((np.float32(v).astype(float) - np.float32(w).astype(float)) ** 2).sum())), i) for i, w in rows if i != q)
        out[q] = near[:k]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(40)]
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(4)
    queries = [r for r in rows if r[0] % 50 == 0]
    found = search(build_index(table, 11, shard_rows=700), table.where("vec_id % 50 = 0"), 10).collect()
    want, got = exact(rows, queries, 10), {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    assert got[0] == want[0] and [i for _, i in got[0]] == list(range(3000, 3010))
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    found = search(build_index(table, 11), table, 10).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 7, 1.0), (7, 1, 1, 1.0)]
    assert search(build_index(table.limit(0), 11), table, 10).count() == 0


def test_shards_grow_with_the_table(spark):
    few = spark.range(32_000).selectExpr("id AS vec_id", "array(rand(1), rand(2), rand(3), rand(4)) AS embedding")
    assert build_index(few, 11).count() == 4
