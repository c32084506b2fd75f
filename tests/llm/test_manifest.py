import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vigil.llm.manifest import FIELDS, build_manifest, folded_root, record_hash, sibling_hashes

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """Root and, per node, the siblings' hashes, by building every level in full."""
    above = [""] * len(nodes)
    spot = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spot):
            above[i] += "".join(nodes[at ^ 1:(at ^ 1) + 1])
            spot[i] = at // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], above


def brute_force(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf(row)))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = [(climb([h for _, h in sorted(trees[n])]), sorted(trees[n])) for n in names]
    root, above = climb([subroot for (subroot, _), _ in built])
    return sorted((i, h, subroot, root, sha(proof + up)) for ((subroot, proofs), leaves), up in zip(built, above)
                  for (i, h), proof in zip(leaves, proofs))


def documents(n, seed):
    rng = random.Random(seed)
    langs = [None, "", "en", "fr", "é", "z"]
    return [(i * 3, rng.choice([None, "web"]), rng.choice(langs[:1 + seed % 6] + ["en"] * 3), rng.choice([None, 7]), rng.choice([None, "", "tëxt", str(i)]), "clash")
            for i in range(n)]


@pytest.mark.parametrize("n, seed, height", [(1, 0, 2), (2, 1, 1), (37, 5, 2), (150, 3, 1), (257, 4, 3), (64, 6, 12)])
def test_equals_building_every_level(spark, n, seed, height):
    rows = documents(n, seed)
    made = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), height=height)
    got = made.select("doc_id", "leaf", "subroot", "root", F.sha2(sibling_hashes("proof"), 256), folded_root("leaf", "proof").alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in got) == brute_force(rows)
    assert all(r.folded == r.root for r in got)


def test_changed_row_misses_the_root(spark):
    docs = spark.createDataFrame(documents(20, 2), SCHEMA)
    changed = docs.withColumn("seen", F.when(F.col("doc_id") == 9, record_hash(*FIELDS[:4], F.lit("other"))).otherwise(record_hash(*FIELDS)))
    rows = build_manifest(changed, keep=("seen",), height=2).select("doc_id", (folded_root("seen", "proof") == F.col("root")).alias("ok")).collect()
    assert [r.doc_id for r in rows if not r.ok] == [9]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "x", "")] * 3 + [(None, None, None, None, None, "")] * 2
    got = build_manifest(spark.createDataFrame(rows, SCHEMA), height=1).select("doc_id", "root", folded_root("leaf", "proof").alias("folded")).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
