import random
import re

from vigil.llm import jobs
from vigil.llm.decontamination import phrase_matches, proximity_matches, without_passages

DOCS = "doc_id long, text string, words string, item string"
ITEMS = "item_id long, text string, terms string"


def split(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, window):
    """Every passage of every item looked for at every place."""
    out = {}
    for doc_id, text in docs:
        words, hits, found = split(text), set(), set()
        for item_id, passage in items:
            terms = split(passage)
            size = min(window, len(terms))
            for i in range(len(terms) - size + 1 if terms else 0):
                for p in range(len(words) - size + 1):
                    if words[p:p + size] == terms[i:i + size]:
                        hits.update(range(p, p + size))
                        found.add(str(item_id))
        out[doc_id] = (words, sorted(hits), sorted(found))
    return out


def test_equals_looking_everywhere(spark):
    """Invented passages over a small vocabulary, so that words repeat within a window."""
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "a", "Émile", "émile", "x1", "ä", "rare%d" % rng.randint(0, 30)])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 2, 5, 6, 7, 9, 15, 20, 20])]
    items += [(20, None), (21, "the the the the the the the"), (7, items[7][1]), (None, "null id item")]
    docs = [(0, None), (1, ""), (2, "--- !!"), (3, "The, the THE. the the the the the the"), (4, "null id item")]
    for i in range(5, 60):
        passage = rng.choice(items)[1] or ""
        cut = passage.split()[rng.randint(0, 3):]
        docs.append((i, " ".join([word() for _ in range(rng.randint(0, 12))] + cut + [word() for _ in range(rng.randint(0, 12))]).upper()))
    frame = spark.createDataFrame([(*d, "", "") for d in docs], DOCS).repartition(3)
    tests = spark.createDataFrame([(*i, "") for i in items], ITEMS)
    got = {r.doc_id: (r.words, r.hits, r.items) for r in phrase_matches(frame, tests, 6).collect()}
    assert got == brute_force(docs, [i for i in items if i[0] is not None], 6)


def test_proximity_allows_words_put_in(spark):
    docs = spark.createDataFrame([(1, "alpha beta NEW gamma delta"), (2, "alpha beta"), (3, "gamma x y z w alpha")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "beta gamma")], "item_id long, text string")
    near = lambda slack: {r.doc_id for r in proximity_matches(docs, items, slack).collect()}
    assert near(0) == set() and near(1) == {1}


def test_overlap_counts_passages_with_a_word_put_in(spark, tmp_path):
    """Invented passages; two rows share an id."""
    passage = [f"word{i}" for i in range(10)]
    docs = [(1, " ".join(passage[:1] + ["new"] + passage[1:])), (1, "other text"), (None, " ".join(passage))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.benchmark_overlap(spark, str(tmp_path)).collect()
    assert sorted((r.n_words, r.n_hit, r.n_near) for r in found) == [(2, 0, 0), (10, 10, 1), (11, 0, 1)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([(1, "a b", "")], ITEMS)
    assert phrase_matches(docs.limit(0), items).count() == 0
    assert phrase_matches(docs, items.limit(0)).first().hits == []


def test_without_passages_keeps_every_other_row(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [(1, f"a {passage} b"), (1, "clean text"), (None, passage), (None, "w1 w2 w3 w4"), (2, None), (3, ""), (4, " ".join(passage.split()[::-1])), (5, "clean text"), (5, "clean text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, version string")
    items = spark.createDataFrame([("i", passage), ("none", None)], "item_id string, text string")
    kept = without_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if passage not in (r.text or ""))
    assert without_passages(docs, items.limit(0)).count() == len(texts) and without_passages(docs.limit(0), items).count() == 0


def overlap(spark, folder, docs, passage):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(9, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return jobs.benchmark_overlap(spark, str(folder))


def test_overlap_gives_every_row_its_own_result(spark, tmp_path):
    """Invented passages; ids and whole rows repeat, ids and texts are missing."""
    passage = " ".join(f"word{i}" for i in range(10))
    docs = [(1, passage), (1, passage), (1, "other " + passage), (1, "other"), (None, passage), (None, passage), (None, None), (2, None), (3, "")]
    found = overlap(spark, tmp_path, docs, passage).collect()
    expected = [(i, len((t or "").split()), 10 * (passage in (t or "")), int(passage in (t or ""))) for i, t in docs]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.n_near)) for r in found)


def test_near_passages_are_found_anywhere_in_a_text(spark):
    """Invented words; up to two others stand between the rare ones, or three, which is too many."""
    text = lambda before, between: " ".join(["x"] * before + ["alpha"] + ["y"] * between + ["beta"])
    docs = spark.createDataFrame([(10 * before + n, text(before, n)) for before in range(40) for n in range(4)], "doc_id long, text string")
    items = spark.createDataFrame([(9, "alpha beta")], "item_id long, text string")
    assert {r.doc_id for r in proximity_matches(docs, items, 2).collect()} == {10 * before + n for before in range(40) for n in range(3)}


def shuffled(node):
    """Columns that each shuffle of a physical plan moves."""
    if node.nodeName().startswith("AdaptiveSparkPlan"):
        node = node.executedPlan()
    columns, below = node.output(), node.children()
    own = [{columns.apply(i).name() for i in range(columns.size())}] if node.nodeName() == "Exchange" else []
    return own + [found for i in range(below.size()) for found in shuffled(below.apply(i))]


def test_counting_words_moves_no_text(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(10))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = overlap(spark, tmp_path, [(1, passage), (2, "clean text")], passage)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    counted = [columns for columns in shuffled(plan) if "n_words" in columns]
    assert counted and not any(columns & {"text", "words"} for columns in counted)
