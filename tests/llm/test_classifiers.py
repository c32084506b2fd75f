"""Both classifiers on made-up texts, judged on texts that they did not learn from."""

import random

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import jobs, quality, toxicity
from vigil.llm.training import labelled_sample

DOCS = "doc_id long, text string, lang string, score string"


def texts(n, spoil, seed):
    """Invented prose of which every third text is spoilt."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 120))]
        rows.append((i, " ".join(spoil(words, rng) if i % 3 == 0 else words) + ".", "en", "clash"))
    return rows


def scored(spark, rows, train, score, good):
    docs = spark.createDataFrame(rows + [(9000, None, None, ""), (9001, "", None, ""), (9002, "long " * 300_000, "en", "")], DOCS).repartition(3)
    labels = spark.createDataFrame([(i, int((i % 3 != 0) == good)) for i, *_ in rows if i % 2] + [(None, 1), (4, None), (1, int(good))],
                                   "doc_id long, label int")
    model = train(labelled_sample(docs, labels, "label"))
    result = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert len(result) == len(rows) + 3 and all(0 <= s <= 1 for s in result.values()) and result[9000] == result[9001]
    assert score(docs.limit(0), model).count() == 0
    return docs, model, result


def test_toxicity_finds_slurs_in_unseen_texts(spark):
    def insult(words, rng):
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["blargh", "Snorfling", "snorfler"]))
        return words

    rows = texts(600, insult, 1)
    docs, model, result = scored(spark, rows, toxicity.train_on, toxicity.score_texts, good=False)
    right = np.mean([(result[i] >= 0.3) == (i % 3 == 0) for i, *_ in rows if i % 2 == 0])
    assert right > 0.95
    judged = toxicity.score_texts(docs.where("doc_id < 9000"), model).withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    limits = toxicity.calibrate(judged)
    flagged = toxicity.flag(judged, limits)
    assert set(limits) == {"en"} and flagged.where("toxic = (label = 1)").count() > 0.95 * len(rows)


def test_toxic_documents_are_flagged_by_language(spark, sf01):
    docs = jobs.read(spark, sf01, "documents").select("doc_id", "lang")
    ranges = jobs.toxicity_scores(spark, sf01).join(docs, "doc_id").groupBy("lang").agg(
        F.min(F.when(F.col("toxic"), F.col("score"))).alias("least"), F.max(F.when(~F.col("toxic"), F.col("score"))).alias("most")).collect()
    assert any(r.least for r in ranges) and all(r.least > r.most for r in ranges if r.least and r.most)


def test_quality_ranks_unseen_texts(spark):
    rows = texts(300, lambda words, rng: [w.upper() + "!!" for w in words], 2)
    docs, model, result = scored(spark, rows, quality.train_on, quality.score_texts, good=True)
    assert all((result[i] >= 0.5) == (i % 3 != 0) for i, *_ in rows)
    kept = quality.keep_good(docs.where("doc_id < 9000"), model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, *_ in rows if i % 3}


def test_without_both_labels_all_texts_are_equal(spark):
    docs = spark.createDataFrame([(1, "a", "en", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = quality.train_on(labelled_sample(docs, labels, "label"))
    assert quality.score_texts(docs, model).first().score == 0.5


def test_quality_learns_from_all_labelled_texts(spark):
    # Invented texts; only the last of more than eight thousand show that capitals are poor.
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'some plain words', 'SOME LOUD WORDS') AS text", "int(id % 2 = 0) AS label")
    measured = quality._measured(docs, ["label"])
    assert quality.fit(measured).mean[2] == measured.agg(F.avg(F.col("x")[2])).first()[0]
    worths = spark.createDataFrame([(0, -1.0)] * 3 + [(1, -0.5), (0, 0.25), (0, 0.25), (1, 0.75), (1, 3.0)], "label int, worth double")
    assert quality.quantile_cut(worths) == 0.5
