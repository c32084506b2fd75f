import corpus_pipeline

DOCS = "doc_id long, text string, words string"


def test_copies_are_found_by_row(spark):
    """Invented texts whose ids repeat or are missing."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "green", "blue"))
    rows = [(7, one, "a"), (7, two, "b"), (7, two, "b"), (3, one, "c"), (None, one, "d"), (None, three, "e"), (None, three, "e"),
            (5, "", "f"), (5, "", "f"), (6, "", "g"), (None, None, "h"), (None, None, "i")]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert kept.columns == ["doc_id", "text", "words"]
    assert sorted(r.words for r in kept.collect()) == ["b", "c", "e", "f", "g", "h", "i"]


def test_benchmark_passages_are_found_by_row(spark, tmp_path):
    """Invented texts, of which one repeats an id and one has none."""
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "some " + passage, "a"), (1, "another text", "b"), (None, passage, "c"), (None, "free", "d"), (None, None, "e")]
    kept = corpus_pipeline.unseen_documents(spark, spark.createDataFrame(rows, DOCS).repartition(3), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "words"] and sorted(r.words for r in kept.collect()) == ["b", "d", "e"]
