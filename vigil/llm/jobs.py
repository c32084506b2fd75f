"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over whole tables.

Each job applies one operator of this package with its production settings
and reduces the operator's output to one comparable row per record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (byte_pairs, chat_template, decontamination, manifest, near_duplicates, neighbours, packing,
                       periodic_runs, personal_data, quality, repeats, toxicity, url_rules)
from vigil.llm.storage import stored
from vigil.llm.training import in_fold, labelled_sample


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _predictions(scored: DataFrame, held_out, threshold: float, *more: str) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), *more)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that never saw the held-out quarter.

    ``predicted`` has one threshold for all; ``toxic`` that of the document's
    language, calibrated on the labels outside the held-out quarter.
    """
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 4, 2)
    labels = read(spark, data_dir, "labels").where(~held_out)
    network = toxicity.train_on(labelled_sample(docs, labels, "toxic"))
    scored = stored(toxicity.score_texts(docs, network), "toxicity")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label IN (0, 1)")
    return _predictions(toxicity.flag(scored, toxicity.calibrate(scored.join(known, "doc_id"))), held_out, 0.3, "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a ranking that never saw the held-out third."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    labels = read(spark, data_dir, "labels").where(~held_out)
    ranking = quality.train_on_labels(docs, labels, "quality")
    return _predictions(quality.score_texts(docs, ranking), held_out, 0.5)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that repeat are cut.

    ``shared`` marks every document that has a passage of over 50 words in common
    with another, and some that have one of 27 to 50.
    """
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"), 400)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      "shared")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words, and which one stays."""
    groups = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


#: Host and path rules for crawled pages.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge(read(spark, data_dir, "pages").select("page_id", "url"), rules)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark, and of which items.

    ``n_near`` also counts items with up to two words put in or left out between a passage's rarest words.
    """
    found = decontamination.phrase_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), slack=2)
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def _span_list(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats and the place of every span."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(personal_data.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, keep=11)
    return neighbours.search(index, vectors.where(F.col("vec_id") % 100 == 0), 10)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back from the formatted text."""
    return chat_template.digest(chat_template.format_turns(conversations))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs every text has, the longest one, and what is left of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def checked_manifest(docs: DataFrame, received: str) -> DataFrame:
    """The manifest of all documents, and whether each row's ``received`` hash leads to its root."""
    made = manifest.build_manifest(docs, keep=(received,)).withColumn("folded_root", manifest.folded_root(received, "proof"))
    return made.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.sibling_hashes("proof"), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def byte_pair_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests.

    ``ranks_path`` is a file of ranked tokens, by default the one for many
    languages in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = byte_pairs.decode_ids(byte_pairs.encode_texts(read(spark, data_dir, "documents"), ranks_path), ranks_path)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
