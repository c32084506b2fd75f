"""Training documents that contain passages of a benchmark.

The corpus is indexed by word: each posting says that a word stands at a
position of a document. A test passage is looked up from its rarest words.
Their posting lists, shifted by each word's place in the passage, are
intersected, and what remains is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

WINDOW = 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # there, lower() changes A-Z alone
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def item_words(items: DataFrame) -> DataFrame:
    """(item, terms) of test items that have words; a repeated row counts once."""
    return (items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("terms"))
            .where(F.size("terms") > 0).distinct().withColumn("copy", F.xxhash64("terms")))


def _key() -> Column:
    """A document's id, or a hash of its text if it has none.

    Texts may share a key: what is found by key is compared with each text.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _version() -> Column:
    """Tells the texts of one key apart."""
    return F.xxhash64("text")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct positional postings (term, doc, position) of the given distinct ``terms``, positions from 0."""
    placed = docs.select(_key().alias("doc"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    return placed.join(terms.select("term"), "term", "left_semi").select("term", "doc", "position").distinct()


def anchors(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """(item, copy, begin, first, second, gap, place): the two rarest words of each window.

    ``place`` is the rarest word's position in the item and ``gap`` the
    distance from there to the second. Windows that share both are one row.
    """
    terms = items.select(F.explode("terms").alias("term")).distinct()
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term", "left_semi")
              .groupBy("term").agg(F.count("*").alias("n")))
    placed = items.select("item", "copy", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    placed = placed.join(terms.join(counts, "term", "left"), "term").withColumn("n", F.coalesce("n", F.lit(0)))
    # A word lies in the windows that begin up to window - 1 places before it.
    begins = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1),
                        F.greatest(F.lit(0), F.least(F.col("place"), F.col("length") - window)))
    rank = Window.partitionBy("item", "copy", "begin").orderBy("n", "place")
    ranked = placed.withColumn("begin", F.explode(begins)).withColumn("rank", F.row_number().over(rank))
    pick = lambda k, c: F.max(F.when(F.col("rank") == k, F.col(c)))
    rare = ranked.where("rank <= 2").groupBy("item", "copy", "begin").agg(
        F.min("n").alias("n"), pick(1, "term").alias("first"), pick(2, "term").alias("second"),
        pick(1, "place").alias("place"), (pick(2, "place") - pick(1, "place")).alias("gap"))
    return rare.where("n > 0").select("item", "copy", "first", "second", "place", "gap").distinct()


def rare_pairs(index: DataFrame, wanted: DataFrame, slack: int) -> DataFrame:
    """``wanted`` with each doc, ``position`` and ``at`` where both rare words stand.

    With ``slack``, the second word may stand up to that many words off, which
    finds passages with words put in or left out.
    """
    held = index.withColumnRenamed("term", "first").join(wanted, "first")
    single = held.where("second IS NULL").withColumn("at", F.col("position"))
    expected = F.col("position") + F.col("gap")
    # The two words meet by stretch of the document: one or two rows for each place, not one for each distance.
    stretch = lambda place: F.floor(place / (1 + 8 * slack))
    nearby = (held.where("second IS NOT NULL")
              .withColumn("stretch", F.explode(F.sequence(stretch(expected - slack), stretch(expected + slack)))))
    other = index.select(F.col("term").alias("_term"), F.col("doc").alias("_doc"), F.col("position").alias("at"))
    met = nearby.join(other, (F.col("second") == F.col("_term")) & (F.col("doc") == F.col("_doc"))
                      & (F.col("stretch") == stretch(F.col("at"))) & (F.abs(F.col("at") - expected) <= slack))
    return met.drop("_term", "_doc", "stretch").unionByName(single)


def proximity_matches(docs: DataFrame, items: DataFrame, slack: int, window: int = WINDOW) -> DataFrame:
    """(doc_id, item) where the two rarest words of some window stand within ``slack`` of their distance."""
    return phrase_matches(docs, items, window, slack).select("doc_id", F.explode("near").alias("item")).distinct()


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int | None = None) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` consecutive words of an item.

    Returns, for every row, ``doc_id``, ``words``, ``n_words``, ``hits``
    (0-based positions of hit words, rising) and ``items`` (ids, as strings, of
    the items found, sorted). An item of fewer words is one passage; an item or
    document without words has none. Each row is judged by its own text, also
    where ids repeat or are missing. With ``slack``, ``near`` has the items of
    which the two rarest words of some window stand within ``slack`` of their
    distance.

    ``n_words`` is counted where the texts are read, so a caller that leaves out
    ``words`` spares moving every text to its matches.
    """
    found = _matched(docs, items, window, slack).distinct()
    rows = docs.select("doc_id", "text", _key().alias("doc"), _version().alias("version"), F.size(words(F.col("text"))).alias("n_words"))
    listed = {"hits": "array<int>", "items": "array<string>"} | ({} if slack is None else {"near": "array<string>"})
    return rows.join(found, ["doc", "version"], "left").select(
        "doc_id", words(F.col("text")).alias("words"), "n_words",
        *[F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in listed.items()])


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of an item.

    What is found is taken out by key.
    """
    hit = stored(_matched(docs, items, window).where(F.size("hits") > 0).select("doc", "version").distinct(), "hits")
    return docs.join(hit, (_key() == hit["doc"]) & (_version() == hit["version"]), "left_anti")


def _matched(docs: DataFrame, items: DataFrame, window: int, slack: int | None = None) -> DataFrame:
    """(doc, version, hits, items) and, with ``slack``, near, of the documents that can hold a passage.

    Only texts that hold the rarest words of a passage at their distance are
    compared in full.
    """
    known = stored(item_words(items), "items")
    wanted = stored(anchors(known, docs, window), "anchors")
    terms = wanted.select(F.explode(F.array("first", "second")).alias("term")).dropna().distinct()
    index = stored(build_index(docs, terms), "postings")
    pairs = stored(rare_pairs(index, wanted, slack or 0), "pairs")
    # The stored table's size is known, so Spark moves it, and not the texts, while it is small.
    candidates = stored(pairs.select(F.col("doc").alias("_candidate")).distinct(), "candidates")
    starts = (pairs.where("second IS NULL OR at = position + gap")
              .select("doc", "item", "copy", (F.col("position") - F.col("place")).alias("start")).distinct())
    places = starts.join(known, ["item", "copy"])
    found = places.groupBy("doc").agg(F.collect_list(F.struct("item", "start", "terms")).alias("places"))
    # Words are listed before the join: after it, Spark may split the text anew for each comparison.
    rows = (docs.join(candidates, _key() == F.col("_candidate"), "left_semi")
            .select(_key().alias("doc"), _version().alias("version"), words(F.col("text")).alias("words")).join(found, "doc", "left"))
    near = []
    if slack is not None:
        met = pairs.groupBy("doc").agg(F.collect_set(F.struct("item", "first", "position", "second", "at")).alias("pairs"))
        rows = rows.join(met, "doc", "left")
        stands = lambda p: (F.get("words", p["position"]) == p["first"]) & (p["second"].isNull() | (F.get("words", p["at"]) == p["second"]))
        near = [F.coalesce(F.array_sort(F.array_distinct(F.transform(F.filter("pairs", stands), lambda p: p["item"]))),
                           F.array().cast("array<string>")).alias("near")]

    def runs(place: Column) -> Column:
        """Positions in the document where a passage of the item begins."""
        least = F.least(F.lit(window), F.size(place["terms"]))
        first = F.greatest(F.lit(0), -place["start"])
        last = F.least(F.size(place["terms"]), F.size("words") - place["start"]) - least
        begins = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            F.filter(begins, lambda i: F.slice(place["terms"], i + 1, least) == F.slice("words", place["start"] + i + 1, least)),
            lambda i: F.struct((place["start"] + i).alias("from"), (place["start"] + i + least - 1).alias("to"), place["item"].alias("item")))

    matched = rows.withColumn("runs", F.flatten(F.transform("places", runs)))
    hits = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["from"], r["to"])))))
    return matched.select("doc", "version", F.coalesce(hits, F.array().cast("array<int>")).alias("hits"),
                          F.coalesce(F.array_sort(F.array_distinct("runs.item")), F.array().cast("array<string>")).alias("items"), *near)
