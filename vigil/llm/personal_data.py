"""Personal data in texts: fixed formats first, then identifiers known by their context.

Addresses and numbers of fixed formats are found by patterns and checks. These
seeds teach which words stand before personal data: in a graph of such words
and the values that follow them, confidence spreads from seeds to contexts and
on to other values for a few rounds. Values of no fixed format that follow a
context of high confidence are personal data as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.operators.fence import fence

#: Kinds in the order in which they are listed where two begin at one place. Possessive
#: quantifiers (++) never hand characters back, and a try starts only where a run of its
#: characters or the last match (\G) ends, so long runs cost no more than short ones.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # A whole run of digits with single spaces or hyphens between, of 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FOUND = "context"
#: A value without a fixed format: a run of non-blank characters with four digits or more.
_VALUE = r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){4})\S++"
#: Characters before a value in which its context, the last two words, is looked for.
_REACH = 80
#: A context counts if its confidence reaches this after so many rounds.
CONFIDENCE, ROUNDS = 0.8, 3

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """Start, end and text of every match, leftmost first, without overlaps."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).cast(_SPANS).alias("spans"))

    # The last gap has no match after it.
    found = F.filter(F.aggregate(parts, begin, step)["spans"], lambda s: s["value"].isNotNull())
    return F.when(possible, found).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.char_length(digits))
    worth = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i) - F.when(worth(i) > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)
    if kind == "card":
        return _luhn(value)
    return F.char_length(_digits(value)).between(10, 15) if kind == "phone" else F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _named(kind: str) -> Column:
    """Spans of one kind in the form of the result, which sorts by start and then by kind."""
    rank = list(PATTERNS).index(kind)
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                s["end"].alias("end")))


def _contexts(text: Column, spans: Column, seed: Column | bool) -> Column:
    """Each span with the two words before it, in lower case and with digits made alike."""
    def context(s: Column) -> Column:
        start = F.greatest(s["start"] - _REACH, F.lit(0))
        before = F.substring(text, start + 1, s["start"] - start)
        return F.lower(F.regexp_replace(F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1), "[0-9]", "0"))
    return F.transform(spans, lambda s: F.struct(context(s).alias("context"), s["value"].alias("value"),
                                                 s["start"].alias("start"), s["end"].alias("end"), F.lit(seed).alias("seed")))


def trusted_contexts(places: DataFrame) -> DataFrame:
    """Contexts of high confidence from (context, value, seed) rows.

    A context is trusted as far as its different values are; a value that is
    no seed, as far as the best of its contexts. Contexts without seeds join in
    once they share a value with a context that is trusted at all. Frequent
    pairs are merged before anything is compared.
    """
    edges = stored(places.where("context != ''").groupBy("context", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")),
                   "context-values")
    sizes = edges.groupBy("context").agg(F.count("*").alias("size"), F.count_if("seed").alias("seeds"))
    reached = sizes.where("seeds > 0").select("context", (F.col("seeds") / (F.col("size") + 1)).alias("confidence"))
    for _ in range(ROUNDS - 1):
        values = edges.join(reached, "context").groupBy("value").agg(F.max("confidence").alias("trust"))
        gained = edges.where("NOT seed").join(values, "value").groupBy("context").agg(F.sum("trust").alias("gained"))
        trust = F.col("seeds") + F.coalesce("gained", F.lit(0.0))
        reached = (sizes.join(gained, "context", "left").where(trust > 0)
                   .select("context", (trust / (F.col("size") + 1)).alias("confidence")))
    return reached.where(F.col("confidence") >= CONFIDENCE).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, version, base, spans) of every row: sorted arrays of (start, rank, kind, end).

    Offsets count code points, ends are exclusive. ``base`` holds the fixed
    formats; ``spans`` adds values found by context, of kind "context", where
    they overlap no base span. A null text has none; repeated rows are judged
    alike; an empty table gives no rows. ``version`` is a hash of the text, for
    telling rows with the same id apart.
    """
    texts = fence(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    text, numeric = F.col("text"), F.col("text").rlike("[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")) & numeric}
    found = texts.select("doc_id", F.xxhash64("text").alias("version"), "text", _matches(text, _VALUE, numeric).alias("values"), *(
        _matches(text, pattern, possible.get(kind, numeric)).alias(kind) for kind, pattern in PATTERNS.items()))
    found = fence(found).select("doc_id", "version", "text", "values", *(_checked(kind).alias(kind) for kind in PATTERNS))
    found = fence(found).withColumn("base", F.array_sort(F.concat(*(_named(kind) for kind in PATTERNS))))
    free = F.filter("values", lambda v: ~F.exists("base", lambda b: (b["start"] < v["end"]) & (v["start"] < b["end"])))
    places = F.concat(_contexts(text, F.concat(*PATTERNS), True), _contexts(text, free, False))
    rows = stored(fence(found).select("doc_id", "version", "base", places.alias("places"))
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")

    single = rows.select("row", F.explode("places").alias("place")).select("row", "place.*")
    more = (single.where("NOT seed").join(trusted_contexts(single), "context").groupBy("row").agg(F.collect_list(F.struct(
        "start", F.lit(len(PATTERNS)).alias("rank"), F.lit(FOUND).alias("kind"), "end")).alias("more")))
    return rows.join(more, "row", "left").select(
        "doc_id", "version", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.array_sort(F.concat("base", F.col("more")))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        mark = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.concat(done["out"], F.when(s["start"] >= done["at"], mark).otherwise("")).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced; other columns stay."""
    found = find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_version"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version")), "left")
    clean = F.when(F.col("_id").isNull() & F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    return joined.withColumn("text", clean).select(*docs.columns)
