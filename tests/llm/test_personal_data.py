import re

from pyspark.sql import functions as F

from vigil.llm.personal_data import PATTERNS, find_personal_data, redact

SCHEMA = "doc_id long, text string, spans string, base string"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = {  # the plain forms of the formats, with their checks
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def expected(text):
    spans = [(m.start(), rank, kind, m.end()) for rank, kind in enumerate(PATTERNS)
             for m in re.finditer(PLAIN[kind][0], text or "") if PLAIN[kind][1](m.group())]
    return sorted(spans)


# All addresses and numbers here are made up for the test.
TEXTS = [None, "", "a@b.c", "x a.b+c@d-e.fg.h, a@b a@b..c é😀 q@r.st", "1.2.3.4.5.6.7.8 256.1.1.1 999999999999999999999.1.1.1 01.2.3.004",
         "4111 1111 1111 1111", "4111-1111-1111-1112 4111111111111111", "😀 12345678901234567890123 4111  1111 1111 1111 1111",
         "call +1 (555) 555-0100 or +49.30.555.0100. +12 3", "a@b.c_d@e.f g@h.i@j.k", "7" * 5000 + " a@" + "b." * 2000 + "c",
         "1-2-3-4-5-6-7-8-9-0-1-2-3-4 00000000000000", "+1 555 555 0100 4111 1111 1111 1111", "..@x.y %@-.-"]


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    """Made-up contact lines: one context mostly precedes phone numbers, the other order numbers."""
    rows = [(i, f"text {i}. reach me: +1 555 555 {1000 + i}") for i in range(40)]
    rows += [(50, "now reach me: 0555-771-20"), (51, "order number: 0555-771-21")] + [(60 + i, f"order number: 77{i}12345") for i in range(20)]
    rows += [(90, "order number: +1 555 555 0199")]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    extra = {r.doc_id: r.spans for r in find_personal_data(docs).collect() if len(r.spans) > len(r.base)}
    assert {i: [tuple(s) for s in v] for i, v in extra.items()} == {50: [(14, 4, "context", 25)]}


def test_confidence_reaches_contexts_without_seeds(spark):
    """Made-up contact lines: the second context precedes no phone number, only identifiers that the first one precedes too."""
    rows = [f"text. reach me: +1 555 555 {1000 + i}" for i in range(100)]
    rows += [f"text. {context}: 0555-{i}" for context in ("reach me", "my line") for i in range(100, 120)]
    rows += [f"text. my line: 0777-{i}" for i in range(3)] + [f"text. order number: 0888-{i}" for i in range(30)]
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(rows)], SCHEMA)
    extra = {r.doc_id for r in find_personal_data(docs).collect() if len(r.spans) > len(r.base)}
    assert extra == set(range(100, 143))


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é a@b.c, 1.2.3.4!", "", ""), (2, "none", "", "")], SCHEMA)
    found = find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in found.collect()} == {1: "é [EMAIL], [IP]!", 2: "none"}
    assert find_personal_data(docs.limit(0)).count() == 0
