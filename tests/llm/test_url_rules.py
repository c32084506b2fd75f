from pyspark.sql import functions as F

from vigil.llm.url_rules import judge

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "shop.net", "/a/b/ca"), (None, "org", "/"), ("block", None, "/")]


def expected(url):
    """Every rule tried in turn on the parts of one URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), len(h), h + p, a) for a, h, p in RULES if a and h and p
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_longest_fitting_rule_decides(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y=/fr/", "https://example.com/en",
            "https://a.b.example.com/en/", "http://notexample.com/en/", "http://x.net/es/1#f", "http://net/es/", "http://shop.net/a/b/cat",
            "http://shop.net/a/b/c/a", "http://shop.net//a/b/ca", "http://É.com/É", "http://a..com/", "http://x.org/", "a://b://com/",
            "http://example.com?q=/en/", "http://example.com//en/", "http://" + "a." * 3000 + "com/" + "b/" * 3000, "http://com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    got = {r[0]: tuple(r[1:]) for r in judge(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "host long, url string").select(F.col("host").alias("id"), "url")
    rules = spark.createDataFrame([], "action string, host string, path string")
    assert [tuple(r) for r in judge(pages, rules, "block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge(pages.limit(0), rules).count() == 0
