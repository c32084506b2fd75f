"""Operating system and browser names from a user-agent string.

First match wins. iOS devices are tested before ``Mac OS X`` because iPhone and
iPad user agents also contain "like Mac OS X".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (substring, name) pairs in the order they are tried.
OS_RULES = [("iPhone", "iOS"), ("iPad", "iOS"), ("Windows", "Windows"),
            ("Mac OS X", "macOS"), ("Android", "Android"), ("Linux", "Linux")]
BROWSER_RULES = [("Edg/", "Edge"), ("Chrome/", "Chrome"), ("Firefox/", "Firefox"),
                 ("Safari/", "Safari")]
UNKNOWN = "unknown"


def _first_match(ua: Column, rules: list[tuple[str, str]]) -> Column:
    expr = None
    for needle, name in rules:
        cond = ua.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN)), F.lit(UNKNOWN))


def os_name(ua: Column) -> Column:
    return _first_match(ua, OS_RULES)


def browser_name(ua: Column) -> Column:
    return _first_match(ua, BROWSER_RULES)
