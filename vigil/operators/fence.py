"""A plan barrier for filters on computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into the projections below.

    A filter on a decoded, parsed or checked column would otherwise be
    rewritten in terms of the full decode-parse-check expressions, evaluated
    again for every use and pushed down to the scan, ahead of any spread of
    the input. A one-element ``inline`` is a generator, which filters on its
    output cannot pass; the rows and columns are unchanged.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
