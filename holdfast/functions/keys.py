"""Stratum keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "MISSING"
SEPARATOR = "|"


def strata_key(columns: Sequence[str]) -> Column:
    """Join the columns' text with ``|``; NULL is ``MISSING``; no columns gives ``ALL``.

    Integers render in plain decimal and text is kept exactly as stored.  A value
    that itself contains ``|`` can merge two strata; the key format accepts that.
    """
    columns = list(columns)
    if not columns:
        return F.lit("ALL")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in columns]
    return F.concat_ws(SEPARATOR, *parts)
