"""Salted, stable 64-bit hashes of unit ids.

The hash text is ``<id>|<salt>``.  ``blake2b`` (8-byte digest, big-endian) is
computed in an Arrow-batched pandas UDF because Spark has no BLAKE2b; ``md5``
takes the first 16 hex digits of Spark's native md5 and never leaves the JVM.
Both give 16 lower-case hex digits, which sort like the unsigned number, so
ranks are taken on the hex text and the decimal(20,0) value is derived once.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

MISSING = "MISSING"


def blake2b_hex_text(text: str) -> str:
    """BLAKE2b with an 8-byte digest of the UTF-8 text, as 16 hex digits."""
    return hashlib.blake2b(text.encode("utf-8"), digest_size=8).hexdigest()


def _blake2b_series(texts: pd.Series) -> pd.Series:
    return texts.map(blake2b_hex_text)


# The hash is a pure function, but it is declared non-deterministic so that
# Catalyst keeps it where the job applies it (after the new-unit filter)
# instead of pushing it down to the scan and hashing every row.
_blake2b_hex = pandas_udf(_blake2b_series, StringType()).asNondeterministic()


def id_text(id_col: Column | str) -> Column:
    """Plain decimal text of an id, ``MISSING`` for NULL."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def hash_hex(id_col: Column | str, salt: str, algorithm: str = "blake2b") -> Column:
    """16 lower-case hex digits of the salted hash of the id."""
    text = F.concat(id_text(id_col), F.lit("|" + salt))
    if algorithm == "blake2b":
        return _blake2b_hex(text)
    if algorithm == "md5":
        return F.substring(F.md5(text), 1, 16)
    raise ValueError(f"unknown hash algorithm {algorithm!r}")


def hex_to_decimal(hex_col: Column | str) -> Column:
    """Unsigned 64-bit hex text to decimal(20,0); a long cast would overflow."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(c, 16, 10).cast("decimal(20,0)")


def decimal_to_hex(dec_col: Column | str) -> Column:
    """decimal(20,0) hash back to 16 zero-padded hex digits, for ordering stored hashes."""
    c = F.col(dec_col) if isinstance(dec_col, str) else dec_col
    return F.lpad(F.lower(F.conv(c.cast("string"), 10, 16)), 16, "0")
