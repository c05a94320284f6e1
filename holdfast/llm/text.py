"""Column expressions and readers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import read_table

#: Words are runs of anything but ASCII white space (space, tab to carriage return).
WHITE_SPACE = r"[\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The named columns of the documents table."""
    return read_table(spark, tables_dir, "documents").select(*columns)
