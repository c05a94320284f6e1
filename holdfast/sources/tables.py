"""Source tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst pushes the jobs' filters and column choices into
the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType, StructType

SUBSCRIBER_MONTH = "subscriber_month"
SUBS_STATE = "subs_state"
SUBS_PACKS = "subs_packs"
MSISDN_OPERATOR = "msisdn_operator"
HOLDOUT_LEDGER = "holdout_ledger"
CAMPAIGN_AUDIENCE = "campaign_audience"
COLUMN_POLICY = "column_policy"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy reader of one source table."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with the same schema when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def add_new_rows(rows: DataFrame, path: str, keys: Sequence[str], partition_by: str) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet, and return the whole table.

    What the table holds is never changed.  A run that stopped half way is completed by
    the next one, which adds just what is missing.
    """
    held = read_if_present(rows.sparkSession, path, rows.schema).select(*keys)
    new = rows.join(held, list(keys), "left_anti").select(*rows.columns)
    new.repartition(partition_by, *keys).write.mode("append").partitionBy(partition_by).parquet(path)
    return read_if_present(rows.sparkSession, path, rows.schema).select(*rows.columns)


def require_columns(df: DataFrame, required: Mapping[str, type | tuple[type, ...]], what: str = "input") -> None:
    """Fail early, naming every problem, when columns are absent or of an unusable type.

    ``required`` maps a column name to the DataType class (or classes) it may have.
    """
    types: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, allowed in required.items():
        if name not in types:
            problems.append(f"missing column {name!r}")
        elif not isinstance(types[name], allowed):
            problems.append(f"column {name!r} has type {types[name].simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


NUMERIC = (NumericType,)
TEXT = (StringType,)


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns, so NaN never passes a ``> 0`` test."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else list(fields)
    changes = {
        c: F.when(F.isnan(F.col(c)), F.lit(None).cast(fields[c])).otherwise(F.col(c))
        for c in cols
        if c in fields and isinstance(fields[c], (DoubleType, FloatType))
    }
    return df.withColumns(changes) if changes else df
