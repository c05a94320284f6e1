"""The assignment ledger: a Parquet dataset partitioned by ``assignment_dt``.

One month is one partition folder, so a month can be replaced without
touching the others, and readers that filter on ``assignment_dt`` prune to
the months they need.  An absent ledger reads as empty.  Folders whose names
start with an underscore (batches being written, months that were replaced) are
not part of it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEDGER_SCHEMA = StructType(
    [
        StructField("subs_id", LongType()),
        StructField("first_seen_dt", DateType()),
        StructField("assignment_dt", DateType()),
        StructField("experiment_group", StringType()),
        StructField("is_control", IntegerType()),
        StructField("split_hash", DecimalType(20, 0)),
        StructField("control_pct", DoubleType()),
        StructField("salt", StringType()),
        StructField("assignment_version", LongType()),
        StructField("created_at", TimestampType()),
    ]
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
PARTITION_COLUMN = "assignment_dt"


def conform(df: DataFrame) -> DataFrame:
    """Ledger columns in their canonical order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The typed ledger at ``path``; empty, with the same schema, when nothing is there yet."""
    try:
        df = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_ledger(spark)
        raise
    return conform(df)


def import_ledger(df: DataFrame, path: str) -> None:
    """Write ledger rows (for example an export of an existing ledger) as a partitioned ledger."""
    conform(df).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)


def month_path(path: str, month: dt.date) -> str:
    return f"{path.rstrip('/')}/{PARTITION_COLUMN}={month.isoformat()}"


def replace_month(spark: SparkSession, path: str, month: dt.date, batch: DataFrame) -> int:
    """Make the ledger's ``month`` exactly ``batch``; other months are untouched.

    Returns the number of rows the month held before.  The batch is written in
    full beside the ledger's months first and then takes the month's place, so a
    write that fails leaves the old month as it was.  The rows it replaces stay in
    a folder ``_replaced-<month>-<id>``.  An empty batch clears the month.  Call
    ``finish_switches`` first where an earlier run may have been interrupted.
    """
    removed = read_ledger(spark, path).where(F.col(PARTITION_COLUMN) == F.lit(month)).count()
    rows = conform(batch).drop(PARTITION_COLUMN)
    root, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    incoming = f"{root}/_incoming-{month.isoformat()}-{run}"
    rows.sortWithinPartitions("subs_id").write.mode("errorifexists").parquet(incoming)
    _switch(spark, incoming, month_path(path, month), f"{root}/_replaced-{month.isoformat()}-{run}")
    return removed


def finish_switches(spark: SparkSession, path: str) -> list[str]:
    """Complete replacements of months that were interrupted after the old month was set aside.

    Such a month is missing from the ledger, while its new rows lie complete beside it.
    Returns the names of the month folders put in place.  Must not run while another
    run writes to the same ledger.
    """
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path
    root = folder(path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names, finished = {f.getPath().getName() for f in fs.listStatus(root)}, []
    for name in sorted(n for n in names if n.startswith("_replaced-")):
        run = name.removeprefix("_replaced-")
        month, incoming = f"{PARTITION_COLUMN}={run.rpartition('-')[0]}", f"_incoming-{run}"
        if month not in names and incoming in names:
            if not fs.rename(folder(root, incoming), folder(root, month)):
                raise OSError(f"could not put {incoming} in the place of {month}")
            finished.append(month)
    return finished


def _switch(spark: SparkSession, incoming: str, live: str, replaced: str) -> None:
    """Put the folder ``incoming`` in the place of ``live``, which moves to ``replaced``."""
    sc = spark.sparkContext
    new, current, old = (sc._jvm.org.apache.hadoop.fs.Path(p) for p in (incoming, live, replaced))
    fs = current.getFileSystem(sc._jsc.hadoopConfiguration())
    had_rows = fs.exists(current)
    if had_rows and not fs.rename(current, old):
        raise OSError(f"could not set aside {live}; the new rows are in {incoming}")
    if not fs.rename(new, current):
        if had_rows:
            fs.rename(old, current)
        raise OSError(f"could not put {incoming} in the place of {live}")
