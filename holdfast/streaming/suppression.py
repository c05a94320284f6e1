"""Holdout suppression for audience rows that arrive as a stream.

Audience uploads land as Parquet files in a folder.  A streaming query reads
them, anti-joins each micro-batch against the control members (a static
DataFrame derived from the ledger) and appends the surviving rows to an
output table.  The checkpoint records which files were processed and the
file sink commits each batch atomically, so a stop and restart neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import control_members
from ..sources.tables import table_path
from ..sources.workspace import materialize

AUDIENCE_SCHEMA = "campaign_id bigint, subs_id bigint, ctn string, channel string, added_at timestamp"


def control_member_ids(ledger: DataFrame) -> DataFrame:
    """Control member ids, staged once so micro-batches scan one id column, not the ledger."""
    return materialize(control_members(ledger).select("subs_id"), "control-members")


def _is_file(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def suppressed_stream(spark: SparkSession, audience_dir: str, ledger: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming audience rows minus control members; NULL ids stay."""
    reader = spark.readStream.schema(AUDIENCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, audience_dir):  # a stream reads folders: pick the one file out of its own
        folder, _, name = audience_dir.rpartition("/")
        reader, audience_dir = reader.option("pathGlobFilter", name).option("recursiveFileLookup", "true"), folder
    audience = reader.parquet(audience_dir)
    members = control_member_ids(ledger)
    cols = ("campaign_id", "subs_id", "ctn", "channel", "added_at")
    with_id = audience.where(F.col("subs_id").isNotNull()).join(members, "subs_id", "left_anti").select(*cols)
    return with_id.unionByName(audience.where(F.col("subs_id").isNull()).select(*cols))


def start_suppression(
    spark: SparkSession,
    audience_dir: str,
    ledger: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the append-only suppression query; ``available_now`` drains what is there and stops."""
    stream = suppressed_stream(spark, audience_dir, ledger, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows committed so far (only committed batches are visible)."""
    return spark.read.schema(AUDIENCE_SCHEMA).parquet(output_dir)


def drain(spark: SparkSession, audience_dir: str, ledger: DataFrame, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every audience file present now, then return the whole output table."""
    query = start_suppression(spark, audience_dir, ledger, output_dir, checkpoint_dir, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_output(spark, output_dir)


def suppress_holdout_stream(spark, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the audience table, a file or a folder of part files, through suppression into an output table and return that.

    The ledger is read once as a static table.
    """
    from ..plans.common import ledger_table
    from ..sources import workspace

    root = out_dir or workspace.new_work_dir(spark, "suppression-stream")
    return drain(spark, table_path(tables_dir, "campaign_audience"), ledger_table(spark, tables_dir), f"{root}/output", f"{root}/checkpoint")
