"""Shared working folders for checkpoints and staged outputs.

Jobs cut lineage and stage their outputs under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage visible to every
executor.  Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

#: Folders staged by this process and not yet deleted, and the DataFrame that reads each.
_made: set[str] = set()
_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/holdfast-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    The copy lives on shared storage, so it survives executor loss, and the
    lineage is cut.  Unlike an RDD checkpoint, the plan runs once: the write
    is the only job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    _made.add(path)
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _folder_of[staged] = path
    return staged


def _delete(path: str) -> None:
    jvm = SparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


def release(*staged: DataFrame) -> None:
    """Delete the folders behind DataFrames that ``materialize`` returned; nothing may read them afterwards."""
    for df in staged:
        path = _folder_of.pop(df, None)
        if path in _made:
            _made.discard(path)
            _delete(path)


@atexit.register
def _release_all() -> None:
    if SparkContext._jvm is None:
        return
    while _made:
        try:
            _delete(_made.pop())
        except Exception:  # the JVM may already be gone; what it left is under the checkpoint folder
            return
