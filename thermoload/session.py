"""Session-level helpers: where jobs may write their own files.

Jobs that store tables, exports or streaming checkpoints need a folder every
executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same folder is used to cut long lineages with
``DataFrame.checkpoint()``.  Only a session without that setting (a local
session, as in tests) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder of the session, creating a local one only if none is set."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="thermoload-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later uses read the saved rows, so work before this point runs once, and
    a lost executor costs a file read rather than the lineage behind it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
