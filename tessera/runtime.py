"""Session-level helpers: shared scratch folders and lineage cuts.

Jobs that iterate (PageRank) or write intermediate tables (model folders, stream sinks,
snapshots) need a folder that every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; this module only reads the setting and never invents a local one.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark would find it, for code on the
    executors that opens files itself."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()
    return "file:///" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a DataFrame whose plan starts at the stored result.

    Uses a reliable checkpoint when the session has a checkpoint folder, so the result survives
    the loss of an executor.  Without one the rows are persisted to memory and disk; the plan
    then keeps its lineage and lost blocks are recomputed from it.
    """
    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if has_checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(shared_dir(spark))
        # the checkpoint writes from the cached blocks instead of computing the plan again
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    kept.count()
    return kept
