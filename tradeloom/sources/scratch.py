"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import is_local_mode
from tradeloom.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured scratch directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tradeloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tradeloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning, to reliable storage that survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet, so Spark plans with accurate size statistics.

    The data is written to a new directory that is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "aside")
    df.write.parquet(path)
    Folder(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_temp_table(
    df: DataFrame, name: str, *, all_sessions: bool = False
) -> DataFrame:
    """Checkpoint ``df`` and register it as a temp view, or as ``global_temp.<name>`` if ``all_sessions`` is set."""
    snapshot_df = checkpoint(df)
    if all_sessions:
        snapshot_df.createOrReplaceGlobalTempView(name)
    else:
        snapshot_df.createOrReplaceTempView(name)
    return snapshot_df
