"""Where jobs keep intermediate and published files.

Jobs never invent a machine-local folder on a cluster: they work under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session (``local[...]`` master) without that setting gets a fresh temporary
folder, set as its checkpoint folder, so tests and laptop runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        # Sessions without a local SparkContext (Spark Connect) only expose the conf.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="pitchside-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder named ``name`` under the shared root; a new unique one if ``fresh``."""
    root = checkpoint_root(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/pitchside/{name}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    This cuts the lineage: later stages survive lost executors without
    repeating earlier work, and Spark knows the size of the table when it plans.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
