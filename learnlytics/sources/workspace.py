"""Where jobs put checkpoints, written tables, stream state and models.

Jobs that cut lineage, keep streaming progress or save a model need a folder
that every executor and the driver can reach and that outlives any one
executor. The cluster names that folder in ``spark.checkpoint.dir``; this
module reads it from the session and hands out fresh sub-folders under it.

Only a local-mode session with no such setting gets a private temporary folder
(as in tests or a laptop run). A cluster session without the setting is an
error: a machine-local folder would vanish with the machine that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, also set up as its checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; a cluster job needs a shared "
            "folder for checkpoints, stream state and written tables"
        )
    local = tempfile.mkdtemp(prefix="learnlytics-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there by all that follows."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
