"""Session helpers: a sensible default session and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from; callers keep full control of the session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "civicframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and streaming checkpoints below it, so that
    they survive the loss of an executor.  The setting is read from the
    session.  Where none is set, a session on one machine gets a folder of its
    own; on a cluster that is an error, since executors share no local folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="civicframe-")
    if not root:
        raise ValueError(
            "no checkpoint folder configured: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir() with a folder all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and continue from the files.

    A lost executor then costs one step, later reads are column-pruned, and the
    planner knows the table's real size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there.

    Iterative jobs call this between rounds so that a lost executor costs one
    round, not the whole chain.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
