"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming state or write intermediate tables put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor (HDFS, S3, a shared mount), so it is
read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a scoring session wants; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lexiweight", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    raises when neither is set, since a machine-local default would break on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "before running jobs that write intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared work folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage: later stages read the written table instead of
    recomputing ``df``, and a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
