"""Spark session helpers.

Jobs never create sessions themselves; they take one as an argument. This module
only offers a builder with the settings the jobs assume (UTC session time zone,
adaptive execution, Arrow transfer) for command-line use and for tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on. The session time zone must be UTC because
#: message timestamps are epoch milliseconds in UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    # Checkpoint files go once nothing refers to their rows any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own outputs, inside the shared checkpoint folder.

    Jobs that write tables, topics or models and are not given a destination use
    this. It needs ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
    to name a folder every executor can reach.
    """
    import os
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("no output folder given and no spark.checkpoint.dir set")
        # In local mode every task runs on this machine, so a local folder is shared.
        import tempfile
        return tempfile.mkdtemp(prefix=f"pitwall-{name}-")
    return os.path.join(base, "pitwall-work", f"{name}-{uuid.uuid4().hex[:12]}")


def local_checkpoint_dir(spark: SparkSession) -> str | None:
    """In local mode, name a scratch checkpoint folder when the session has none.

    Every task of a local session runs on this machine, so a local folder is
    shared by all of them. Cluster sessions are left alone and return None.
    """
    if checkpoint_dir(spark):
        return checkpoint_dir(spark)
    if not spark.sparkContext.master.startswith("local"):
        return None
    import tempfile

    folder = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
