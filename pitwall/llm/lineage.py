"""Keep intermediate results where every executor can read them again, and off the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import checkpoint_dir, local_checkpoint_dir, work_path


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so lost executors cost no recomputation.

    The folder is the one the session names in ``spark.checkpoint.dir``. A local session without one gets a
    scratch folder; a cluster session without one is an error.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        named = checkpoint_dir(spark)
        if named:
            spark.sparkContext.setCheckpointDir(named)
        elif not local_checkpoint_dir(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """As ``cut``, but as a compressed Parquet table beside the checkpoints, for results of many rows."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Have the next join shuffle ``df`` instead of broadcasting it.

    Spark broadcasts what it estimates at less than 10 MB. A column of ids then still holds a million rows, which
    take many times that on the driver, once for every join. Use this for tables that grow with the corpus.
    """
    return df.hint("merge")
