"""Working tables in the cluster's shared folder.

A table that several later steps read is written once as Parquet, so a lost
executor costs a re-read and never a recomputation of the Python work before
it. Folders are new for every call; whoever owns ``spark.checkpoint.dir``
clears it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Whether Spark deletes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows that go to Python at once. Texts are long, and a task holds several copies of a batch.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
WHILE_WRITING = {FREE_SHUFFLES: "true", BATCH_ROWS: "1000"}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame that reads it back.

    Nothing needs the shuffle files of ``df`` after that, so Spark frees them at once.
    """
    conf, path = df.sparkSession.conf, new_folder(df.sparkSession, name)
    before = {key: conf.get(key) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
