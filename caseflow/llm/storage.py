"""Tables written between the stages of a job, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses, below the session's ``spark.checkpoint.dir``.

    The folder outlives the run, since returned DataFrames read it lazily; the
    cluster's retention of checkpoint files removes it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the shared folder and read back, which cuts its lineage."""
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
