"""Where jobs keep the tables they write.

Jobs that publish tables (flags, staging, fact, history, reports) write them
under a warehouse folder. Callers may pass one; otherwise it is derived from the
session's ``spark.checkpoint.dir``, the shared folder the cluster names for
lineage-cutting writes. No machine-local default is ever invented here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder, the same in every session; raises when the cluster names none.

    A session's own checkpoint folder is a new one each time, so it only serves
    sessions that set it without the configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a warehouse folder explicitly")
    return path.rstrip("/")


def default_warehouse(spark: SparkSession, source_root: str, job: str) -> str:
    """A stable folder for ``job`` over the tables at ``source_root``.

    Stable, so that reruns replace or extend the same tables; keyed by the
    source folder, so that jobs over different inputs never share tables.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/caseflow-warehouse/{tag}/{job}"
