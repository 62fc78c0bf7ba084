"""Where jobs put the tables they write.

Jobs write stage outputs and results under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them back and a lost executor
never takes a finished stage with it. Each run writes into a fresh sub-folder, so runs
never overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/plantgrid/{job}/{uuid.uuid4().hex}"
