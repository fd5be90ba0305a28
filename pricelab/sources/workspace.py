"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read what another wrote
and a lost executor never takes a stage's output with it. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one only
    when the session is local and has none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="pricelab-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pricelab/{job}/{uuid.uuid4().hex}"
