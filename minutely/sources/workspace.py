"""Where jobs keep their own tables, checkpoints and stream state.

All of it lives under the shared folder the cluster names in
`spark.checkpoint.dir`, so it survives the loss of any executor or host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The configured spark.checkpoint.dir, else the folder set by SparkContext.setCheckpointDir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job tables")
    return root.rstrip("/")


def job_area(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of `job`; a fresh one unless `run_id` is given."""
    return f"{shared_root(spark)}/minutely/{job}/{run_id or uuid.uuid4().hex}"
