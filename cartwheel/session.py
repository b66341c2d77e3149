"""Session settings and the shared work folder.

Jobs that must write intermediate tables (per-batch STAGING states, stored
marts, stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors and
survives the loss of any of them. A job never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew handling splits hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
        # A single-machine session has no shared storage to name: its own
        # scratch folder is the checkpoint folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
