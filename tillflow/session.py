"""Where jobs keep their state: a folder under the cluster's checkpoint directory."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the setting is absent and Spark runs in local mode (one machine, so a local folder is
    shared by every task), a new folder is made and set as the checkpoint directory. On a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tillflow-runs", f"{label}-{uuid.uuid4().hex[:12]}")
