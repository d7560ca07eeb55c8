"""Session-level helpers: the shared work folder and the schema names."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Sub-folders of the work folder that jobs write to.
MODELS = "models"
METRICS = "metrics"
OUTPUT = "output"


def work_dir(spark: SparkSession) -> str:
    """Folder shared by driver and executors for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    the master is local does this pick a folder under the system temporary
    directory and register it as the checkpoint folder, as tests do.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset: set it to a folder that every executor can reach"
            )
        base = os.path.join(tempfile.gettempdir(), "riskloom-work")
        os.makedirs(base, exist_ok=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that Spark uses for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the work folder, unique to this call."""
    return "/".join([work_dir(spark), *parts, uuid.uuid4().hex])
