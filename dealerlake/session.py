"""Spark session settings and the shared work folder used for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution (runtime join choice,
# partition coalescing and skew splitting), wall-clock timestamps without zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "dealerlake", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (the Spark UI stays off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write under it, so the folder must be
    visible to every executor (HDFS, S3, a shared mount).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session has no cluster to share with: a private folder will do.
        path = tempfile.mkdtemp(prefix="dealerlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return os.path.join(shared_dir(spark), "dealerlake", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()
# A worker holds a batch several times over (as Arrow data, strings and results), so batches of
# long texts stay well below Spark's own limit of 64 MB.
BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Steps that run Python on executors reference functions of this package; the package is
    zipped once per application and added with ``addPyFile`` so workers can import it wherever
    they run. Batches sent to the workers are kept small, unless the session sets their size.
    """
    for key, value in BATCH_BYTES.items():
        if key not in spark.conf.getAll:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="dealerlake-pkg-"), "dealerlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("dealerlake",
                                                os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
