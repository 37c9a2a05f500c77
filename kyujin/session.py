"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "kyujin", conf: dict | None = None) -> SparkSession:
    """A session with UTC time, AQE (with skew-join splitting) and Arrow transfer on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, whose Python steps import it."""
    package = Path(__file__).parent
    if package.is_dir():  # else it was itself shipped as an archive
        archive = Path(tempfile.mkdtemp(prefix="kyujin-")) / "kyujin-package"
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Jobs write their tables, logs and stream checkpoints under it. It must be set by the
    deployment (or by a test harness); no machine-local fallback is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/kyujin-work/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext.checkpoint() at the shared root when it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/kyujin-lineage")
