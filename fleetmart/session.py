"""Session set-up and the shared working folder of a run."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less time arithmetic in UTC, adaptive
# execution for skewed joins and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "fleetmart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    try:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return posixpath.dirname(str(current.get()))
    except Exception:
        pass
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    root = checkpoint_root(spark)
    if root is None:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for tables that jobs publish.

    ``fleetmart.workspace`` overrides the location; otherwise it is
    ``<spark.checkpoint.dir>/fleetmart``.
    """
    base = spark.conf.get("fleetmart.workspace", None)
    if not base:
        root = checkpoint_root(spark)
        if root is None:
            raise RuntimeError("set spark.checkpoint.dir (or fleetmart.workspace) to a shared folder")
        base = posixpath.join(root, "fleetmart")
    return posixpath.join(base, *parts) if parts else base


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, unique across runs."""
    return workspace(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
