"""Session settings the jobs rely on, and shared scratch space for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Quote instants are UTC throughout; adaptive execution re-plans joins and splits skewed
# partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes (UTC session, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's current checkpoint folder). Only when
    neither is set, as in a local test session, a fresh local folder is taken and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ratelake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ratelake-{name}-{uuid.uuid4().hex[:12]}"


def s3_options(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    ssl: bool = True,
) -> dict[str, str]:
    """Spark settings for an S3-compatible object store reached through ``s3a://`` paths.

    Pass them to ``SparkSession.builder.config(map=...)``; every reader and writer of the
    package then takes ``s3a://bucket/...`` paths. Keys left as None fall back to the
    connector's own credential chain.
    """
    options = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None:
        options["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        options["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return options
