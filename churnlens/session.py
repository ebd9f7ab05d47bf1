"""Spark session set-up and the shared storage locations a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every churnlens job relies on: UTC wall clock, adaptive execution for runtime
# re-planning (partition coalescing and skew-join splitting) and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Let the JIT compile large generated methods (wide projections exceed its 8 KB default).
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def build_session(app_name: str = "churnlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    ``spark.checkpoint.dir`` names it.  When a local session leaves it unset, the warehouse folder
    (``spark.sql.warehouse.dir``) stands in.  On a cluster that folder may exist on one machine
    only, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        root = root.rstrip("/") + "/_churnlens"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable shared folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables and exports."""
    return _shared_root(spark) + "/tables"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    Each run writes a new snapshot instead of deleting an earlier one, so a rerun never
    removes data it did not write and readers of an older snapshot are never disturbed.
    """
    root = (base or output_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"

