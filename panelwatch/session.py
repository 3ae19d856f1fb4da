"""Spark settings the jobs are designed for.

The panels are built with shuffles on entity keys; adaptive execution
coalesces the small post-aggregation partitions and splits skewed ones at run
time, so ``spark.sql.shuffle.partitions`` can be sized for the largest input.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "panelwatch", **conf: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; keyword settings override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def output_dir(spark: SparkSession) -> str:
    """Where jobs store results by default: ``panelwatch`` in the shared checkpoint folder.

    Each session keeps its checkpoints in a folder of its own below the shared
    one. Results lie beside those, so a later session finds and replaces them.
    """
    return f"{shared_dir(spark).rpartition('/')[0]}/panelwatch"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and model under it, so lost executors never take
    written results with them. Only a local-mode session without the setting
    gets a fresh temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder explicitly")
        path = tempfile.mkdtemp(prefix="panelwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")
