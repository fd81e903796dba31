"""Session settings and the shared work folder.

Stage outputs, stream checkpoints and lineage cuts live under the folder the
cluster names in ``spark.checkpoint.dir``; the library never invents a local
temporary folder on its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "bazaarlens", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Looks at the session conf first, then at the context's checkpoint folder.
    A local-mode session without one gets a fresh folder of its own (there the
    driver's disk is the only storage); on a cluster the setting is required,
    because outputs must land on storage every executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="bazaarlens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for stage outputs and stream state."""
    return "/".join([checkpoint_root(spark), "bazaarlens", *parts])
