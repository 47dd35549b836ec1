"""Spark session defaults and the shared working folder.

``build_session`` applies the settings the jobs are designed for: adaptive query
execution (runtime coalescing of small shuffle partitions, splitting of skewed
join partitions, join strategy chosen from measured sizes), UTC as the session time
zone (capture times are UTC), and the RocksDB state store so streaming state can
outgrow executor memory.

``work_dir`` hands out a fresh sub-folder of the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) for streaming checkpoints, stream outputs and stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "warbler", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with ``DEFAULT_CONF``, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="warbler-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for one run of ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
