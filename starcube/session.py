"""Session settings and the shared folder that jobs write into.

Everything the library writes (warehouse tables, exports, stream
checkpoints, materialised cubes) goes below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over large star schemas wants: adaptive execution for
# runtime join choice, partition coalescing and skew splitting, UTC so that
# zone-less timestamps format as stored. The map-side group limit that Spark
# adds before a "latest row per key" window is switched off: the versions of
# one visit come from different exports, so a map task rarely holds two of
# them and the extra sort before the shuffle is wasted work.
RECOMMENDED_CONF = {
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starcube",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is then also made the checkpoint folder. A cluster session without it is
    an error, because a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="starcube-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this run, below the shared folder."""
    return f"{shared_dir(spark)}/starcube/{job}-{uuid.uuid4().hex[:12]}"
