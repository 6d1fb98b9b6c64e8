"""Session helpers: a configured SparkSession and the shared scratch folder.

Jobs that materialise intermediate tables (cleansed rows, dimensions) write
them under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage on a cluster. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are read as wall-clock
# values, adaptive execution re-plans joins and coalesces small partitions,
# and skewed join partitions are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "tripmart",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    With ``master=None`` the master comes from ``spark-submit`` or the
    cluster's defaults; so does the number of shuffle partitions unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a private temporary
    folder is created and registered as the checkpoint folder. On a cluster
    the setting is required, because a machine-local folder is not visible to
    other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tripmart-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for "
        "intermediate tables on a cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder of the warehouse, where a job's tables stay until its next run replaces them."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def int_setting(spark: SparkSession, name: str, default: int) -> int:
    """An integer job setting from the session conf ``tripmart.<name>``.

    Used for size limits such as the largest dimension that may be broadcast.
    """
    value = spark.conf.get(f"tripmart.{name}", None)
    return default if value in (None, "") else int(value)
