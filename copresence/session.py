"""Session settings and the shared working folder.

The library never creates its own session on a cluster; ``get_session`` is a
convenience for local runs and the command line.  Settings that matter for the
plans (adaptive execution, skew-join splitting) are turned on here and are the
recommended cluster settings too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Largest row count of a derived side (distinct watchlist, exposed stations)
#: that is broadcast to every task instead of being shuffled against the log.
BROADCAST_MAX_ROWS_CONF = "copresence.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000

#: Most bytes of text in such a side; identifiers have no promised length.
BROADCAST_MAX_BYTES_CONF = "copresence.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20

#: Folder for what must outlast a run and must not be shared, such as the key of pseudonyms.
PRIVATE_FOLDER_CONF = "copresence.privateFolder"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "copresence", master: str | None = None) -> SparkSession:
    """Return the active session, or build one with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def broadcast_max_rows(spark: SparkSession) -> int:
    """The row bound below which a derived side is broadcast."""
    value = spark.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_max_bytes(spark: SparkSession) -> int:
    """The bound on a side's text below which it is broadcast."""
    value = spark.conf.get(BROADCAST_MAX_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def private_folder(spark: SparkSession) -> str:
    """The folder set for private, lasting files, or one beside the session's stored tables."""
    stored = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return spark.conf.get(PRIVATE_FOLDER_CONF, None) or f"{stored}/copresence-private"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's intermediate files.

    It lies under the cluster's checkpoint folder.  Without one, a local
    session gets a fresh temporary folder; a cluster session must name a
    shared folder, since executors cannot see one machine's disk.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="copresence-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"
