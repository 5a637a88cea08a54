"""Session helpers: a configured SparkSession and the shared folder that jobs write under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clocks, adaptive execution, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Into how many tasks Spark deals the folders that it lists.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "corpus_refinery", **conf: str) -> SparkSession:
    """Return a session with the defaults above; keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    share_folder_listing(session)
    return session


def share_folder_listing(spark: SparkSession) -> None:
    """Let each task that lists a table's files list many folders, unless the session says otherwise.

    Spark starts one task for each folder, up to 10,000. Bronze has a folder for each shard, and
    starting a task takes far longer than listing one.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir, which lake runs write under.

    The setting is read from the session. Only a local-mode session without it gets a fresh
    temporary folder; on a cluster the setting is required, since a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="corpus-refinery-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run; never reused, never cleared."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_session_settings(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which the lake's text timestamps are read, and share out file listing.

    Partition overwrite behaviour is chosen per write, so no other session setting changes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    share_folder_listing(spark)
