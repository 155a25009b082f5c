"""Session helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session's ``spark.checkpoint.dir``.  When the session has none,
    a folder under the session's table warehouse (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_salesmart_shared"
        log.warning("%s is not set; using %s", CHECKPOINT_KEY, value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make SparkContext.checkpoint() write into the configured shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/salesmart/{purpose}/{uuid.uuid4().hex}"


def job_path(spark: SparkSession, purpose: str) -> str:
    """A stable folder under the shared folder, reused by every run of a job."""
    return f"{shared_dir(spark)}/salesmart/{purpose}"
