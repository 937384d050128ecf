"""Shared storage and size-checked broadcasts.

Jobs that write tables or cut lineage use the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so that written state survives the loss of
an executor. The folder is read from the session; it is never invented here.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (release calendars and their derivatives) are broadcast
# only when a bounded count proves them at most this many rows.
BROADCAST_ROW_LIMIT = 200_000

STATE_SETTING = "spark.impactlens.state.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/impactlens/{job}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its progress over the tables at ``root``.

    It lasts from run to run where the session setting ``STATE_SETTING`` names a
    shared folder; otherwise each run starts anew.
    """
    state = spark.conf.get(STATE_SETTING, None)
    if not state:
        return run_folder(spark, job)
    return f"{state.rstrip('/')}/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows.

    The count reads at most ``limit + 1`` rows. Beyond the limit the frame is
    returned as is and Spark plans a shuffle join (adaptive execution may
    still turn it into a broadcast from runtime statistics).
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    return df.checkpoint(eager=True)
