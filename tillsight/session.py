"""Session helpers: building a session for command-line runs and finding the
shared folder jobs may write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tillsight", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write there.  When the
    setting is unset and Spark runs in local mode, a fresh local folder is
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder is not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return os.path.dirname(sc.getCheckpointDir())
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="tillsight-")
    sc.setCheckpointDir(d)
    return os.path.dirname(sc.getCheckpointDir())


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def materialize(df, single_partition: bool = False):
    """Computes ``df`` once and keeps it in the checkpoint folder (a reliable
    checkpoint, so lost executors do not force a recompute).  Meant for small
    intermediates that several later steps read, or that must be measured
    before deciding how to join them.  ``single_partition`` keeps the result
    in one partition, which lets later steps on it skip shuffles."""
    ensure_checkpoint_dir(df.sparkSession)
    if single_partition:
        # A shuffle of its own: coalesce(1) would run the aggregation itself in one task.
        df = df.repartition(1)
    return df.checkpoint(eager=True)
