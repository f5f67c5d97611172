"""Session settings and the shared folders that jobs write to.

Jobs that cut lineage or keep streaming progress need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and only picks a folder of its own when
the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "spark.waybill.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "waybill") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions. On a cluster, raise ``shuffle_partitions`` so that
    one partition holds roughly 128-256 MB of shuffled data.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the session names one. Without it, a
    local-mode session gets a fresh folder of its own; a cluster session is
    refused, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a folder on shared storage for checkpoints")
        configured = tempfile.mkdtemp(prefix="waybill-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of ``job``.

    The root is ``spark.waybill.outputDir`` when set, else a folder beside the
    checkpoints, which lies on shared storage.
    """
    root = spark.conf.get(OUTPUT_KEY, None)
    if not root:
        root = os.path.join(_strip_scheme_if_local(checkpoint_dir(spark)), "outputs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def _strip_scheme_if_local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs so each round starts from stored data, not from a
    plan that grows with every round; a lost executor then recomputes at most
    one round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions_for(spark: SparkSession, rows: int, rows_each: int) -> int:
    """How many partitions hold ``rows`` rows with at most about ``rows_each`` in each; at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_each))


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a range-partitioned step should use: the session's shuffle
    partition setting, and at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)
