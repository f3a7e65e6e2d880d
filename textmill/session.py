"""Session settings and a shared work area for intermediate tables.

Intermediate results that must survive the loss of an executor, or that are
read by more than one job, are written as Parquet under the cluster's
checkpoint folder (``spark.checkpoint.dir``), a location every executor can
reach.  A session without one gets a private folder if it runs on a single
machine; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with skew handling, UTC."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str | None = None, app_name: str = "textmill", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    folder; only when neither is set, and the session is local, does it create
    and register a private one.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="textmill-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work area for one run of ``label``."""
    return f"{work_root(spark)}/textmill/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the work area and return a frame reading it.

    This cuts the lineage: later jobs read the written rows instead of
    recomputing them, and a lost executor costs a re-read, not a recompute.
    It also freezes nondeterministic columns such as partition ids.
    """
    spark = df.sparkSession
    location = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(location)
    return spark.read.parquet(location)
