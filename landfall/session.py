"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library; anything already set on
# the cluster (spark-defaults, spark-submit --conf) wins over these.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with every distinct key; this store keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "landfall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and run output.

    It is the cluster's ``spark.checkpoint.dir``; a job that needs scratch
    space never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that keep state")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{work_root(spark)}/landfall/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df, job: str = "intermediate"):
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and continue from that table.

    Used where a small intermediate result feeds several later jobs: the plan
    that follows starts at the written table, so a lost executor never re-runs
    the scan that produced it, and the input is computed only once (an RDD
    checkpoint would compute it a second time to save it).
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
