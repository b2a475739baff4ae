"""Spark session settings and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local-mode session without the setting gets a
temporary folder of its own.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RUN_FOLDER = "claimlens.runFolder"

# Settings every job relies on: UTC calendar dates, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast of sides measured small), and the
# Arrow path for the few pandas functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on the executors' disks: de-duplication remembers every row key.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    app_name: str = "claimlens",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A single-machine session for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (all tasks
    on this machine), a fresh temporary folder is set as the checkpoint
    folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        import tempfile

        root = tempfile.mkdtemp(prefix="claimlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach before running jobs that store intermediate tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the work root for one run of one job."""
    folder = spark.conf.get(RUN_FOLDER, None) or f"{work_root(spark)}/claimlens"
    return f"{folder}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def dropping_intermediate_tables(spark: SparkSession) -> Iterator[str]:
    """Within this block jobs store their intermediate tables in a new folder, which is removed at its end.

    Results are read from these tables, so write or collect them inside the block.
    """
    folder = f"{work_root(spark)}/claimlens/run-{uuid.uuid4().hex}"
    spark.conf.set(RUN_FOLDER, folder)
    try:
        yield folder
    finally:
        spark.conf.unset(RUN_FOLDER)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work root and read it back.

    This cuts the lineage like ``checkpoint()``, but computes ``df`` in a
    single job and stores it columnar; a lost executor re-reads the stored
    files instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
