"""Spark session settings and the shared work area for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, runtime re-planning and skew splits.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "moneyweave") -> SparkSession:
    """A session for local runs and tests. On a cluster, pass your own session instead."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_area(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode is a fresh local folder taken (as in tests); the
    Spark context remembers it, so every job of the session shares it.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="moneyweave-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of a job, inside the shared work area; Spark's writers create it."""
    return f"{work_area(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Writes a table as parquet, compressed more tightly than by default: most of its bytes are ids."""
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(path)


def move_table(spark: SparkSession, source: str, target: str, shape: DataFrame) -> None:
    """Gives a folder of files that this run has written its final place; without one, an empty table like ``shape`` is written."""
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(old):
        write_table(spark.createDataFrame([], shape.schema), target)
    elif not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")
