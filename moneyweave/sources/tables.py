"""Reading the landed message logs and the lookup tables.

A folder holds one parquet table per name: ``wallet_log``, ``user_log`` and
``session_log`` (one row per landed message, payload still JSON text), plus
``session_directory`` (the session service's table) and ``currency_codes``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPICS = ("wallet", "user", "session")
LOG_TABLE = {"wallet": "wallet_log", "user": "user_log", "session": "session_log"}
LOG_COLUMNS = ["kafka_partition", "kafka_offset", "arrived_at", "msg_key", "payload"]
DELIVERY_KEY = ["kafka_partition", "kafka_offset"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder. Applies the settings the jobs rely on (UTC session time
    zone for day boundaries, adaptive execution) to the session first."""
    from moneyweave.session import apply_required_conf

    apply_required_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, topic: str, with_key: bool = False) -> DataFrame:
    """All landed rows of one topic's log, with a ``topic`` column; copies kept.

    The producer's message key is left out unless asked for: the payload carries
    the user id, and leaving the column out keeps it out of the scan.
    """
    df = read_table(spark, folder, LOG_TABLE[topic])
    cols = [c for c in LOG_COLUMNS if with_key or c != "msg_key"]
    return df.select(F.lit(topic).alias("topic"), *[F.col(c) for c in cols]).withColumn(
        "arrived_at", F.col("arrived_at").cast("timestamp")
    )


def distinct_deliveries(log: DataFrame) -> DataFrame:
    """One row per delivery (partition, offset).

    Rows equal in partition and offset are verbatim re-landed copies, so any one
    stands for all. The aggregation is partial on the map side, and the keys are
    near-unique, so no key gets hot.
    """
    keys = ["topic", *DELIVERY_KEY] if "topic" in log.columns else DELIVERY_KEY
    return log.dropDuplicates(keys)


def without_copies(log: DataFrame, path: str) -> DataFrame:
    """One row per delivery, like ``distinct_deliveries``, for jobs that read a whole log.

    Only deliveries that stand in the log more than once are gathered with their payload. Their keys
    are written to ``path`` first, so that Spark knows how few they are and can broadcast them.
    """
    from moneyweave.session import write_table

    keys = log.groupBy(*DELIVERY_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in DELIVERY_KEY])
    write_table(keys, path)
    copied = log.sparkSession.read.schema(keys.schema).parquet(path)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DELIVERY_KEY])
    single = log.join(copied, same, "left_anti")
    if log.rdd.getNumPartitions() < log.sparkSession.sparkContext.defaultParallelism:
        single = single.repartition(*DELIVERY_KEY)  # a few files alone would leave the decoding to as few tasks
    return single.unionByName(log.join(copied, same, "left_semi").dropDuplicates(DELIVERY_KEY))


def read_deliveries(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return distinct_deliveries(read_log(spark, folder, topic))


def read_all_logs(spark: SparkSession, folder: str, topics=TOPICS) -> DataFrame:
    """The logs of several topics as one frame of distinct deliveries."""
    frames = [read_log(spark, folder, t) for t in topics]
    return distinct_deliveries(reduce(DataFrame.unionByName, frames))


def read_session_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_directory").select(
        "session_id", "client_country_code", F.col("created_at").cast("timestamp").alias("created_at")
    )


def read_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "currency_codes")
