"""A current-profile table maintained by merging batches of profile changes.

The table is keyed by user and split into hash buckets of the user id; a batch
rewrites only the buckets its users fall in. Per attribute the value with the
newer event time wins, so a change that arrives late never replaces a newer one,
and merging the same batch twice leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.operators.profiles import current_profiles, merge_winners, profile_winners
from moneyweave.plans.delivery import _exists, remove_staged
from moneyweave.plans.inputs import patches as read_patches
from moneyweave.session import new_run_dir

PROFILE_COLUMNS = ["user_id", "birth_year", "birth_year_at", "resident_country_code", "resident_country_at"]
DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def merge_profile_batch(spark: SparkSession, table: str, patches: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upserts one batch of patches into the profile table at ``table``."""
    updates = profile_winners(patches).withColumn("bucket", _bucket(buckets))
    staged = f"{table}__staged_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    if _exists(spark, table):
        current = spark.read.parquet(table)
        touched = updates.select("bucket").distinct()
        affected = current.join(touched, "bucket", "left_semi").drop("bucket")
        merged = merge_winners(affected, updates.drop("bucket")).withColumn("bucket", _bucket(buckets))
    else:
        merged = updates
    merged.write.mode("overwrite").partitionBy("bucket").parquet(staged)
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.read.parquet(staged).write.mode("overwrite").partitionBy("bucket").parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)
    remove_staged(spark, staged)


def merge_profile_updates(spark: SparkSession, folder: str, cuts: list[dt.datetime] | None = None) -> DataFrame:
    """Splits the profile changes by arrival at the cuts (default: each midnight UTC), merges the
    batches in arrival order into a profile table, and returns the table after the last batch."""
    from moneyweave.streaming.runner import midnight_cuts

    patches = read_patches(spark, folder)
    cuts = cuts if cuts is not None else midnight_cuts(spark, patches)
    table = f"{new_run_dir(spark, 'profiles')}/profiles"
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        batch = patches
        if lo is not None:
            batch = batch.where(F.col("arrived_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            batch = batch.where(F.col("arrived_at") < F.lit(hi).cast("timestamp"))
        merge_profile_batch(spark, table, batch)
    return current_profiles(spark.read.parquet(table)).select(*PROFILE_COLUMNS)
