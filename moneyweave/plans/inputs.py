"""Decoded inputs of the jobs, read from a folder of landed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.functions.payload import decode, decoded_valid
from moneyweave.operators.selection import (
    profile_patches,
    select_money_events,
    select_profile_changes,
    select_session_starts,
)
from moneyweave.sources.tables import read_deliveries


def classified(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Every distinct delivery of a topic, decoded, with ``error`` (null when valid)."""
    return decode(read_deliveries(spark, folder, topic), topic)


def valid_events(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return decoded_valid(read_deliveries(spark, folder, topic), topic)


def money_events(spark: SparkSession, folder: str) -> DataFrame:
    return select_money_events(valid_events(spark, folder, "wallet"))


def patches(spark: SparkSession, folder: str) -> DataFrame:
    return profile_patches(select_profile_changes(valid_events(spark, folder, "user")))


def session_starts(spark: SparkSession, folder: str) -> DataFrame:
    return select_session_starts(valid_events(spark, folder, "session"))


def event_times(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """(arrived_at, processed_at) of a topic's valid messages, any type."""
    return valid_events(spark, folder, topic).select("arrived_at", "processed_at")


def as_money_key(df: DataFrame) -> DataFrame:
    return df.withColumn("kafka_partition", F.col("kafka_partition").cast("int")).withColumn(
        "kafka_offset", F.col("kafka_offset").cast("bigint")
    )
