"""Dropping repeated deliveries of the same money event.

The key is the user plus the event id (both lower case): the same id under two
users is two events. Producer retries may differ in formatting or even values;
the first arrival wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.operators.ordered import Fill, ordered_fill, time_bucket
from moneyweave.session import write_table

DEDUP_KEY = ["user_id", "id"]
ARRIVAL_ORDER = ["arrived_at", "kafka_partition", "kafka_offset"]
DEFAULT_TTL_SECONDS = 60


def dedup_exact(rows: DataFrame, key: list[str] = DEDUP_KEY) -> DataFrame:
    """One row per key: the delivery with the smallest (arrived_at, partition, offset).

    An aggregate with map-side partial results, so a key with many copies is
    reduced before the shuffle instead of landing whole in one task.
    """
    others = [c for c in rows.columns if c not in key]
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_first")
    return rows.groupBy(*key).agg(first).select(*key, "_first.*").select(*rows.columns)


def dedup_sliding_ttl(
    rows: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    key: list[str] = DEDUP_KEY,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Deliveries that pass a dedup whose memory of a key lasts ``ttl_seconds`` after each sighting.

    A delivery passes if it is the first of its key or arrives at least the TTL
    after the previous delivery of that key, whether that one passed or not.
    Verbatim copies (gap 0) never pass.
    """
    return flag_sliding_ttl(rows, ttl_seconds, key, bucket_seconds).where("_passes").drop("_passes")


def drop_repeats(rows: DataFrame, path: str, ttl_seconds: int = DEFAULT_TTL_SECONDS, key: list[str] = DEDUP_KEY) -> DataFrame:
    """The deliveries that ``dedup_sliding_ttl`` keeps, when most keys are delivered once.

    A key's only delivery always passes, so just the others are put in order. The hashes of their keys
    are written to ``path`` first, so that Spark knows how few they are and can broadcast them. A key
    that shares its hash with another is put in order too, which changes nothing.
    """
    event = F.xxhash64(*key)
    write_table(rows.groupBy(event.alias("_event")).count().where("count > 1").select("_event"), path)
    repeated = rows.sparkSession.read.schema("_event bigint").parquet(path)
    once = rows.join(repeated, event == F.col("_event"), "left_anti")
    again = rows.join(repeated, event == F.col("_event"), "left_semi")
    return once.unionByName(dedup_sliding_ttl(again, ttl_seconds, key))


def flag_sliding_ttl(
    rows: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    key: list[str] = DEDUP_KEY,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """All rows, with ``_passes`` telling whether the sliding-TTL dedup keeps them."""
    filled = ordered_fill(
        rows.withColumn("_arrival", F.col("arrived_at")),
        keys=key,
        order=ARRIVAL_ORDER,
        bucket=time_bucket(F.col("arrived_at"), bucket_seconds),
        fills=[Fill("_previous_arrival", "_arrival", "last_before")],
    )
    gap_ok = F.col("arrived_at") >= F.col("_previous_arrival") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    return filled.withColumn("_passes", F.col("_previous_arrival").isNull() | gap_ok).drop(
        "_arrival", "_previous_arrival"
    )
