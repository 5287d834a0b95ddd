"""Which session start serves each money row, and the sessions' lifetimes.

The start in force for money at time ``t`` is the latest start with
``started_at <= t`` while ``t <= started_at + ttl`` (equality still matches);
otherwise the earliest start after ``t``, however much later. Among starts at the
same instant the later arrival counts. The session's user is never compared, and
a close event does not end a session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.operators.lookup import delivery_key
from moneyweave.operators.ordered import Fill, ordered_fill, time_bucket

DEFAULT_TTL_SECONDS = 86_400


def _arrival():
    return F.struct("arrived_at", "kafka_partition", "kafka_offset")


def starts_by_instant(starts: DataFrame) -> DataFrame:
    """One start per (session_id, started_at): the latest arrival among starts at that instant.

    ``first_arrived_at`` is the earliest arrival of a delivery of that same start
    (same instant and country); re-sent copies of a start are retries of it.
    """
    per_country = starts.groupBy("session_id", "started_at", "client_country_code").agg(
        F.max(_arrival()).alias("_last"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max_by("user_id", _arrival()).alias("user_id"),
    )
    pick = F.struct("client_country_code", "user_id", "first_arrived_at")
    return per_country.groupBy("session_id", "started_at").agg(F.max_by(pick, F.col("_last")).alias("_s")).select(
        "session_id", "started_at", "_s.client_country_code", "_s.user_id", "_s.first_arrived_at"
    )


def resolve_sessions(
    money: DataFrame,
    starts: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds the start in force to each money row that has a session id.

    Output columns added: ``session_started_at``, ``client_country_code``,
    ``start_first_arrived_at``, ``outcome`` ('no_session', 'matched',
    'starts_later' or 'pending') and ``pending_reason`` ('unknown', 'expired').
    Money and starts are merged per session id in event-time order; the previous
    and next starts are found with a bucketed fill, so a busy session is spread
    over many tasks and no money-start pairs are formed.
    """
    money_cols = money.columns
    # Rows without a session id get a key of their own that no start can carry, so
    # they pass through the same scan instead of gathering under one null key.
    no_id = F.col("user_session_id").isNull()
    own_key = delivery_key(money.schema["user_session_id"].dataType)

    per_instant = starts_by_instant(starts)
    start_struct = F.struct(
        F.col("started_at").alias("started_at"),
        F.col("client_country_code").alias("country"),
        F.col("first_arrived_at").alias("first_arrived_at"),
    )
    row_struct = F.struct(*[F.col(c) for c in money_cols])
    row_type = money.select(row_struct.alias("r")).schema["r"].dataType
    start_rows = per_instant.select(
        F.col("session_id").alias("_sid"),
        F.col("started_at").alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast("int").alias("_p"),
        F.lit(None).cast("bigint").alias("_o"),
        start_struct.alias("_start"),
        F.lit(None).cast(row_type).alias("_row"),
    )
    money_rows = money.select(
        F.when(no_id, own_key).otherwise(F.col("user_session_id")).alias("_sid"),
        F.col("processed_at").alias("_t"),
        F.lit(1).alias("_side"),
        F.col("kafka_partition").alias("_p"),
        F.col("kafka_offset").alias("_o"),
        F.lit(None).cast(per_instant.select(start_struct.alias("s")).schema["s"].dataType).alias("_start"),
        row_struct.alias("_row"),
    )
    merged = ordered_fill(
        start_rows.unionByName(money_rows),
        keys=["_sid"],
        order=["_t", "_side", "_p", "_o"],
        bucket=time_bucket(F.col("_t"), bucket_seconds),
        fills=[Fill("_prev", "_start", "last"), Fill("_next", "_start", "first")],
    ).where(F.col("_side") == 1)

    ttl = F.make_dt_interval(secs=F.lit(ttl_seconds))
    has_id = F.col("_row.user_session_id").isNotNull()
    live = has_id & F.col("_prev").isNotNull() & (F.col("_t") <= F.col("_prev.started_at") + ttl)
    chosen = F.when(live, F.col("_prev")).when(has_id, F.col("_next"))
    outcome = (
        F.when(~has_id, F.lit("no_session"))
        .when(live, F.lit("matched"))
        .when(F.col("_next").isNotNull(), F.lit("starts_later"))
        .otherwise(F.lit("pending"))
    )
    reason = F.when(outcome == "pending", F.when(F.col("_prev").isNull(), F.lit("unknown")).otherwise(F.lit("expired")))
    return merged.select(
        "_row.*",
        chosen.getField("started_at").alias("session_started_at"),
        chosen.getField("country").alias("client_country_code"),
        chosen.getField("first_arrived_at").alias("start_first_arrived_at"),
        outcome.alias("outcome"),
        reason.alias("pending_reason"),
    )


def session_join(money: DataFrame, starts: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Money rows that a start serves (or that have no session id), with its country and outcome."""
    resolved = resolve_sessions(money, starts, ttl_seconds)
    return resolved.where(F.col("outcome") != "pending").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at",
        "session_started_at", "client_country_code", "outcome",
    )


def session_pending(money: DataFrame, starts: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Current money with a session id that no start serves, with the reason."""
    current = money.where(~F.col("is_old_money_event") & F.col("user_session_id").isNotNull())
    resolved = resolve_sessions(current, starts, ttl_seconds)
    return resolved.where(F.col("outcome") == "pending").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at",
        F.col("pending_reason").alias("reason"),
    )


def session_release(money: DataFrame, starts: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Money that waited for a session starting after it, released when that start arrives.

    ``released_at`` is the later of the money's arrival and the first arrival of the start.
    """
    resolved = resolve_sessions(money, starts, ttl_seconds)
    return resolved.where(F.col("outcome") == "starts_later").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at",
        "session_started_at", "client_country_code",
        F.greatest("arrived_at", "start_first_arrived_at").alias("released_at"),
    )


def live_sessions(starts: DataFrame, as_of: dt.datetime, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Sessions alive at ``as_of``: their latest start at or before it has not expired.

    A session expires exactly ``ttl`` after that start.
    """
    at = F.lit(as_of).cast("timestamp")
    ttl = F.make_dt_interval(secs=F.lit(ttl_seconds))
    latest = (
        starts.where(F.col("started_at") <= at)
        .groupBy("session_id")
        .agg(F.max_by(F.struct("user_id", "started_at", "client_country_code"),
                      F.struct("started_at", "arrived_at", "kafka_partition", "kafka_offset")).alias("_s"))
        .select("session_id", "_s.*")
    )
    return latest.where(F.col("started_at") + ttl > at).select(
        "session_id", "user_id", "started_at", "client_country_code",
        (F.col("started_at") + ttl).alias("expires_at"),
    )


def resent_session_starts(starts: DataFrame) -> DataFrame:
    """Sessions announced with more than one distinct (started_at, country)."""
    pairs = starts.select("session_id", "started_at", "client_country_code").distinct()
    return (
        pairs.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.array_sort(F.collect_set("client_country_code")).alias("countries"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .where(F.col("starts") >= 2)
    )
