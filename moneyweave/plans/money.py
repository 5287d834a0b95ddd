"""Jobs over money events: dedup, lateness, sessions, lookups, profiles and first flags.

Each job takes a folder holding the landed logs and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.operators import dedup, lookup, occurrence, profiles, routing, sessions
from moneyweave.operators.lateness import mark_late
from moneyweave.plans.inputs import event_times, money_events, patches, session_starts, valid_events
from moneyweave.sources.tables import read_session_directory

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2025, 6, 15, tzinfo=UTC)


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each money event (user, id), with no time limit."""
    return dedup.dedup_exact(money_events(spark, folder))


def dedup_sliding_ttl(spark: SparkSession, folder: str, ttl_seconds: int = dedup.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Money deliveries not seen within the last ``ttl_seconds`` of arrival, each sighting renewing it."""
    return dedup.dedup_sliding_ttl(money_events(spark, folder), ttl_seconds)


def late_money(spark: SparkSession, folder: str) -> DataFrame:
    """All money rows with the watermark they arrive at and whether they are late.

    Every valid wallet message feeds the wallet clock and the money among them are
    marked, so the wallet log is decoded once.
    """
    from moneyweave.operators.lateness import DEFAULT_DELAY_SECONDS, watermark_before_arrival
    from moneyweave.operators.selection import MONEY_COLUMNS, MONEY_TYPES

    wallet = valid_events(spark, folder, "wallet")
    marked = watermark_before_arrival(
        wallet, {"session": event_times(spark, folder, "session")}, DEFAULT_DELAY_SECONDS, probe_topic="wallet"
    )
    money = marked.where(F.col("type").isin(*MONEY_TYPES)).select(*MONEY_COLUMNS, "watermark")
    return money.withColumn("is_late", F.coalesce(F.col("processed_at") < F.col("watermark"), F.lit(False)))


def route_late(spark: SparkSession, folder: str) -> DataFrame:
    """Money rows marked late when they arrive behind the 20-second event-time watermark."""
    return late_money(spark, folder).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "arrived_at", "watermark", "is_late"
    )


def route_old(spark: SparkSession, folder: str) -> DataFrame:
    """Money the producer marked as old goes to the lookup; everything else stays current."""
    return routing.route_old(money_events(spark, folder)).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "is_old_money_event", "route"
    )


def session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Money rows with the country of the session start in force, and how it was found."""
    return sessions.session_join(money_events(spark, folder), session_starts(spark, folder))


def session_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Current money whose session no start can serve, with the reason ('unknown' or 'expired').

    The rows are written as a table, from which a later run can release them."""
    from moneyweave.session import new_run_dir

    table = f"{new_run_dir(spark, 'pending-money')}/pending"
    sessions.session_pending(money_events(spark, folder), session_starts(spark, folder)).write.parquet(table)
    return spark.read.parquet(table)


def session_release(spark: SparkSession, folder: str) -> DataFrame:
    """Money that waited for a later-starting session, with when its start released it."""
    return sessions.session_release(money_events(spark, folder), session_starts(spark, folder))


def session_expiry(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   ttl_seconds: int = sessions.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Sessions alive at ``as_of``, each expiring one TTL after its latest start."""
    return sessions.live_sessions(session_starts(spark, folder), as_of, ttl_seconds)


def resent_session_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose start was announced more than once with a different time or country."""
    return sessions.resent_session_starts(session_starts(spark, folder))


def lookup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Money rows the job sends to the lookup: old, or late per the watermark."""
    return late_money(spark, folder).where(F.col("is_old_money_event") | F.col("is_late"))


LOOKUP_COLUMNS = [
    "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at",
    "client_country_code", "found",
]


def session_lookup_table(spark: SparkSession, folder: str, on_missing_key: str = "null") -> DataFrame:
    """Session country of late or old money from the session service's table."""
    directory = read_session_directory(spark, folder)
    return lookup.lookup_from_table(lookup_candidates(spark, folder), directory, on_missing_key).select(*LOOKUP_COLUMNS)


def session_lookup_service(
    spark: SparkSession,
    folder: str,
    client_factory: Callable[[], Callable[[str], str | None]],
    timeout_seconds: float = 1.0,
    max_in_flight: int = 100,
    on_missing_key: str = "null",
) -> DataFrame:
    """Session country of late or old money from a live service, called from the executors."""
    candidates = lookup_candidates(spark, folder).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at"
    )
    return lookup.lookup_from_service(
        candidates, client_factory, timeout_seconds, max_in_flight, on_missing_key
    ).select(*LOOKUP_COLUMNS)


def session_paths_union(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated money resolved either by the session state or by the lookup, in one stream."""
    from moneyweave.plans.enrichment import Decoded, RunOutputs, land, session_stage
    from moneyweave.session import new_run_dir

    decoded = land(spark, folder, RunOutputs(new_run_dir(spark, "session-paths")), ("wallet", "session"))
    stage = session_stage(Decoded(decoded["wallet"], None, decoded["session"]), read_session_directory(spark, folder))
    return stage.where(F.col("route") != "pending").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at",
        F.when(F.col("route") == "lookup", F.lit("lookup")).otherwise(F.lit("state")).alias("route"),
        "client_country_code",
    )


def profile_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each money row with the user's profile just before it, attribute by attribute."""
    return profiles.profile_asof(money_events(spark, folder), patches(spark, folder)).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at",
        "birth_year", "resident_country_code", "has_profile",
    )


def profile_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current profile with the time each attribute was set."""
    return profiles.profile_snapshot(patches(spark, folder))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each user's profile with the range in which it held."""
    return profiles.profile_history(patches(spark, folder))


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each current profile has both birth year and resident country."""
    return profiles.profile_completeness(profiles.profile_snapshot(patches(spark, folder)))


def late_money_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Late money with the profile as it stood at its watermark when it arrived."""
    late = late_money(spark, folder).where("is_late")
    return profiles.profile_at_watermark(late, patches(spark, folder)).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "watermark",
        "birth_year", "resident_country_code", "has_profile",
    )


def first_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Each deduplicated money row, flagged when it is its user's first of its money type."""
    rows = dedup.dedup_exact(money_events(spark, folder))
    return occurrence.flag_first_occurrence(rows).select(
        "user_id", "id", "kafka_partition", "kafka_offset", "money_type", "processed_at", "first_occurrence"
    )


def first_money_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and money type: the first event, its amount and currency, and how many there were."""
    return occurrence.first_money_by_type(dedup.dedup_exact(money_events(spark, folder)))


def event_time_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's deduplicated money numbered in event-time order."""
    return occurrence.event_time_sequence(dedup.dedup_exact(money_events(spark, folder)))


def split_by_predicates(spark: SparkSession, folder: str, predicates: dict[str, Column] | None = None) -> DataFrame:
    """Money rows routed to every named output whose predicate holds."""
    return routing.split_by_predicates(money_events(spark, folder), predicates).select(
        "route", "kafka_partition", "kafka_offset", "id", "user_id"
    )
