"""Narrowing decoded events to the shapes the enrichment works on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY_TYPES = ("PaymentEvent", "TransactionEvent")
PROFILE_CHANGE_TYPES = ("ChangeBirthDateEvent", "ChangeAddressEvent")
SESSION_START_TYPE = "UserSessionCreatedEvent"

MONEY_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrived_at", "id", "user_id", "user_session_id", "processed_at",
    "amount", "currency", "closing_balance", "money_type", "is_old_money_event",
]
PROFILE_CHANGE_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrived_at", "type", "id", "user_id", "processed_at",
    "birth_year", "birth_city_place", "address", "resident_country_code", "postal_code",
]
PATCH_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrived_at", "id", "user_id", "processed_at",
    "birth_year", "resident_country_code",
]
SESSION_START_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrived_at", "session_id", "user_id", "started_at", "client_country_code",
]


def select_money_events(wallet: DataFrame) -> DataFrame:
    """Payments and transactions in one money shape; other wallet events are dropped.

    The tag, opening balance and the variant's free-text field are left out.
    """
    return wallet.where(F.col("type").isin(*MONEY_TYPES)).select(*MONEY_COLUMNS)


def select_profile_changes(users: DataFrame) -> DataFrame:
    """Birth-date and address changes with all their fields."""
    return users.where(F.col("type").isin(*PROFILE_CHANGE_TYPES)).select(*PROFILE_CHANGE_COLUMNS)


def profile_patches(changes: DataFrame) -> DataFrame:
    """Each change as a sparse patch that sets exactly one profile attribute, verbatim."""
    birth = F.col("type") == F.lit("ChangeBirthDateEvent")
    address = F.col("type") == F.lit("ChangeAddressEvent")
    return changes.select(
        "kafka_partition", "kafka_offset", "arrived_at", "id", "user_id", "processed_at",
        F.when(birth, F.col("birth_year")).alias("birth_year"),
        F.when(address, F.col("resident_country_code")).alias("resident_country_code"),
    )


def select_session_starts(sessions: DataFrame) -> DataFrame:
    """Session starts with their client country. Close events never end a session."""
    return sessions.where(F.col("type") == F.lit(SESSION_START_TYPE)).select(
        "kafka_partition", "kafka_offset", "arrived_at", "session_id", "user_id",
        F.col("processed_at").alias("started_at"), "client_country_code",
    )
