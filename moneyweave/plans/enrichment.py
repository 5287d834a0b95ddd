"""The enrichment job: every distinct payment and transaction, with its session's
country, the user's profile at that moment and a first-of-its-type flag.

Stages, in the order the result depends on them:

1. decode and validate the three logs; invalid messages go to a quarantine;
2. money deliveries pass a sliding-TTL dedup on the arrival clock;
3. old money, and money behind the event-time watermark, is looked up in the
   session service; other money takes the session start in force, and money
   with no start in force waits in a pending table (or, optionally, is looked up);
4. each emitted row gets the profile as of its event time, then the first flag
   per (user, money type) among emitted rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.functions.payload import decode
from moneyweave.operators.dedup import DEFAULT_TTL_SECONDS, drop_repeats
from moneyweave.operators.lateness import DEFAULT_DELAY_SECONDS, mark_late
from moneyweave.operators.lookup import lookup_from_table
from moneyweave.operators.profiles import profile_asof
from moneyweave.operators.selection import (
    MONEY_COLUMNS,
    profile_patches,
    select_money_events,
    select_profile_changes,
    select_session_starts,
)
from moneyweave.operators.sessions import DEFAULT_TTL_SECONDS as SESSION_TTL_SECONDS
from moneyweave.operators.sessions import resolve_sessions
from moneyweave.session import move_table, new_run_dir, write_table
from moneyweave.sources.tables import TOPICS, read_log, read_session_directory, without_copies

ENRICHED_COLUMNS = MONEY_COLUMNS + [
    "route", "client_country_code", "birth_year", "resident_country_code", "has_profile", "first_occurrence",
]
PENDING_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrived_at", "id", "user_id", "user_session_id", "processed_at", "reason",
]
FIRST_ORDER = ["processed_at", "id", "arrived_at"]
MONEY_IDS = ["id", "user_id", "user_session_id"]
UUID_TEXT = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


@dataclass(frozen=True)
class Settings:
    dedup_ttl_seconds: int = DEFAULT_TTL_SECONDS
    session_ttl_seconds: int = SESSION_TTL_SECONDS
    delay_seconds: int = DEFAULT_DELAY_SECONDS
    on_unmatched: str = "hold"  # or "lookup": send money with no start in force to the lookup
    on_missing_key: str = "null"  # or "fail": a lookup without a session id stops the job


@dataclass(frozen=True)
class Decoded:
    wallet: DataFrame  # valid wallet events, decoded
    users: DataFrame  # valid user events, decoded
    sessions: DataFrame  # valid session events, decoded


def packed(rows: DataFrame, *ids: str) -> DataFrame:
    """Rows with their UUIDs, which are lower-case text, as 16 bytes: these order alike and take half the room in shuffles."""
    return rows.withColumns({c: F.unhex(F.replace(c, F.lit("-"))) for c in ids})


def unpacked(rows: DataFrame, *ids: str) -> DataFrame:
    """Packed UUIDs as text again."""
    return rows.withColumns({
        c: F.regexp_replace(F.lower(F.hex(c)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-") for c in ids})


def session_stage(
    decoded: Decoded, directory: DataFrame, settings: Settings = Settings(), late: bool = True
) -> DataFrame:
    """Every money delivery passing dedup, with ``route`` and ``client_country_code``.

    ``route`` is 'lookup', 'matched', 'starts_later', 'no_session' or 'pending';
    pending rows carry ``reason``. With ``late=False`` no delivery counts as late
    (as when everything arrives in one micro-batch). The passing deliveries are
    written once: those for the lookup and the others then take separate ways.
    """
    money = packed(select_money_events(decoded.wallet), *MONEY_IDS)
    spark = money.sparkSession
    run = new_run_dir(spark, "passing-money")
    path = f"{run}/money"
    passing = drop_repeats(money, f"{run}/repeated", settings.dedup_ttl_seconds)
    if late:
        marked = mark_late(
            passing,
            decoded.wallet.select("arrived_at", "processed_at"),
            decoded.sessions.select("arrived_at", "processed_at"),
            settings.delay_seconds,
        )
    else:
        marked = passing.withColumn("is_late", F.lit(False))
    write_table(marked, path)
    passing = spark.read.parquet(path)
    send = F.col("is_old_money_event") | F.col("is_late")
    starts = packed(select_session_starts(decoded.sessions), "session_id")
    resolved = resolve_sessions(passing.where(~send).select(*MONEY_COLUMNS), starts, settings.session_ttl_seconds)
    to_lookup = passing.where(send).select(*MONEY_COLUMNS)
    if settings.on_unmatched == "lookup":
        to_lookup = to_lookup.unionByName(resolved.where(F.col("outcome") == "pending").select(*MONEY_COLUMNS))
        resolved = resolved.where(F.col("outcome") != "pending")
    # Only an id written as lower-case UUID can be the session of decoded money.
    known = packed(directory.where(F.col("session_id").rlike(UUID_TEXT)), "session_id")
    looked_up = lookup_from_table(to_lookup, known, settings.on_missing_key)
    return unpacked(
        resolved.select(*MONEY_COLUMNS, F.col("outcome").alias("route"), "client_country_code",
                        F.col("pending_reason").alias("reason")).unionByName(
            looked_up.select(*MONEY_COLUMNS, F.lit("lookup").alias("route"), "client_country_code",
                             F.lit(None).cast("string").alias("reason"))),
        *MONEY_IDS,
    )


def finish(stage: DataFrame, patches: DataFrame) -> DataFrame:
    """Emitted rows of a session stage, with profile and first flag."""
    emitted = packed(stage.where(F.col("route") != "pending").drop("reason"), *MONEY_IDS)
    flagged = profile_asof(emitted, packed(patches, "id", "user_id"), flag_first=True)
    return unpacked(flagged.select(*ENRICHED_COLUMNS), *MONEY_IDS)


def pending_of(stage: DataFrame) -> DataFrame:
    return stage.where(F.col("route") == "pending").select(*PENDING_COLUMNS)


def enrich(decoded: Decoded, directory: DataFrame, settings: Settings = Settings(), late: bool = True) -> DataFrame:
    """The enriched rows as one lazy plan (nothing written)."""
    patches = profile_patches(select_profile_changes(decoded.users))
    return finish(session_stage(decoded, directory, settings, late), patches)


@dataclass(frozen=True)
class RunOutputs:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def land(spark: SparkSession, folder: str, out: RunOutputs, topics: tuple[str, ...] = TOPICS) -> dict[str, DataFrame]:
    """Decodes the logs once: valid messages into ``decoded_<topic>``, invalid ones with payload and error into ``quarantine``."""
    decoded = {}
    for topic in topics:
        landed = out.path(f"landed/topic={topic}")
        deliveries = without_copies(read_log(spark, folder, topic), out.path(f"copied/{topic}"))
        df = decode(deliveries, topic).drop("topic")
        valid = F.col("error").isNull()
        write_table(df.withColumn("payload", F.when(~valid, F.col("payload"))).withColumn("valid", valid), landed, "valid")
        columns = [c for c in df.columns if c not in ("error", "payload")]
        move_table(spark, f"{landed}/valid=true", out.path(f"decoded_{topic}"), df.select(*columns))
        decoded[topic] = spark.read.schema(df.select(*columns).schema).parquet(out.path(f"decoded_{topic}"))
    held = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, payload string, error string"
    spark.read.schema(held).parquet(out.path("landed")).select(
        "topic", "kafka_partition", "kafka_offset", "arrived_at", "payload", "error"
    ).write.mode("overwrite").parquet(out.path("quarantine"))
    return decoded


def run_enrichment(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    late: bool = True,
) -> RunOutputs:
    """Runs the whole job over a folder of logs and writes its tables under ``out_dir``.

    Tables: ``decoded_wallet``, ``decoded_user``, ``decoded_session`` (valid
    messages), ``quarantine`` (invalid ones, with payload and error),
    ``session_stage``, ``pending`` and ``enriched``. Each table is written once and
    read back, so later stages do not recompute earlier ones.
    """
    out = RunOutputs(out_dir or new_run_dir(spark, "enrichment"))
    decoded = land(spark, folder, out)
    d = Decoded(decoded["wallet"], decoded["user"], decoded["session"])
    directory = read_session_directory(spark, folder)
    write_table(session_stage(d, directory, settings, late), out.path("session_stage"))
    stage = spark.read.parquet(out.path("session_stage"))
    write_table(pending_of(stage), out.path("pending"))
    patches = profile_patches(select_profile_changes(d.users))
    write_table(finish(stage, patches), out.path("enriched"))
    return out


def enriched_table(spark: SparkSession, folder: str, settings: Settings = Settings(), late: bool = True) -> DataFrame:
    out = run_enrichment(spark, folder, settings=settings, late=late)
    return spark.read.parquet(out.path("enriched"))


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the enrichment over a folder of logs (writing its tables) and returns the enriched rows."""
    return enriched_table(spark, folder)
