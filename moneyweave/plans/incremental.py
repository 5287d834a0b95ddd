"""The enrichment as a sequence of runs over new messages, carrying state between runs.

One step takes the messages that arrived since the previous step and the state
the previous step wrote, and writes the emitted rows, a quarantine and the next
state. The same step serves successive batch runs cut by arrival time and the
micro-batches of the streaming job (``foreachBatch``), where the step is keyed
on the batch id so that a re-run batch rewrites the same version.

State tables (one folder per version):

``dedup``    (user_id, id, last_arrived_at): keys seen within the last TTL of arrival
``clock``    greatest event time seen per topic, for watermarks
``starts``   every session start seen
``pending``  money with no start in force yet
``buffer``   on-time money waiting for the watermark (streaming only)
``patches``  every profile patch seen
``seen``     (user_id, money_type) pairs already flagged first

``starts``, ``patches`` and ``seen`` only grow, so each version stores just its
own new rows and a reader unions the committed versions up to the one it reads:
a step writes in proportion to its batch, not to the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyweave.functions.payload import DECODED_COLUMNS, decode
from moneyweave.operators.dedup import flag_sliding_ttl
from moneyweave.operators.lateness import watermark_before_arrival
from moneyweave.operators.lookup import lookup_from_table
from moneyweave.operators.occurrence import flag_first_occurrence
from moneyweave.operators.profiles import profile_asof, profile_snapshot
from moneyweave.operators.selection import (
    MONEY_COLUMNS,
    PATCH_COLUMNS,
    SESSION_START_COLUMNS,
    profile_patches,
    select_money_events,
    select_profile_changes,
    select_session_starts,
)
from moneyweave.operators.sessions import resolve_sessions
from moneyweave.plans.enrichment import ENRICHED_COLUMNS, FIRST_ORDER, PENDING_COLUMNS, Settings
from moneyweave.session import write_table
from moneyweave.sources.tables import TOPICS

UTC = dt.timezone.utc
COMMIT_MARKER = "_COMMITTED"
FAR_PAST = dt.datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class StepConfig:
    """How a step treats time.

    ``lateness="arrival"`` marks a row late against the watermark of the
    messages that arrived strictly before it (as the whole-history job does);
    ``"batch"`` against the watermark the micro-batch runs with (the greatest
    event times of earlier batches). With ``hold_until_watermark`` on-time money
    waits in the buffer until the watermark reaches it. ``late_profile`` is
    ``"event_time"`` (profile as of the money's own time) or ``"watermark"``
    (the profile the stage holds: patches of earlier batches up to the watermark).
    """

    settings: Settings = field(default_factory=Settings)
    lateness: str = "arrival"
    hold_until_watermark: bool = False
    late_profile: str = "event_time"


def one_row(spark: SparkSession, ddl: str, values: tuple) -> DataFrame:
    """A table of one row of constants. Spark makes it itself, without the Python workers of ``createDataFrame``."""
    fields = T.StructType.fromDDL(ddl).fields
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, values)])


MONEY_DDL = (
    "kafka_partition int, kafka_offset bigint, arrived_at timestamp, id string, user_id string, "
    "user_session_id string, processed_at timestamp, amount decimal(38,9), currency string, "
    "closing_balance decimal(38,9), money_type string, is_old_money_event boolean"
)
STATE_DDL = {
    "dedup": "user_id string, id string, last_arrived_at timestamp",
    "clock": "wallet_max timestamp, session_max timestamp, user_max timestamp, ran_with timestamp",
    "starts": "kafka_partition int, kafka_offset bigint, arrived_at timestamp, session_id string, user_id string, "
              "started_at timestamp, client_country_code string",
    "pending": MONEY_DDL + ", reason string",
    "buffer": MONEY_DDL,
    "patches": "kafka_partition int, kafka_offset bigint, arrived_at timestamp, id string, user_id string, "
               "processed_at timestamp, birth_year string, resident_country_code string",
    "seen": "user_id string, money_type string",
    "keys": "user_id string, id string",
}
GROWING = ("starts", "patches", "seen", "keys")
STAGES = 3  # of a step: dedup and lateness, sessions, profiles


def empty_state(spark: SparkSession, name: str) -> DataFrame:
    ddl = STATE_DDL[name]
    return one_row(spark, ddl, (None,) * len(T.StructType.fromDDL(ddl))).limit(0)


def read_state(spark: SparkSession, state_dir: str | None, name: str) -> DataFrame:
    """A state table in the current record shape, as of version ``state_dir``.

    Whatever shape the version was written in, its columns are projected onto the
    current record: fields added since then read as null and widened fields are
    cast, so a restarted job keeps its state without reprocessing input.
    """
    if state_dir is None or (name not in GROWING and not exists(spark, f"{state_dir}/{name}")):
        return empty_state(spark, name)
    if name in GROWING:
        root, version = state_dir.rsplit("/v", 1)
        paths = [f"{root}/v{k:06d}/{name}" for k in written_versions(spark, root, int(version) + 1)]
        paths = [p for p in paths if exists(spark, p)]
        if not paths:
            return empty_state(spark, name)
        stored = spark.read.parquet(*paths)
    else:
        stored = spark.read.parquet(f"{state_dir}/{name}")
    present = set(stored.columns)
    current = T.StructType.fromDDL(STATE_DDL[name])
    return stored.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in current.fields
    ])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def mark_committed(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, f"{path}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def written_versions(spark: SparkSession, root: str, below: int) -> list[int]:
    """Version numbers under ``root`` below ``below``, oldest first, committed or not."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit() and int(n[1:]) < below)


def committed_versions(spark: SparkSession, root: str, below: int) -> list[int]:
    """Committed version numbers under ``root`` below ``below``, oldest first."""
    return [k for k in written_versions(spark, root, below) if exists(spark, f"{root}/v{k:06d}/{COMMIT_MARKER}")]


def latest_committed(spark: SparkSession, root: str, below: int) -> str | None:
    """The newest committed state version under ``root`` numbered below ``below``."""
    versions = committed_versions(spark, root, below)
    return f"{root}/v{versions[-1]:06d}" if versions else None


def _write(df: DataFrame, path: str) -> None:
    write_table(df, path)


def _write_all(tables: dict[str, DataFrame]) -> None:
    """Writes tables that do not depend on each other side by side, so that small jobs do not wait for one another."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda path: _write(tables[path], path), tables))


def land_batch(spark: SparkSession, raw: DataFrame, work: str) -> dict[str, DataFrame]:
    """Decodes a batch of raw log rows (with ``topic``) once, writes it, and reads it back per topic."""
    tables = {}
    for t in TOPICS:
        rows = raw.where(F.col("topic") == t).dropDuplicates(["kafka_partition", "kafka_offset"])
        tables[f"{work}/landed/topic={t}"] = decode(rows, t).drop("topic")
    _write_all(tables)
    return {t: spark.read.parquet(f"{work}/landed/topic={t}") for t in TOPICS}


def _valid(landed: DataFrame, topic: str) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "arrived_at", "type"] + [d for _, d in DECODED_COLUMNS[topic]]
    return landed.where(F.col("error").isNull()).select(*cols)


def evolve_state(spark: SparkSession, state_dir: str, name: str, ddl: str, out_dir: str) -> None:
    """Rewrites one state table of a committed version into a new record shape (``ddl``).

    Fields in both keep their values (cast when widened); new fields are null.
    """
    stored = spark.read.parquet(f"{state_dir}/{name}")
    target = spark.createDataFrame([], ddl).schema
    stored.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in stored.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ]).write.mode("overwrite").parquet(f"{out_dir}/{name}")


def run_step(
    spark: SparkSession,
    raw: DataFrame,
    directory: DataFrame,
    prev_state: str | None,
    state_dir: str,
    out_dir: str,
    cfg: StepConfig = StepConfig(),
    close: bool = False,
) -> None:
    """Decodes one batch of raw messages and handles it with ``run_landed_step``."""
    run_landed_step(spark, land_batch(spark, raw, f"{out_dir}/_work"), directory, prev_state, state_dir, out_dir, cfg, close)


def run_landed_step(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    directory: DataFrame,
    prev_state: str | None,
    state_dir: str,
    out_dir: str,
    cfg: StepConfig = StepConfig(),
    close: bool = False,
) -> None:
    """Handles one batch of decoded messages with all the stages of ``landed_stages``, one after the other."""
    for _ in landed_stages(spark, landed, directory, prev_state, state_dir, out_dir, cfg, close):
        pass


def landed_stages(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    directory: DataFrame,
    prev_state: str | None,
    state_dir: str,
    out_dir: str,
    cfg: StepConfig = StepConfig(),
    close: bool = False,
) -> Iterator[None]:
    """Handles one batch of decoded messages and writes emitted rows, quarantine, pending and new state.

    The work is done in three stages (``STAGES``): dedup and lateness, sessions, profiles. Each ends with its
    own state tables written and reads only those of the same stage in earlier versions, so the next batch
    may enter a stage once this one has left it. The last stage commits the version.
    ``close`` releases everything still buffered (the watermark moves to the end of time).
    """
    s = cfg.settings
    quarantine = None
    for t in TOPICS:
        q = landed[t].where(F.col("error").isNotNull()).select(
            F.lit(t).alias("topic"), "kafka_partition", "kafka_offset", "arrived_at", "payload", "error"
        )
        quarantine = q if quarantine is None else quarantine.unionByName(q)

    wallet = _valid(landed["wallet"], "wallet")
    users = _valid(landed["user"], "user")
    sessions = _valid(landed["session"], "session")

    # The clock is one row of three instants; read it as values.
    clock = read_state(spark, prev_state, "clock").agg(
        F.max("wallet_max").alias("wallet_max"), F.max("session_max").alias("session_max"),
        F.max("user_max").alias("user_max"),
    ).first()
    batch_watermark = None
    if clock["wallet_max"] is not None and clock["session_max"] is not None:
        batch_watermark = min(clock["wallet_max"], clock["session_max"]) - dt.timedelta(seconds=s.delay_seconds)

    # 1. dedup with a sliding TTL on arrival, remembering keys across steps
    money = select_money_events(wallet)
    prior_keys = read_state(spark, prev_state, "dedup")
    prior_rows = prior_keys.select(
        F.lit(-1).alias("kafka_partition"), F.lit(-1).cast("bigint").alias("kafka_offset"),
        F.col("last_arrived_at").alias("arrived_at"), "id", "user_id", F.lit(False).alias("_new"),
    )
    candidates = prior_rows.unionByName(money.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    _write(flag_sliding_ttl(candidates, s.dedup_ttl_seconds), f"{out_dir}/_work/dedup")
    flagged = spark.read.parquet(f"{out_dir}/_work/dedup")
    passing = flagged.where(F.col("_new") & F.col("_passes")).select(*money.columns)
    # Later deliveries arrive after this batch, so a key last seen a TTL before
    # the batch's latest arrival can only pass again: forget it.
    horizon = flagged.agg(F.max("arrived_at").alias("_hi")).first()["_hi"]
    next_keys = flagged.groupBy("user_id", "id").agg(F.max("arrived_at").alias("last_arrived_at"))
    if horizon is not None:
        forget_before = horizon - dt.timedelta(seconds=s.dedup_ttl_seconds)
        next_keys = next_keys.where(F.col("last_arrived_at") >= F.lit(forget_before).cast("timestamp"))

    # 2. lateness
    if cfg.lateness == "arrival":
        def carried(value):
            row = one_row(spark, "arrived_at timestamp, processed_at timestamp", (FAR_PAST, value))
            return row if value is not None else row.limit(0)

        prior_w, prior_s = carried(clock["wallet_max"]), carried(clock["session_max"])
        marked = watermark_before_arrival(
            passing,
            {"wallet": wallet.select("arrived_at", "processed_at").unionByName(prior_w),
             "session": sessions.select("arrived_at", "processed_at").unionByName(prior_s)},
            s.delay_seconds,
        )
    else:
        marked = passing.withColumn("watermark", F.lit(batch_watermark).cast("timestamp"))
    marked = marked.withColumn("is_late", F.coalesce(F.col("processed_at") < F.col("watermark"), F.lit(False)))

    batch_clock = (
        wallet.select(F.col("processed_at").alias("w"), F.lit(None).cast("timestamp").alias("s"),
                      F.lit(None).cast("timestamp").alias("u"))
        .unionByName(sessions.select(F.lit(None).cast("timestamp").alias("w"), F.col("processed_at").alias("s"),
                                     F.lit(None).cast("timestamp").alias("u")))
        .unionByName(users.select(F.lit(None).cast("timestamp").alias("w"), F.lit(None).cast("timestamp").alias("s"),
                                  F.col("processed_at").alias("u")))
        .agg(F.max("w").alias("w"), F.max("s").alias("s"), F.max("u").alias("u"))
        .first()
    )

    def later(a, b):
        return b if a is None else a if b is None else max(a, b)

    next_clock = one_row(spark, STATE_DDL["clock"], (
        later(clock["wallet_max"], batch_clock["w"]), later(clock["session_max"], batch_clock["s"]),
        later(clock["user_max"], batch_clock["u"]), batch_watermark,
    ))
    _write_all({f"{out_dir}/_work/marked": marked, f"{out_dir}/quarantine": quarantine,
                f"{state_dir}/dedup": next_keys, f"{state_dir}/clock": next_clock})
    yield

    marked = spark.read.parquet(f"{out_dir}/_work/marked")
    routes = marked.select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "arrived_at", "watermark", "is_late")

    # 3. hold on-time money until the watermark reaches it (streaming)
    late = marked.where("is_late").select(*MONEY_COLUMNS, "watermark")
    on_time = marked.where(~F.col("is_late")).select(*MONEY_COLUMNS)
    if cfg.hold_until_watermark:
        held = read_state(spark, prev_state, "buffer").unionByName(on_time)
        if close:
            released, still_held = held, held.limit(0)
        elif batch_watermark is None:
            released, still_held = held.limit(0), held
        else:
            due = F.col("processed_at") <= F.lit(batch_watermark).cast("timestamp")
            released, still_held = held.where(due), held.where(~due)
    else:
        released, still_held = on_time, on_time.limit(0)

    # 4. lookups for late and old money; session state for the rest
    old = released.where(F.col("is_old_money_event"))
    to_lookup = late.drop("watermark").unionByName(old)
    looked_up = lookup_from_table(to_lookup, directory, s.on_missing_key).select(
        *MONEY_COLUMNS, F.lit("lookup").alias("route"), "client_country_code")
    new_starts = select_session_starts(sessions).select(*SESSION_START_COLUMNS)
    starts = read_state(spark, prev_state, "starts").unionByName(new_starts)
    waiting = read_state(spark, prev_state, "pending").select(*MONEY_COLUMNS)
    current = released.where(~F.col("is_old_money_event")).unionByName(waiting)
    _write_all({f"{out_dir}/_work/sessions": resolve_sessions(current, starts, s.session_ttl_seconds),
                f"{state_dir}/starts": new_starts})
    resolved = spark.read.parquet(f"{out_dir}/_work/sessions")
    emitted_state = resolved.where(F.col("outcome") != "pending").select(
        *MONEY_COLUMNS, F.col("outcome").alias("route"), "client_country_code")
    pending = resolved.where(F.col("outcome") == "pending").select(
        *MONEY_COLUMNS, F.col("pending_reason").alias("reason"))
    if s.on_unmatched == "lookup":
        emitted_state = emitted_state.unionByName(
            lookup_from_table(pending.drop("reason"), directory, s.on_missing_key).select(
                *MONEY_COLUMNS, F.lit("lookup").alias("route"), "client_country_code"))
        pending = pending.limit(0)
    held_back = {f"{state_dir}/pending": pending}
    if cfg.hold_until_watermark:
        held_back[f"{state_dir}/buffer"] = still_held
    _write_all(held_back | {f"{out_dir}/routes": routes})
    yield

    # 5. profiles and first flags
    prior_patches = read_state(spark, prev_state, "patches")
    new_patches = profile_patches(select_profile_changes(users)).select(*PATCH_COLUMNS)
    patches = prior_patches.unionByName(new_patches)
    emitted = looked_up.unionByName(emitted_state)
    if cfg.late_profile == "watermark":
        late_keys = late.select("kafka_partition", "kafka_offset")
        late_rows = emitted.join(late_keys, ["kafka_partition", "kafka_offset"], "left_semi")
        timely = emitted.join(late_keys, ["kafka_partition", "kafka_offset"], "left_anti")
        visible = prior_patches.where(F.col("processed_at") <= F.lit(batch_watermark).cast("timestamp"))
        snap = profile_snapshot(visible).select("user_id", "birth_year", "resident_country_code")
        late_profiled = late_rows.join(snap, "user_id", "left").withColumn(
            "has_profile", F.col("birth_year").isNotNull() | F.col("resident_country_code").isNotNull())
        timely_profiled = profile_asof(timely, patches)
        profiled = timely_profiled.unionByName(late_profiled.select(*timely_profiled.columns))
    else:
        profiled = profile_asof(emitted, patches)
    seen = read_state(spark, prev_state, "seen")
    ranked = flag_first_occurrence(profiled, order=FIRST_ORDER)
    new_pairs = seen.select("user_id", "money_type", F.lit(True).alias("_seen"))
    flagged_out = ranked.join(new_pairs, ["user_id", "money_type"], "left").withColumn(
        "first_occurrence", F.col("first_occurrence") & F.col("_seen").isNull()).drop("_seen")
    fresh_pairs = emitted.select("user_id", "money_type").distinct().join(seen, ["user_id", "money_type"], "left_anti")
    _write_all({f"{out_dir}/enriched": flagged_out.select(*ENRICHED_COLUMNS),
                f"{state_dir}/patches": new_patches, f"{state_dir}/seen": fresh_pairs})
    mark_committed(spark, state_dir)


def enrichment_step(cfg: StepConfig, directory: DataFrame):
    """The enrichment as a step function for the runners."""

    def step(spark, raw, prev_state, state_dir, out_dir, close):
        run_step(spark, raw, directory, prev_state, state_dir, out_dir, cfg, close)

    return step


def land_by_day(spark: SparkSession, raw: DataFrame, path: str) -> dict[str, DataFrame]:
    """Decodes raw log rows once into a table per topic, partitioned by arrival day (``day``)."""
    tables = {t: f"{path}/topic={t}" for t in TOPICS}

    def land(topic: str) -> None:
        rows = raw.where(F.col("topic") == topic).dropDuplicates(["kafka_partition", "kafka_offset"])
        decoded = decode(rows, topic).drop("topic").withColumn("day", F.to_date("arrived_at"))
        decoded.write.partitionBy("day").parquet(tables[topic])

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(land, tables))
    return {t: spark.read.parquet(table) for t, table in tables.items()}


def enrich_incremental_batches(spark: SparkSession, folder: str, cuts: list[dt.datetime] | None = None) -> DataFrame:
    """Runs the enrichment as successive batch runs cut by arrival time (default: each midnight UTC),
    carrying dedup, session, pending, profile and first-seen state; returns every run's emitted rows.

    The logs are decoded once, by arrival day, and each run reads only the days it covers. A run begins
    while the one before it is in its later stages."""
    from moneyweave.session import new_run_dir
    from moneyweave.sources.tables import read_session_directory
    from moneyweave.streaming.runner import midnight_cuts, outputs, raw_logs, run_batches

    root = new_run_dir(spark, "incremental")
    raw = raw_logs(spark, folder)
    cuts = cuts if cuts is not None else midnight_cuts(spark, raw)
    directory = read_session_directory(spark, folder)

    def step(landed: dict[str, DataFrame], prev_state: str | None, state_dir: str, out_dir: str) -> Iterator[None]:
        return landed_stages(spark, landed, directory, prev_state, state_dir, out_dir)

    run_batches(step, STAGES, land_by_day(spark, raw, f"{root}/landed"), cuts, root)
    return outputs(spark, root, "enriched")
