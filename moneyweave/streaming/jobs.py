"""Streaming jobs over the three topics, and tables read from their state.

Every job reads the logs with ``readStream`` from a source folder and runs a
step per micro-batch (see ``runner``). Stages that hold rows until the
watermark keep them in a ``buffer`` state table; ``close_stream`` ends the input
and hands on everything still held. The watermark a micro-batch runs with is
the smallest, over the watched topics, of the greatest event time seen in
earlier micro-batches, minus 20 seconds (none in the first micro-batch).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.operators.dedup import DEFAULT_TTL_SECONDS, dedup_exact, flag_sliding_ttl
from moneyweave.operators.occurrence import flag_first_occurrence
from moneyweave.operators.ordered import ordered_rank, time_bucket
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
from moneyweave.plans.enrichment import ENRICHED_COLUMNS, MONEY_IDS, Settings, packed, unpacked
from moneyweave.plans.incremental import (
    MONEY_DDL,
    STATE_DDL,
    StepConfig,
    _valid,
    _write,
    enrichment_step,
    land_batch,
    latest_committed,
    mark_committed,
    one_row,
    read_state,
)
from moneyweave.session import new_run_dir
from moneyweave.sources.tables import TOPICS, read_session_directory
from moneyweave.streaming.replay import Replay
from moneyweave.streaming.runner import close_stream, outputs, raw_logs, run_stream, stage_logs

UTC = dt.timezone.utc
DELAY = dt.timedelta(seconds=20)
DEFAULT_CUT = dt.datetime(2025, 6, 15, tzinfo=UTC)
RESTART_AFTER = dt.datetime(2025, 6, 11, tzinfo=UTC)
STREAM_CONFIG = StepConfig(lateness="batch", hold_until_watermark=True, late_profile="watermark")

SOURCE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrived_at", "type", "id", "user_id", "processed_at"]
CLOCK_DDL = "wallet_max timestamp, session_max timestamp, user_max timestamp, ran_with timestamp"


class Clock:
    """Greatest event times per topic from earlier micro-batches, and the watermark they give."""

    def __init__(self, spark: SparkSession, prev: str | None, watched=("wallet", "session")):
        row = read_state(spark, prev, "clock").agg(
            *[F.max(f"{t}_max").alias(t) for t in TOPICS]).first()
        self.maxima = {t: row[t] for t in TOPICS}
        seen = [self.maxima[t] for t in watched]
        self.watermark = None if any(v is None for v in seen) else min(seen) - DELAY

    def advance(self, spark: SparkSession, valid: dict[str, DataFrame], state_dir: str) -> None:
        frames = [v.select(F.lit(t).alias("t"), "processed_at") for t, v in valid.items()]
        batch = {r["t"]: r["m"] for r in reduce(DataFrame.unionByName, frames).groupBy("t").agg(
            F.max("processed_at").alias("m")).collect()}
        new = [max([x for x in (self.maxima[t], batch.get(t)) if x is not None], default=None) for t in TOPICS]
        one_row(spark, CLOCK_DDL, (*new, self.watermark)).write.mode("overwrite").parquet(
            f"{state_dir}/clock")


def _lit_ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def _hold(held: DataFrame, watermark, close: bool) -> tuple[DataFrame, DataFrame]:
    """Rows due (event time at or below the watermark) and rows still held."""
    if close:
        return held, held.limit(0)
    if watermark is None:
        return held.limit(0), held
    due = F.col("processed_at") <= _lit_ts(watermark)
    return held.where(due), held.where(~due)


# -- steps ------------------------------------------------------------------

def source_step(spark, raw, prev, state_dir, out_dir, close):
    """Decodes and validates a micro-batch: valid rows out, invalid ones to the quarantine.

    Keeps the event-time clock and every session start and profile patch seen,
    so the session and profile state can be read as tables.
    """
    landed = land_batch(spark, raw, f"{out_dir}/_work")
    valid = {t: _valid(landed[t], t) for t in TOPICS}
    rows = [
        valid[t].select(F.lit(t).alias("topic"), "kafka_partition", "kafka_offset", "arrived_at", "type",
                        F.col("session_id" if t == "session" else "id").alias("id"), "user_id", "processed_at")
        for t in TOPICS
    ]
    _write(reduce(DataFrame.unionByName, rows), f"{out_dir}/events")
    quarantine = [landed[t].where(F.col("error").isNotNull()).select(
        F.lit(t).alias("topic"), "kafka_partition", "kafka_offset", "arrived_at", "payload", "error") for t in TOPICS]
    _write(reduce(DataFrame.unionByName, quarantine), f"{out_dir}/quarantine")
    clock = Clock(spark, prev)
    _write(select_session_starts(valid["session"]).select(*SESSION_START_COLUMNS), f"{state_dir}/starts")
    _write(profile_patches(select_profile_changes(valid["user"])).select(*PATCH_COLUMNS), f"{state_dir}/patches")
    clock.advance(spark, valid, state_dir)
    mark_committed(spark, state_dir)


def _money_batch(spark, raw, out_dir) -> tuple[dict[str, DataFrame], DataFrame]:
    landed = land_batch(spark, raw, f"{out_dir}/_work")
    valid = {t: _valid(landed[t], t) for t in TOPICS}
    return valid, select_money_events(valid["wallet"])


def dedup_step(ttl_seconds: int = DEFAULT_TTL_SECONDS, clock: str = "arrival"):
    """Sliding-TTL dedup of money; keys are forgotten once a TTL passed since their last delivery.

    ``clock="arrival"`` uses the messages' arrival time; ``"processing"`` the
    job's own wall clock when the micro-batch runs.
    """

    def step(spark, raw, prev, state_dir, out_dir, close):
        valid, money = _money_batch(spark, raw, out_dir)
        if clock == "processing":
            money = money.withColumn("arrived_at", F.current_timestamp())
        keys = read_state(spark, prev, "dedup").select(
            F.lit(-1).alias("kafka_partition"), F.lit(-1).cast("bigint").alias("kafka_offset"),
            F.col("last_arrived_at").alias("arrived_at"), "id", "user_id", F.lit(False).alias("_new"))
        batch = money.select("kafka_partition", "kafka_offset", "arrived_at", "id", "user_id", F.lit(True).alias("_new"))
        _write(flag_sliding_ttl(keys.unionByName(batch), ttl_seconds), f"{out_dir}/_work/dedup")
        flagged = spark.read.parquet(f"{out_dir}/_work/dedup")
        passing = money.join(flagged.where("_new AND _passes").select("kafka_partition", "kafka_offset"),
                             ["kafka_partition", "kafka_offset"], "left_semi")
        _write(passing.select(*MONEY_COLUMNS), f"{out_dir}/passing")
        horizon = flagged.agg(F.max("arrived_at").alias("h")).first()["h"]
        last = flagged.groupBy("user_id", "id").agg(F.max("arrived_at").alias("last_arrived_at"))
        if horizon is not None:
            last = last.where(F.col("last_arrived_at") >= _lit_ts(horizon - dt.timedelta(seconds=ttl_seconds)))
        _write(last, f"{state_dir}/dedup")
        mark_committed(spark, state_dir)

    return step


def _exact_dedup(spark, prev, money, state_dir):
    """New money keys only (first delivery per key); all keys are remembered for ever."""
    seen = read_state(spark, prev, "keys")
    first = dedup_exact(money).join(seen, ["user_id", "id"], "left_anti")
    _write(first.select("user_id", "id"), f"{state_dir}/keys")
    return first


def first_occurrence_step(spark, raw, prev, state_dir, out_dir, close):
    """Exact dedup, then the first flag per (user, money type); seen pairs are never forgotten."""
    valid, money = _money_batch(spark, raw, out_dir)
    fresh = _exact_dedup(spark, prev, money, state_dir)
    seen = read_state(spark, prev, "seen").select("user_id", "money_type", F.lit(True).alias("_seen"))
    flagged = flag_first_occurrence(fresh).join(seen, ["user_id", "money_type"], "left").withColumn(
        "first_occurrence", F.col("first_occurrence") & F.col("_seen").isNull()).drop("_seen")
    _write(flagged.select("user_id", "id", "kafka_partition", "kafka_offset", "money_type", "processed_at",
                          "first_occurrence"), f"{out_dir}/first_occurrence")
    out = spark.read.parquet(f"{out_dir}/first_occurrence")
    _write(out.where("first_occurrence").select("user_id", "money_type"), f"{state_dir}/seen")
    mark_committed(spark, state_dir)


def reorder_step(spark, raw, prev, state_dir, out_dir, close):
    """Holds deduplicated money until the wallet watermark passes it, then numbers it per user."""
    valid, money = _money_batch(spark, raw, out_dir)
    clock = Clock(spark, prev, watched=("wallet",))
    fresh = _exact_dedup(spark, prev, money, state_dir).select(*MONEY_COLUMNS)
    held = read_state(spark, prev, "buffer").unionByName(fresh)
    released, still = _hold(held, clock.watermark, close)
    counts = spark.read.schema("user_id string, n bigint").parquet(f"{prev}/counts") if prev else \
        spark.createDataFrame([], "user_id string, n bigint")
    ranked = ordered_rank(released, ["user_id"], ["processed_at", "id"],
                          time_bucket(F.col("processed_at")), name="_r")
    numbered = ranked.join(counts, "user_id", "left").select(
        "user_id", "id", "processed_at", (F.coalesce("n", F.lit(0)) + F.col("_r")).cast("bigint").alias("seq"))
    _write(numbered, f"{out_dir}/sequence")
    out = spark.read.parquet(f"{out_dir}/sequence")
    _write(counts.unionByName(out.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
           .groupBy("user_id").agg(F.sum("n").cast("bigint").alias("n")), f"{state_dir}/counts")
    _write(still, f"{state_dir}/buffer")
    clock.advance(spark, valid, state_dir)
    mark_committed(spark, state_dir)


def session_join_step(spark, raw, prev, state_dir, out_dir, close):
    """Money waits for the watermark, then takes the start in force; unmatched money stays pending."""
    valid, money = _money_batch(spark, raw, out_dir)
    clock = Clock(spark, prev)
    held = read_state(spark, prev, "buffer").unionByName(money.select(*MONEY_COLUMNS))
    released, still = _hold(held, clock.watermark, close)
    new_starts = select_session_starts(valid["session"]).select(*SESSION_START_COLUMNS)
    starts = read_state(spark, prev, "starts").unionByName(new_starts)
    waiting = read_state(spark, prev, "pending").select(*MONEY_COLUMNS)
    _write(resolve_sessions(released.unionByName(waiting), starts), f"{out_dir}/_work/sessions")
    resolved = spark.read.parquet(f"{out_dir}/_work/sessions")
    _write(resolved.where(F.col("outcome") != "pending").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "user_session_id", "processed_at",
        "session_started_at", "client_country_code", "outcome"), f"{out_dir}/session_join")
    _write(resolved.where(F.col("outcome") == "pending").select(
        *MONEY_COLUMNS, F.col("pending_reason").alias("reason")), f"{state_dir}/pending")
    _write(new_starts, f"{state_dir}/starts")
    _write(still, f"{state_dir}/buffer")
    clock.advance(spark, valid, state_dir)
    mark_committed(spark, state_dir)


def profile_step(spark, raw, prev, state_dir, out_dir, close):
    """Money waits for the watermark, then takes the profile as of its own event time."""
    valid, money = _money_batch(spark, raw, out_dir)
    clock = Clock(spark, prev, watched=("wallet", "user"))
    held = read_state(spark, prev, "buffer").unionByName(money.select(*MONEY_COLUMNS))
    released, still = _hold(held, clock.watermark, close)
    new_patches = profile_patches(select_profile_changes(valid["user"])).select(*PATCH_COLUMNS)
    patches = read_state(spark, prev, "patches").unionByName(new_patches)
    _write(profile_asof(released, patches).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "birth_year",
        "resident_country_code", "has_profile"), f"{out_dir}/profiled")
    _write(new_patches, f"{state_dir}/patches")
    _write(still, f"{state_dir}/buffer")
    clock.advance(spark, valid, state_dir)
    mark_committed(spark, state_dir)


# -- running ----------------------------------------------------------------

def _stream(spark, folder, step, by_day=False, until=None, close=True, name="stream"):
    root = new_run_dir(spark, name)
    if by_day:
        log = raw_logs(spark, folder)
        for _ in Replay(spark, root).days(log if until is None else log.where(F.col("arrived_at") < _lit_ts(until))):
            run_stream(spark, step, f"{root}/source/*", root)  # all files of the day in one micro-batch
    else:
        stage_logs(spark, folder, f"{root}/source", until=until)
        run_stream(spark, step, f"{root}/source", root)
    if close:
        close_stream(spark, step, root)
    return root


def _last_state(spark: SparkSession, root: str) -> str:
    return latest_committed(spark, f"{root}/state", 10**6)


def source_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three topics read as streams from their first offsets, decoded and validated."""
    root = _stream(spark, folder, source_step, close=False, name="source-stream")
    return outputs(spark, root, "events").select(*SOURCE_COLUMNS)


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest event time and 20-second watermark per topic after reading the streams to the end,
    and the combined watermark of the joined streams."""
    root = _stream(spark, folder, source_step, close=False, name="watermark-stream")
    clock = spark.read.parquet(f"{_last_state(spark, root)}/clock")
    per_topic = reduce(DataFrame.unionByName, [
        clock.select(F.lit(t).alias("topic"), F.col(f"{t}_max").alias("max_event_time")) for t in TOPICS])
    per_topic = per_topic.withColumn("watermark", F.col("max_event_time") - F.expr("INTERVAL 20 SECONDS"))
    combined = per_topic.agg(F.min("max_event_time").alias("max_event_time"), F.min("watermark").alias("watermark"))
    return per_topic.unionByName(combined.select(F.lit("combined").alias("topic"), "max_event_time", "watermark"))


def stream_dedup_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered money dropped in the stream with a sliding 60-second memory on the arrival clock,
    fed one arrival day per micro-batch."""
    root = _stream(spark, folder, dedup_step(), by_day=True, close=False, name="dedup-stream")
    return outputs(spark, root, "passing")


def stream_dedup_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered money dropped within 60 seconds of the job's own wall clock."""
    root = _stream(spark, folder, dedup_step(clock="processing"), close=False, name="dedup-wallclock")
    return outputs(spark, root, "passing")


def stream_first_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """First money of each type per user in the stream, with seen pairs kept for ever."""
    root = _stream(spark, folder, first_occurrence_step, close=False, name="first-stream")
    return outputs(spark, root, "first_occurrence")


def stream_event_time_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated money held until the watermark passes it, then numbered per user in event-time order."""
    root = _stream(spark, folder, reorder_step, name="reorder-stream")
    return outputs(spark, root, "sequence")


def stream_session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Live money joined with live session starts, held until its session is known or the watermark passes."""
    root = _stream(spark, folder, session_join_step, name="session-stream")
    return outputs(spark, root, "session_join")


def stream_profile_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Live money joined with live profile changes in event-time order."""
    root = _stream(spark, folder, profile_step, name="profile-stream")
    return outputs(spark, root, "profiled")


def _enrichment_stream(spark, folder, by_day=False, until=None, close=True, cfg=STREAM_CONFIG, name="enrich-stream"):
    step = enrichment_step(cfg, read_session_directory(spark, folder))
    return _stream(spark, folder, step, by_day=by_day, until=until, close=close, name=name)


def stream_enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment run continuously over the three topics, then closed; returns the sink's rows."""
    root = _enrichment_stream(spark, folder)
    return outputs(spark, root, "enriched")


def route_late_step(spark, raw, prev, state_dir, out_dir, close):
    """Marks money late against the watermark its micro-batch runs with (wallet and session clocks).

    Late money goes to the lookup; on-time money to the session state. Patches are
    kept so that late money can be given the profile the stage holds: patches of
    earlier micro-batches at or below the watermark.
    """
    valid, money = _money_batch(spark, raw, out_dir)
    clock = Clock(spark, prev)
    wm = _lit_ts(clock.watermark)
    late = F.coalesce(F.col("processed_at") < wm, F.lit(False))
    routed = money.select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "arrived_at",
        wm.alias("watermark"), late.alias("is_late"),
        F.when(late, F.lit("lookup")).otherwise(F.lit("state")).alias("route"),
    )
    _write(routed, f"{out_dir}/routes")
    if clock.watermark is not None:
        held = read_state(spark, prev, "patches").where(F.col("processed_at") <= wm)
        profile = profile_snapshot(held).select("user_id", "birth_year", "resident_country_code")
        late_rows = spark.read.parquet(f"{out_dir}/routes").where("is_late")
        _write(late_rows.join(profile, "user_id", "left").withColumn(
            "has_profile", F.col("birth_year").isNotNull() | F.col("resident_country_code").isNotNull()),
            f"{out_dir}/late_profile")
    _write(profile_patches(select_profile_changes(valid["user"])).select(*PATCH_COLUMNS), f"{state_dir}/patches")
    clock.advance(spark, valid, state_dir)
    mark_committed(spark, state_dir)


def stream_route_late(spark: SparkSession, folder: str) -> DataFrame:
    """Money in the stream, fed one arrival day per micro-batch, with the watermark its micro-batch ran
    with and whether it was diverted to the lookup as late."""
    root = _stream(spark, folder, route_late_step, by_day=True, close=False, name="route-late-stream")
    return outputs(spark, root, "routes")


def stream_late_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Late money in the stream, fed one arrival day per micro-batch, with the profile the profile stage
    held when it arrived: patches of earlier micro-batches up to the watermark. Emitted rows are never
    corrected by patches that come later."""
    root = _stream(spark, folder, route_late_step, by_day=True, close=False, name="late-profile-stream")
    ddl = ("kafka_partition int, kafka_offset bigint, id string, user_id string, processed_at timestamp, "
           "arrived_at timestamp, watermark timestamp, is_late boolean, route string, birth_year string, "
           "resident_country_code string, has_profile boolean")
    return outputs(spark, root, "late_profile", ddl).select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", "watermark",
        "birth_year", "resident_country_code", "has_profile")


def state_pending_money(spark: SparkSession, folder: str) -> DataFrame:
    """Money ids waiting in the streaming job's state for an unknown or expired session, per session id."""
    root = _enrichment_stream(spark, folder)
    pending = spark.read.parquet(f"{_last_state(spark, root)}/pending")
    return pending.groupBy("user_session_id").agg(
        F.array_sort(F.collect_list("id")).alias("money_ids"), F.count(F.lit(1)).alias("pending"))


def state_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles held by the streaming profile stage after the input is closed."""
    root = _enrichment_stream(spark, folder)
    from moneyweave.plans.incremental import read_state as _read

    patches = _read(spark, _last_state(spark, root), "patches")
    return profile_snapshot(patches).select("user_id", "birth_year", "resident_country_code")


def _day_fed_state(spark, folder, cut, watched=("wallet", "session")):
    """The state after the last micro-batch, and the watermark over the ``watched`` topics it ran with."""
    root = _stream(spark, folder, source_step, by_day=True, until=cut, close=False, name="state-stream")
    last = _last_state(spark, root)
    earlier = latest_committed(spark, f"{root}/state", int(last.rsplit("v", 1)[1]))
    return last, Clock(spark, earlier, watched).watermark


def state_sessions(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Live sessions in the session stage's state after feeding one arrival day per micro-batch up to ``cut``."""
    last, w = _day_fed_state(spark, folder, cut)
    starts = read_state(spark, last, "starts")
    latest = starts.groupBy("session_id").agg(F.max_by(
        F.struct("user_id", "started_at", "client_country_code"),
        F.struct("started_at", "arrived_at", "kafka_partition", "kafka_offset")).alias("_s")).select("session_id", "_s.*")
    day = F.expr("INTERVAL 1 DAY")
    alive = latest if w is None else latest.where(F.col("started_at") + day > _lit_ts(w))
    return alive.select("session_id", "user_id", "started_at", "client_country_code",
                        (F.col("started_at") + day).alias("expires_at"))


def state_buffered_patches(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Profile patches still waiting for the watermark after feeding one arrival day per micro-batch up to ``cut``.

    The profile stage follows all three topics, so the slowest of them holds patches back."""
    last, w = _day_fed_state(spark, folder, cut, watched=TOPICS)
    patches = read_state(spark, last, "patches")
    waiting = patches if w is None else patches.where(F.col("processed_at") > _lit_ts(w))
    return waiting.select("kafka_partition", "kafka_offset", "user_id", "id", "processed_at", "birth_year",
                          "resident_country_code")


def backfill_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ between the batch enrichment (no delivery late) and the streaming job read as one
    micro-batch, with the side that has the surplus."""
    from moneyweave.plans.enrichment import run_enrichment

    batch = spark.read.parquet(run_enrichment(spark, folder, late=False).path("enriched")).select(*ENRICHED_COLUMNS)
    stream = stream_enrich_transactions(spark, folder).select(*ENRICHED_COLUMNS)
    return surplus(batch, stream).select("side", "kafka_partition", "kafka_offset", "id", "user_id")


def surplus(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """The rows that one side has more often than the other, each as often as that, with their ``side``.

    Both sides are shuffled once, with their UUIDs as bytes.
    """
    sides = packed(batch, *MONEY_IDS).withColumn("_n", F.lit(1)).unionByName(packed(stream, *MONEY_IDS).withColumn("_n", F.lit(-1)))
    more = sides.groupBy(*batch.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, F.lit("batch_only")).otherwise(F.lit("stream_only"))
    each = more.select(*batch.columns, side.alias("side"), F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))).alias("_i"))
    return unpacked(each.drop("_i"), *MONEY_IDS)


DEFAULT_BOOTSTRAP_CUT = dt.datetime(2025, 6, 15, tzinfo=UTC)


def bootstrap_state(spark: SparkSession, folder: str, root: str, cut: dt.datetime = DEFAULT_BOOTSTRAP_CUT) -> str:
    """Builds state version 0 under ``root`` from the messages that arrived before ``cut``.

    One batch run of the enrichment writes profiles (patches), seen money types,
    session starts, pending money, dedup keys of the last TTL and the clock; a
    stream over the messages from ``cut`` on then continues from it.
    """
    from moneyweave.plans.incremental import StepConfig as _Cfg
    from moneyweave.streaming.runner import raw_logs

    step = enrichment_step(_Cfg(), read_session_directory(spark, folder))
    raw = raw_logs(spark, folder).where(F.col("arrived_at") < _lit_ts(cut))
    step(spark, raw, None, f"{root}/state/v000000", f"{root}/out/000000", False)
    return f"{root}/state/v000000"


def state_bootstrap(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_BOOTSTRAP_CUT) -> DataFrame:
    """Initial streaming state built from history before ``cut``: per user the current profile and the
    money types already seen; then a stream over the rest of the input starts from that state."""
    root = new_run_dir(spark, "bootstrap")
    state = bootstrap_state(spark, folder, root, cut)
    stage_logs(spark, folder, f"{root}/source", since=cut)
    step = enrichment_step(StepConfig(), read_session_directory(spark, folder))
    run_stream(spark, step, f"{root}/source", root, first_version=1)
    profiles = profile_snapshot(read_state(spark, state, "patches")).select(
        "user_id", "birth_year", "resident_country_code")
    # Money types per user are a small set (one entry per distinct type).
    seen = read_state(spark, state, "seen").groupBy("user_id").agg(
        F.array_sort(F.collect_set("money_type")).alias("seen_money_types"))
    return profiles.join(seen, "user_id", "full_outer").select(
        "user_id", "birth_year", "resident_country_code",
        F.coalesce("seen_money_types", F.array().cast("array<string>")).alias("seen_money_types"))


def state_schema_evolution(spark: SparkSession, folder: str, cut: dt.datetime = RESTART_AFTER) -> DataFrame:
    """Stops the streaming enrichment, changes the record of two state tables (pending money gains a
    field and widens its partition number; dedup keys gain a field), and restarts from the checkpoint
    with the evolved state, without reprocessing. Returns the sink's final rows."""
    from moneyweave.plans.incremental import evolve_state

    step = enrichment_step(STREAM_CONFIG, read_session_directory(spark, folder))
    root = new_run_dir(spark, "evolving-stream")
    source = f"{root}/source"
    stage_logs(spark, folder, source, until=cut)
    run_stream(spark, step, source, root)
    last = latest_committed(spark, f"{root}/state", 10**6)
    k = int(last.rsplit("v", 1)[1])
    evolved = f"{root}/state/v{k + 1:06d}"
    # Growing tables keep their history in the earlier versions; the others carry over.
    for name in ("clock", "buffer"):
        spark.read.parquet(f"{last}/{name}").write.mode("overwrite").parquet(f"{evolved}/{name}")
    evolve_state(spark, last, "pending", MONEY_DDL.replace("kafka_partition int", "kafka_partition bigint")
                 + ", reason string, note string", evolved)
    evolve_state(spark, last, "dedup", STATE_DDL["dedup"] + ", first_arrived_at timestamp", evolved)
    mark_committed(spark, evolved)
    stage_logs(spark, folder, source, since=cut)
    # The restarted query's next batch id continues after the evolved version.
    run_stream(spark, step, source, root, first_version=1)
    close_stream(spark, step, root)
    return outputs(spark, root, "enriched").select(*ENRICHED_COLUMNS)
