"""Replaying landed logs through the live enrichment, one micro-batch per slice, and reading the job's state.

Slices are landed as a connector would: written aside, then moved into the folder the
stream reads, so that a micro-batch sees whole slices only.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneyweave.plans.enrichment import ENRICHED_COLUMNS, Settings
from moneyweave.plans.incremental import _fs
from moneyweave.session import new_run_dir
from moneyweave.sources.tables import read_session_directory
from moneyweave.streaming.live import LOG, closing_messages, enriched_stream, start, table_lookup
from moneyweave.streaming.runner import raw_logs

UTC = dt.timezone.utc
RESTART_AFTER = dt.date(2025, 6, 10)
LOG_COLUMNS = [field.split()[0] for field in LOG.split(", ")]


class Replay:
    """A folder that a stream reads, filled slice by slice."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.slices = spark, root, 0

    def records(self) -> DataFrame:
        """The landed slices as a stream of log rows; the first must have landed."""
        return self.spark.readStream.schema(LOG).parquet(f"{self.root}/source/*")

    def land(self, written: str) -> None:
        """Moves a folder of files, written beforehand, into the source."""
        source, fs = _fs(self.spark, written)
        fs.mkdirs(_fs(self.spark, f"{self.root}/source")[0])
        if not fs.rename(source, _fs(self.spark, f"{self.root}/source/{self.slices:06d}")[0]):
            raise OSError(f"could not land {written}")
        self.slices += 1

    def land_rows(self, rows: DataFrame) -> None:
        path = f"{self.root}/slices/{self.slices:06d}"
        rows.select(*LOG_COLUMNS).write.parquet(path)
        self.land(path)

    def days(self, log: DataFrame) -> Iterator[dt.date]:
        """Lands a log one arrival day (UTC) at a time, in order, and names each day once it has landed."""
        path = f"{self.root}/days"
        by_day = log.select(*LOG_COLUMNS).withColumn("day", F.to_date("arrived_at"))
        by_day.write.partitionBy("day").parquet(path)
        days = [row["day"] for row in self.spark.read.parquet(path).select("day").distinct().collect()]
        for day in sorted(days):
            self.land(f"{path}/day={day}")
            yield day

    def close(self, query: StreamingQuery) -> None:
        """Ends the input, handles everything that still waits, and stops the query."""
        for number in range(2):
            self.land_rows(closing_messages(self.spark, number))
            query.processAllAvailable()
        query.stop()


def stream_by_day(
    spark: SparkSession, folder: str, build: Callable[[DataFrame], DataFrame], name: str,
    stop_after: dt.date | None = None, close: bool = False,
) -> tuple[str, list[dt.date]]:
    """Runs a stream over the logs, one arrival day per micro-batch: its root, and the days in order.

    The query is stopped after the day ``stop_after`` and started again from its checkpoint.
    """
    replay, query, days = Replay(spark, new_run_dir(spark, name)), None, []
    for day in replay.days(raw_logs(spark, folder)):
        if query is None:
            query = start(build(replay.records()), replay.root)
        query.processAllAvailable()
        days.append(day)
        if day == stop_after:
            query.stop()
            query = None
    if query is None and days:
        query = start(build(replay.records()), replay.root)
    if query is not None:
        replay.close(query) if close else query.stop()
    return replay.root, days


def sink_restart_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """The live enrichment fed one arrival day per micro-batch, stopped after 2025-06-10 and started again
    from its checkpoint; returns the file sink's final content."""
    lookup = table_lookup(read_session_directory(spark, folder))
    root, _ = stream_by_day(
        spark, folder, lambda log: enriched_stream(log, lookup), "restarted", stop_after=RESTART_AFTER, close=True
    )
    return spark.read.parquet(f"{root}/enriched").select(*ENRICHED_COLUMNS)


def stream_late_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Late money of a stream fed by arrival day, with the profile known from earlier micro-batches up to the
    watermark. Each row is written in its own micro-batch and never corrected."""

    def late_money(log: DataFrame) -> DataFrame:
        no_lookup = lambda rows: rows.withColumn("client_country_code", F.lit(None).cast("string"))
        every_delivery = Settings(dedup_ttl_seconds=0)
        return enriched_stream(log, no_lookup, every_delivery, only_late=True)

    root, _ = stream_by_day(spark, folder, late_money, "late-profiles")
    return spark.read.parquet(f"{root}/enriched").select(
        "kafka_partition", "kafka_offset", "id", "user_id", "processed_at", F.col("late_at").alias("watermark"),
        "birth_year", "resident_country_code", "has_profile",
    )


# -- reading the state of a job from its root; the job neither runs nor changes --

def state_variables(spark: SparkSession, root: str, name: str = "enriched") -> dict[str, int]:
    """The state variables of a job, with the number of the stage that holds each ('waiting' stands in two)."""
    rows = spark.read.format("state-metadata").load(f"{root}/checkpoint-{name}").collect()
    return {
        variable["stateName"]: row["operatorId"]
        for row in rows
        for variable in json.loads(row["operatorProperties"])["stateVariables"]
    }


def state_table(spark: SparkSession, root: str, variable: str, batch: int | None = None, name: str = "enriched",
                stage: int | None = None) -> DataFrame:
    """One variable of a job's state as a table, after its latest micro-batch or after the one given."""
    stage = state_variables(spark, root, name)[variable] if stage is None else stage
    reader = spark.read.format("statestore").option("operatorId", stage).option("stateVarName", variable)
    if batch is not None:
        reader = reader.option("batchId", batch)
    return reader.load(f"{root}/checkpoint-{name}")


def watermark_of(spark: SparkSession, root: str, batch: int, name: str = "enriched") -> dt.datetime | None:
    """The watermark a micro-batch ran with; None while some topic had sent nothing."""
    lines = [row["value"] for row in spark.read.text(f"{root}/checkpoint-{name}/offsets/{batch}", wholetext=True).collect()]
    ms = json.loads(lines[0].split("\n")[1])["batchWatermarkMs"]
    return dt.datetime.fromtimestamp(ms / 1000, UTC) if ms else None


def state_summary(spark: SparkSession, root: str, batches: list[int]) -> list[tuple]:
    """For each micro-batch its watermark, live sessions, profiles, buffered profile changes and pending money."""
    stages = state_variables(spark, root)

    def counts(batch: int) -> tuple:
        def table(variable: str) -> DataFrame:
            return state_table(spark, root, variable, batch, stage=stages[variable])

        tagged = table("starts").select("key").distinct().select(F.lit("starts").alias("held"))
        for variable in ("profile", "patches", "pending"):
            tagged = tagged.unionByName(table(variable).select(F.lit(variable).alias("held")))
        found = {row["held"]: row["count"] for row in tagged.groupBy("held").count().collect()}
        return (watermark_of(spark, root, batch), *[found.get(v, 0) for v in ("starts", "profile", "patches", "pending")])

    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(counts, batches))


def monitor_running_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the live enrichment holds after each arrival day: whether its state keeps growing, and which part."""
    lookup = table_lookup(read_session_directory(spark, folder))
    root, days = stream_by_day(spark, folder, lambda log: enriched_stream(log, lookup), "monitored")
    rows = [(day, *held) for day, held in zip(days, state_summary(spark, root, list(range(len(days)))))]
    return spark.createDataFrame(
        rows, "day date, watermark timestamp, live_sessions bigint, profiles bigint, buffered_patches bigint, pending_money bigint"
    )
