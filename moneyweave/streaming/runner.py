"""Running a batch step as a Structured Streaming job, and as successive batch runs.

A step is a function ``step(spark, raw, prev_state, state_dir, out_dir, close)``
that handles one batch of raw log rows (``topic``, ``kafka_partition``,
``kafka_offset``, ``arrived_at``, ``msg_key``, ``payload``), reads the state
version ``prev_state`` (None at the start) and writes its outputs under
``out_dir`` and the next state version under ``state_dir``, committing it last.

The streaming job reads the logs with ``readStream`` and calls the step from
``foreachBatch``, keyed on the batch id: a batch that is re-run after a failure
or a restart reads the same committed state and overwrites the same outputs,
so the written result is exactly-once. The source offsets live in the query's
checkpoint, so a restart carries on after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyweave.plans.incremental import exists, latest_committed
from moneyweave.sources.tables import TOPICS, read_log

Step = Callable[[SparkSession, DataFrame, "str | None", str, str, bool], None]
RAW_DDL = "topic string, kafka_partition int, kafka_offset bigint, arrived_at timestamp, msg_key string, payload string"
UTC = dt.timezone.utc


def raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The three logs as raw rows with a ``topic`` column, copies kept."""
    return reduce(DataFrame.unionByName, [read_log(spark, folder, t, with_key=True) for t in TOPICS])


def stage_logs(spark: SparkSession, folder: str, stage_dir: str, until: dt.datetime | None = None,
               since: dt.datetime | None = None, single_file: bool = False) -> None:
    """Copies the logs, or the part that arrived from ``since`` on and before ``until``, into a stream source folder."""
    raw = raw_logs(spark, folder)
    if until is not None:
        raw = raw.where(F.col("arrived_at") < F.lit(until).cast("timestamp"))
    if since is not None:
        raw = raw.where(F.col("arrived_at") >= F.lit(since).cast("timestamp"))
    (raw.coalesce(1) if single_file else raw).write.mode("append").parquet(stage_dir)


def _next_version(spark: SparkSession, state_root: str) -> int:
    k = 0
    while exists(spark, f"{state_root}/v{k:06d}"):
        k += 1
    return k


def run_stream(
    spark: SparkSession,
    step: Step,
    source_dir: str,
    root: str,
    files_per_trigger: int | None = None,
    first_version: int = 0,
) -> None:
    """Runs the step over everything now in ``source_dir`` as a streaming query, then stops.

    Uses ``trigger(availableNow=True)``; call again after more files land (or
    after a stop) and the query resumes from its checkpoint. Batch ``b`` writes
    state version ``first_version + b``, so a query can start from state built
    beforehand (a bootstrap) at a later version.
    """
    reader = spark.readStream.schema(RAW_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source_dir)
    state_root, out_root = f"{root}/state", f"{root}/out"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        version = first_version + batch_id
        prev = latest_committed(spark, state_root, version)
        step(spark, batch, prev, f"{state_root}/v{version:06d}", f"{out_root}/{version:06d}", False)

    query = (
        raw.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def close_stream(spark: SparkSession, step: Step, root: str) -> None:
    """Ends the input: one more step with no rows that releases everything still buffered."""
    state_root, out_root = f"{root}/state", f"{root}/out"
    k = _next_version(spark, state_root)
    empty = spark.createDataFrame([], RAW_DDL)
    step(spark, empty, latest_committed(spark, state_root, k), f"{state_root}/v{k:06d}", f"{out_root}/{k:06d}", True)


def run_overlapping(runs: Iterable[Iterator[None]], stages: int) -> None:
    """Takes every run through its stages, in order: a run enters a stage when it has left the stage before
    and the run before it has left this one. The first error stops the runs."""
    pools = [ThreadPoolExecutor(max_workers=1) for _ in range(stages)]

    def enter(run: Iterator[None], after: list[Future]) -> None:
        for earlier in after:
            earlier.result()
        next(run, None)

    latest: list[Future | None] = [None] * stages
    try:
        for run in runs:
            stage_before = None
            for k, pool in enumerate(pools):
                after = [f for f in (stage_before, latest[k]) if f is not None]
                stage_before = latest[k] = pool.submit(enter, run, after)
        for last in latest:
            if last is not None:
                last.result()
    finally:
        for pool in pools:
            pool.shutdown(cancel_futures=True)


def run_batches(
    step: Callable[[dict[str, DataFrame], "str | None", str, str], Iterator[None]],
    stages: int,
    landed: dict[str, DataFrame],
    cuts: list[dt.datetime],
    root: str,
) -> None:
    """Successive batch runs over decoded logs: run k handles rows with arrived_at in [cut k-1, cut k).

    The tables are partitioned by arrival day (``day``), so a run scans only the days it covers. ``step``
    handles a run in ``stages`` stages, and successive runs overlap.
    """
    state_root, out_root = f"{root}/state", f"{root}/out"
    bounds = [None, *cuts, None]
    runs = []
    for k in range(len(bounds) - 1):
        within = F.lit(True)
        if bounds[k] is not None:
            lo = F.lit(bounds[k]).cast("timestamp")
            within = within & (F.col("day") >= F.to_date(lo)) & (F.col("arrived_at") >= lo)
        if bounds[k + 1] is not None:
            hi = F.lit(bounds[k + 1]).cast("timestamp")
            within = within & (F.col("day") <= F.to_date(hi)) & (F.col("arrived_at") < hi)
        rows = {topic: table.where(within).drop("day") for topic, table in landed.items()}
        prev = f"{state_root}/v{k - 1:06d}" if k else None
        runs.append(step(rows, prev, f"{state_root}/v{k:06d}", f"{out_root}/{k:06d}"))
    run_overlapping(runs, stages)


def midnight_cuts(spark: SparkSession, raw: DataFrame) -> list[dt.datetime]:
    """Each midnight (UTC) strictly inside the span of arrival times."""
    span = raw.agg(F.min(F.unix_micros("arrived_at")).alias("lo"), F.max(F.unix_micros("arrived_at")).alias("hi")).first()
    if span["lo"] is None:
        return []
    lo = dt.datetime.fromtimestamp(span["lo"] / 1e6, UTC)
    hi = dt.datetime.fromtimestamp(span["hi"] / 1e6, UTC)
    day = dt.datetime(lo.year, lo.month, lo.day, tzinfo=UTC) + dt.timedelta(days=1)
    cuts = []
    while day <= hi:
        cuts.append(day)
        day += dt.timedelta(days=1)
    return cuts


def outputs(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """One output table of every step, as one frame (empty with ``ddl`` when no step wrote it)."""
    pattern = f"{root}/out/*/{name}"
    if ddl is not None:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(path)
        if found is None or len(found) == 0:
            return spark.createDataFrame([], ddl)
    return spark.read.parquet(pattern)
