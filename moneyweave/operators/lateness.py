"""Event-time watermarks in arrival order, and which money arrives behind them.

The watermark a row meets is the smallest, over the watched topics, of the
greatest event time seen among that topic's valid messages that arrived strictly
earlier, minus the allowed disorder. It needs a running maximum over a global
arrival order. Instead of one unpartitioned window, arrivals are cut into short
slices: each slice's maximum is prefix-scanned over the slice table (bounded by
the time span, not the data volume) and finished within the slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyweave.operators.ordered import time_bucket

DEFAULT_DELAY_SECONDS = 20
DEFAULT_SLICE_SECONDS = 10
BOUND_SECONDS = 60


def watermark_before_arrival(
    probes: DataFrame,
    topic_times: dict[str, DataFrame],
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    probe_topic: str | None = None,
) -> DataFrame:
    """Adds ``watermark`` to each probe row (by its ``arrived_at``).

    ``topic_times`` maps a topic name to its valid messages' (arrived_at,
    processed_at). When the probes are themselves all the valid messages of a
    topic, name it as ``probe_topic``: their event times then count for that
    topic and the topic is read once. A topic with nothing earlier makes the
    watermark null.
    """
    names = sorted(set(topic_times) | ({probe_topic} if probe_topic else set()))
    value_cols = [f"_max_{n}" for n in names]
    probe_cols = probes.columns
    marked = probes.select(
        *[F.col(c) for c in probe_cols],
        F.lit(True).alias("_probe"),
        *[(F.col("processed_at") if n == probe_topic else F.lit(None).cast("timestamp")).alias(f"_max_{n}")
          for n in names],
    )
    parts = [marked]
    for n in sorted(topic_times):
        t = topic_times[n].select("arrived_at", "processed_at")
        parts.append(
            t.select(
                *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c != "arrived_at"],
                F.col("arrived_at"),
                F.lit(False).alias("_probe"),
                *[(F.col("processed_at") if v == f"_max_{n}" else F.lit(None).cast("timestamp")).alias(v)
                  for v in value_cols],
            ).select(*marked.columns)
        )
    rows = reduce(DataFrame.unionByName, parts).withColumn(
        "_slice", time_bucket(F.col("arrived_at"), slice_seconds)
    ).withColumn("_arr_us", F.unix_micros("arrived_at"))

    slices = rows.groupBy("_slice").agg(*[F.max(v).alias(v) for v in value_cols])
    # One row per non-empty slice of arrival time: its size follows the time span.
    prior = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_slice", *[F.max(v).over(prior).alias(f"_prior{v}") for v in value_cols])

    earlier = Window.partitionBy("_slice").orderBy("_arr_us").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.select(
        "*", *[F.max(v).over(earlier).alias(f"_within{v}") for v in value_cols]
    ).where("_probe")
    joined = within.join(carried, "_slice", "left")
    seen = [F.greatest(F.col(f"_within{v}"), F.col(f"_prior{v}")) for v in value_cols]
    any_missing = reduce(lambda a, b: a | b, [s.isNull() for s in seen])
    low = F.least(*seen) if len(seen) > 1 else seen[0]
    watermark = F.when(~any_missing, low - F.make_dt_interval(secs=F.lit(delay_seconds)))
    return joined.select(*[F.col(c) for c in probe_cols], watermark.alias("watermark"))


def watermark_bounds(
    topic_times: dict[str, DataFrame], delay_seconds: int = DEFAULT_DELAY_SECONDS, slice_seconds: int = BOUND_SECONDS
) -> DataFrame:
    """Per slice of arrival time, the watermark before it (``_low``) and after it (``_high``).

    The watermark never falls, so every row that arrives in the slice meets one between the two.
    """
    names = sorted(topic_times)
    seen = [
        topic_times[n].select(
            time_bucket(F.col("arrived_at"), slice_seconds).alias("_slice"),
            *[(F.col("processed_at") if m == n else F.lit(None).cast("timestamp")).alias(m) for m in names])
        for n in names
    ]
    slices = reduce(DataFrame.unionByName, seen).groupBy("_slice").agg(*[F.max(n).alias(n) for n in names])
    in_order = Window.orderBy("_slice")

    def watermark(last: int) -> Column:
        top = [F.max(n).over(in_order.rowsBetween(Window.unboundedPreceding, last)) for n in names]
        known = reduce(lambda a, b: a & b, [t.isNotNull() for t in top])
        return F.when(known, reduce(F.least, top) - F.make_dt_interval(secs=F.lit(delay_seconds)))

    return slices.select("_slice", watermark(-1).alias("_low"), watermark(0).alias("_high"))


def mark_late(
    money: DataFrame,
    wallet_times: DataFrame,
    session_times: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Adds ``is_late``: event time strictly below the watermark the row meets.

    A row exactly at the watermark is on time, and a null watermark makes nothing late.
    Most rows lie outside the bounds of their slice's watermark and are settled by them;
    only the others look for their exact watermark. The bounds are broadcast: there is one
    row per minute of arrival time, however many messages arrive.
    """
    times = {"wallet": wallet_times, "session": session_times}
    bounds = F.broadcast(watermark_bounds(times, delay_seconds))
    near = money.withColumn("_slice", time_bucket(F.col("arrived_at"), BOUND_SECONDS)).join(bounds, "_slice", "left")
    late = F.coalesce(F.col("processed_at") < F.col("_low"), F.lit(False))
    settled = late | F.coalesce(F.col("processed_at") >= F.col("_high"), F.lit(False))
    exact = watermark_before_arrival(near.where(~settled).select(*money.columns), times, delay_seconds)
    return near.where(settled).select(*money.columns, late.alias("is_late")).unionByName(exact.select(
        *money.columns, F.coalesce(F.col("processed_at") < F.col("watermark"), F.lit(False)).alias("is_late")))
