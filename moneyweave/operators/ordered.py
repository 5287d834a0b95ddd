"""Keyed, ordered scans that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sorts every row of a key in one
task; one busy user or one hot session then bounds the whole job. These helpers
cut the rows of busy keys into time buckets and leave all other keys whole:

1. count the rows per cell, a hash of the key; the keys of crowded cells are busy;
2. for busy keys only, summarise each (key, bucket) and carry the summaries across
   the buckets of a key with a window over that small table;
3. finish inside each (key, bucket) with a window, seeded with the carried value.

The rows themselves are shuffled a single time. What is broadcast stays small: at
most one row per cell, and one per bucket of a busy key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
CELLS = 1 << 16
BUSY_ROWS = 1_000_000  # a cell with more rows than one task should sort


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-wide slices since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


@dataclass(frozen=True)
class Fill:
    """One filled output column.

    ``value`` is a column (or struct) of the input that is null on rows that do
    not supply a value. ``direction`` is ``"last"`` for the latest non-null value at
    or before each row (``"last_before"`` excludes the row itself), ``"first"``
    for the earliest non-null value at or after it (``"first_after"`` excludes it),
    or ``"max"`` for the greatest value among rows at or before it. With ``among``, only
    rows of the key that are equal in that column count.
    """

    name: str
    value: str
    direction: str = "last"
    among: str | None = None


def _sliced(rows: DataFrame, keys: list[str], bucket: Column, busy_rows: int) -> tuple[DataFrame, DataFrame]:
    """All rows with ``_bucket`` (0 unless their key is busy), and the rows of busy keys alone."""
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(CELLS)))
    crowded = celled.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows)
    busy = F.broadcast(crowded.select("_cell", F.lit(True).alias("_busy")))
    every = celled.join(busy, "_cell", "left").withColumn(
        "_bucket", F.when(F.col("_busy"), bucket).otherwise(F.lit(0).cast("bigint")))
    alone = celled.join(busy, "_cell").withColumn("_bucket", bucket)
    return every.drop("_cell", "_busy"), alone.drop("_cell", "_busy")


def ordered_fill(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    fills: list[Fill],
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Adds one column per ``Fill``: the nearest non-null value of its key in ``order``.

    ``order`` must order each key's rows totally for deterministic results, and
    ``bucket`` must not decrease along ``order``. Fills among different rows share one shuffle.
    """
    df, busy = _sliced(rows, keys, bucket, busy_rows)
    for among in dict.fromkeys(f.among for f in fills):
        df = _filled(df, busy, keys + [among] * (among is not None), order, [f for f in fills if f.among == among])
    return df.drop("_bucket")


def _filled(df: DataFrame, busy: DataFrame, keys: list[str], order: list[str], fills: list[Fill]) -> DataFrame:
    """The fills of rows that have their ``_bucket``; ``busy`` are those of busy keys."""
    b = "_bucket"
    order_key = F.struct(*[F.col(c) for c in order])
    summaries = []
    for f in fills:
        if f.direction == "max":
            summaries.append(F.max(F.col(f.value)).alias(f"_sum_{f.name}"))
            continue
        pick = F.max_by if f.direction.startswith("last") else F.min_by
        ordering = F.when(F.col(f.value).isNotNull(), order_key)
        summaries.append(pick(F.col(f.value), ordering).alias(f"_sum_{f.name}"))
    summary = busy.groupBy(*keys, b).agg(*summaries)

    across = Window.partitionBy(*keys).orderBy(b)
    carried = []
    for f in fills:
        if f.direction == "max":
            w = across.rowsBetween(Window.unboundedPreceding, -1)
            carried.append(F.max(f"_sum_{f.name}").over(w).alias(f"_carry_{f.name}"))
        elif f.direction.startswith("last"):
            w = across.rowsBetween(Window.unboundedPreceding, -1)
            carried.append(F.last(f"_sum_{f.name}", ignorenulls=True).over(w).alias(f"_carry_{f.name}"))
        else:
            w = across.rowsBetween(1, Window.unboundedFollowing)
            carried.append(F.first(f"_sum_{f.name}", ignorenulls=True).over(w).alias(f"_carry_{f.name}"))
    carry = summary.select(*keys, b, *carried)

    joined = df.join(F.broadcast(carry), on=[*keys, b], how="left")
    within = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    out = joined
    for f in fills:
        if f.direction == "last":
            w = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            local = F.last(f.value, ignorenulls=True).over(w)
        elif f.direction == "last_before":
            w = within.rowsBetween(Window.unboundedPreceding, -1)
            local = F.last(f.value, ignorenulls=True).over(w)
        elif f.direction == "first":
            w = within.rowsBetween(Window.currentRow, Window.unboundedFollowing)
            local = F.first(f.value, ignorenulls=True).over(w)
        elif f.direction == "first_after":
            w = within.rowsBetween(1, Window.unboundedFollowing)
            local = F.first(f.value, ignorenulls=True).over(w)
        elif f.direction == "max":
            w = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            local = F.max(f.value).over(w)
            out = out.withColumn(f.name, F.greatest(local, F.col(f"_carry_{f.name}")))
            continue
        else:
            raise ValueError(f"unknown direction {f.direction}")
        out = out.withColumn(f.name, F.coalesce(local, F.col(f"_carry_{f.name}")))
    return out.drop(*[f"_carry_{f.name}" for f in fills])


def ordered_rank(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    name: str = "seq",
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row among its key's rows in ``order``.

    Counts per (key, bucket) are summed over earlier buckets, so a busy key is
    numbered by many tasks instead of one.
    """
    b = "_bucket"
    df, busy = _sliced(rows, keys, bucket, busy_rows)
    counts = busy.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, b, F.coalesce(before, F.lit(0)).cast("bigint").alias("_offset"))
    within = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    return (
        df.join(F.broadcast(offsets), on=[*keys, b], how="left")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.row_number().over(within)).cast("bigint"))
        .drop(b, "_offset")
    )
