"""Exact duplicate removal by merging sorted digest runs up a tree.

Each input partition turns its texts into a run: one entry per distinct text,
sorted by digest, holding the preferred document and the number of copies. In
every round up to ``fan_in`` runs meet: Spark deals their entries out by digest,
so that one text's entries come together while a run stays spread over all
tasks, sorts them, and one pass over the sorted entries merges neighbours. After
log(runs) rounds a single run is left with one entry per text.

A text copied millions of times is one entry per run from the start, so no task
ever holds a large group. Entries merge only when the SHA-256 digest, the byte
length and a second, independent hash all agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import saved, text_hash, texts, without_repeats, without_rows

KEY = ["digest", "n_bytes", "check"]
DIGESTS = "doc_id long, text_hash long, row long, run long, digest binary, n_bytes long, check long"
ENTRIES = "run long, digest binary, n_bytes long, check long, doc_id long, row long, copies long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the normalised texts (A to Z lower-cased); ``row`` numbers the rows of all partitions apart."""
    run = TaskContext.get().partitionId()
    row = run << 40
    for batch in batches:
        plain = [t.encode() for t in pc.ascii_lower(batch["text"]).to_pylist()]
        n = len(plain)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["text_hash"],
                pa.array(range(row, row + n), pa.int64()),
                pa.array([run] * n, pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in plain], pa.binary()),
                pa.array([len(t) for t in plain], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(t) >> 1 for t in plain], pa.int64()),
            ],
            names=["doc_id", "text_hash", "row", "run", *KEY],
        )
        row += n


def _merge_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per text of a run from entries sorted by run and text, the preferred document first."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows], promote_options="default")
        n = rows.num_rows
        differs = np.ones(n, bool)
        differs[1:] = False
        for name in ("run", *KEY):
            column = rows[name]
            differs[1:] |= pc.not_equal(column.slice(1), column.slice(0, n - 1)).to_numpy()
        first = np.flatnonzero(differs)
        copies = np.add.reduceat(rows["copies"].to_numpy(), first)
        merged = rows.take(first).set_column(rows.schema.get_field_index("copies"), "copies", pa.array(copies))
        held = merged.slice(merged.num_rows - 1)  # its text may go on in the next batch
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def _sorted_run(entries: DataFrame, keep: str) -> DataFrame:
    first = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    return entries.sortWithinPartitions("run", *KEY, first, "row").mapInArrow(_merge_neighbours, ENTRIES)


def merge_runs(digests: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """One entry per distinct text of all partitions."""
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    level = _sorted_run(digests.select("run", *KEY, "doc_id", "row", F.lit(1).cast("long").alias("copies")), keep)
    while runs > 1:
        level = level.withColumn("run", F.expr(f"run div {fan_in}")).repartition("run", "digest")
        level = _sorted_run(level, keep)
        runs = -(-runs // fan_in)
    return level


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """Which row stays of every group of equal texts.

    Texts are equal when identical after lower-casing A to Z; a null text equals
    an empty one. One row per input row: ``doc_id``, ``text_hash`` (of the text as
    it stands), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. The document
    with the largest (or smallest) id stays; of rows repeated with one id exactly
    one is kept, and a null id stays only where the whole group has none. An empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    source = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    digests = saved(source.mapInArrow(_digest, DIGESTS), "digests")
    groups = saved(merge_runs(digests, keep, fan_in), "digest-groups").select(
        *[F.col(c).alias(f"_{c}") for c in KEY],
        F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.col("copies").alias("group_size"),
    )
    same = [digests[c] == groups[f"_{c}"] for c in KEY]
    return digests.join(groups, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns unchanged.

    This holds for rows repeated whole and for rows with a null id too.
    """
    found = saved(exact_duplicates(docs, keep), "exact-duplicates")
    stays = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    lost = found.where("not kept").select("doc_id", "text_hash").distinct()
    same = lost["doc_id"].eqNullSafe(stays["_id"]) & (lost["text_hash"] == stays["_hash"])
    # Rows repeated whole share id and text with the row that stays: these are thinned, not removed.
    return without_repeats(without_rows(docs, lost.join(stays, same, "left_anti")), lost.join(stays, same, "left_semi"))
