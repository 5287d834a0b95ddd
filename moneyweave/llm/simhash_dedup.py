"""Near-duplicate detection by SimHash fingerprints compared bit plane by bit plane.

Distinct fingerprints are cut into blocks of bits. Two fingerprints that differ in
at most r bits agree on all blocks but r at most, so for every choice of r left-out
blocks, fingerprints that agree on the rest meet in one bucket. A bucket differs
only in its left-out bits: with the default eight blocks of 64 bits it can never
hold more than 2**16 fingerprints, however many documents there are.

Within a bucket the fingerprints are stored as bit planes: one integer per bit
position with one binary digit per fingerprint. Exclusive-or of a plane with the
wanted bit gives that bit's differences of all fingerprints at once, and a
carry-save counter adds them up; the comparison ends as soon as every
fingerprint is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import saved, text_hash, texts, without_repeats, without_rows
from moneyweave.llm.components import connected_components

BITS = 64
SEED = 42
AT_ONCE = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), AT_ONCE):
        part = hashes[start : start + AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed 64 bits) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(prints, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    source = texts(docs).withColumn("text_hash", text_hash(F.col("text")))
    return source.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def block_masks(radius: int, blocks: int) -> list[int]:
    """For each choice of ``radius`` left-out blocks, the signed mask of the remaining bits."""
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(blocks)]
    masks = [((1 << BITS) - 1) & ~sum(left_out) for left_out in combinations(parts, radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


class BitPlanes:
    """Fingerprints stored vertically, to be compared with one fingerprint all at once."""

    def __init__(self, values: list[int]) -> None:
        self.all = (1 << len(values)) - 1
        columns = np.array(values, np.int64).view(np.uint8).reshape(-1, 8)
        rows = np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1, bitorder="little")
        planes = [int.from_bytes(r.tobytes(), "little") for r in rows]
        # Bits that all fingerprints share add nothing to any distance.
        self.planes = [(i, p) for i, p in enumerate(planes) if p not in (0, self.all)]

    def within(self, value: int, radius: int) -> int:
        """The fingerprints at most ``radius`` bits from ``value`` (itself one of them), as a bit set."""
        near = [self.all] + [0] * radius  # near[d]: those exactly d bits away so far
        for bit, plane in self.planes:
            differs = plane ^ self.all if value >> bit & 1 else plane
            carry = near[0] & differs
            near[0] &= ~differs
            for d in range(1, radius + 1):
                carry, near[d] = near[d] & differs, near[d] & ~differs | carry
            if not any(near):
                return 0
        found = 0
        for bits in near:
            found |= bits
        return found


def link_bucket(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of a bucket as all pairs within the radius would.

    Walks from fingerprint to fingerprint and links each only once, when first
    reached, so a bucket of n fingerprints gives fewer than n links.
    """
    planes, left = BitPlanes(values), (1 << len(values)) - 1
    while left:
        root = left.bit_length() - 1
        left ^= 1 << root
        ahead = [root]
        while ahead and left:
            reached = planes.within(values[ahead.pop()], radius) & left
            left ^= reached
            while reached:
                i = reached.bit_length() - 1
                reached ^= 1 << i
                ahead.append(i)
                yield values[root], values[i]


def fingerprint_links(distinct: DataFrame, radius: int, blocks: int = 8) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints; their components equal those of all pairs within the radius."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for values in batch["members"].to_pylist() for pair in link_bucket(values, radius)]
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(radius, blocks))])
    buckets = (
        distinct.select("fingerprint", F.explode(masks).alias("m"))
        .groupBy("m.choice", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("bucket"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return buckets.select("members").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, blocks: int = 8) -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of non-space characters with A to Z lower-cased; a text with
    fewer words than a shingle is one shingle, and an empty or null text has
    fingerprint zero, linked like any other. One row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id
    reachable over links of at most ``max_distance`` differing bits; null only where
    no document of the group has an id), ``text_hash`` and ``root`` (one number per
    group, also without ids). An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(nodes, max_distance, blocks))
    grouped = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = saved(grouped.join(first, "root").select(F.col("fingerprint").alias("_print"), "component_id", "root"), "near-groups")
    return marked.join(ids, marked["fingerprint"] == ids["_print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", "root"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents with one row left of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays (ties: the smallest text hash; of rows repeated whole, any one).
    A null id stays only where the whole group has none.
    """
    found = saved(near_duplicates(docs, shingle_words, max_distance), "near-duplicates")
    rows = found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("times"))
    first = rows.groupBy(F.col("root").alias("_root")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("_first")
    )
    stays = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("text_hash") == F.col("_first.text_hash"))
    marked = saved(rows.join(first, rows["root"] == first["_root"]).select("doc_id", "text_hash", "times", stays.alias("stays")), "near-rows")
    return without_repeats(
        without_rows(docs, marked.where("not stays")), marked.where("stays and times > 1").select("doc_id", "text_hash")
    )
