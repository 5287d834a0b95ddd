"""Byte-level BPE encoding and decoding of documents.

A text is split into pre-tokens by the vocabulary's pattern. Most pre-tokens are
vocabulary entries themselves: a minimal perfect hash, which needs one slot per
entry and one comparison per lookup, resolves them at once. Only the others are
merged from single bytes, with a heap of possible merges over a linked list of
parts, so even a pre-token of a million characters takes time in proportion to
n log n.
"""

from __future__ import annotations

import base64
import heapq
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from moneyweave.llm.common import texts

# The split pattern that belongs to the vocabulary: contractions, letters, digits, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000  # pre-tokens whose ids a worker keeps, some 50 MB; beyond that it starts afresh


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 text and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Ranks of vocabulary entries in a table with exactly one slot per entry.

    Entries are grouped by a first hash; each group has a displacement that sends
    all its entries to slots of their own. A lookup compares the entry in its slot.
    """

    def __init__(self, entries: list[bytes]) -> None:
        size = max(1, len(entries))
        self.groups = max(1, size // 3)
        self.entries, self.slots = entries, array("i", [-1]) * size
        self.displaced = array("q", [0]) * self.groups
        groups: dict[int, list[tuple[int, int]]] = {}
        for rank, entry in enumerate(entries):
            h = xxhash.xxh3_64_intdigest(entry)
            groups.setdefault(h % self.groups, []).append((h, rank))
        free = size - 1
        for group, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:  # takes any free slot; the displacement names it
                while self.slots[free] >= 0:
                    free -= 1
                self.displaced[group] = -free - 1
                self.slots[free] = members[0][1]
                continue
            shift = 1
            while True:
                taken = {self._slot(h, shift) for h, _ in members}
                if len(taken) == len(members) and all(self.slots[s] < 0 for s in taken):
                    break
                shift += 1
            self.displaced[group] = shift
            for h, rank in members:
                self.slots[self._slot(h, shift)] = rank

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) * (2 * shift + 1) >> 11) % len(self.slots)

    def get(self, entry: bytes) -> int:
        """The rank of an entry, or -1."""
        h = xxhash.xxh3_64_intdigest(entry)
        shift = self.displaced[h % self.groups]
        rank = self.slots[-shift - 1 if shift < 0 else self._slot(h, shift)]
        return rank if rank >= 0 and self.entries[rank] == entry else -1


class PreTokenIds(dict):
    """Ids of pre-tokens as little-endian 32-bit bytes, worked out when first asked for."""

    def __init__(self, vocabulary: PerfectHash) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.ranks = {entry: rank for rank, entry in enumerate(vocabulary.entries)}  # of merges

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.vocabulary.get(data)
        found = (rank,) if rank >= 0 else merge_bytes(data, self.ranks)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges neighbouring parts, always the pair of lowest rank, the leftmost first, until none is an entry.

    A merge on the heap is one number: the pair's rank, then the start of its left
    part. ``planned`` holds the current one of each start, which tells merges whose
    parts have changed since.
    """
    n = len(data)
    end = list(range(1, n + 2))  # of the part that starts at each byte; the last is a stop
    before = list(range(-1, n))
    none = len(ranks) * n  # no rank is as high
    planned = [ranks.get(data[i : i + 2], none) * n + i for i in range(n - 1)]
    heap = [merge for merge in planned if merge < none]
    planned += (-1, -1)
    heapq.heapify(heap)
    while heap:
        merge = heapq.heappop(heap)
        start = merge % n
        if planned[start] != merge:
            continue
        middle = end[start]
        planned[middle] = -1
        end[start] = stop = end[middle]
        before[stop] = start
        planned[start] = -1
        if stop < n and (rank := ranks.get(data[start : end[stop]])) is not None:
            planned[start] = merge = rank * n + start
            heapq.heappush(heap, merge)
        left = before[start]
        if left >= 0:
            planned[left] = -1
            if (rank := ranks.get(data[left:stop])) is not None:
                planned[left] = merge = rank * n + left
                heapq.heappush(heap, merge)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[data[start : end[start]]])
        start = end[start]
    return ids


# What a Python worker has worked out so far; later tasks of the same job start from it.
_remembered: list[PreTokenIds] = []


def _known(vocabulary: PerfectHash) -> PreTokenIds:
    if not _remembered or _remembered[0].vocabulary.entries != vocabulary.entries:
        _remembered[:] = [PreTokenIds(vocabulary)]
    return _remembered[0]


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each whole text, as little-endian unsigned 32-bit bytes.

    No special tokens are added or recognised. Null and empty texts have no ids. One
    row per input row, repeated rows and null ids included; an empty table gives an
    empty result, and other columns are not read. The vocabulary file is read on the
    driver and sent to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(PerfectHash(read_ranks(ranks_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = regex.compile(pattern), _known(vocabulary.value)
        for batch in batches:
            ids = [b"".join(map(known.__getitem__, pieces.findall(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` (bytes in UTF-8) of encoded documents; null ids give an empty text."""
    entries = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = entries.value.__getitem__
        for batch in batches:
            found = [b"".join(map(entry, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(found, pa.binary())], names=["doc_id", "ids", "text"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text binary")


